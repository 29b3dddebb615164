"""Hashtag occurrences, counts and trending tags.

Hashtags are computed per delivery (an array per status) before the deduplicating
shuffle, so only short arrays cross the network.  Counting is an algebraic aggregate,
combined map-side, so a tag carried by a large share of posts stays cheap.  Ranking
orders by count descending, then tag ascending in code-point order (Spark compares
strings by their UTF-8 bytes, which is code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions.text import hashtags
from murmuration.operators.ranking import global_positions, top_k, top_k_per_group
from murmuration.operators.statuses import distinct_statuses
from murmuration.operators.windows import pane_start, panes_per_window, reaching_sums, sliding_sums


def rank_order() -> list:
    """Count descending, then tag ascending by code point."""
    return [F.col("n").desc(), F.col("tag").asc()]


def status_tags(feed: DataFrame, *extra: str, arrival: bool = False) -> DataFrame:
    """One row per status that has text, with its ``tags`` array and the per-status
    columns ``extra``.

    With ``arrival`` the earliest delivery of the status (whether or not it carried the
    text) is added as ``first_received_at``.
    """
    tags = hashtags("text", null_as_empty=False).alias("tags")
    return distinct_statuses(feed, *extra, tags, arrival=arrival).where("tags is not null")


def tag_occurrences(statuses: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence of each status."""
    return statuses.select(*keep, F.explode("tags").alias("tag"))


def hashtag_counts(statuses: DataFrame) -> DataFrame:
    """``tag, n`` over all statuses."""
    return (tag_occurrences(statuses).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n")))


def ranked_hashtags(counts: DataFrame) -> DataFrame:
    """``rank, tag, n`` for every tag, ranks 1.. without gaps, computed in parallel."""
    ranked = global_positions(counts, rank_order(), "pos")
    return ranked.select((F.col("pos") + 1).alias("rank"), "tag", "n")


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank INT, tag, n`` for the ``k`` most frequent tags."""
    return top_k(counts, rank_order(), k).select(F.col("rank").cast("int"), "tag", "n")


def sliding_hashtag_counts(statuses: DataFrame, ts: str, size_seconds: int = 300,
                           slide_seconds: int = 30) -> DataFrame:
    """``window_start, window_end, tag, n`` for tags present in each window."""
    occ = tag_occurrences(statuses, ts)
    return sliding_sums(occ, ts, ["tag"], {"n": F.lit(1).cast("long")},
                        size_seconds, slide_seconds)


def trending(window_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags of every window: ``window_start, window_end, rank INT, tag, n``."""
    return (top_k_per_group(window_counts, ["window_start"], rank_order(), k)
            .select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n"))


def trending_report(top: DataFrame) -> DataFrame:
    """One printed block per window: a header and ``(n,tag)`` lines in rank order."""
    lines = F.concat(F.lit("("), F.col("n").cast("string"), F.lit(","), F.col("tag"),
                     F.lit(")\n"))
    body = (top.groupBy("window_start", "window_end")
            .agg(F.array_sort(F.collect_list(F.struct("rank", lines.alias("line"))))
                 .alias("_lines")))
    text = F.concat(F.lit("\nTop 10 hashtags:\n"),
                    F.array_join(F.transform("_lines", lambda s: s["line"]), ""))
    return body.select("window_start", "window_end", text.alias("report"))


def tag_pairs(statuses: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n_both, n_a, n_b, overlap`` for tags that a status carries together.

    ``tag_a`` comes first in code-point order.  ``overlap`` is the share of the statuses with
    either tag that carry both.  Pairs are formed inside each status's own list of tags.
    """
    sets = statuses.select(F.sort_array(F.array_distinct("tags")).alias("tags"))
    carried = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    both = (sets.select("tags", F.posexplode("tags").alias("at", "tag_a"))
            .select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_both")))
    return (both.join(carried.toDF("tag_a", "n_a"), "tag_a").join(carried.toDF("tag_b", "n_b"), "tag_b")
            .withColumn("overlap", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both")))
            .select("tag_a", "tag_b", "n_both", "n_a", "n_b", "overlap"))


def bursts(window_counts: DataFrame, size_seconds: int = 300, min_count: int = 10,
           min_ratio: float = 3.0) -> DataFrame:
    """Tags whose count in a window is at least ``min_ratio`` times their count in the
    window one window length earlier (0 when absent), with at least ``min_count``
    occurrences.

    The earlier count is an equi-join of the window counts with themselves shifted by
    one window length, on ``(window_start, tag)``; both sides come from the same
    aggregate, so Spark reuses its shuffle.
    """
    shift = F.lit(size_seconds * 1_000_000)
    earlier = window_counts.select(
        F.timestamp_micros(F.unix_micros("window_start") + shift).alias("window_start"),
        "tag", F.col("n").alias("n_prev"))
    joined = (window_counts.where(F.col("n") >= min_count)
              .join(earlier, ["window_start", "tag"], "left")
              .withColumn("n_prev", F.coalesce("n_prev", F.lit(0)).cast("long")))
    return (joined.where(F.col("n") >= F.lit(min_ratio) * F.col("n_prev"))
            .select("window_start", "window_end", "tag", "n", "n_prev"))


def author_reach(statuses: DataFrame, ts: str, size_seconds: int = 300,
                 slide_seconds: int = 30) -> DataFrame:
    """Per window and tag: occurrences ``n`` and distinct authors ``n_authors``.

    An author counts in each pane for those windows only that their previous use of the tag
    does not reach, so that adding up the panes of a window counts everyone once.
    """
    occ = statuses.select(pane_start(ts, slide_seconds).alias("pane_start"), "user_id", F.explode("tags").alias("tag"))
    uses = occ.groupBy("pane_start", "tag", "user_id").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("pane_start").over(Window.partitionBy("tag", "user_id").orderBy("pane_start"))
    pause = (F.unix_seconds("pane_start") - F.unix_seconds(before)) / slide_seconds
    most = panes_per_window(size_seconds, slide_seconds)
    reach = F.least(F.coalesce(pause, F.lit(most)), F.lit(most)).cast("int")
    panes = (uses.withColumn("reach", reach).groupBy("pane_start", "tag", "reach")
             .agg(F.sum("n").alias("n"), F.count("user_id").alias("n_authors")))
    return reaching_sums(panes, ["tag"], "n", "n_authors", "reach", size_seconds, slide_seconds)


def revised_trends(statuses: DataFrame, delay_seconds: float = 0, k: int = 10, size_seconds: int = 300,
                   slide_seconds: int = 30) -> DataFrame:
    """How a window's top ``k`` tags by ``created_at`` change between a first report, which is
    made ``delay_seconds`` after the window's end, and the final one.

    Takes statuses with ``tags``, ``created_at`` and ``first_received_at``, and returns
    ``window_start, window_end, tag, first_rank, final_rank, first_n, final_n`` for tags whose
    ranks differ; a rank is null where the report leaves the tag out.
    """
    pane, slide = pane_start("created_at", slide_seconds), slide_seconds * 1_000_000
    # how many slides after its pane's start a status came in time for the report
    late = (F.unix_micros("first_received_at") - round(delay_seconds * 1_000_000) - F.unix_micros(pane)) / slide
    most = panes_per_window(size_seconds, slide_seconds)
    reach = F.greatest(F.lit(0), F.least(F.lit(most), F.ceil(most - late))).cast("int")
    panes = (statuses.select(pane.alias("pane_start"), reach.alias("reach"), F.explode("tags").alias("tag"))
             .groupBy("pane_start", "tag", "reach").agg(F.count(F.lit(1)).alias("final_n"))
             .withColumn("first_n", F.col("final_n")))
    counts = reaching_sums(panes, ["tag"], "final_n", "first_n", "reach", size_seconds, slide_seconds)

    def report(n: str, rank: str) -> DataFrame:
        order = [F.col(n).desc(), F.col("tag").asc()]
        return top_k_per_group(counts.where(F.col(n) > 0), ["window_start"], order, k, rank)

    both = report("first_n", "first_rank").unionByName(report("final_n", "final_rank"), allowMissingColumns=True)
    ranks = [F.max(rank).cast("int").alias(rank) for rank in ("first_rank", "final_rank")]
    return (both.groupBy("window_start", "window_end", "tag", "first_n", "final_n").agg(*ranks)
            .where(~F.col("first_rank").eqNullSafe(F.col("final_rank")))
            .select("window_start", "window_end", "tag", "first_rank", "final_rank", "first_n", "final_n"))


def early_users(statuses: DataFrame, trends: DataFrame) -> DataFrame:
    """``user_id, n_trends, n_early, early_share``: how many trends each author used, and how many
    of them before they began.

    ``trends`` has a row per ``tag`` with the time ``began``; statuses have ``user_id``,
    ``created_at`` and ``tags``.
    """
    firsts = (statuses.select("user_id", "created_at", F.explode("tags").alias("tag"))
              .groupBy("user_id", "tag").agg(F.min("created_at").alias("first_use")))
    return (firsts.join(trends, "tag").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_trends"), F.count_if(F.col("first_use") < F.col("began")).alias("n_early"))
            .withColumn("early_share", F.col("n_early") / F.col("n_trends")))
