"""Hashtag counts, rankings and sliding-window statistics of the post feed.

Creation-time windows are five minutes long and start every 30 seconds since the
epoch; each status counts once however often it was delivered.  Arrival-time windows
place a status at its first delivery instead, as the streaming jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.text import hashtags
from murmuration.operators import hashtags as ht
from murmuration.operators.sketches import heavy_hitters, sliding_distinct
from murmuration.operators.statuses import distinct_statuses
from murmuration.operators.text_stats import text_measures, with_averages
from murmuration.operators.windows import sliding_sums
from murmuration.plans.sql_text import CHARS, STATUSES, TAGS, TOKENS
from murmuration.sources.tables import read_table

WINDOW_SECONDS = 300
SLIDE_SECONDS = 30
TOP_K = 10


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def _tag_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ht.status_tags(_feed(spark, tables_dir), "created_at")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every hashtag over all statuses."""
    return ht.hashtag_counts(_tag_statuses(spark, tables_dir))


def ranked_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag with its 1-based rank by count, then tag."""
    return ht.ranked_hashtags(hashtag_counts(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ht.top_hashtags(hashtag_counts(spark, tables_dir), TOP_K)


def window_text_stats(statuses: DataFrame, ts: str, size_seconds: int = WINDOW_SECONDS,
                      slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Text statistics per window of ``ts`` over rows carrying ``text_measures``."""
    sums = sliding_sums(statuses, ts, [],
                        {"n_posts": F.col("n_words").isNotNull().cast("long"),
                         "n_words": F.col("n_words").cast("long"),
                         "n_chars": F.col("n_chars").cast("long")},
                        size_seconds, slide_seconds)
    return with_averages(sums).select("window_start", "window_end", "n_posts", "n_words",
                                      "n_chars", "avg_words", "avg_chars")


def sliding_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics per creation-time window."""
    s = distinct_statuses(_feed(spark, tables_dir), "created_at", *text_measures("text"),
                          arrival=False)
    return window_text_stats(s, "created_at")


def sliding_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ht.sliding_hashtag_counts(_tag_statuses(spark, tables_dir), "created_at",
                                     WINDOW_SECONDS, SLIDE_SECONDS)


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 hashtags of every creation-time window."""
    return ht.trending(sliding_hashtag_counts(spark, tables_dir), TOP_K)


def arrival_trending(feed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` hashtags per arrival-time window (status placed at first delivery)."""
    s = ht.status_tags(feed, arrival=True)
    counts = ht.sliding_hashtag_counts(s, "first_received_at", WINDOW_SECONDS, SLIDE_SECONDS)
    return ht.trending(counts, k)


def trending_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed top-10 block of every arrival-time window."""
    return ht.trending_report(arrival_trending(_feed(spark, tables_dir)))


def trend_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken stretch of windows in which a hashtag stayed among the top ten."""
    step = F.unix_seconds("window_start") / SLIDE_SECONDS
    place = F.row_number().over(Window.partitionBy("tag").orderBy("window_start"))
    peak = F.max_by("window_start", F.struct("n", -F.unix_seconds("window_start")))
    return (trending_hashtags(spark, tables_dir)
            .withColumn("stretch", step - place)  # constant while windows follow each other
            .groupBy("tag", "stretch")
            .agg(F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
                 F.count(F.lit(1)).alias("n_windows"), F.min("rank").cast("int").alias("best_rank"),
                 F.max("n").alias("peak_n"), peak.alias("peak_window"))
            .drop("stretch"))


def approx_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags holding at least 0.1% of all occurrences, counts within 0.05%."""
    occ = ht.tag_occurrences(_tag_statuses(spark, tables_dir))
    return heavy_hitters(occ, "tag", min_share=0.001, max_error_share=0.0005)


def approx_distinct_authors_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per creation-time window from HyperLogLog pane sketches.

    Repeated deliveries share author and creation time, so no deduplication is needed.
    """
    rows = _feed(spark, tables_dir).select("created_at", "user_id")
    return sliding_distinct(rows, "created_at", "user_id", WINDOW_SECONDS, SLIDE_SECONDS) \
        .withColumnRenamed("n_est", "n_users_est")


def approx_distinct_hashtags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hashtags per creation-time window from HyperLogLog pane sketches."""
    rows = _feed(spark, tables_dir).select("created_at", F.explode(hashtags("text")).alias("tag"))
    return sliding_distinct(rows, "created_at", "tag", WINDOW_SECONDS, SLIDE_SECONDS) \
        .withColumnRenamed("n_est", "n_tags_est")


def author_reach_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation-time window and hashtag: occurrences and distinct authors, to tell a
    tag pushed by one account from a tag many people use."""
    return ht.author_reach(ht.status_tags(_feed(spark, tables_dir), "created_at", "user_id"),
                           "created_at", WINDOW_SECONDS, SLIDE_SECONDS)


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that burst: at least 10 uses in a creation-time window and at least three
    times their count in the window five minutes earlier."""
    return ht.bursts(sliding_hashtag_counts(spark, tables_dir), WINDOW_SECONDS, 10, 3.0)


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used together, how often, and how closely they belong together."""
    return ht.tag_pairs(ht.status_tags(_feed(spark, tables_dir)))


def trend_revisions_job(spark: SparkSession, tables_dir: str, delay_seconds: float = 0) -> DataFrame:
    """How posts that arrive late change the top ten of each creation-time window."""
    statuses = ht.status_tags(_feed(spark, tables_dir), "created_at", arrival=True)
    return ht.revised_trends(statuses, delay_seconds, TOP_K, WINDOW_SECONDS, SLIDE_SECONDS)


def trend_setters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who use hashtags before they trend; a trend begins with the end of its first
    window in the top ten."""
    trends = trending_hashtags(spark, tables_dir).groupBy("tag").agg(F.min("window_end").alias("began"))
    return ht.early_users(ht.status_tags(_feed(spark, tables_dir), "created_at", "user_id"), trends)


# Windows of a status: ten starts, from its 30-second pane back by nine slides.
_WINDOWS_OF = ("(SELECT s.*, time_bucket(INTERVAL 30 SECOND, s.{ts}) - k * INTERVAL 30 SECOND "
               "AS window_start FROM {src} s, range(10) r(k))")

HASHTAG_COUNTS_SQL = (f"SELECT tag, count(*) AS n FROM "
                      f"(SELECT unnest({TAGS}) AS tag FROM {STATUSES}) GROUP BY tag")

RANKED_HASHTAGS_SQL = ("SELECT row_number() OVER (ORDER BY n DESC, tag) AS rank, tag, n "
                       f"FROM ({HASHTAG_COUNTS_SQL})")

TOP_HASHTAGS_SQL = (f"SELECT CAST(rank AS INTEGER) AS rank, tag, n FROM ({RANKED_HASHTAGS_SQL}) "
                    "WHERE rank <= 10")

SLIDING_TEXT_STATS_SQL = (
    "SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, "
    "count(*) AS n_posts, CAST(sum(w) AS BIGINT) AS n_words, CAST(sum(c) AS BIGINT) AS n_chars, "
    "CAST(floor(sum(w) / count(*)) AS BIGINT) AS avg_words, "
    "CAST(floor(sum(c) / count(*)) AS BIGINT) AS avg_chars FROM "
    + _WINDOWS_OF.format(ts="created_at",
                         src=f"(SELECT created_at, len({TOKENS}) AS w, {CHARS} AS c "
                             f"FROM {STATUSES} WHERE text IS NOT NULL)")
    + " GROUP BY window_start")

SLIDING_HASHTAG_COUNTS_SQL = (
    "SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, tag, count(*) AS n "
    "FROM " + _WINDOWS_OF.format(ts="created_at",
                                 src=f"(SELECT created_at, unnest({TAGS}) AS tag FROM {STATUSES})")
    + " GROUP BY window_start, tag")

TRENDING_HASHTAGS_SQL = (
    "SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, n FROM "
    "(SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank "
    f"FROM ({SLIDING_HASHTAG_COUNTS_SQL})) WHERE rank <= 10")

_ARRIVAL_TRENDING_SQL = TRENDING_HASHTAGS_SQL.replace(
    "SELECT created_at, unnest", "SELECT first_received_at, unnest").replace(
    "time_bucket(INTERVAL 30 SECOND, s.created_at)",
    "time_bucket(INTERVAL 30 SECOND, s.first_received_at)")

TRENDING_REPORT_LINES_SQL = (
    "SELECT window_start, window_end, chr(10) || 'Top 10 hashtags:' || chr(10) || "
    "string_agg('(' || CAST(n AS VARCHAR) || ',' || tag || ')' || chr(10), '' ORDER BY rank) "
    f"AS report FROM ({_ARRIVAL_TRENDING_SQL}) GROUP BY window_start, window_end")

_CARRIED = f"(SELECT status_id, unnest(list_distinct({TAGS})) AS tag FROM {STATUSES})"

HASHTAG_PAIRS_SQL = (
    f"WITH c AS {_CARRIED}, t AS (SELECT tag, count(*) AS n FROM c GROUP BY tag), "
    "p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both FROM c a JOIN c b "
    "ON a.status_id = b.status_id AND a.tag < b.tag GROUP BY ALL) "
    "SELECT p.*, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS overlap "
    "FROM p JOIN t a ON a.tag = tag_a JOIN t b ON b.tag = tag_b")

HASHTAG_BURSTS_SQL = (
    "SELECT c.window_start, c.window_end, c.tag, c.n, coalesce(p.n, 0) AS n_prev "
    f"FROM ({SLIDING_HASHTAG_COUNTS_SQL}) c LEFT JOIN ({SLIDING_HASHTAG_COUNTS_SQL}) p "
    "ON p.tag = c.tag AND p.window_start + INTERVAL 300 SECOND = c.window_start "
    "WHERE c.n >= 10 AND c.n >= 3.0 * coalesce(p.n, 0)")

AUTHOR_REACH_PER_WINDOW_SQL = (
    "SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, tag, count(*) AS n, "
    "count(DISTINCT user_id) AS n_authors FROM "
    + _WINDOWS_OF.format(ts="created_at",
                         src=f"(SELECT created_at, user_id, unnest({TAGS}) AS tag FROM {STATUSES})")
    + " GROUP BY window_start, tag")

TREND_REVISIONS_JOB_SQL = (
    "WITH c AS (SELECT window_start, tag, count(*) AS final_n, "
    "count(*) FILTER (first_received_at < window_start + INTERVAL 300 SECOND) AS first_n FROM "
    + _WINDOWS_OF.format(ts="created_at",
                         src=f"(SELECT created_at, first_received_at, unnest({TAGS}) AS tag FROM {STATUSES})")
    + " GROUP BY window_start, tag), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY first_n DESC, tag) AS a, "
    "row_number() OVER (PARTITION BY window_start ORDER BY final_n DESC, tag) AS b FROM c), "
    "k AS (SELECT *, CASE WHEN a <= 10 AND first_n > 0 THEN a END AS first_rank, "
    "CASE WHEN b <= 10 THEN b END AS final_rank FROM r) "
    "SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, tag, CAST(first_rank AS INTEGER) AS first_rank, "
    "CAST(final_rank AS INTEGER) AS final_rank, first_n, final_n FROM k WHERE first_rank IS DISTINCT FROM final_rank")

TREND_SETTERS_SQL = (
    f"WITH t AS (SELECT tag, min(window_end) AS began FROM ({TRENDING_HASHTAGS_SQL}) GROUP BY tag), "
    f"u AS (SELECT user_id, created_at, unnest({TAGS}) AS tag FROM {STATUSES}) "
    "SELECT user_id, count(DISTINCT tag) AS n_trends, count(DISTINCT tag) FILTER (created_at < began) AS n_early, "
    "count(DISTINCT tag) FILTER (created_at < began) / count(DISTINCT tag) AS early_share "
    "FROM u JOIN t USING (tag) GROUP BY user_id")
