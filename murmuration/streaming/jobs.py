"""The feed's streaming jobs.

Each takes a streaming DataFrame with the feed's columns, whatever its source, and counts
each status once, at its first delivery.  Outputs and checkpoints lie under one root folder
in the shared checkpoint area, so a stopped job goes on where it left off.
"""

from __future__ import annotations

from heapq import nsmallest

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from murmuration.functions.text import char_count, hashtags, word_count
from murmuration.operators.hashtags import rank_order, trending
from murmuration.operators.ranking import top_k_per_group
from murmuration.operators.sentiment import text_margin
from murmuration.operators.sessions import activity_spans, sessions
from murmuration.operators.text_stats import text_measures, with_averages
from murmuration.operators.windows import pane_start
from murmuration.streaming.feed_stream import DELAY_SECONDS, first_deliveries
from murmuration.streaming.windowed import WindowJob, read_output, run_checkpointed

TOP_K = 10


def _one(name: str = "n") -> Column:
    return F.lit(1).cast("long").alias(name)


def _tags() -> Column:
    """A text's hashtags in one string, which passes through a state operator faster than a
    list.  No hashtag has a space in it."""
    return F.array_join(hashtags("text", null_as_empty=False), " ").alias("tags")


def _tag_list() -> Column:
    """The list of hashtags that ``_tags`` joined; null if there is none."""
    return F.when(F.col("tags") != "", F.split("tags", " ")).alias("tags")


def _tag_rows(feed: DataFrame) -> DataFrame:
    return (first_deliveries(feed, _tags(), event_time="first_received_at")
            .select("first_received_at", F.explode(_tag_list()).alias("tag"), _one()))


def trending_job(spark: SparkSession, root: str, k: int = TOP_K) -> WindowJob:
    """Top ``k`` hashtags per arrival-time window."""
    return WindowJob(spark, root, rows=_tag_rows, ts="first_received_at", keys=["tag"], measures=["n"],
                     finish=lambda windows: trending(windows, k), ranked=True)


def hashtag_window_counts_job(spark: SparkSession, root: str) -> WindowJob:
    """Every hashtag's count per arrival-time window, appended as windows finish."""
    return WindowJob(spark, root, rows=_tag_rows, ts="first_received_at", keys=["tag"], measures=["n"],
                     finish=lambda windows: windows)


def trending_sentiment_job(spark: SparkSession, root: str, weights: DataFrame, k: int = TOP_K) -> WindowJob:
    """How many posts carry each of the top ``k`` hashtags per arrival-time window, and how
    many of them a trained classifier (feature, weight) finds positive."""
    def rows(feed: DataFrame) -> DataFrame:
        positive = (text_margin("text", weights) > 0).cast("long").alias("n_positive")
        each = (first_deliveries(feed, _tags(), positive, event_time="first_received_at")
                .select("first_received_at", "n_positive", _tag_list())
                .select("*", F.explode(F.array_distinct("tags")).alias("tag")))
        uses = F.size(F.filter("tags", lambda t: t == F.col("tag"))).cast("long")
        return each.select("first_received_at", "tag", uses.alias("n"), _one("n_posts"), "n_positive")

    def finish(windows: DataFrame) -> DataFrame:
        return (top_k_per_group(windows, ["window_start"], rank_order(), k)
                .select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n_posts", "n_positive"))

    return WindowJob(spark, root, rows=rows, ts="first_received_at", keys=["tag"],
                     measures=["n", "n_posts", "n_positive"], finish=finish, ranked=True)


class EventTimeTrending(WindowJob):
    """Top ``k`` hashtags per creation-time window.

    Statuses first delivered more than ``lateness_seconds`` after creation enter no window.  A
    second query writes them to a table of their own.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = TOP_K, lateness_seconds: int = 1800):
        lag = F.unix_micros("first_received_at") - F.unix_micros("created_at")
        self.is_late = lag > lateness_seconds * 1_000_000

        def rows(feed: DataFrame) -> DataFrame:
            statuses = first_deliveries(feed, _tags(), attributes=("created_at",), event_time="created_at",
                                        delay_seconds=lateness_seconds + DELAY_SECONDS)
            return statuses.where(~self.is_late).select("created_at", F.explode(_tag_list()).alias("tag"), _one())

        super().__init__(spark, root, rows=rows, ts="created_at", keys=["tag"], measures=["n"],
                         finish=lambda windows: trending(windows, k), ranked=True)

    def run(self, stream: DataFrame, trigger_seconds: float | None = 1.0):
        late = (first_deliveries(stream, attributes=("created_at",)).where(self.is_late)
                .select("status_id", "created_at", F.col("first_received_at").alias("arrival")))
        run_checkpointed(late, f"{self.root}/late-checkpoint", f"{self.root}/late", trigger_seconds=trigger_seconds)
        return super().run(stream, trigger_seconds)

    def late(self) -> DataFrame | None:
        return read_output(self.spark, f"{self.root}/late")


def text_stats_job(spark: SparkSession, root: str, size_seconds: int = 300, slide_seconds: int = 30) -> WindowJob:
    """Word and character statistics per arrival-time window (tumbling when size equals
    slide)."""
    def rows(feed: DataFrame) -> DataFrame:
        statuses = first_deliveries(feed, *text_measures("text"), event_time="first_received_at")
        return statuses.where("n_words is not null").select(
            "first_received_at", _one("n_posts"), *[F.col(c).cast("long").alias(c) for c in ("n_words", "n_chars")])

    return WindowJob(spark, root, rows=rows, ts="first_received_at", keys=[],
                     measures=["n_posts", "n_words", "n_chars"], finish=with_averages,
                     size_seconds=size_seconds, slide_seconds=slide_seconds)


class AppendJob:
    """A job that appends rows made from the feed to the table ``rows`` under its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def rows(self, feed: DataFrame) -> DataFrame:
        raise NotImplementedError

    def run(self, stream: DataFrame, trigger_seconds: float | None = 1.0):
        return run_checkpointed(self.rows(stream), f"{self.root}/checkpoint", f"{self.root}/rows",
                                trigger_seconds=trigger_seconds)

    def written(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rows")


class StatusIngest(AppendJob):
    """A table of statuses, each appended when it is first delivered."""

    def rows(self, feed: DataFrame) -> DataFrame:
        return (first_deliveries(feed, "lang", "text", attributes=("user_id", "created_at"))
                .select("status_id", "user_id", "created_at", "first_received_at", "lang", "text"))

    def result(self) -> DataFrame:
        """One row per status.  Values that came later lie in rows of their own."""
        return self.written().groupBy("status_id").agg(
            *[F.min(c).alias(c) for c in ("user_id", "created_at", "first_received_at", "lang", "text")])


class AuthorSessions(AppendJob):
    """Sessions of activity per author, right however late a status comes."""

    def __init__(self, spark: SparkSession, root: str, gap_seconds: float = 300):
        super().__init__(spark, root)
        self.gap = gap_seconds

    def rows(self, feed: DataFrame) -> DataFrame:
        return first_deliveries(feed, attributes=("user_id", "created_at")).select("user_id", "created_at")

    def result(self) -> DataFrame:
        return sessions(activity_spans(self.written(), self.gap), self.gap)


class HashtagLeader(AppendJob):
    """The most used hashtag so far, reported for every hour that brought rows.

    Each run takes the files that have come since the last one and appends what they add.
    """

    def rows(self, feed: DataFrame) -> DataFrame:
        return (first_deliveries(feed, _tags(), repeats=True, period_seconds=3600)
                .select(pane_start("received_at", 3600).alias("run_hour"), "n_deliveries",
                        (~F.col("seen_before")).cast("long").alias("is_new"), _tag_list()))

    def result(self) -> DataFrame:
        """One row per run: its hour of arrival, rows, new statuses, all statuses so far, and
        the leading hashtag with its uses (ties to the first in code-point order)."""
        so_far = Window.orderBy("run_hour").rowsBetween(Window.unboundedPreceding, 0)
        runs = (self.written().groupBy("run_hour")
                .agg(F.sum("n_deliveries").alias("n_rows"), F.sum("is_new").alias("n_new")))
        uses = (self.written().select("run_hour", F.explode("tags").alias("tag"))
                .groupBy("run_hour", "tag").agg(F.count(F.lit(1)).alias("n")))
        uses = uses.withColumn("n", F.sum("n").over(Window.partitionBy("tag").orderBy("run_hour")))
        # counts only grow, so the leader of any hour led, with as many uses, when it was last used
        leaders = top_k_per_group(uses, ["run_hour"], rank_order(), 1).select("run_hour", "tag", "n")
        best = F.min(F.when(F.col("n").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "tag"))).over(so_far)
        return (runs.join(leaders, "run_hour", "left")
                .select("run_hour", "n_rows", "n_new", F.sum("n_new").over(so_far).alias("n_statuses"),
                        best.alias("best"))
                .select("run_hour", "n_rows", "n_new", "n_statuses", F.col("best.tag").alias("top_tag"),
                        (-F.col("best.minus_n")).alias("n_top")))


class FirstOfEachSecond(StatefulProcessor):
    """Lets the first ``limit`` statuses of each second pass, smallest ids first.

    Only their number is kept, and a timer drops it when the second is over.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.passed = handle.getValueState("passed", "n int")

    def handleInputRows(self, key, rows, timerValues):
        n = self.passed.get()[0] if self.passed.exists() else 0
        chosen = nsmallest(self.limit - n, rows, key=lambda row: row["status_id"])
        if n == 0:
            self.handle.registerTimer(chosen[0]["_ends_ms"])
        self.passed.update((n + len(chosen),))
        for row in chosen:
            yield Row(**{name: row[name] for name in ("batch_start", "status_id", "text")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.passed.clear()
        return iter(())

    def close(self) -> None:
        pass


class FeedPreview(AppendJob):
    """Up to ``rows_per_batch`` statuses per one-second arrival batch, with counts."""

    def __init__(self, spark: SparkSession, root: str, rows_per_batch: int = 10):
        super().__init__(spark, root)
        self.limit = rows_per_batch

    def rows(self, feed: DataFrame) -> DataFrame:
        statuses = first_deliveries(feed, "text", event_time="first_received_at").where("not seen_before")
        second = pane_start("first_received_at", 1)
        seconds = statuses.select("first_received_at", second.alias("batch_start"), "status_id", "text",
                                  (F.unix_millis(second) + 1000).alias("_ends_ms"))
        return (seconds.groupBy("batch_start")
                .transformWithState(FirstOfEachSecond(self.limit), "batch_start timestamp, status_id long, text string",
                                    "Append", "EventTime")
                .select("*", word_count("text").alias("word_count"), char_count("text").alias("char_count"),
                        hashtags("text").alias("hashtags")))

    def result(self) -> DataFrame:
        return self.written()
