"""The streaming jobs run over the feed table as a finite stream.

Each function lets its job process what the table holds with its trigger and returns the
job's result table.  The job keeps its state under ``root``: called again with the same one,
it goes on where it stopped.  Without a ``root`` it starts afresh under the session's
checkpoint folder.  The same jobs run unchanged on a folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.plans.reviews import svm_train
from murmuration.session import path_exists, scratch_path
from murmuration.sources.tables import table_path
from murmuration.streaming import jobs
from murmuration.streaming.feed_stream import read_feed_stream


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(tables_dir, "feed_posts"))


def trending_hashtags_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Top 10 hashtags per five-minute arrival window sliding by 30 seconds."""
    job = jobs.trending_job(spark, root or scratch_path(spark, "trending-stream"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def event_time_trending_hashtags_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Top 10 hashtags per creation-time window; statuses over 30 minutes late are set
    aside in the job's late output."""
    job = jobs.EventTimeTrending(spark, root or scratch_path(spark, "event-time-trending"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def hashtag_window_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    job = jobs.hashtag_window_counts_job(spark, root or scratch_path(spark, "hashtag-windows"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def window_text_stats_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    job = jobs.text_stats_job(spark, root or scratch_path(spark, "window-text-stats"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def batch_text_stats_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Text statistics of each one-second arrival batch."""
    job = jobs.text_stats_job(spark, root or scratch_path(spark, "batch-text-stats"), size_seconds=1,
                              slide_seconds=1)
    job.run(_feed(spark, tables_dir))
    return job.result().drop("window_end")


def feed_preview_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    job = jobs.FeedPreview(spark, root or scratch_path(spark, "feed-preview"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def feed_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    job = jobs.StatusIngest(spark, root or scratch_path(spark, "status-ingest"))
    job.run(_feed(spark, tables_dir))
    return job.result()


def author_sessions_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                           gap_seconds: float = 300) -> DataFrame:
    """Sessions of each author's activity, parted by pauses of more than ``gap_seconds``."""
    job = jobs.AuthorSessions(spark, root or scratch_path(spark, "author-sessions"), gap_seconds)
    job.run(_feed(spark, tables_dir))
    return job.result()


def trending_sentiment_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                              weights: DataFrame | None = None) -> DataFrame:
    """How positive the posts behind the trending hashtags of each window are.

    The classifier is saved under ``root`` before the stream starts: ``weights`` (feature,
    weight), or one trained on the reviews.  A job that goes on uses the saved one.
    """
    root = root or scratch_path(spark, "trending-sentiment")
    if not path_exists(spark, f"{root}/model/_SUCCESS"):
        (weights or svm_train(spark, tables_dir)).coalesce(1).write.mode("overwrite").parquet(f"{root}/model")
    job = jobs.trending_sentiment_job(spark, root, spark.read.parquet(f"{root}/model"))
    job.run(_feed(spark, tables_dir))
    return job.result()


# DuckDB statements of the final results, windows placed by first delivery.
_ARRIVALS = ("(SELECT status_id, any_value(created_at) AS created_at, arg_min(text, received_at) AS text, "
             "min(received_at) AS arrival FROM feed_posts GROUP BY status_id)")
_WORDS = ("len(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim(text, ' '), ' ') END)")
_TAGS = ("list_filter(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
         "ELSE string_split(rtrim(text, ' '), ' ') END, lambda w: starts_with(w, '#'))")
_CHARS = ("(CASE WHEN text = '' THEN 1 ELSE "
          "length(regexp_replace(text, '[\\x{10000}-\\x{10FFFF}]', 'xx', 'g')) END)")


def _sliding(ts: str, src: str) -> str:
    return (f"(SELECT s.*, time_bucket(INTERVAL 30 SECOND, s.{ts}) - k * INTERVAL 30 SECOND "
            f"AS window_start FROM {src} s, range(10) r(k))")


_STATS = ("count(*) AS n_posts, CAST(sum(w) AS BIGINT) AS n_words, "
          "CAST(sum(c) AS BIGINT) AS n_chars, CAST(floor(sum(w) / count(*)) AS BIGINT) AS avg_words, "
          "CAST(floor(sum(c) / count(*)) AS BIGINT) AS avg_chars")

WINDOW_TEXT_STATS_STREAM_SQL = (
    f"SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, {_STATS} FROM "
    + _sliding("arrival", f"(SELECT arrival, {_WORDS} AS w, {_CHARS} AS c FROM {_ARRIVALS} "
                          "WHERE text IS NOT NULL)")
    + " GROUP BY window_start")

BATCH_TEXT_STATS_STREAM_SQL = (
    f"SELECT time_bucket(INTERVAL 1 SECOND, arrival) AS window_start, {_STATS} FROM "
    f"(SELECT arrival, {_WORDS} AS w, {_CHARS} AS c FROM {_ARRIVALS} WHERE text IS NOT NULL) "
    "GROUP BY 1")

HASHTAG_WINDOW_COUNTS_STREAM_SQL = (
    "SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, tag, count(*) AS n "
    "FROM " + _sliding("arrival", f"(SELECT arrival, unnest({_TAGS}) AS tag FROM {_ARRIVALS})")
    + " GROUP BY window_start, tag")

TRENDING_HASHTAGS_STREAM_SQL = (
    "SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, n FROM "
    "(SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank "
    f"FROM ({HASHTAG_WINDOW_COUNTS_STREAM_SQL})) WHERE rank <= 10")

AUTHOR_SESSIONS_STREAM_SQL = (
    "SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_posts FROM "
    "(SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY created_at, status_id) AS session FROM "
    "(SELECT *, CASE WHEN created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, status_id) "
    "<= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS begins FROM "
    "(SELECT status_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at "
    "FROM feed_posts GROUP BY status_id))) GROUP BY user_id, session")

EVENT_TIME_TRENDING_HASHTAGS_STREAM_SQL = (
    "SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, tag, n FROM "
    "(SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank FROM "
    "(SELECT window_start, window_start + INTERVAL 300 SECOND AS window_end, tag, count(*) AS n "
    "FROM " + _sliding("created_at", f"(SELECT created_at, unnest({_TAGS}) AS tag FROM {_ARRIVALS} "
                                     "WHERE epoch_us(arrival) - epoch_us(created_at) <= 1800000000)")
    + " GROUP BY window_start, tag)) WHERE rank <= 10")

FEED_INGEST_STREAM_SQL = ("SELECT status_id, any_value(user_id) AS user_id, "
                          "any_value(created_at) AS created_at, min(received_at) AS first_received_at, "
                          "any_value(lang) AS lang, arg_min(text, received_at) AS text "
                          "FROM feed_posts GROUP BY status_id")
