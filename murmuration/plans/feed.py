"""Per-status projections, text statistics and delivery reports of the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import (char_count, code_point_units, code_points, tokens,
                                        word_count)
from murmuration.operators import statuses as st
from murmuration.operators.status_table import StatusTable
from murmuration.operators.text_stats import stats_aggregates, text_measures, with_averages
from murmuration.plans.sql_text import CHARS, STATUSES, TOKENS
from murmuration.session import scratch_path
from murmuration.sources.tables import read_table

STAT_COLUMNS = ["n_posts", "n_words", "n_chars", "avg_words", "avg_chars"]


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def status_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each status, repeated deliveries removed."""
    return st.status_texts(feed(spark, tables_dir))


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each status's text."""
    s = st.distinct_statuses(feed(spark, tables_dir), tokens("text").alias("tokens"),
                             arrival=False)
    return s.select("status_id", "tokens")


def post_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = st.distinct_statuses(feed(spark, tables_dir), word_count("text").alias("word_count"),
                             arrival=False)
    return s.select("status_id", "word_count")


def post_char_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = st.distinct_statuses(feed(spark, tables_dir), char_count("text").alias("char_count"),
                             arrival=False)
    return s.select("status_id", "char_count")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each status that has one."""
    return st.status_texts(feed(spark, tables_dir)).where("text is not null")


def post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its 0-based position."""
    s = _texts(spark, tables_dir)
    return s.select("status_id", F.posexplode(tokens("text")).alias("pos", "word"))


def post_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code point with its UTF-16 width."""
    s = _texts(spark, tables_dir)
    exploded = s.select("status_id", F.posexplode(code_points("text")).alias("pos", "ch"))
    units = F.when(F.col("ch") == "", F.lit(1)).otherwise(code_point_units("ch"))
    return exploded.select("status_id", "pos", "ch", units.cast("int").alias("units"))


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences with their word position."""
    s = _texts(spark, tables_dir)
    words = s.select("status_id", F.posexplode(tokens("text")).alias("pos", "tag"))
    return words.where(F.col("tag").startswith("#"))


def _status_stats(spark: SparkSession, tables_dir: str, by: list[str]) -> DataFrame:
    measured = st.distinct_statuses(feed(spark, tables_dir), *by, *text_measures("text"),
                                    arrival=False)
    grouped = measured.groupBy(*by).agg(*stats_aggregates())
    return with_averages(grouped).select(*by, *STAT_COLUMNS)


def feed_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and character totals and truncated averages over all statuses."""
    return _status_stats(spark, tables_dir, [])


def text_stats_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _status_stats(spark, tables_dir, ["lang"])


def text_stats_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author; the per-status measures are summed map-side, so one author with a
    large share of the posts adds one partial row per task to the shuffle."""
    return _status_stats(spark, tables_dir, ["user_id"])


def late_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses first delivered more than 30 minutes after creation."""
    return st.late_statuses(feed(spark, tables_dir), 1800.0)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.duplicate_deliveries(feed(spark, tables_dir))


def status_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                  batch_name: str | None = None) -> DataFrame:
    """Merge the feed into the status table at ``table_path`` and return the table.

    Merging the same rows again changes nothing; with a ``batch_name`` the rerun also
    replaces what the first run wrote.  Without a path the table is a fresh one.
    """
    table = StatusTable(spark, table_path or scratch_path(spark, "status-table"))
    table.merge(feed(spark, tables_dir), batch_name)
    return table.read()


STATUS_TEXTS_SQL = "SELECT status_id, arg_min(text, received_at) AS text FROM feed_posts GROUP BY status_id"

POST_WORD_COUNTS_SQL = (f"SELECT status_id, CAST(len({TOKENS}) AS INTEGER) AS word_count "
                        f"FROM {STATUSES}")

POST_CHAR_COUNTS_SQL = f"SELECT status_id, CAST({CHARS} AS INTEGER) AS char_count FROM {STATUSES}"

POST_WORDS_SQL = (f"SELECT status_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word FROM "
                  f"(SELECT status_id, {TOKENS} AS toks FROM {STATUSES}) t, "
                  f"range(1, len(toks) + 1) r(i)")

POST_HASHTAGS_SQL = (f"SELECT status_id, pos, word AS tag FROM ({POST_WORDS_SQL}) "
                     f"WHERE starts_with(word, '#')")

_STATS_SELECT = ("count(*) AS n_posts, CAST(sum(len({t})) AS BIGINT) AS n_words, "
                 "CAST(sum({c}) AS BIGINT) AS n_chars, "
                 "CAST(floor(sum(len({t})) / count(*)) AS BIGINT) AS avg_words, "
                 "CAST(floor(sum({c}) / count(*)) AS BIGINT) AS avg_chars").format(t=TOKENS, c=CHARS)

FEED_TEXT_STATS_SQL = (f"SELECT {_STATS_SELECT} FROM {STATUSES} WHERE text IS NOT NULL "
                       f"HAVING count(*) > 0")

TEXT_STATS_BY_LANG_SQL = (f"SELECT lang, {_STATS_SELECT} FROM {STATUSES} "
                          f"WHERE text IS NOT NULL GROUP BY lang")

TEXT_STATS_BY_USER_SQL = (f"SELECT user_id, {_STATS_SELECT} FROM {STATUSES} "
                          f"WHERE text IS NOT NULL GROUP BY user_id")

LATE_STATUSES_SQL = ("SELECT status_id, created_at, first_received_at, "
                     "(epoch_us(first_received_at) - epoch_us(created_at)) / 1e6 AS lag_seconds "
                     f"FROM {STATUSES} "
                     "WHERE epoch_us(first_received_at) - epoch_us(created_at) > 1800000000")

DUPLICATE_DELIVERIES_SQL = ("SELECT status_id, count(*) AS deliveries, "
                            "min(received_at) AS first_received_at, "
                            "max(received_at) AS last_received_at FROM feed_posts "
                            "GROUP BY status_id HAVING count(*) >= 2")

STATUS_UPSERT_SQL = ("SELECT status_id, any_value(user_id) AS user_id, "
                     "any_value(created_at) AS created_at, any_value(lang) AS lang, "
                     "arg_min(text, received_at) AS text, min(received_at) AS first_received_at, "
                     "max(received_at) AS last_received_at FROM feed_posts GROUP BY status_id")

POST_TOKENS_SQL = f"SELECT status_id, {TOKENS} AS tokens FROM {STATUSES}"

POST_CHARS_SQL = ("SELECT status_id, CAST(i - 1 AS INTEGER) AS pos, "
                  "CASE WHEN text = '' THEN '' ELSE substring(text, i, 1) END AS ch, "
                  "CAST(CASE WHEN text <> '' AND unicode(substring(text, i, 1)) > 65535 "
                  "THEN 2 ELSE 1 END AS INTEGER) AS units "
                  f"FROM {STATUSES} s, range(1, greatest(length(s.text), 1) + 1) r(i) "
                  "WHERE s.text IS NOT NULL")
