"""One row per status from an at-least-once feed.

The feed may deliver a status several times; deliveries of one ``status_id`` agree on
every column but ``received_at``.  A status's *arrival* is its earliest delivery.

Deduplication is one hash shuffle on ``status_id``.  Callers should compute per-status
values (word counts, hashtag arrays...) *before* deduplicating and pass them in, so the
shuffle carries a few numbers or a short array instead of the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_ATTRIBUTES = ("user_id", "created_at", "lang", "text")


def distinct_statuses(feed: DataFrame, *values: Column | str,
                      arrival: bool = True) -> DataFrame:
    """One row per ``status_id`` with the given per-status columns.

    ``values`` are columns or expressions evaluated on each delivery before the
    shuffle.  A field may be missing (null) from some deliveries; the status takes the
    value of the earliest delivery that has one, so values that derive from a nullable
    field should be null when it is.
    With ``arrival`` the earliest ``received_at`` is added as ``first_received_at``.
    """
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    projected = feed.select("status_id", "received_at", *cols)
    names = [c for c in projected.columns if c not in ("status_id", "received_at")]
    # min_by passes over rows whose order is null
    aggs = [F.min_by(n, F.when(F.col(n).isNotNull(), F.col("received_at"))).alias(n) for n in names]
    if arrival:
        aggs.append(F.min("received_at").alias("first_received_at"))
    return projected.groupBy("status_id").agg(*aggs)


def status_texts(feed: DataFrame) -> DataFrame:
    """``status_id, text``: the text of each status exactly as stored."""
    return distinct_statuses(feed, "text", arrival=False).select("status_id", "text")


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Statuses delivered more than once, exact copies included."""
    return (feed.groupBy("status_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("deliveries") >= 2))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, to the microsecond, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def late_statuses(feed: DataFrame, max_lag_seconds: float = 1800.0) -> DataFrame:
    """Statuses whose first delivery came more than ``max_lag_seconds`` after creation."""
    s = distinct_statuses(feed, "created_at")
    lag = lag_seconds(F.col("first_received_at"), F.col("created_at"))
    return (s.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > max_lag_seconds)
            .select("status_id", "created_at", "first_received_at", "lag_seconds"))
