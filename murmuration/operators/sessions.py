"""Sessions of activity: runs of events that follow each other within a gap.

Events are first reduced to spans, one per actor and stretch of time as long as the gap.  All
events of a stretch belong to one session, so what is left per actor depends on how long the
actor was active, not on how many events there were.  Spans can be added up in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_spans(events: DataFrame, gap_seconds: float, by: str = "user_id", ts: str = "created_at") -> DataFrame:
    """``by, stretch, first, last, n``: the events of each actor in each stretch of time."""
    length = max(1, round(gap_seconds * 1_000_000))
    at = F.unix_micros(ts)
    return (events.groupBy(by, (at - F.pmod(at, F.lit(length))).alias("stretch"))
            .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("n")))


def sessions(spans: DataFrame, gap_seconds: float, by: str = "user_id") -> DataFrame:
    """``by, session_start, session_end, n_posts`` from the spans of ``activity_spans``.

    An event that comes at most ``gap_seconds`` after the one before continues its session.
    """
    spans = (spans.groupBy(by, "stretch")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")))
    in_time = Window.partitionBy(by).orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = F.coalesce(pause > round(gap_seconds * 1_000_000), F.lit(True)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_time))
            .groupBy(by, "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("n_posts"))
            .drop("session"))
