"""Sliding and tumbling time windows built from panes.

A sliding window of ``size`` seconds that starts at every multiple of ``slide``
seconds since the epoch is the union of ``size / slide`` consecutive panes of
``slide`` seconds.  Aggregating rows into panes first, then adding pane results into
windows, touches each row once instead of once per window (ten times for five-minute
windows sliding by 30 s), and the pane-to-window step works on pre-aggregated data.
Windows are half-open, ``[window_start, window_end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pane_start(ts: Column | str, slide_seconds: int) -> Column:
    """Start of the ``slide_seconds`` pane holding ``ts``, aligned to the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(t)
    step = F.lit(slide_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def panes_per_window(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    return size_seconds // slide_seconds


def expand_to_windows(panes: DataFrame, size_seconds: int, slide_seconds: int,
                      pane_col: str = "pane_start") -> DataFrame:
    """Give each pane row one copy per window containing it, as ``window_start``."""
    n = panes_per_window(size_seconds, slide_seconds)
    k = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (panes.select("*", k.alias("_k"))
            .withColumn("window_start", F.timestamp_micros(
                F.unix_micros(pane_col) - F.col("_k") * F.lit(slide_seconds * 1_000_000)))
            .drop("_k"))


def window_end(size_seconds: int, start: str = "window_start") -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(size_seconds * 1_000_000))


def sliding_sums(rows: DataFrame, ts: str, keys: list[str], measures: dict[str, Column],
                 size_seconds: int = 300, slide_seconds: int = 30) -> DataFrame:
    """Sum ``measures`` per window and ``keys`` over epoch-aligned sliding windows.

    ``measures`` maps output names to per-row expressions.  Returns
    ``window_start, window_end, *keys, *measures``.
    """
    names = list(measures)
    per_pane = (rows.select(pane_start(ts, slide_seconds).alias("pane_start"), *keys,
                            *[c.alias(n) for n, c in measures.items()])
                .groupBy("pane_start", *keys)
                .agg(*[F.sum(n).alias(n) for n in names]))
    windows = (expand_to_windows(per_pane, size_seconds, slide_seconds)
               .groupBy("window_start", *keys)
               .agg(*[F.sum(n).alias(n) for n in names]))
    return windows.select("window_start", window_end(size_seconds).alias("window_end"),
                          *keys, *names)


def reaching_sums(panes: DataFrame, keys: list[str], whole: str, part: str, reach: str,
                  size_seconds: int = 300, slide_seconds: int = 30) -> DataFrame:
    """Sums per window and ``keys`` of ``whole``, and of ``part``, which enters only some of
    its pane's windows.

    A pane's windows are numbered from the one that starts with it (0) to the one that ends
    with it; ``part`` enters those numbered below ``reach``.
    """
    n = panes_per_window(size_seconds, slide_seconds)
    number = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_number")
    start = F.timestamp_micros(F.unix_micros("pane_start") - F.col("_number") * F.lit(slide_seconds * 1_000_000))
    entering = F.when(F.col("_number") < F.col(reach), F.col(part)).otherwise(0)
    return (panes.select("*", number).groupBy(start.alias("window_start"), *keys)
            .agg(F.sum(whole).alias(whole), F.sum(entering).alias(part))
            .select("window_start", window_end(size_seconds).alias("window_end"), *keys, whole, part))
