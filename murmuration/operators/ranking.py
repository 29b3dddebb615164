"""Ranks and positions.

* ``top_k_per_group`` -- ``row_number`` over a partitioned window with a rank filter;
  Spark plans it with a group limit before and after the shuffle, so each group sends
  at most ``k`` rows across the network.
* ``top_k`` -- a global top ``k`` (``TakeOrderedAndProject``); only ``k`` rows per task
  reach the final merge.
* ``global_positions`` -- the 0-based position of every row in a total order, computed
  in parallel: the rows are range partitioned on the order (sampled bounds, so one hot
  value is split over several ranges as long as the order ends in a unique key),
  sorted inside each range and numbered there, and each range's offset is the number
  of rows in the ranges before it.  No task ever holds more than one range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import materialize

ROWS_PER_RANGE = 2_000_000  # few enough to sort in one task


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k of each group under ``order`` (which should be total)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global ranks 1..k; the ``k`` rows are ranked after the limit."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     num_ranges: int | None = None,
                     rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so positions are
    deterministic.  The number of ranges is the larger of the shuffle partition count
    and ``rows / rows_per_range``, so a range stays small enough to sort in one task
    at any input size.  The range-partitioned, locally numbered rows are checkpointed
    to the session's checkpoint folder: range bounds come from a sample, and fixing
    the partitioning once keeps the per-range counts and the numbered rows consistent
    even if executors are lost and tasks rerun.  The offsets (one row per range) are
    joined back by broadcast.
    """
    spark = df.sparkSession
    if num_ranges is None:
        df = materialize(df)  # counted, sampled and sorted below
        n_rows = df.count()
        base = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_ranges = max(base, -(-n_rows // rows_per_range))
    part_bits = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
    ranged = (df.repartitionByRange(num_ranges, *order)
              .sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), part_bits)))
    ranged = materialize(ranged)
    sizes = sorted(ranged.groupBy("_range").count().collect())  # one row per range
    starts = [0] + list(accumulate(n for _, n in sizes))[:-1]
    offsets = spark.createDataFrame([(r, o) for (r, _), o in zip(sizes, starts)],
                                    "_range int, _offset long")
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(pos_col, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))
