"""Equal-width buckets over the value range, and orderings by bucket.

``bucket = floor((value - lo) / width)`` with ``width = (hi - lo + 1) / buckets``.  The
differences are exact 64-bit integers and only the division is in double precision,
so the full 32-bit range (-2147483648 .. 2147483647) buckets without overflow.

The range is a one-row aggregate joined back by broadcast (a single row, so the
broadcast size is fixed); the bucket number is then a per-row expression with no
shuffle.  Orderings use ``global_positions``, whose parallelism follows the data, not
the bucket count, so a bucket holding most of the rows is still sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.operators.ranking import global_positions


def value_range(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``lo``, ``hi`` (null when there is no value) and ``n`` non-null values."""
    return df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                  F.count(value).alias("n"))


def bucket_expr(value: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Zero-based equal-width bucket of ``value`` in ``[lo, hi]``."""
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    width = (hi.cast("long") - lo.cast("long") + 1).cast("double") / F.lit(float(buckets))
    offset = (value.cast("long") - lo.cast("long")).cast("double")
    return F.floor(offset / width).cast("int")


def with_bucket(df: DataFrame, value: str = "value", buckets: int = 5,
                bucket_col: str = "bucket") -> DataFrame:
    """Add the bucket of each row over the range of all non-null values."""
    rng = value_range(df, value).select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    joined = df.crossJoin(F.broadcast(rng))
    return (joined.withColumn(bucket_col, bucket_expr(F.col(value), F.col("_lo"),
                                                      F.col("_hi"), buckets))
            .drop("_lo", "_hi"))


def bucket_sizes(df: DataFrame, value: str = "value", buckets: int = 5) -> DataFrame:
    """Rows, least and greatest value per bucket; every bucket listed, empty ones as 0."""
    spark = df.sparkSession
    counted = (with_bucket(df.where(F.col(value).isNotNull()), value, buckets)
               .groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo_value"),
                    F.max(value).alias("hi_value")))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(F.broadcast(counted), "bucket", "left")
            .select("bucket", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "lo_value", "hi_value"))


def bucket_sort(df: DataFrame, key: str, value: str = "value", buckets: int = 5,
                descending: bool = False) -> DataFrame:
    """Bucket non-null values and number them globally as ``pos``.

    Buckets ascend; inside a bucket values ascend (or descend), ties broken by ``key``.
    With ``descending``, ``pos_in_bucket`` is also returned.
    """
    if descending:
        return sort_within_buckets(df, key, [F.col(value).desc()], value, buckets)
    bucketed = with_bucket(df.where(F.col(value).isNotNull()), value, buckets)
    order = [F.col("bucket").asc(), F.col(value).asc(), F.col(key).asc()]
    return global_positions(bucketed, order, "pos")


def sort_within_buckets(df: DataFrame, key: str, order: list[Column], value: str = "value",
                        buckets: int = 5) -> DataFrame:
    """Bucket non-null values and order each bucket by the caller's ``order``.

    Buckets stay ascending; inside a bucket rows follow ``order`` (any column
    orderings), then ``key``.  Adds ``pos`` (global) and ``pos_in_bucket``.
    """
    bucketed = with_bucket(df.where(F.col(value).isNotNull()), value, buckets)
    ranked = global_positions(bucketed, [F.col("bucket").asc(), *order, F.col(key).asc()], "pos")
    starts = ranked.groupBy("bucket").agg(F.min("pos").alias("_start"))  # one row per bucket
    return (ranked.join(F.broadcast(starts), "bucket")
            .withColumn("pos_in_bucket", F.col("pos") - F.col("_start"))
            .drop("_start"))
