"""Equal-width bucketing and bucketed ordering of the integer draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators import buckets as bk
from murmuration.session import scratch_path
from murmuration.sources.tables import read_table

BUCKETS = 5


def _draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_draws")


def draw_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest value and the number of non-null values, in one pass."""
    return bk.value_range(_draws(spark, tables_dir))


def draw_bucket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket of every draw (null for a null value)."""
    return bk.with_bucket(_draws(spark, tables_dir), "value", BUCKETS) \
        .select("draw_id", "value", "bucket")


def bucket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.bucket_sizes(_draws(spark, tables_dir), "value", BUCKETS)


def write_ordered(df: DataFrame, path: str) -> DataFrame:
    """Write rows that ``global_positions`` numbered and read them back.

    Its output is still split into the sorted ranges, in range order, so each range
    becomes one file and the files follow the order without another shuffle.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def bucket_sort_draws(spark: SparkSession, tables_dir: str,
                      out_path: str | None = None) -> DataFrame:
    """Bucket the draws, order them by bucket, value and draw id, and write the
    ordered result with global positions."""
    ordered = bk.bucket_sort(_draws(spark, tables_dir), "draw_id", "value", BUCKETS)
    result = ordered.select("draw_id", "value", "bucket", "pos")
    return write_ordered(result, out_path or scratch_path(spark, "bucket-sort"))


def sort_within_buckets_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets ascending, values descending inside each bucket."""
    ordered = bk.sort_within_buckets(_draws(spark, tables_dir), "draw_id",
                                     [F.col("value").desc()], "value", BUCKETS)
    return ordered.select("draw_id", "value", "bucket", "pos_in_bucket", "pos")


_RANGE = "(SELECT min(value) AS lo, max(value) AS hi FROM number_draws)"
_BUCKET = ("CAST(floor(CAST(CAST(value AS BIGINT) - lo AS DOUBLE) / "
           "(CAST(CAST(hi AS BIGINT) - lo + 1 AS DOUBLE) / 5)) AS INTEGER)")

DRAW_VALUE_RANGE_SQL = ("SELECT min(value) AS lo, max(value) AS hi, count(value) AS n "
                        "FROM number_draws")

DRAW_BUCKET_INDEX_SQL = f"SELECT draw_id, value, {_BUCKET} AS bucket FROM number_draws, {_RANGE}"

BUCKET_SIZES_SQL = (
    "SELECT CAST(b.i AS INTEGER) AS bucket, coalesce(c.n, 0) AS n, c.lo_value, c.hi_value "
    "FROM range(5) b(i) LEFT JOIN (SELECT bucket, count(*) AS n, min(value) AS lo_value, "
    f"max(value) AS hi_value FROM ({DRAW_BUCKET_INDEX_SQL}) WHERE value IS NOT NULL "
    "GROUP BY bucket) c ON c.bucket = b.i")

BUCKET_SORT_DRAWS_SQL = (
    "SELECT draw_id, value, bucket, row_number() OVER (ORDER BY bucket, value, draw_id) - 1 "
    f"AS pos FROM ({DRAW_BUCKET_INDEX_SQL}) WHERE value IS NOT NULL")

SORT_WITHIN_BUCKETS_DESC_SQL = (
    "SELECT draw_id, value, bucket, "
    "row_number() OVER (PARTITION BY bucket ORDER BY value DESC, draw_id) - 1 AS pos_in_bucket, "
    "row_number() OVER (ORDER BY bucket, value DESC, draw_id) - 1 AS pos "
    f"FROM ({DRAW_BUCKET_INDEX_SQL}) WHERE value IS NOT NULL")
