"""Generated integer draws, for trying the bucket operators without a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_integers(spark: SparkSession, n: int, bound: int = 50, seed: int = 0) -> DataFrame:
    """``draw_id, value`` with ``n`` values in ``[0, bound)``.

    Each value is a hash of the seed and the row id, so the draws do not depend on how
    the rows are partitioned and a rerun gives the same table.
    """
    value = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(bound)).cast("int")
    return spark.range(n).select(F.col("id").alias("draw_id"), value.alias("value"))
