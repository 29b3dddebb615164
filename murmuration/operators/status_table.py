"""A persistent status table keyed by ``status_id`` with upsert semantics.

Each merge writes the batch's per-status summary as one delta folder
(``<path>/delta=<name>``); reading folds all deltas with ``min`` / ``max`` /
``any_value`` per ``status_id``.  Because the fold is idempotent, merging a batch twice
or merging exact copies leaves the table unchanged, and a merge rerun after a failure
simply rewrites its own delta.  A merge costs one pass over the batch, never a rewrite
of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import path_exists

ATTRIBUTES = ("user_id", "created_at", "lang", "text")
COLUMNS = ("status_id", *ATTRIBUTES, "first_received_at", "last_received_at")


def summarise(rows: DataFrame) -> DataFrame:
    """Per-status summary of feed rows: attributes and first/last delivery."""
    return (rows.groupBy("status_id")
            .agg(*[F.any_value(a, ignoreNulls=True).alias(a) for a in ATTRIBUTES],
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


class StatusTable:
    """Upsert-only status table stored as Parquet deltas under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, rows: DataFrame, batch_name: str | None = None) -> str:
        """Merge feed rows; returns the delta name.  Reusing a name replaces that delta."""
        name = batch_name or uuid.uuid4().hex
        summarise(rows).write.mode("overwrite").parquet(f"{self.path}/delta={name}")
        return name

    def read(self) -> DataFrame:
        """One row per status: attributes, earliest and latest delivery."""
        if not path_exists(self.spark, self.path):
            schema = ("status_id long, user_id long, created_at timestamp, lang string, "
                      "text string, first_received_at timestamp, last_received_at timestamp")
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.parquet(self.path).groupBy("status_id")
                .agg(*[F.any_value(a, ignoreNulls=True).alias(a) for a in ATTRIBUTES],
                     F.min("first_received_at").alias("first_received_at"),
                     F.max("last_received_at").alias("last_received_at"))
                .select(*COLUMNS))
