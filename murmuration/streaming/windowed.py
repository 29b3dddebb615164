"""Running feed jobs, and windows over the statuses of a feed.

Offsets and state lie in the query's checkpoint folder, where Spark saves, restores and
cleans them up.  Windows are written when the watermark has passed their end.  Those still
open are read from the saved state, so a result covers all that the job has read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.session import path_exists

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Keep state in RocksDB, in as many partitions as the cluster has cores, and hand rows to
    Python in batches of a bounded number.  A limit in bytes makes Spark add up the size of the
    batch for every row, which takes longer than handing the row over.

    A query's number of state partitions is fixed when it first starts.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE,
                "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
                "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}  # no limit
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_checkpointed(df: DataFrame, checkpoint: str, path: str | None = None,
                     write: Callable[[DataFrame, int], None] | None = None,
                     trigger_seconds: float | None = 1.0):
    """Process what the stream ``df`` has available, then stop.  Returns the stopped query.

    Rows are appended to the Parquet table at ``path``, or handed to ``write`` batch by batch.
    Run again with the same ``checkpoint``, the query goes on where it stopped.  With
    ``trigger_seconds`` it starts a batch at most that often; with None it takes everything at
    once, in batches as large as the source gives.
    """
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write) if write else writer.format("parquet").option("path", path)
    with state_settings(df.sparkSession):
        if trigger_seconds is None:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
        else:
            query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
            query.processAllAvailable()
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_output(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The rows a query has written, or None if there are none yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # the folder exists, but nothing is in it
        return None


class WindowJob:
    """Sums per window of a stream of statuses, written once when a window is finished.

    ``rows`` makes the event-time column, ``keys`` and ``measures`` (all BIGINT) out of the
    feed.  ``finish`` shapes the sums of whole windows.  With ``ranked``, it may compare the
    rows of a window with each other; a batch's windows then lie in a folder of their own, which
    the batch replaces if it is repeated after a failure.
    """

    def __init__(self, spark: SparkSession, root: str, *, rows: Callable[[DataFrame], DataFrame], ts: str,
                 keys: list[str], measures: list[str], finish: Callable[[DataFrame], DataFrame],
                 size_seconds: int = 300, slide_seconds: int = 30, ranked: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = rows
        self.ts = ts
        self.keys = keys
        self.measures = measures
        self.finish = finish
        self.window = F.window(ts, f"{size_seconds} seconds", f"{slide_seconds} seconds")
        self.ranked = ranked

    def _sums(self, feed: DataFrame) -> DataFrame:
        sums = (self.rows(feed).groupBy(self.window.alias("window"), *self.keys)
                .agg(*[F.sum(m).alias(m) for m in self.measures]))
        return sums.select(*_bounds("window"), *self.keys, *self.measures)

    def _write_ranked(self, windows: DataFrame, batch_id: int) -> None:
        windows = windows.persist()
        try:
            if not windows.isEmpty():
                self.finish(windows).write.mode("overwrite").parquet(f"{self.root}/windows/batch={batch_id}")
        finally:
            windows.unpersist()

    def run(self, stream: DataFrame, trigger_seconds: float | None = 1.0):
        """Process what is available of ``stream``, which has the feed's columns, then stop."""
        sums = self._sums(stream)
        return run_checkpointed(sums if self.ranked else self.finish(sums), f"{self.root}/checkpoint",
                                f"{self.root}/windows", self._write_ranked if self.ranked else None, trigger_seconds)

    def open_windows(self) -> DataFrame:
        """Windows that the watermark has not passed yet, from the saved state."""
        state = self.spark.read.format("statestore").option("operatorId", 0).load(f"{self.root}/checkpoint")
        sums = F.col("value").cast("struct<" + ", ".join(f"{m}: bigint" for m in self.measures) + ">")
        return (state.select("key.*", sums.alias("sums"))
                .select(*_bounds("window"), *self.keys, *[F.col(f"sums.{m}") for m in self.measures]))

    def result(self) -> DataFrame:
        """Every finished window, plus the windows still open."""
        still_open = self.finish(self.open_windows())
        done = read_output(self.spark, f"{self.root}/windows")
        if done is None:
            return still_open
        # a stop can come between a window's output and the saved state that drops it
        done = done.select(*[F.col(f.name).cast(f.dataType) for f in still_open.schema])
        return done.unionByName(still_open.join(done.select("window_start").distinct(), "window_start", "left_anti"))


def _bounds(window: str) -> list[Column]:
    return [F.col(f"{window}.start").alias("window_start"), F.col(f"{window}.end").alias("window_end")]
