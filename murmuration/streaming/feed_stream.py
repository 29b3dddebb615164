"""The post feed as a stream, and each of its statuses once.

The feed delivers a status at least once, and a delivery can lack a value that another one
carries.  ``first_deliveries`` turns the feed into a stream of statuses: a keyed state
operator remembers what it has passed on, and Spark's state store saves that with the
query's offsets, so that a stopped query goes on without loss or repetition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor

from murmuration.session import is_file

FEED_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Redeliveries come up to 90 seconds late; a text they bring still enters its windows.
DELAY_SECONDS = 90

# Blocks of neighbouring ids are dealt to this many groups, so that ids that lie far apart share groups too.
GROUPS = 4096
# Deliveries are packed, and unpacked, in portions of about this size.
PORTION_ROWS, PORTION_BYTES = 65_536, 64 << 20
# A pack has about this size at most, since a batch that Spark hands to Python is limited by its number of rows.
PACK_BYTES = 64 << 10


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     file_format: str = "parquet") -> DataFrame:
    """The feed as a streaming DataFrame with an explicit schema (no inference).

    ``path`` is a folder that receives files, a glob, or a single file; file stream
    sources take folders or globs, so a single file is read through a glob matching
    exactly that file.  The jobs take any other streaming DataFrame with these columns too,
    such as one read from a message queue.
    """
    if is_file(spark, path) and path[-1] not in "]*?}":
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(FEED_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _plain(rows: DataFrame, name: str) -> Column:
    """Numbers and times as BIGINT without nulls, which pandas keeps exactly; others as they are."""
    kind = rows.schema[name].dataType
    if isinstance(kind, T.TimestampType):
        return F.coalesce(F.unix_micros(name), F.lit(0)).alias(name)
    return F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name) if isinstance(kind, T.IntegralType) else F.col(name)


def _restored(field: T.StructField, bit: int) -> Column:
    """The column behind a plain one; ``given_`` tells by ``bit`` whether it has a value."""
    value = F.timestamp_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
    return F.when(F.col("given_").bitwiseAND(1 << bit) != 0, value.cast(field.dataType)).alias(field.name)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, whole batches put together into tables of a bounded size."""
    waiting, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        waiting.append(batch)
        n_rows, n_bytes = n_rows + batch.num_rows, n_bytes + batch.nbytes
        if n_rows >= PORTION_ROWS or n_bytes >= PORTION_BYTES:
            yield pa.Table.from_batches(waiting)
            waiting, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(waiting)


def _pack(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts deliveries of one group into one row: a state operator in Python is handed its rows one by one."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _portions(batches):
            group, has_id = (table[c].to_numpy() for c in ("group_", "has_id_"))
            order = np.lexsort((has_id, group))
            group, has_id = group[order], has_id[order]
            new_group = np.append(True, (group[1:] != group[:-1]) | (has_id[1:] != has_id[:-1]))
            place = np.arange(len(order))
            place -= np.maximum.accumulate(np.where(new_group, place, 0))
            starts = np.flatnonzero(place % max(1, PACK_BYTES * len(order) // table.nbytes) == 0)
            rows = table.select(schema.names).cast(schema).take(order).combine_chunks().to_batches()[0]
            packed = [rows.slice(start, end - start).serialize().to_pybytes()
                      for start, end in zip(starts, np.append(starts[1:], len(order)))]
            yield pa.RecordBatch.from_arrays([pa.array(group[starts]), pa.array(has_id[starts]),
                                              pa.array(packed, pa.binary())], ["group_", "has_id_", "rows_"])

    return pack


def _times(micros: np.ndarray, given: np.ndarray | bool = True) -> pd.Series:
    times = np.where(given, micros.astype("datetime64[us]"), np.datetime64("NaT", "us"))
    return pd.Series(times).dt.tz_localize("UTC")


class _Deliveries:
    """Deliveries ordered by status, period and arrival, and where each status and period begins."""

    def __init__(self, rows: pd.DataFrame, n_values: int):
        self.rows = rows = rows.take(np.lexsort((rows["at_"], rows["period_"], rows["id_"])))
        ids, periods, given = (rows[c].to_numpy() for c in ("id_", "period_", "given_"))
        new_status = np.append(True, ids[1:] != ids[:-1])
        new_period = new_status | np.append(True, periods[1:] != periods[:-1])
        self.statuses, self.periods = np.flatnonzero(new_status), np.flatnonzero(new_period)
        self.status_of = np.cumsum(new_status)[self.periods] - 1
        #: for each value, the first delivery in each period that has it (else the number of rows)
        self.having = [np.minimum.reduceat(np.where(given >> i & 1, np.arange(len(ids)), len(ids)), self.periods)
                       for i in range(n_values)]
        self.counts = np.add.reduceat(rows["count_"].to_numpy(), self.periods)

    def needed(self) -> pd.DataFrame:
        """The deliveries that come first or bring a value first; the others are only counted."""
        count = np.zeros(len(self.rows), dtype="int64")
        count[self.periods] = self.counts
        places = np.unique(np.concatenate([self.periods, *self.having]))
        return self.rows.assign(count_=count).take(places[places < len(count)])


class FirstDeliveries(StatefulProcessor):
    """Passes each status on once, and once more whenever another of its values is known.

    Statuses are kept in groups made of blocks of neighbouring ids: ids grow with time, so a
    micro-batch touches few groups.
    """

    def __init__(self, values: list[str], attributes: tuple[str, ...], event_time: str | None, repeats: bool):
        self.values = values
        self.attributes = attributes
        self.event_time = event_time
        self.repeats = repeats

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "id binary, first binary, known binary")

    def handleInputRows(self, key, rows, timerValues):
        parts = [_Deliveries(part.assign(count_=1), len(self.values)).needed() for part in rows]
        batch = _Deliveries(pd.concat(parts), len(self.values))
        at, given = batch.rows["at_"].to_numpy(), batch.rows["given_"].to_numpy()
        ids = batch.rows["id_"].to_numpy()[batch.statuses]
        of, firsts = batch.status_of, batch.periods

        seen_id, seen_first, seen_known = (np.frombuffer(s, dtype="int64") for s in self.seen.get() or (b"", b"", b""))
        place = np.searchsorted(seen_id, ids)
        stored = np.isin(ids, seen_id)
        arrival, known = at[batch.statuses], np.zeros(len(ids), dtype="int64")
        arrival[stored], known[stored] = seen_first[place[stored]], seen_known[place[stored]]

        seen_before = stored[of] | (firsts != batch.statuses[of])
        out = {"id_": ids[of], "has_id_": np.full(len(of), key[1]), "received_at": at[firsts],
               "first_received_at": arrival[of], "seen_before": seen_before, "n_deliveries": batch.counts}
        out |= {name: batch.rows[name].to_numpy()[firsts] for name in self.attributes}
        brought = np.zeros(len(of), dtype="int64")
        for i, (name, having) in enumerate(zip(self.values, batch.having)):
            new = (having < len(at)) & (having == np.minimum.reduceat(having, np.searchsorted(firsts, batch.statuses))[of])
            new &= known[of] >> i & 1 == 0
            column = batch.rows[name].to_numpy()
            out[name] = np.zeros(len(of), dtype=column.dtype) if column.dtype != object else np.full(len(of), None)
            out[name][new] = column[having[new]]
            brought |= new.astype("int64") << i
        out["given_"] = brought | given[firsts] >> len(self.values) << len(self.values)

        now_known = known.copy()
        np.bitwise_or.at(now_known, of, brought)
        if not stored.all() or (now_known != known).any():
            seen_known = seen_known.copy()
            seen_known[place[stored]] = now_known[stored]
            state = [np.insert(old, place[~stored], new[~stored])
                     for old, new in ((seen_id, ids), (seen_first, arrival), (seen_known, now_known))]
            self.seen.update(tuple(column.tobytes() for column in state))

        passed = ~seen_before | (brought != 0) | self.repeats
        if self.event_time:
            event = out[self.event_time]
            dated = self.event_time not in self.attributes or (
                out["given_"] >> len(self.values) + self.attributes.index(self.event_time) & 1 == 1)
            # windows that end before the watermark are written already
            passed &= ~(dated & (event < timerValues.getCurrentWatermarkInMs() * 1000))
            out[self.event_time] = _times(event, dated)
        yield pd.DataFrame(out)[passed]

    def close(self) -> None:
        pass


class PackedFirstDeliveries(FirstDeliveries):
    """The same for deliveries that come packed, many in a row."""

    def __init__(self, schema: pa.Schema, *settings):
        super().__init__(*settings)
        self.schema = schema

    def handleInputRows(self, key, rows, timerValues):
        packed = (pa.ipc.read_record_batch(pa.py_buffer(row), self.schema) for part in rows for row in part["rows_"])
        return super().handleInputRows(key, (table.to_pandas() for table in _portions(packed)), timerValues)


def first_deliveries(feed: DataFrame, *values: Column | str, attributes: tuple[str, ...] = (),
                     event_time: str | None = None, delay_seconds: int = DELAY_SECONDS, repeats: bool = False,
                     period_seconds: int | None = None, block_bits: int = 18) -> DataFrame:
    """A stream of statuses: ``status_id``, ``received_at`` (earliest in this batch),
    ``first_received_at``, ``seen_before``, ``n_deliveries``, ``attributes`` and ``values``.

    All deliveries of a status agree on the columns ``attributes``.  ``values`` may be missing
    (null) from some.  They are evaluated on each delivery, before the shuffle, and given once
    per status: what the first delivery lacks comes in a later row, marked ``seen_before``,
    that holds the newly known values only.  With ``repeats``, deliveries that add nothing give
    a row too.  ``period_seconds`` keeps deliveries of different periods apart even if one
    batch holds both.

    ``event_time`` (``first_received_at`` or an attribute) lets windows follow, with a
    watermark ``delay_seconds`` behind the feed.  State grows by 24 bytes per status.
    """
    carried = feed.select(*values, *attributes)
    names = carried.columns
    at = F.coalesce(F.unix_micros("received_at"), F.raise_error(F.lit("a delivery without received_at")).cast("long"))
    period = at - F.pmod(at, F.lit(period_seconds * 1_000_000)) if period_seconds else F.lit(0).cast("long")
    rows = feed.select("received_at", F.coalesce("status_id", F.lit(0)).alias("id_"), at.alias("at_"),
                       period.alias("period_"), F.col("status_id").isNotNull().alias("has_id_"), *values, *attributes)
    if event_time:
        rows = rows.withWatermark("received_at", f"{delay_seconds} seconds")
    given = reduce(Column.bitwiseOR, [F.when(F.col(name).isNotNull(), F.lit(1 << i)).otherwise(0).cast("long")
                                      for i, name in enumerate(names)], F.lit(0).cast("long"))
    group = F.pmod(F.xxhash64(F.shiftright("id_", block_bits)), F.lit(GROUPS)).alias("group_")
    rows = rows.select("id_", "at_", "period_", given.alias("given_"), *[_plain(carried, name) for name in names],
                       group, "has_id_")
    columns = to_arrow_schema(rows.drop("group_", "has_id_").schema)
    packed = rows.mapInArrow(_pack(columns), "group_ long, has_id_ boolean, rows_ binary")

    def kind(name: str, other: T.DataType) -> T.DataType:
        return T.TimestampType() if name == event_time else other

    plain = rows.select(*names).schema
    schema = T.StructType([
        T.StructField("id_", T.LongType()), T.StructField("has_id_", T.BooleanType()),
        T.StructField("received_at", T.LongType()),
        T.StructField("first_received_at", kind("first_received_at", T.LongType())),
        T.StructField("seen_before", T.BooleanType()), T.StructField("n_deliveries", T.LongType()),
        T.StructField("given_", T.LongType()), *[T.StructField(f.name, kind(f.name, f.dataType)) for f in plain]])
    keep = PackedFirstDeliveries(columns, names[:len(names) - len(attributes)], attributes, event_time, repeats)
    passed = packed.groupBy("group_", "has_id_").transformWithStateInPandas(
        keep, schema, "Append", "EventTime" if event_time else "None", eventTimeColumnName=event_time or "")
    arrival = F.col("first_received_at")
    return passed.select(
        F.when(F.col("has_id_"), F.col("id_")).alias("status_id"), F.timestamp_micros("received_at").alias("received_at"),
        arrival if event_time == "first_received_at" else F.timestamp_micros(arrival).alias("first_received_at"),
        "seen_before", "n_deliveries",
        *[F.col(f.name) if f.name == event_time else _restored(f, i) for i, f in enumerate(carried.schema)])
