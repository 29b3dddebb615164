"""Shared steps of the operators that remove stretches found earlier in the corpus.

A window is a fixed number of consecutive symbols (words or bytes) of one document.  Its
anchor is the least hash among the shorter grams inside it, so equal windows have equal
anchors, and neighbouring windows mostly share one.  A count-min sketch of the anchors tells
which windows can be repeated at all: tasks send sparse sketches, which are merged by piece.
Counts are never too low, so no repeated window is missed.

The sketch's size is fixed, so it can be broadcast at any input size.  In an input with many
many more anchors than cells it lets more unrepeated windows through to the exact step; the
result stays the same.  It also tells which anchors are too common to bring all their windows
together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.scan import Block, blocks, mix

ROWS = 2
CELLS = 1 << 27
PIECES = 128
HELD_ANCHORS = 700_000
BUCKET_BYTES = 8 << 20
#: An anchor that may stand so often is common.
COMMON = 4096
RUNS = "bucket int, docs binary, starts binary, lengths binary"
#: Stands for a missing id: such rows count as one document after all others.
LAST_DOC = (1 << 63) - 1


def slide(combine, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = combine(values[:-size], values[size:])
        size *= 2
    return combine(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def window_anchors(grams: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """The anchor of each window of ``width`` grams; zero where the window is not ``valid``."""
    return np.where(valid, slide(np.minimum, grams, width), np.uint64(0))


def anchor_places(grams: np.ndarray, anchors: np.ndarray, width: int) -> np.ndarray:
    """The places of all grams that are some window's anchor.

    Among equal grams all count, so a window that stands twice has an anchor counted twice.
    """
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(slide(np.maximum, np.concatenate([edge, anchors, edge]), width) == grams)


def _cells(anchors: np.ndarray) -> np.ndarray:
    return np.stack([mix(anchors, 11 + r) % np.uint64(CELLS) + np.uint64(r * CELLS) for r in range(ROWS)])


def _count(anchors_of: Callable[[Block], np.ndarray]):
    width = ROWS * CELLS // PIECES

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(_cells(np.concatenate(held)).ravel(), return_counts=True)
        cuts = np.searchsorted(cells, np.arange(PIECES + 1, dtype=np.uint64) * np.uint64(width))
        low = (cells % np.uint64(width)).astype(np.uint32)
        counts = np.minimum(counts, 65535).astype(np.uint16)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(PIECES), pa.int32()),
             pa.array([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            ["piece", "cells", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in blocks(batch.column(0).to_pylist()):
                held.append(anchors_of(Block(texts)))
                size += len(held[-1])
                if size >= HELD_ANCHORS:
                    yield rows(held)
                    held, size = [], 0
        if size:
            yield rows(held)

    return run


def _merge(common: int):
    def run(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ROWS * CELLS // PIECES, np.uint16)
        for part in parts:
            for cells, counts in zip(part["cells"], part["counts"]):
                cells, counts = np.frombuffer(cells, np.uint32), np.frombuffer(counts, np.uint16)
                total[cells] += np.minimum(counts, 65535 - total[cells])
        yield pd.DataFrame({"piece": [key[0]], "repeated": [np.packbits(total > 1).tobytes()],
                            "common": [np.packbits(total >= common).tobytes() if key[0] < PIECES // ROWS else b""]})

    return run


class RepeatSketch:
    """The cells of the merged sketch that count more than one anchor, or ``common`` at least."""

    def __init__(self, texts: DataFrame, anchors_of: Callable[[Block], np.ndarray], common: int = COMMON):
        pieces = (texts.select("text").mapInArrow(_count(anchors_of), "piece int, cells binary, counts binary")
                  .groupBy("piece").applyInPandas(_merge(common), "piece int, repeated binary, common binary"))
        # (ROWS + 1) * CELLS / 8 bytes in all, whatever the input; one row will do for the common ones
        merged = {r["piece"]: r for r in pieces.collect()}
        none = {"repeated": bytes(ROWS * CELLS // PIECES // 8), "common": bytes(ROWS * CELLS // PIECES // 8)}
        self._repeated, self._common = (
            texts.sparkSession.sparkContext.broadcast(b"".join(merged.get(i, none)[name] for i in range(n)))
            for name, n in (("repeated", PIECES), ("common", PIECES // ROWS)))

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Whether each anchor may stand more than once."""
        return self._marked(self._repeated, ROWS, anchors)

    def common(self, anchors: np.ndarray) -> np.ndarray:
        """Whether each anchor may be common; no other stands that often."""
        return self._marked(self._common, 1, anchors)

    @staticmethod
    def _marked(shared, rows: int, anchors: np.ndarray) -> np.ndarray:
        # neighbours are often equal
        if not len(anchors):
            return np.zeros(0, bool)
        begins = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        cells = _cells(anchors[begins])[:rows]
        bits = np.frombuffer(shared.value, np.uint8)[cells >> np.uint64(3)]
        found = (bits >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)
        return np.repeat(found & (anchors[begins] > 0), np.diff(np.append(begins, len(anchors))))


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_DOC)).alias("doc"),
                       F.col(text_col).cast("binary").alias("text"))


def bucket_count(texts: DataFrame) -> int:
    """Buckets of documents, by the size of all texts."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES


def doc_buckets(docs: np.ndarray, buckets: int) -> np.ndarray:
    """``pmod(xxhash64(doc), buckets)`` as Spark computes it."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(h, bits):
        return h << np.uint64(bits) | h >> np.uint64(64 - bits)

    h = np.uint64(42 + 8) + p5 ^ turned(docs.view(np.uint64) * p2, 31) * p1
    h = turned(h, 27) * p1 + p4
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    return ((h ^ h >> np.uint64(32)).view(np.int64) % buckets).astype(np.int32)


def pack_runs(docs: np.ndarray, starts: np.ndarray, buckets: int,
              lengths: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of removed windows by bucket of the document, neighbours joined into runs."""
    lengths = np.ones(len(docs), np.int64) if lengths is None else lengths
    order = np.lexsort((starts, docs))
    docs, starts, lengths = docs[order], starts[order], lengths[order]
    joins = (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1] + lengths[:-1])
    begins = np.flatnonzero(np.append(True, ~joins)) if len(docs) else np.empty(0, np.int64)
    lengths = np.add.reduceat(lengths, begins) if len(docs) else lengths
    docs, starts = docs[begins], starts[begins]
    bucket = doc_buckets(docs, buckets)
    order = np.argsort(bucket, kind="stable")
    found, cuts = np.unique(bucket[order], return_index=True)
    parts = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([docs[p].tobytes() for p in parts], pa.binary()),
         pa.array([starts[p].astype(np.int64).tobytes() for p in parts], pa.binary()),
         pa.array([lengths[p].astype(np.int64).tobytes() for p in parts], pa.binary())],
        ["bucket", "docs", "starts", "lengths"])


def covered(size: int, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of the runs."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_runs(docs: DataFrame, runs: DataFrame, buckets: int, id_col: str, text_col: str,
                keep: Callable[[bytes, np.ndarray, np.ndarray], tuple], counts: list[str]) -> DataFrame:
    """Bring each document together with its runs and keep the rest of its text.

    ``keep(text, starts, lengths)`` gives the kept text and the numbers named by ``counts``.
    """
    def both(texts: pa.Table, found: pa.Table) -> pa.Table:
        def joined(name):
            return np.frombuffer(b"".join(found.column(name).to_pylist()), np.int64)

        owner, starts, lengths = joined("docs"), joined("starts"), joined("lengths")
        order = np.argsort(owner, kind="stable")
        owner, starts, lengths = owner[order], starts[order], lengths[order]
        docs = texts.column("doc").to_numpy()
        firsts, lasts = np.searchsorted(owner, docs, "left"), np.searchsorted(owner, docs, "right")
        rows = [keep(text.as_py() or b"", starts[a:b], lengths[a:b])
                for text, a, b in zip(texts.column("text"), firsts, lasts)]
        kept, *numbers = zip(*rows) if rows else [[]] * (1 + len(counts))
        return pa.table([texts.column("id"), pa.array(kept, pa.binary()),
                         *[pa.array(n, pa.int64()) for n in numbers]], ["id", "kept", *counts])

    bucket: Column = F.pmod(F.xxhash64("doc"), F.lit(buckets)).cast("int")
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_DOC)).alias("doc"),
                         F.col(text_col).cast("binary").alias("text")).withColumn("bucket", bucket))
    fields = ", ".join(f"{c} long" for c in counts)
    return (texts.groupBy("bucket").cogroup(runs.groupBy("bucket"))
            .applyInArrow(both, f"id long, kept binary, {fields}")
            .select(F.col("id").alias("doc_id"), F.col("kept").alias("text"), *counts))
