"""Ranked search for the documents that fit a set of queries best, by their words.

A document's impact for a term is its share of the score, before the term's weight.  The
impacts of all its terms fold into a short sketch, which keeps the greatest impact per
coordinate; a term's coordinate comes from its hash.  Looking up a query's terms there gives
an upper bound of the score.  The documents are then scored exactly in descending order of
their bounds, until no bound reaches the lowest of the best scores found so far.

The corpus is read twice: to count documents, terms and the documents that hold each query
term, and to search.  A task passes on its best documents per query only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from murmuration.llm.scan import Block, blocks, byte_values, stretch_hashes
from murmuration.session import materialize

COORDINATE_BITS = 12
QUERY_TERMS = 100_000
HELD_DOCS = 1_000
LOOKUPS = 4_096
RESCORED = 32
NO_ID = (1 << 63) - 1

_IS_TERM = np.zeros(256, bool)
_IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Terms:
    """The terms of a block of texts: for every text its distinct terms' hashes, sorted, and how
    often each occurs."""

    def __init__(self, texts: list[bytes]):
        block = Block(texts)
        inside = _IS_TERM[block.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        hashes = stretch_hashes(byte_values(_LOWER[block.data]), starts, ends)
        text = np.searchsorted(block.text_starts, starts, "right") - 1
        self.lengths = np.bincount(text, minlength=len(texts))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)])
        self.hashes, self.text = hashes[first], text[first]
        self.counts = np.diff(np.append(first, len(hashes)))


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` occur in ``sorted_values``, and where those lie there."""
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    found = np.flatnonzero(sorted_values[at] == wanted)
    return found, at[found]


class Queries:
    """A batch of queries: the hashes of all their terms, and how often each query holds each."""

    def __init__(self, texts: list[str | None]):
        terms = Terms([(text or "").encode() for text in texts])
        self.terms, term = np.unique(terms.hashes, return_inverse=True)
        bounds = np.searchsorted(terms.text, np.arange(len(texts) + 1))
        self.each = [(term[a:b], terms.counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _texts(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int, list[bytes]]]:
    """Blocks of texts with their batch and the place of their first row in it."""
    for whole in batches:
        for a in range(0, len(whole), HELD_DOCS):
            batch = whole.slice(a, HELD_DOCS)
            for first, texts in blocks(batch.column(column).to_pylist(), 4 << 20):
                yield batch, first, texts


def _count(queries: Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # after the documents that hold each term: the documents with any, and all their terms
        totals = np.zeros(len(queries.terms) + 2, np.int64)
        for _, _, texts in _texts(batches, "text"):
            found = Terms(texts)
            _, at = _find(queries.terms, found.hashes)
            totals[:-2] += np.bincount(at, minlength=len(queries.terms))
            totals[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["at", "n"])

    return run


class Best:
    """The ``k`` best documents found so far for one query: greatest score, then least id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = self.ids = np.empty(0, np.int64)

    def least(self) -> int:
        """The least score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search(queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    shift = np.uint64(64 - COORDINATE_BITS)
    coordinates = (queries.terms >> shift).astype(np.int64)

    def block_impacts(found: Terms) -> np.ndarray:
        norm = 75 + 25 * found.lengths * n_docs // max(n_terms, 1)
        return 1_000_000_000 * found.counts // (1000 * found.counts + 12 * norm[found.text])

    def bounds(found: Terms, impacts: np.ndarray) -> Iterator[np.ndarray]:
        """For every query, an upper bound of each text's score."""
        place = (found.hashes >> shift).astype(np.int64) + (found.text << COORDINATE_BITS)
        first = np.flatnonzero(np.diff(place, prepend=-1))  # a text's terms are sorted by coordinate
        sketch = np.zeros((1 << COORDINATE_BITS, len(found.lengths)), np.int32)
        if len(first):
            kept = place[first]
            sketch[kept & ((1 << COORDINATE_BITS) - 1), kept >> COORDINATE_BITS] = np.maximum.reduceat(impacts, first)
        for term, count in queries.each:
            total = np.zeros(len(found.lengths), np.int64)
            for a in range(0, len(term), LOOKUPS):
                part = term[a:a + LOOKUPS]
                total += (weights[part] * count[a:a + LOOKUPS]) @ sketch[coordinates[part]].astype(np.int64)
            yield total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.each]
        weight = np.zeros(len(weights), np.int64)
        for batch, first_row, texts in _texts(batches, "text"):
            found = Terms(texts)
            ids = np.array(batch.column("row").slice(first_row, len(texts)))
            impacts = block_impacts(found)
            known, term = _find(queries.terms, found.hashes)
            known_impacts, starts = impacts[known], np.searchsorted(found.text[known], np.arange(len(texts) + 1))
            for q, bound in enumerate(bounds(found, impacts)):
                kept, (terms, counts) = best[q], queries.each[q]
                likely = np.flatnonzero(bound >= kept.least())
                likely = likely[np.argsort(-bound[likely], kind="stable")]
                weight[terms] = weights[terms] * counts
                for a in range(0, len(likely), RESCORED):
                    part = likely[a:a + RESCORED]
                    if bound[part[0]] < kept.least():
                        break
                    scores = np.array([known_impacts[s:e] @ weight[term[s:e]]
                                       for s, e in zip(starts[part], starts[part + 1])], np.int64)
                    kept.add(scores[scores > 0], ids[part][scores > 0])
                weight[terms] = 0
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(np.concatenate([b.ids for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], ["query", "row", "score"])

    return run


def _query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[Row]]:
    """The queries in blocks of about ``QUERY_TERMS`` words; a longer one is a block of its own."""
    held, size = [], 0
    for item in items.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).toLocalIterator():
        held.append(item)
        size += 1 + len(item["text"] or "") // 6
        if size >= QUERY_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, of
    those that score at all; equal scores by ascending id.

    Terms are runs of letters and digits, with all characters beyond ASCII counted as letters;
    only A-Z are lower-cased.  A term weighs floor(1000 ln((2N+2) / (2 df+1))), where N documents
    hold a term and df this one.  A document of n terms that holds it tf times adds the weight
    times 1e9 tf div (1000 tf + 12 (75 + 25 n N div L)), L being all terms of the corpus, for each
    time the item holds the term.

    A missing or empty text has no terms.  A document without an id comes after others of equal score.  Rows that share
    an id are ranked each, and so are items, in the order of their text.

    The items are taken in blocks of about ``QUERY_TERMS`` words, which every task gets to see
    whole; each block reads the corpus twice.
    """
    row = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID))
    texts = docs.select(row.alias("row"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    spark, parts = docs.sparkSession, []
    for block in _query_blocks(items, item_col, item_text_col):
        queries = Queries([item["text"] for item in block])
        totals = np.zeros(len(queries.terms) + 2, np.int64)
        for at, n in texts.mapInArrow(_count(queries), "at long, n long").groupBy("at").agg(F.sum("n")).collect():
            totals[at] = n
        n_docs, n_terms = int(totals[-2]), int(totals[-1])
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in totals[:-2]],
                           np.int64)
        found = texts.mapInArrow(_search(queries, weights, n_docs, n_terms, k), "query long, row long, score long")
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "row")
        top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item["id"]) for i, item in enumerate(block)],
                                      f"query long, item_id {items.schema[item_col].dataType.simpleString()}")
        parts.append(materialize(top.join(F.broadcast(names), "query")
                                 .select("item_id", "rank", F.nullif("row", F.lit(NO_ID)).alias("doc_id"), "score")))
    if not parts:
        return texts.limit(0).select(F.lit(None).cast(items.schema[item_col].dataType).alias("item_id"),
                                     F.lit(0).alias("rank"), F.col("row").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.union, parts)
