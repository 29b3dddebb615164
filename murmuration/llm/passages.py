"""Removing word passages that stand earlier in the corpus.

A count-min sketch, merged from all tasks, overestimates how often each window of words
stands in the corpus.  A second pass groups by exact content only the windows estimated to
be repeated, and removes all but the first of each.  A task first settles the repeats among
its own windows, so a passage found in many documents is shuffled once per task.  Only equal
windows need to meet, so those around a common line spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm import repeats
from murmuration.llm.scan import Block, blocks, mix, stretch_hashes

WINDOW_WORDS = 20
GRAM_WORDS = 10
HELD_WINDOWS = 1_000_000


def _anchors(block: Block, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, gram hashes and the anchor of the window that starts at each word."""
    words = block.word_hashes()
    if len(words) < window:
        return words, words[:0], words[:0]
    starts = np.arange(len(words) - gram + 1)
    grams = stretch_hashes(words, starts, starts + gram) | np.uint64(1)
    ends = np.repeat(block.first_word[1:], block.word_counts)
    starts = np.arange(len(words) - window + 1)
    valid = starts + window <= ends[:len(starts)]
    return words, grams, repeats.window_anchors(grams, valid, window - gram + 1)


def firsts(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of rows ordered by document and start: the first row of each key, for every row."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    ordered = keys[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1)) if len(order) else np.zeros(0, bool)
    out = np.empty(len(order), np.int64)
    out[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return out


def window_rows(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Settle the repeats among a task's own windows, and deal out the rest by content."""
    keys, docs, starts = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((starts, docs))
    keys, docs, starts = keys[order], docs[order], starts[order]
    first = firsts(keys, docs, starts)
    later = (docs != docs[first]) | (starts != starts[first])
    settled = repeats.pack_runs(docs[later], starts[later], buckets)
    n = settled.num_rows
    none = pa.array([None] * n, pa.binary())
    yield pa.RecordBatch.from_arrays([settled.column(0), none, *settled.columns[1:]], NAMES)
    own = np.flatnonzero(first == np.arange(len(first)))
    shards = (keys[own, 0] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(shards, kind="stable")
    own = own[order]
    found, cuts = np.unique(shards[order], return_index=True)
    parts = [own[a:b] for a, b in zip(cuts, [*cuts[1:], len(own)])]
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
         pa.array([docs[p].tobytes() for p in parts], pa.binary()),
         pa.array([starts[p].astype(np.int64).tobytes() for p in parts], pa.binary()),
         pa.array([None] * len(parts), pa.binary())], NAMES)


def window_keys(values: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """128 bits for each window that starts at one of the places ``at``."""
    return np.stack([stretch_hashes(mix(values, lane), at, at + window) for lane in (1, 2)], axis=1)


def _candidates(sketch, window: int, gram: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in blocks(batch.column(1).to_pylist()):
                block = Block(texts)
                words, _, anchors = _anchors(block, window, gram)
                at = np.flatnonzero(sketch.repeated(anchors))
                if not len(at):
                    continue
                text = np.searchsorted(block.first_word, at, "right") - 1
                held.append((window_keys(words, at, window), ids[first + text], at - block.first_word[text]))
                size += len(at)
                if size >= HELD_WINDOWS:
                    yield from window_rows(held, buckets)
                    held, size = [], 0
        if held:
            yield from window_rows(held, buckets)

    return run


NAMES = ["shard", "keys", "docs", "starts", "lengths"]


def settle_windows(buckets: int):
    """Find the first of each window among all tasks; pass on what tasks have settled."""
    def run(part: pa.Table) -> pa.Table:
        known = part.filter(part.column("keys").is_null())
        open_ = part.filter(part.column("keys").is_valid())

        def joined(table, name, kind=np.int64):
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        keys = joined(open_, "keys", np.uint64).reshape(-1, 2)
        docs, starts = joined(open_, "docs"), joined(open_, "starts")
        order = np.lexsort((starts, docs))
        keys, docs, starts = keys[order], docs[order], starts[order]
        first = firsts(keys, docs, starts)
        later = (docs != docs[first]) | (starts != starts[first])
        found = repeats.pack_runs(docs[later], starts[later], buckets)
        passed = pa.table([known.column(n) for n in ("shard", "docs", "starts", "lengths")],
                          ["bucket", "docs", "starts", "lengths"])
        return pa.concat_tables([passed, pa.Table.from_batches([found])])

    return run


def _keep(window: int):
    def run(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        words = text.split()
        if not len(starts):
            return b" ".join(words), len(words), 0
        gone = repeats.covered(len(words), starts, lengths, window)
        return b" ".join([w for w, g in zip(words, gone.tolist()) if not g]), len(words), int(gone.sum())

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Remove every word that lies in a window of words which also starts earlier.

    Earlier is in a document with a smaller id, or further ahead in the same one; windows are
    judged on the input.  Words are separated by ASCII white space.  A null or empty text has
    no words.  Rows with equal ids count as one document: a window at the same place of both
    does not repeat itself.  Rows without an id count as one document after all others.

    Returns a row per row of ``docs``: doc_id, text (the kept words, joined by blanks),
    n_words and n_removed.
    """
    texts = repeats.identified(docs, id_col, text_col)
    buckets = repeats.bucket_count(texts)
    sketch = repeats.RepeatSketch(texts, lambda block: _placed(block, window, gram))
    found = (texts.mapInArrow(_candidates(sketch, window, gram, buckets),
                              "shard int, keys binary, docs binary, starts binary, lengths binary")
             .groupBy("shard").applyInArrow(settle_windows(buckets), repeats.RUNS))
    return repeats.remove_runs(docs, found, buckets, id_col, text_col, _keep(window), ["n_words", "n_removed"])


def _placed(block: Block, window: int, gram: int) -> np.ndarray:
    _, grams, anchors = _anchors(block, window, gram)
    return grams[repeats.anchor_places(grams, anchors, window - gram + 1)] if len(grams) else grams
