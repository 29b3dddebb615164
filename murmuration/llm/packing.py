"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths).  Pieces go longest first into the sequence that has room in every capacity
and scores best, by the weighted norm of what would be left or by the weighted dot product
of the piece's demand and the room.

Every task tokenises and packs its own documents, so nothing is shuffled.  Small partitions
share a task, so that few sequences stay partly filled however the table is cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
HELD_TOKENS = 12_000_000
TASK_BYTES = 16 << 20
HELD_WORDS = 600_000
HELD_TEXTS = 1_000
SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, sequence_id long, "
          "offset long")


class ByteTokenizer:
    """Token ids as little-endian 32-bit integers, remembering the words seen last.

    The cut pattern begins a new token at every single space before another character, so
    words can be encoded one by one.
    """

    _cut = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        sizes = {rank: len(token) for token, rank in ranks.items()}
        self._sizes = np.array([sizes.get(i, 0) for i in range(len(ranks))])
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        ids = (self._encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
               else self._encoding.encode_ordinary(text))
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut the ids where each word ends."""
        ids = self._encoding.encode_to_numpy(" " + " ".join(words))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self._sizes[ids]), word_ends) + 4).tolist()]
        data = ids.astype("<u4").tobytes()
        self._known.update((w, data[a:b]) for w, a, b in zip(words, cuts[:-1], cuts[1:]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text."""
        if len(self._known) > HELD_WORDS:
            self._known.clear()
        known, cut = self._known, []
        new: set[str] = set()
        for text in texts:
            # white space at a text's ends may join a neighbour's, so these words stay apart
            words = [text] if END_OF_TEXT in text else self._cut.split(text) if "  " in text else text.split(" ")
            cut.append((words[0], words[1:-1], words[-1] if len(words) > 1 else None))
            new.update(cut[-1][1])
        new.difference_update(known)
        if new:
            self._learn(list(new))
        for first, words, last in cut:
            yield b"".join([self._encode(first), *[known[w] for w in words],
                            self._encode(" " + last) if last is not None else b""])


@dataclass(frozen=True)
class Capacity:
    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024


def best_fit(lengths: np.ndarray, capacity: Capacity, weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
             rule: str = "norm") -> np.ndarray:
    """The sequence (from 0) of every piece; no capacity is ever exceeded.

    ``rule`` is ``norm`` (least weighted norm of the room left) or ``dot`` (greatest weighted
    dot product of demand and room).  A piece longer than a sequence is an error.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    if len(lengths) and (lengths.max() > capacity.tokens or lengths.max() ** 2 > capacity.attention):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    order = np.argsort(-lengths, kind="stable")
    chosen = np.empty(len(lengths), np.int64)
    room = np.empty((3, len(lengths)))
    ids = np.empty(len(lengths), np.int64)
    used = open_count = 0
    weight = np.array(weights) / (full if rule == "dot" else full ** 2)
    least = lengths.min() if len(lengths) else 0
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        tokens, documents, attention = room[:, :open_count]
        at = np.flatnonzero((tokens >= need[0]) & (documents >= 1) & (attention >= need[2]))
        if len(at):
            score = weight @ (need[:, None] - room[:, at]) ** 2 if rule == "norm" else -(weight * need / full) @ room[:, at]
            b = at[np.argmin(score)]
        else:
            b, open_count = open_count, open_count + 1
            room[:, b], ids[b] = full, used
            used += 1
        chosen[i] = ids[b]
        room[:, b] -= need
        if room[0, b] < least or room[1, b] < 1 or room[2, b] < float(least) ** 2:
            open_count -= 1
            room[:, b], ids[b] = room[:, open_count], ids[open_count]
    return chosen


def _encoded(tokenizer: ByteTokenizer, column: pa.Array) -> Iterator[bytes]:
    for a in range(0, len(column), HELD_TEXTS):
        yield from tokenizer.encode([text or "" for text in column.slice(a, HELD_TEXTS).to_pylist()])


def _pack(ranks_path: str, end_id: int, capacity: Capacity, rule: str):
    size = min(capacity.tokens, int(capacity.attention ** 0.5))

    def rows(held: list[tuple], first_sequence: int) -> tuple[list[pa.RecordBatch], int]:
        lengths = np.array([len(h[3]) // 4 for h in held], np.int64)
        sequence = np.empty(len(held), np.int64)
        whole = lengths == size
        n_whole = int(whole.sum())
        sequence[whole] = np.arange(n_whole)
        sequence[~whole] = n_whole + best_fit(lengths[~whole], capacity, rule=rule)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        begins = np.searchsorted(sequence[order], sequence[order])
        offsets = ends - lengths[order] - (ends - lengths[order])[begins]
        out = []
        for a in range(0, len(order), 4096):
            part = [held[i] for i in order[a:a + 4096]]
            out.append(pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in part], pa.int64()), pa.array([p[1] for p in part], pa.int32()),
                 pa.array([p[2] for p in part], pa.int64()), pa.array(lengths[order[a:a + 4096]]),
                 pa.array([p[3] for p in part], pa.binary()),
                 pa.array(first_sequence + sequence[order[a:a + 4096]]), pa.array(offsets[a:a + 4096])],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]))
        return out, first_sequence + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        held, tokens = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), _encoded(tokenizer, batch.column(1))):
                ids += end
                n = len(ids) // 4
                head = n % size or size  # the first piece takes what whole pieces leave
                cuts = [0, *range(head, n + 1, size)]
                held.extend((doc, k, a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])))
                tokens += n
                if tokens >= HELD_TOKENS:
                    out, sequence = rows(held, sequence)
                    held, tokens = [], 0
                    yield from out
        if held:
            yield from rows(held, sequence)[0]

    return run


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", end_id: int = 2, capacity: Capacity = Capacity(),
                   rule: str = "norm") -> DataFrame:
    """Tokenise every text, add ``end_id`` and pack the documents into sequences.

    A document longer than a sequence is cut into pieces of a sequence's length, of which the
    first may be shorter; no other is cut.  A null or empty text is the end token alone, a
    null id stays null, and repeated rows are packed each.

    ``ranks_path`` is a byte-level vocabulary of base64 tokens and ranks, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.

    Returns a row per piece: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit integers), sequence_id and offset, the place
    in the sequence.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.coalesce(1 + size // TASK_BYTES).mapInArrow(_pack(path, end_id, capacity, rule), SCHEMA)
