"""Array helpers for scanning blocks of UTF-8 texts inside Spark tasks.

A block is a short list of whole texts joined by newlines, so that one array operation
serves many documents.  Sequences (bytes, or hashes of words) are hashed by a polynomial
over 64-bit integers with random coefficients per symbol; prefix sums then give the hash
of any stretch in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from murmuration.session import materialize

WHITESPACE = b" \t\n\r\x0b\x0c"
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITESPACE)] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = h + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal stretches have equal hashes."""
    up, down = _powers(1 << max(12, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Block:
    """Texts joined by newlines, with the place of every text and word."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.cumsum(sizes) - sizes + 1
        space = _SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.word_starts, self.word_ends = edges[0::2], edges[1::2]
        # words[first_word[i]:first_word[i + 1]] belong to text i
        self.first_word = np.append(np.searchsorted(self.word_starts, self.text_starts),
                                    len(self.word_starts))
        self.word_counts = np.diff(self.first_word)

    def word_hashes(self) -> np.ndarray:
        return stretch_hashes(_BYTE_VALUES[self.data], self.word_starts, self.word_ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about ``limit`` bytes; a null counts as empty.

    Texts stay whole, so a longer one is a block of its own.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def carry(docs: DataFrame, text_col: str, columns: list[str]) -> DataFrame:
    """The text as bytes, with the other columns in one struct, so that no names can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("rest"),
                       F.col(f"`{text_col}`").cast("binary").alias("text"))


def carried_schema(carried: DataFrame, made: str) -> StructType:
    """The schema of the carried struct followed by the fields that ``made`` lists."""
    return StructType([carried.schema["rest"], *StructType.fromDDL(made).fields])


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between neighbouring ``cuts``, as a binary each."""
    data = np.ascontiguousarray(values)
    offsets = (cuts * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(column, dtype) -> np.ndarray:
    """The values of a column of binaries, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def dealt(df: DataFrame, parts: int, by: str) -> DataFrame:
    """Save ``df`` dealt by a column, so that joining it by that column need not move it again.

    Only a plan that is fixed beforehand tells how its rows are dealt.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(df.repartition(parts, by))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
