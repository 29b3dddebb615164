"""Near-duplicate documents by SimHash and pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles, and fingerprints link when they
differ in a few bits.  The bits are cut into blocks, of which two linked fingerprints must
share some entirely, so only fingerprints that share those blocks meet.  Within such a group
every fingerprint's Hamming distances to fixed reference fingerprints are tabled: two
fingerprints whose distances to any reference differ by more than the limit cannot link.
Only the surviving pairs are compared bit by bit.

A group never lists all of its links.  A search from one fingerprint takes in all it reaches
and reports one link for each, which is enough to connect them.  Large groups are cut into
parts that meet pairwise in separate rows, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.components import connected_components
from murmuration.session import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
EXTRA_BLOCKS = 2
PART_SIZE = 20_000
SMALL_GROUP = 32
REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text; zero without any word.

    A bit is set where more than half of the shingles' hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    n = max(1, len(words) - words_each + 1)
    shingle_ends = ends[min(words_each, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), shingle_ends.tolist())),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for a in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[a:a + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", words_each) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc", "print"])

    return run


def _distances(prints: np.ndarray) -> np.ndarray:
    """Hamming distances to every reference, a row each."""
    return np.bitwise_count(prints[None, :] ^ REFERENCES[:, None]).astype(np.int8)


def linked(prints: np.ndarray, table: np.ndarray, one: np.ndarray | int, other: np.ndarray,
           max_bits: int) -> np.ndarray:
    """Which of the pairs ``(one, other)`` of positions link."""
    left = np.arange(len(other))
    for row in table:  # drop pairs reference by reference
        a = row[one] if np.isscalar(one) else row[one[left]]
        left = left[np.abs(a - row[other[left]]) <= max_bits]
        if not len(left):
            return left
    a = prints[one] if np.isscalar(one) else prints[one[left]]
    return left[np.bitwise_count(a ^ prints[other[left]]) <= max_bits]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a group that any links connect."""
    table = _distances(prints)
    rest, found = np.arange(len(prints)), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = linked(prints, table, at, rest, max_bits)
            found.extend((at, int(i)) for i in rest[near])
            reached.extend(rest[near].tolist())
            rest = np.delete(rest, near)
    return found


def _link_groups(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            left, right = [], []
            small = sizes <= SMALL_GROUP
            chosen = np.repeat(small, sizes)
            few, group = prints[chosen], np.repeat(np.arange(len(sizes)), sizes)[chosen]
            table = _distances(few)
            for shift in range(1, int(sizes[small].max(initial=1))):  # all small groups at once
                one = np.flatnonzero(group[shift:] == group[:-shift])
                near = linked(few, table, one, one + shift, max_bits)
                left.append(few[one[near]])
                right.append(few[one[near] + shift])
            for i in np.flatnonzero(~small):
                own = prints[ends[i] - sizes[i]:ends[i]]
                pairs = np.array(spanning_links(own, max_bits), np.int64).reshape(-1, 2)
                left.append(own[pairs[:, 0]])
                right.append(own[pairs[:, 1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64)) for x in (left, right)],
                ["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) within ``max_bits``."""
    blocks = max_bits + EXTRA_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in kept)
             for kept in combinations(range(blocks), EXTRA_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.*")
    groups = (keyed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("parts", F.ceil(F.col("n") / PART_SIZE).cast("int")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = (keyed.join(groups, ["mask", "shared"])
           .withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .groupBy("mask", "shared", F.least("part", "other"), F.greatest("part", "other"))
           .agg(F.collect_list("print").alias("prints")))
    return met.select("prints").mapInArrow(_link_groups(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint and the near-duplicate component of every document.

    Texts are split at ASCII white space and A-Z compared in lower case; a text with fewer
    words than a shingle is one shingle, and one without words (null, empty or blank) has
    fingerprint zero and links like any other.  Repeated rows give repeated results.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest id
    that can be reached over links; rows without an id never give a component its id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints(words_each), "doc long, print long"))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    rooted = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return (prints.join(named, "print")
            .select(F.col("doc").alias("doc_id"),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
