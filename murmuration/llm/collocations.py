"""Phrases whose words belong together, mined level by level from sorted occurrence relations.

The corpus is turned once into a saved relation of word occurrences, sorted by their place and
cut into blocks.  Phrases of each length are then found from those one word shorter:

1. an occurrence of a frequent phrase joins the one that begins at the next place of the same
   piece, a merge of two sorted relations that needs no shuffle;
2. the joined occurrences are grouped and counted, in each block first and then, dealt by
   phrase, over all blocks;
3. the frequent ones go back to the blocks that hold them, where the next length begins with
   the occurrences that match them.

Between blocks, phrases are told apart by 64-bit hashes.  The first block that holds a phrase
writes it out; as it also holds all its parts, it knows their counts too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.llm.scan import binaries, blocks, byte_values, dealt, joined, mix, stretch_hashes

BLOCK_TEXT = 16 << 20
PART_TEXT = 8 << 20

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_PARTS_WORDS = _BREAKS.copy()
_PARTS_WORDS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

RELATION = "block long, lang string, n_words long, n_places long, places binary, words binary"
COUNTED = "part long, block long, keys binary, counts binary"
FREQUENT = "block long, size int, keys binary, counts binary, first binary"
PHRASES = "lang string, phrase string, a long, cuts array<struct<after: int, l: long, r: long>>"


class Occurrences:
    """The words of one language's texts in order: a number per word, and 0 between pieces."""

    def __init__(self):
        self.words: list[bytes] = []
        self.numbers: dict[int, int] = {}
        self.places: list[np.ndarray] = []
        self.n_words = self.size = 0

    def add(self, texts: list[bytes]) -> None:
        data = _LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
        self.size += len(data)
        outside = _PARTS_WORDS[data]
        edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            return
        hashes, first, which = np.unique(stretch_hashes(byte_values(data), starts, ends),
                                         return_index=True, return_inverse=True)
        text, number = data.tobytes(), np.empty(len(hashes), np.int32)
        for i, h in enumerate(hashes.tolist()):
            if h not in self.numbers:
                self.words.append(text[starts[first[i]]:ends[first[i]]])
                self.numbers[h] = len(self.words)
            number[i] = self.numbers[h]
        piece = np.cumsum(_BREAKS[data])[starts]
        at = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=-1) != 0)
        places = np.zeros(at[-1] + 1, np.int32)
        places[at] = number[which]
        self.places.append(places)
        self.n_words += len(starts)

    def row(self, block: int, lang: str) -> pa.RecordBatch:
        places = np.concatenate([*self.places, np.zeros(1, np.int32)])
        return pa.RecordBatch.from_pylist([{
            "block": block, "lang": lang, "n_words": self.n_words, "n_places": len(places),
            "places": pa.compress(places.tobytes(), "zstd", asbytes=True), "words": b"\n".join(self.words)}])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held = TaskContext.get().partitionId() << 32, {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            texts = batch.column("text").take(pa.array(np.flatnonzero(langs == lang)))
            for _, part in blocks(texts.to_pylist()):
                found = held.setdefault(lang, Occurrences())
                found.add(part)
                if found.size >= BLOCK_TEXT:
                    yield held.pop(lang).row(block, lang)
                    block += 1
    for lang, found in held.items():
        yield found.row(block, lang)
        block += 1


def _longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The key of each phrase that begins with one phrase and ends with the next."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + following)


class Relation:
    """A block's places, with the key of the phrase of any length that begins there."""

    def __init__(self, table: pa.Table):
        row = table.to_pylist()[0]
        self.block, self.lang = row["block"], row["lang"]
        self.places = np.frombuffer(pa.decompress(row["places"], row["n_places"] * 4, "zstd"), np.int32)
        self.words = row["words"].split(b"\n")
        text = np.frombuffer(b"\n" + row["words"] + b"\n", np.uint8)
        ends = np.flatnonzero(text == 10)
        lang = np.uint64(int.from_bytes(hashlib.blake2b(self.lang.encode(), digest_size=8).digest(), "little"))
        self.word_keys = np.append(np.uint64(0), mix(stretch_hashes(byte_values(text), ends[:-1] + 1, ends[1:]) ^ lang))

    def keys(self, size: int) -> np.ndarray:
        """Keys of phrases of ``size`` words.  Those across pieces match no counted phrase."""
        keys = self.word_keys[self.places]
        for _ in range(size - 1):
            keys = _longer(keys[:-1], keys[1:])
        return keys


def _match(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of every key among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _sorted_frequent(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = table.filter(pc.equal(table["size"], size)) if len(table) else table
    keys = joined(rows["keys"], np.uint64)
    order = np.argsort(keys)
    return keys[order], joined(rows["counts"], np.int64)[order], joined(rows["first"], bool)[order]


def _counted(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """Sorted keys and their counts, a row per part of the key space."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    cuts = np.append(first, len(keys))
    return pa.table([pa.array(part[first]), pa.array(np.full(len(first), block)), binaries(keys, cuts),
                     binaries(counts.astype(np.int32), cuts)], ["part", "block", "keys", "counts"])


def _count_words(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                relation = Relation(pa.table(batch.slice(i, 1)))
                counts = np.bincount(relation.places, minlength=len(relation.word_keys))[1:]
                if not counts.any():
                    continue
                order = np.argsort(relation.word_keys[1:])
                yield from _counted(relation.block, relation.word_keys[1:][order], counts[order], parts).to_batches()

    return run


def _extend(size: int, parts: int):
    """Count the phrases of ``size`` words whose parts of one word less are frequent."""
    def run(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
        if not len(occurrences) or not len(frequent):
            return _counted(0, np.empty(0, np.uint64), np.empty(0, np.int64), parts)
        relation = Relation(occurrences)
        keys = relation.keys(size - 1)
        at = np.flatnonzero(_match(keys, _sorted_frequent(frequent, size - 1)[0]) >= 0)
        at = at[:-1][np.diff(at) == 1]  # another one begins at the next place
        return _counted(relation.block, *np.unique(_longer(keys[at], keys[at + 1]), return_counts=True), parts)

    return run


def _frequent(size: int, min_count: int):
    """Add up the counts of a part's phrases, and tell each block which of its own are frequent."""
    def run(table: pa.Table) -> pa.Table:
        keys, counts = joined(table["keys"], np.uint64), joined(table["counts"], np.int32)
        held = np.array([len(k) // 8 for k in table["keys"].to_pylist()])
        block = np.repeat(np.array(table["block"]), held)
        order = np.lexsort((block, keys))
        keys, block = keys[order], block[order]
        first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        starts = np.flatnonzero(first)
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        totals = np.repeat(totals, np.diff(np.append(starts, len(keys))))
        kept = np.flatnonzero(totals >= min_count)
        kept = kept[np.argsort(block[kept], kind="stable")]
        begins = np.flatnonzero(np.append(True, np.diff(block[kept]) != 0)[:len(kept)])
        cuts = np.append(begins, len(kept))
        return pa.table([pa.array(block[kept][begins]), pa.array(np.full(len(begins), size, np.int32)),
                         binaries(keys[kept], cuts), binaries(totals[kept], cuts), binaries(first[kept], cuts)],
                        ["block", "size", "keys", "counts", "first"])

    return run


def _phrases(max_size: int):
    """The phrases that this block writes out, with the counts of the parts of every cut."""
    def run(occurrences: pa.Table, frequent: pa.Table) -> pa.Table:
        rows: dict[str, list] = {"lang": [], "phrase": [], "a": [], "cuts": []}
        if len(occurrences) and len(frequent):
            relation = Relation(occurrences)
            known = {size: _sorted_frequent(frequent, size) for size in range(1, max_size + 1)}
            at = {size: _match(relation.keys(size), known[size][0]) for size in known}
            for size in range(2, max_size + 1):
                _, counts, wanted = known[size]
                wanted = wanted.copy()
                if size < max_size:  # drop what a longer phrase always surrounds
                    longer = np.flatnonzero(at[size + 1] >= 0)
                    total = known[size + 1][1][at[size + 1][longer]]
                    for shift in (0, 1):
                        inner = at[size][longer + shift]
                        wanted[inner[counts[inner] == total]] = False
                place = np.empty(len(counts), np.int64)
                found = np.flatnonzero(at[size] >= 0)
                place[at[size][found]] = found
                for i in np.flatnonzero(wanted).tolist():
                    p = int(place[i])
                    rows["lang"].append(relation.lang)
                    rows["phrase"].append(b" ".join([relation.words[n - 1] for n in relation.places[p:p + size]]).decode())
                    rows["a"].append(int(counts[i]))
                    rows["cuts"].append([{"after": k, "l": int(known[k][1][at[k][p]]),
                                          "r": int(known[size - k][1][at[size - k][p + k]])} for k in range(1, size)])
        return pa.table(rows, pa.schema([
            ("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()),
            ("cuts", pa.list_(pa.struct([("after", pa.int32()), ("l", pa.int64()), ("r", pa.int64())])))]))

    return run


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for phrases of 2 to ``max_words`` words that a language's
    texts hold at least ``min_count`` times.

    Texts are lower-cased (A-Z only), cut into pieces at line ends and ``.,;:!?``, and those into
    words at spaces and tabs.  ``a`` counts the phrase, ``n`` all words of the language.  Cut after
    some of its words, a phrase has parts that occur ``l`` and ``r`` times and a score of
    1000 a n / (l r), rounded down.  The cut with the lowest score counts, the first of equal ones.
    A phrase that a longer one surrounds wherever it occurs is left out.

    A missing language counts as ``und``, a missing or empty text has no words, and repeated rows
    count each.
    """
    size = docs.agg(F.sum(F.octet_length(f"`{text_col}`"))).first()[0] or 0
    parts = 1 + size // PART_TEXT
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.col(f"`{text_col}`").cast("binary").alias("text"))
    relation = dealt(texts.mapInArrow(_occurrences, RELATION), parts, "block")
    counted = relation.mapInArrow(_count_words(parts), COUNTED)
    levels = []
    for n in range(1, max_words + 1):
        if n > 1:
            counted = (relation.groupBy("block").cogroup(levels[-1].groupBy("block"))
                       .applyInArrow(_extend(n, parts), COUNTED))
        frequent = counted.repartition(parts, "part").groupBy("part").applyInArrow(_frequent(n, min_count), FREQUENT)
        levels.append(dealt(frequent, parts, "block"))
    phrases = (relation.groupBy("block").cogroup(reduce(DataFrame.union, levels).groupBy("block"))
               .applyInArrow(_phrases(max_words), PHRASES))
    words = relation.groupBy("lang").agg(F.sum("n_words").alias("n"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n")}
    best = F.array_min(F.transform("cuts", lambda cut: F.struct(
        F.call_function("div", 1000 * exact["a"] * exact["n"],
                        cut["l"].cast("decimal(19,0)") * cut["r"].cast("decimal(19,0)")).alias("score"),
        cut["after"].alias("after"), cut["l"].alias("l"), cut["r"].alias("r"))))
    return (phrases.join(words, "lang").withColumn("best", best)
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def top_collocations(docs: DataFrame, k: int = 2000, **options) -> DataFrame:
    """The ``k`` best collocations of every language with their ``rank``: by score, then count,
    then phrase."""
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
