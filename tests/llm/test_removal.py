"""Repeated lines, passages and byte strings against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.llm import lines, passages, repeats, suffixes
from murmuration.llm.lines import drop_repeated_lines
from murmuration.llm.passages import drop_repeated_passages
from murmuration.llm.suffixes import drop_repeated_strings, earlier_places
from tests.llm.rows import SCHEMA, documents, frame

LAST = float("inf")


def without_earlier(rows, symbols_of, window):
    """What is left of each row once every window that also starts earlier is gone."""
    first = {}
    for doc, symbols in ((LAST if d is None else d, symbols_of(t)) for d, t in rows):
        for i in range(len(symbols) - window + 1):
            key = tuple(symbols[i:i + window])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for d, t in rows:
        doc, symbols = LAST if d is None else d, symbols_of(t)
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            if first[tuple(symbols[i:i + window])] < (doc, i):
                gone[i:i + window] = [True] * window
        out.append((d, [s for s, g in zip(symbols, gone) if not g], sum(gone)))
    return out


def ordered(rows):
    return sorted(rows, key=repr)


def test_passages(spark):
    expected = without_earlier([r[:2] for r in documents()], lambda t: (t or "").encode().split(), 20)
    got = drop_repeated_passages(frame(spark)).collect()
    assert ordered((r.doc_id, bytes(r.text), r.n_removed) for r in got) == ordered(
        (d, b" ".join(kept), n) for d, kept, n in expected)
    assert sum(r.n_removed for r in got) > 100


def around_a_common_line(n, words=18):
    """Made-up texts that hold one line of so many words, each in surroundings of its own."""
    rng = random.Random(11)
    line = " ".join(f"common{i}" for i in range(words))

    def own():
        return " ".join(f"w{rng.getrandbits(40)}" for _ in range(30))

    return [(i, f"{own()} {line} {own()}") for i in range(n)]


def test_windows_around_a_common_line_go_to_many_shards(spark):
    texts = repeats.identified(spark.createDataFrame(around_a_common_line(300), "doc_id long, text string"),
                               "doc_id", "text")
    sketch = repeats.RepeatSketch(texts, lambda block: passages._placed(block, 20, 10))
    rows = texts.mapInArrow(passages._candidates(sketch, 20, 10, 16),
                            "shard int, keys binary, docs binary, starts binary, lengths binary")
    sizes = Counter()
    for r in rows.where("keys is not null").collect():
        sizes[r.shard] += len(r.keys) // 16
    assert sizes.total() > 300 and max(sizes.values()) < 0.2 * sizes.total()


def test_byte_strings(spark):
    expected = without_earlier([r[:2] for r in documents()], lambda t: (t or "").encode(), 100)
    got = drop_repeated_strings(frame(spark)).collect()
    assert ordered((r.doc_id, bytes(r.text), r.n_removed) for r in got) == ordered(
        (d, bytes(kept), n) for d, kept, n in expected)
    assert max(r.n_spans for r in got) >= 1


def test_byte_strings_around_common_anchors(spark):
    rows = documents() + [(100 + i, t, *[None] * 6) for i, t in around_a_common_line(40)]
    expected = without_earlier([r[:2] for r in rows], lambda t: (t or "").encode(), 100)
    got = drop_repeated_strings(frame(spark, rows), common=20).collect()
    assert ordered((r.doc_id, bytes(r.text), r.n_removed) for r in got) == ordered(
        (d, bytes(kept), n) for d, kept, n in expected)


def test_segments_that_meet_stay_few_per_anchor(spark):
    texts = repeats.identified(spark.createDataFrame(around_a_common_line(300), "doc_id long, text string"),
                               "doc_id", "text")
    sketch = repeats.RepeatSketch(texts, suffixes._placed(100, 24), 50)
    anchors = Counter()
    for r in texts.mapInArrow(suffixes._segments(sketch, 100, 24, 16), suffixes.SCHEMA).where("text is not null").collect():
        anchors.update(np.frombuffer(r.keys, np.uint64)[::2].tolist())
    assert max(anchors.values(), default=0) < 50


def test_equal_keys_are_found_among_others_of_the_same_anchor():
    keys = np.array([[1, 5], [1, 6], [1, 5], [1, 6]], np.uint64)
    assert passages.firsts(keys, np.arange(4), np.zeros(4, np.int64)).tolist() == [0, 1, 0, 1]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcd", bytes(range(256))])
def test_earlier_places_against_a_dictionary(alphabet):
    rng = random.Random(len(alphabet))
    for window in (2, 3, 5, 9) * 10:
        strings = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 6))]
        strings.append(strings[0][3:] + b"b" + strings[0])
        first, expected = {}, []
        for s in strings:
            for i in range(len(s) + 1):
                key = s[i:i + window]
                expected.append(first.setdefault(key, len(expected)) if len(key) == window else -1)
        assert earlier_places(strings, window).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"filter_bits": 64, "part_text": 500}])
def test_lines(spark, sizes):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))

    holders = {}
    for doc, text, *_ in documents():
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    expected = []
    for doc, text, *_ in documents():
        own = (text or "").split("\n")
        kept = [x for x in own if doc is None or min(holders.get(key(x), {doc})) == doc]
        expected.append((doc, None if text is None else "\n".join(kept), len(own), len(own) - len(kept), "rest"))
    got = drop_repeated_lines(frame(spark), **sizes)
    assert got.columns == [*frame(spark).columns, "n_lines", "n_dropped"]
    assert ordered((r.doc_id, r.text, r.n_lines, r.n_dropped, r.rest or "rest") for r in got.collect()) == ordered(expected)
    assert sum(e[3] for e in expected) > 3


def test_few_lines_are_suspected_however_many_there_are(spark):
    """Small filters grow in number with the text; a line held everywhere is sent once per block."""
    rows = [(i, f"common line\n{i:012d}\nrepeated {i // 2:09d}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc long, text string").select("doc", F.col("text").cast("binary")).repartition(4)
    for n in (1000, 4000):
        parts = n // 100
        held = docs.where(F.col("doc") < n).mapInArrow(lines._blocks(10), lines.BLOCKS).cache()
        suspected = (held.mapInArrow(lines._send_bits(parts, 1 << 12), lines.SENT).groupBy("part")
                     .applyInArrow(lines._suspect(1 << 12), lines.SUSPECTED))
        sent = (held.groupBy("block").cogroup(suspected.groupBy("block"))
                .applyInArrow(lines._send_suspects(parts), lines.HELD).collect())
        assert n / 2 < sum(len(r["lines"]) // 8 for r in sent) < 1.2 * n + 8


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_passages, drop_repeated_strings])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
