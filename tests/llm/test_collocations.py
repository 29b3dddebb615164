"""Collocations against a program that counts every phrase of every text."""

import random
import re
from collections import Counter

import pytest

from murmuration.llm import collocations as co
from tests.llm.rows import documents, frame


def brute_force(rows, min_count, k=2000, max_words=5):
    lower = {c: c + 32 for c in range(65, 91)}
    counts, n = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 100 * found[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n[lang] // (found[p[:c]] * found[p[c:]]), c, found[p[:c]], found[p[c:]])
                                     for c in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in
                enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("min_count", [1, 2, 30])
def test_odd_rows(spark, min_count):
    rows = [(r[1], r[2]) for r in documents()]
    assert _rows(co.top_collocations(frame(spark), min_count=min_count)) == brute_force(rows, min_count)
    assert co.top_collocations(frame(spark, [])).count() == 0


def test_many_blocks(spark, monkeypatch):
    rng = random.Random(2)
    words = ["a", "of", "the", "A", "été", "ÉTÉ", "red", "fox", "x.y", "new\tyork", "new york city", "so\nlong"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", "  ", " ", ", ", "\t"]) for _ in range(rng.choice([3, 80]))),
             rng.choice(["en", "fr", None])) for _ in range(400)]
    rows.append(("go " * 30_000, "en"))
    monkeypatch.setattr(co, "PART_TEXT", 5_000)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    assert _rows(co.top_collocations(docs, 50, min_count=5)) == brute_force(rows, 5, 50)


def test_whole_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    wanted = brute_force([tuple(r) for r in docs.select("text", "lang").collect()], 100)
    assert wanted and _rows(co.top_collocations(docs)) == wanted


def test_joining_moves_no_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(co, "PART_TEXT", 500_000)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    plan = co.collocations(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("FlatMapCoGroups")[1].split("BroadcastExchange")[0]
