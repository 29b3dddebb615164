"""Ranked search against a program that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from murmuration.llm import search
from tests.llm.rows import documents, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = {c: c + 32 for c in range(65, 91)}
    return TERM.findall((text or "").translate(lower))


def brute_force(docs, items, k=20):
    held = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts in held:
            m = 100 - 25 + (25 * sum(counts.values()) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text) if t in counts)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -minus) for rank, (minus, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


ITEMS = [(1, "the river near the house, the RIVER"), (2, None), (3, ""), (4, "nothing-here zzz"), (5, "été go ab123 word"),
         (5, "stone"), (None, "light of a tree")]


def test_odd_rows(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for k in (1, 3, 20):
        assert _rows(search.best_documents(frame(spark), items, k)) == brute_force([r[:2] for r in documents()], ITEMS, k)
    assert search.best_documents(frame(spark, []), items).count() == 0
    assert search.best_documents(frame(spark), items.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_many_documents_with_ties(spark, monkeypatch, partitions):
    monkeypatch.setattr(search, "HELD_DOCS", 50)
    monkeypatch.setattr(search, "QUERY_TERMS", 30)  # several blocks of items
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(5000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 400])))) for i in range(600)]
    docs += [(1000 + i, text) for i, text in docs[:100]] + [(5000, " ".join(words) * 20)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(9)]
    got = search.best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert _rows(got) == brute_force(docs, items)


def test_whole_tables(spark, tables):
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    wanted = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert _rows(search.best_documents(docs, items)) == wanted
