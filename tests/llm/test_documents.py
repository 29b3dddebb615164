"""Near duplicates, language, quality, benchmark matches and packing on small documents."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from murmuration.llm import decontamination, language, packing, quality, simhash
from tests.llm.rows import SCHEMA, documents, frame


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """The smallest key of each key's component, by comparing all pairs."""
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(spark):
    prints = {r[0]: slow_fingerprint(r[1]) for r in documents() if r[0] is not None}
    root = components(prints, 4)
    got = simhash.near_duplicates(frame(spark)).collect()
    assert len(got) == len(documents())
    for r in got:
        if r.doc_id is not None:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], root[r.doc_id])


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 40)  # large groups meet in parts
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 9))) for _ in range(150)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 4 for r in links)
    root = {p: p for p in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in links:
        root[find(r.a)] = find(r.b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                assert find(a) == find(b)


def edits(pattern, text):
    """Fewest edits between the pattern and any stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i] + [0] * len(text)
        for j, t in enumerate(text, 1):
            row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (p != t))
    return min(row)


def test_benchmark_matches(spark):
    rng = random.Random(5)
    items = [(i, "".join(rng.choice("abcde fgh") for _ in range(60)).strip()) for i in range(4)]
    rows = []
    for doc in range(60):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        rows.append((doc, "so  it\nGoes " + "".join(text).upper() + " and on", *["x"] * 2, 1, "r", "n", 0))
    rows.append((99, None, None, None, None, None, None, None))
    expected = set()
    for doc, text, *_ in rows:
        for item, pattern in items:
            pattern = decontamination.normalized(pattern)
            n = edits(pattern, decontamination.normalized(text))
            if n <= int(0.1 * len(pattern)):
                expected.add((doc, item, n))
    benchmark = spark.createDataFrame([*items, (8, None), (9, " ")], "item_id long, text string")
    got = decontamination.benchmark_matches(frame(spark, rows), benchmark, error_rate=0.1, block_chars=100).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in got} == expected
    assert len(got) == len(expected) > 20


def test_packing_is_gapless_and_keeps_every_token(spark):
    capacity = packing.Capacity(tokens=64, documents=3, attention=3000)
    rows = documents() + [(50, "a  b   c \n\n d <|endoftext|> e", *[None] * 6)]
    got = packing.pack_documents(frame(spark, rows).coalesce(1), capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got)
    expected = Counter()
    for doc, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        size = int(3000 ** 0.5)
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        expected.update((doc, k, a, np.array(ids[a:b], "<u4").tobytes())
                        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])))
    assert pieces == expected
    for sequence in {r.sequence_id for r in got}:
        own = sorted((r.offset, r.length) for r in got if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64 and len(own) <= 3 and sum(n * n for _, n in own) <= 3000


def test_few_sequences_however_the_table_is_cut(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    one, many = (packing.pack_documents(docs.repartition(n, "doc_id")).select("sequence_id").distinct().count()
                 for n in (1, 64))
    assert many <= 1.01 * one
    empty = spark.range(1024).selectExpr("id as doc_id", "'' as text")
    assert packing.pack_documents(empty).select("sequence_id").distinct().count() == 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_needs_few_sequences(rule):
    lengths = np.random.default_rng(1).integers(1, 1025, 3000)
    sequence = packing.best_fit(lengths, packing.Capacity(), rule=rule)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.08 * lengths.sum() / 1024


def test_language_of_mixed_text(spark):
    rng = random.Random(2)
    vocabulary = {"en": "the and which river with thing light shall", "es": "el los una ciudad pero cuando noche que",
                  "ru": "это река который город ночь свет когда"}
    rows = [(i, " ".join(rng.choice(v.split()) for _ in range(60)), lang, "d", 1, "r", "n", 0)
            for i, (lang, v) in enumerate(list(vocabulary.items()) * 10)]
    model = language.train(frame(spark, rows))
    mixed = rows[0][1] + " " + rows[1][1] + " " + rows[1][1]
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 ###"), (5, rows[2][1])]
    got = {r.doc_id: r for r in language.identify(frame(spark, [(*o, *[None] * 6) for o in odd]), model).collect()}
    assert [(s.lang, s.first_word, s.n_words) for s in got[1].spans] == [("en", 0, 60), ("es", 60, 120)]
    assert (got[1].lang_pred, round(got[1].score, 3)) == ("es", 0.667)
    assert {got[i].lang_pred for i in (2, 3, 4)} == {"und"} and got[5].lang_pred == "ru"


def test_hundreds_of_languages(spark):
    # made-up languages of three words each
    rng = random.Random(8)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3)] for i in range(300)}
    rows = [(i, " ".join(rng.choices(own, k=40)), lang) for i, (lang, own) in enumerate(words.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs), keep=("lang",))
    assert found.where("lang = lang_pred").count() == 300


def test_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    sizes, penalty = [0, 1, 5, 3, 6], 1.5
    scores = rng.normal(size=(sum(sizes), 3)).astype(np.float32)
    first = np.cumsum([0, *sizes])
    path = language.best_path(scores, first, penalty)

    def value(own, part):
        return sum(own[i, lang] for i, lang in enumerate(part)) - penalty * sum(a != b for a, b in itertools.pairwise(part))

    for a, b in itertools.pairwise(first):
        if b > a:
            best = max(value(scores[a:b], part) for part in itertools.product(range(3), repeat=b - a))
            assert value(scores[a:b], path[a:b]) == pytest.approx(best, abs=1e-5)


def test_language_on_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = language.train(docs.where("doc_id % 4 != 1"))
    found = language.identify(docs.where("doc_id % 4 = 1"), model, keep=("lang",))
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_quality_separates_junk_from_prose(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = quality.judge(docs, quality.learn_references(docs)).join(labels, "doc_id").where("not base_failed")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg({"kept": "count"}).join(
        judged.where("kept").groupBy("quality").count(), "quality", "left")
        .selectExpr("quality", "coalesce(count, 0) / `count(kept)` as share").collect()}
    assert shares[1] > 0.98 and shares[0] < 0.7


def test_references_do_not_depend_on_the_partitioning(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    one, many = (quality.learn_references(docs.repartition(n, "doc_id")) for n in (1, 64))
    counts = {}
    for _, text, lang in docs.collect():
        counts.setdefault(lang, Counter()).update(w.strip(b".,;:!?'\"()-") for w in (text or "").encode().lower().split())
    for a, b in zip(one, many, strict=True):
        wanted = sorted(((-n, w) for w, n in counts[a.lang].items()))[:50]
        assert a.words == b.words == [w for _, w in wanted if w]
        assert np.array_equal(a.shares, b.shares) and np.array_equal(a.classes, b.classes)
        assert a.shares[0] == pytest.approx(counts[a.lang][a.words[0]] / counts[a.lang].total())


def test_quality_counts_equal_plain_ones(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    rows = dict(docs.select("doc_id", "text").collect()) | {r[0]: r[1] for r in documents() if r[0] in (5, 6, 7, 12, 13)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    for r in quality.judge(docs, []).collect():
        text = rows[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed, not failed)


def test_distance_of_distributions():
    assert quality.divergence(np.array([[2, 2], [4, 0], [0, 4]]), np.array([0.5, 0.5])).round(3).tolist() == [0, 0.558, 0.558]
    assert quality.divergence(np.array([[5, 0]]), np.array([0.0, 1.0])).tolist() == [1]


def test_quality_of_odd_rows(spark):
    got = quality.judge(frame(spark), quality.learn_references(frame(spark)), keep=("doc_id", "rest", "n_words")).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(documents())
    assert by_id[5].n_words == 0 and by_id[5].base_failed and not by_id[5].kept
    assert by_id[12].n_repeat_words == by_id[12].n_words == 150 and by_id[10].n_symbols == 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).collect() == []
    assert packing.pack_documents(none).collect() == []
    assert quality.judge(none, quality.learn_references(none)).collect() == []
    assert language.identify(none, language.train(none)).collect() == []
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_matches(frame(spark), items).collect() == []
