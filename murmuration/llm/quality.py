"""Quality rules: counts per text, and how far a text diverges from ordinary language.

Each language has two reference histograms, learned from the labelled documents: classes of
characters, and its common words.  A text whose histograms lie too far from those of every
language, by Jensen-Shannon distance, is rejected.  Short texts have noisy histograms, so
each comparison needs a least number of characters or words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.llm.scan import Block, blocks, carried_schema, carry, stretch_hashes
from murmuration.operators.ranking import top_k_per_group

SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other")
COMMON_WORDS = 50
HELD_WORDS = 2_000_000

MADE = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
        "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "char_distance": "double",
        "word_distance": "double"}

_CLASS = np.full(256, len(CLASSES) - 2, np.uint8)
for _i, _chars in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:!?'\"()-"]):
    _CLASS[list(_chars)] = _i
_CLASS[128:] = len(CLASSES) - 1
_CLASS[128:192] = len(CLASSES)  # later bytes of a character
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_TRIM = b".,;:!?'\"()-"


@dataclass(frozen=True)
class Rules:
    min_words: int = 20
    repeat_window: int = 8
    most_repeated_percent: int = 30
    min_chars: int = 200
    min_histogram_words: int = 50
    most_char_distance: float = 0.3
    most_word_distance: float = 0.45


@dataclass(frozen=True)
class Reference:
    """What is ordinary in one language: shares of the classes, and of the common words."""
    lang: str
    classes: np.ndarray
    words: list[bytes]
    shares: np.ndarray


def _class_counts(block: Block) -> np.ndarray:
    sizes = np.array([len(t) + 1 for t in block.texts])
    text = np.repeat(np.arange(len(sizes)), sizes)
    width = len(CLASSES) + 1
    counts = np.bincount(text * width + _CLASS[block.data[1:]], minlength=len(sizes) * width)
    counts = counts.reshape(-1, width)[:, :-1]
    counts[:, CLASSES.index("space")] -= 1  # the newline between texts
    return counts


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = {}
    classes: dict[str, np.ndarray] = {}

    def rows():
        for lang, counter in words.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(counter) + 1)), pa.array(["word"] * len(counter) + ["total"]),
                 pa.array([*counter, b""], pa.binary()), pa.array([*counter.values(), counter.total()], pa.int64())],
                ["lang", "kind", "item", "n"])
        words.clear()

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, texts in blocks(batch.column(1).to_pylist()):
            for i, counts in enumerate(_class_counts(Block(texts))):
                lang = langs[first + i]
                classes[lang] = classes.get(lang, 0) + counts
                words.setdefault(lang, Counter()).update(w.strip(_TRIM) for w in texts[i].lower().split())
            if sum(map(len, words.values())) > HELD_WORDS:
                yield from rows()
    yield from rows()
    for lang, counts in classes.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(CLASSES)), pa.array(["class"] * len(CLASSES)),
             pa.array([c.encode() for c in CLASSES], pa.binary()), pa.array(counts)],
            ["lang", "kind", "item", "n"])


def learn_references(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                     common_words: int = COMMON_WORDS) -> list[Reference]:
    """The references of all languages, from every row with a language and a text.

    A language's common words are its most frequent ones; of equally frequent ones, the first.
    """
    texts = labelled.select(F.col(lang_col).cast("string").alias("lang"),
                            F.col(text_col).cast("binary").alias("text")).dropna()
    counts = (texts.mapInArrow(_gather, "lang string, kind string, item binary, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    top = top_k_per_group(counts, ["lang", "kind"], [F.col("n").desc(), F.col("item").asc()],
                          max(common_words, len(CLASSES)))
    found: dict[tuple, dict[bytes, int]] = {}
    for r in top.orderBy("rank").collect():  # at most ``common_words`` rows a language
        found.setdefault((r["lang"], r["kind"]), {})[bytes(r["item"])] = r["n"]
    out = []
    for lang in sorted({lang for lang, _ in found}):
        classes = np.array([found[lang, "class"].get(c.encode(), 0) for c in CLASSES], float)
        words = {w: n for w, n in list(found.get((lang, "word"), {}).items())[:common_words] if w}
        shares = np.array(list(words.values())) / max(1, found[lang, "total"][b""])
        if classes.sum():
            out.append(Reference(lang, classes / classes.sum(), list(words), np.append(shares, 1 - shares.sum())))
    return out


def divergence(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every row of counts to a reference distribution."""
    p = histograms / np.maximum(1, histograms.sum(axis=1, keepdims=True))
    middle = (p + reference) / 2

    def relative(a):
        return np.sum(np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0), axis=1)

    return np.sqrt(np.clip((relative(p) + relative(np.broadcast_to(reference, p.shape))) / 2, 0, 1))


def _repeated_words(block: Block, width: int) -> np.ndarray:
    """How many words of each text lie in windows that it holds more than once."""
    hashes = block.word_hashes()
    starts = np.arange(max(0, len(hashes) - width + 1))
    text = np.repeat(np.arange(len(block.texts)), block.word_counts)
    starts = starts[text[starts] == text[starts + width - 1]]
    keys = stretch_hashes(hashes, starts, starts + width) + text[starts].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts[repeated], 1)
    np.add.at(edges, starts[repeated] + width, -1)
    covered = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))
    return covered[block.first_word[1:]] - covered[block.first_word[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _nearest(block: Block, references: list[Reference], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least distance of each text to any language, by classes and by words."""
    words = [Counter(w.strip(_TRIM) for w in t.lower().split()) for t in block.texts]
    by_class, by_word = np.ones((2, len(block.texts)))
    for ref in references:
        counts = np.array([[c[w] for w in ref.words] for c in words], float).reshape(len(words), -1)
        rest = block.word_counts - counts.sum(axis=1)
        by_word = np.minimum(by_word, divergence(np.column_stack([counts, rest]), ref.shares))
        by_class = np.minimum(by_class, divergence(classes, ref.classes))
    return by_class, by_word


def _judge(references: list[Reference], rules: Rules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, texts in blocks(batch.column("text").to_pylist()):
                block = Block(texts)
                classes = _class_counts(block)
                n_words, word_chars = block.word_counts, classes.sum(axis=1) - classes[:, CLASSES.index("space")]
                totals = np.append(0, np.cumsum(_SYMBOL[block.data]))
                ends = block.text_starts + [len(t) for t in texts]
                repeated = _repeated_words(block, rules.repeat_window)
                failed = (n_words < rules.min_words) | (100 * repeated > rules.most_repeated_percent * n_words)
                by_class, by_word = _nearest(block, references, classes)
                strange = (((word_chars >= rules.min_chars) & (by_class > rules.most_char_distance))
                           | ((n_words >= rules.min_histogram_words) & (by_word > rules.most_word_distance)))
                strange &= bool(references)
                parts.append([n_words, word_chars, totals[ends] - totals[block.text_starts],
                              np.array([_repeated_lines(t) for t in texts]), repeated, failed, ~failed & ~strange,
                              by_class, by_word])
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0)] * 9
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["rest", *MADE])

    return run


def judge(docs: DataFrame, references: list[Reference], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
          rules: Rules = Rules()) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Words are separated by ASCII white space.  A null text counts as an empty one, which
    fails; without references only the base rules decide.  Repeated rows are judged alike.

    Returns the columns ``keep`` (one called like a result is left out) and n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    windows found more than once), base_failed, kept, and the distances to the nearest
    language, char_distance and word_distance.
    """
    texts = carry(docs, text_col, [c for c in keep if c not in MADE])
    schema = carried_schema(texts, ", ".join(f"{name} {kind}" for name, kind in MADE.items()))
    return texts.mapInArrow(_judge(references, rules), schema).select("rest.*", *MADE)
