"""Language identification with spans for mixed texts.

Every word gets a score per language from three-byte sequences.  The scripts of its letters
narrow the languages that come into question.  A Viterbi pass with a penalty for switching
then finds the best sequence of languages, whose runs are the labelled spans.

The model is learned from labelled documents: sequence counts per language, hashed into a
table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.llm.scan import Block, blocks, carried_schema, carry

CELLS = 1 << 16
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -50.0
SCRIPT_SHARE = 0.001
UNKNOWN = "und"
BLOCK_BYTES = 4 << 20

# Scripts by code point range.  The ranges begin and end where the first byte of UTF-8 changes.
SCRIPTS = [
    ("latin", 0x0041, 0x005A), ("latin", 0x0061, 0x007A), ("latin", 0x00C0, 0x027F),
    ("greek", 0x0380, 0x03FF), ("cyrillic", 0x0400, 0x053F), ("hebrew", 0x05C0, 0x05FF),
    ("arabic", 0x0600, 0x077F), ("indic", 0x0800, 0x0FFF), ("kana", 0x3000, 0x3FFF),
    ("han", 0x4000, 0x9FFF), ("hangul", 0xA000, 0xD7FF),
]
_NAMES = sorted({name for name, _, _ in SCRIPTS})
_SCRIPT_BIT = np.zeros(256, np.uint16)
for _name, _first, _last in SCRIPTS:
    _SCRIPT_BIT[chr(_first).encode()[0]:chr(_last).encode()[0] + 1] |= 1 << _NAMES.index(_name)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _word_cells(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table cell that ends at every byte, whether it counts, and each word's scripts."""
    data = _LOWER[block.data]
    code = np.zeros(len(data), np.uint32)
    code[2:] = data[2:] | data[1:-1] << 8 | data[:-2] << 16
    cells = (code * np.uint32(2654435761)) >> np.uint32(16)
    letters = _SCRIPT_BIT[block.data]
    scripts = (np.bitwise_or.reduceat(letters, block.word_starts) if len(block.word_starts)
               else np.empty(0, np.uint16))
    return cells, (letters > 0) | (block.data >= 128), scripts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cell counts per language of a task; the scripts follow after the last cell."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, texts in blocks(batch.column(1).to_pylist(), BLOCK_BYTES):
            own = np.array(langs[first:first + len(texts)])
            for lang in set(own.tolist()):
                block = Block([texts[i] for i in np.flatnonzero(own == lang)])
                cells, counted, scripts = _word_cells(block)
                total = counts.setdefault(lang, np.zeros(CELLS + len(_NAMES), np.int64))
                total[:CELLS] += np.bincount(cells[counted], minlength=CELLS)
                total[CELLS:] += [int((scripts >> i & 1).sum()) for i in range(len(_NAMES))]
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)),
                                          pa.array(total[at])], ["lang", "cell", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by cell and language, and the scripts each language uses."""
    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray

    def word_scores(self, block: Block) -> np.ndarray:
        """A row per word: the score of every language."""
        cells, counted, scripts = _word_cells(block)
        out = np.empty((len(block.word_starts), len(self.languages)), np.float32)
        known = (scripts[:, None] & self.scripts) > 0
        narrowed = known.any(axis=1)
        for i in range(len(self.languages)):
            scores = np.where(counted, self.scores[i][cells], np.float32(0))
            out[:, i] = np.add.reduceat(scores, block.word_starts) if len(out) else 0
            out[narrowed & ~known[:, i], i] += OTHER_SCRIPT
        out -= out.max(axis=1, keepdims=True, initial=-np.inf) if len(out) else 0
        return out


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all rows with a language and a text.

    What reaches the driver is one table of fixed size per language.
    """
    texts = (labelled.select(F.col(lang_col).cast("string").alias("lang"),
                             F.col(text_col).cast("binary").alias("text")).dropna())
    rows = (texts.mapInArrow(_count, "lang string, cell int, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), CELLS + len(_NAMES)))
    counts[np.searchsorted(languages, rows["lang"]), rows["cell"]] = rows["n"]
    cells, scripts = counts[:, :CELLS] + 0.5, counts[:, CELLS:]
    used = scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
    bits = (used & (scripts > 0)) @ (1 << np.arange(len(_NAMES)))
    return LanguageModel(languages, np.log(cells / cells.sum(axis=1, keepdims=True)).astype(np.float32),
                         bits.astype(np.uint16))


def best_path(scores: np.ndarray, first_word: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on the best path of each text.

    All texts of a block advance together, the longest first, one word at a time.
    """
    counts = np.diff(first_word)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first_word[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    path = np.zeros(len(scores), np.int32)
    stayed = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int32)  # the language to come from when switching
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, now = starts[:n] + t, total[:n]
        top = now.argmax(axis=1)
        switched = np.take_along_axis(now, top[:, None], 1) - penalty
        best[at], stayed[at] = top, now >= switched
        np.maximum(now, switched, out=now)
        now += scores[at]
    last = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, now = starts[:n] + t, last[:n]
        path[at] = now
        last[:n] = np.where(stayed[at, now], now, best[at])
    return path


def _label(model, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value.languages
        limit = BLOCK_BYTES * 8 // max(8, len(languages))  # a block has a score per word and language
        for batch in batches:
            preds, shares, spans = [], [], []
            for _, texts in blocks(batch.column("text").to_pylist(), limit):
                block = Block(texts)
                path = (best_path(model.value.word_scores(block), block.first_word, penalty) if languages
                        else np.zeros(len(block.word_starts), np.int32))
                for i, text in enumerate(texts):
                    own = path[block.first_word[i]:block.first_word[i + 1]]
                    if not languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                        preds.append(UNKNOWN), shares.append(0.0), spans.append([])
                        continue
                    words = np.bincount(own, minlength=len(languages))
                    cuts = np.flatnonzero(np.diff(own)) + 1
                    begins = [0, *cuts.tolist()]
                    preds.append(languages[int(words.argmax())])
                    shares.append(float(words.max() / len(own)))
                    spans.append([{"lang": languages[own[a]], "first_word": a, "n_words": b - a}
                                  for a, b in zip(begins, [*begins[1:], len(own)])])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), pa.array(preds, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, kind)], ["rest", "lang_pred", "score", "spans"])

    return run


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, so that a language can be told at all; false for a null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label every text with its main language and its spans.

    Only the text is looked at.  A null text, or one without a letter, is ``und`` with score
    0 and no spans, as is every text if the model has learned no language.

    Returns the columns ``keep`` (one called like a result is left out), lang_pred, score (the share of words in that language) and
    spans (array of lang, first_word and n_words).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
    columns = [c for c in keep if c not in ("lang_pred", "score", "spans")]
    texts = carry(docs, text_col, columns)
    return (texts.mapInArrow(_label(shared, penalty), carried_schema(texts, made))
            .select("rest.*", "lang_pred", "score", "spans"))
