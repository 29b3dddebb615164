"""Encoding texts with a SentencePiece vocabulary of the merge type, and decoding them.

A text's symbols merge pair by pair.  All adjacent pairs that form a piece of the vocabulary
wait in an agenda ordered by score, ties from left to right; taking the best one may add pairs
with its neighbours.  What no piece covers becomes bytes.

No piece has a word mark (U+2581, which stands for a space) after another character, so
nothing merges across the start of a word, and words can be encoded one by one and remembered.
The words that are new in an Arrow batch are compared with what the sentencepiece library
makes of them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
HELD_WORDS = 500_000
HELD_TEXTS = 500
SCHEMA = "doc_id long, ids array<int>, decoded string"


class PieceTokenizer:
    """Encodes and decodes texts, remembering the words seen last."""

    # a word begins at a mark that follows another character
    _cut = re.compile(f"(?<=[^{MARK}]){MARK}")

    def __init__(self, model_path: str):
        self._library = SentencePieceProcessor(model_file=model_path)
        model = self._library
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._ids = {model.id_to_piece(i): i for i in ids}
        self._order = {piece: -model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._texts = {i: piece.replace(MARK, " ").encode() for piece, i in self._ids.items()}
        self._texts.update({i: bytes([b]) for b, i in enumerate(self._bytes)})
        if any(MARK in piece.lstrip(MARK) for piece in self._ids) or model.encode(" a") == model.encode("a"):
            raise ValueError("the vocabulary joins words or changes spaces")
        self._known: dict[str, tuple[bytes, bytes]] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of a word with its marks, by merging the best pair first."""
        order, parts, n = self._order, list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(order[pair], i, pair) for i in range(n - 1) if (pair := parts[i] + parts[i + 1]) in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != pair:
                continue  # one of the two has merged with another neighbour
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (wider := pair + parts[k]) in order:
                    heappush(agenda, (order[wider], i, wider))
            h = before[i]
            if h >= 0 and (wider := parts[h] + pair) in order:
                heappush(agenda, (order[wider], h, wider))
        ids: list[int] = []
        for part in filter(None, parts):
            if part in self._ids:
                ids.append(self._ids[part])
            else:
                ids.extend(self._bytes[b] for b in part.encode())
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of a word's ids, with a space for every mark."""
        return b"".join([self._texts[i] for i in ids])

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self._library.encode(words)):
            own = self.merge(MARK + word)
            if word and own != ids:  # the library gives an empty text no mark
                raise ValueError(f"the library encodes {word[:100]!r} differently")
            self._known[word] = array("i", own).tobytes(), self.decode(own)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of every text (32-bit integers), and the text they decode to."""
        if len(self._known) > HELD_WORDS:
            self._known.clear()
        known, cut = self._known, []
        new: set[str] = set()
        for text in texts:
            simple = MARK not in text and "  " not in text and text[:1] != " "
            cut.append(text.split(" ") if simple else self._cut.split(text.replace(" ", MARK)))
            new.update(cut[-1])
        new.difference_update(known)
        self._learn(list(new))
        for text, words in zip(texts, cut):
            found = [known[word] for word in words] if text else []
            # the first mark is not part of the text
            yield b"".join([ids for ids, _ in found]), b"".join([decoded for _, decoded in found])[1:]


@lru_cache(maxsize=1)
def _tokenizer(model_path: str) -> PieceTokenizer:
    """One for all tasks of a Python worker, which thus share the words it remembers."""
    return PieceTokenizer(model_path)


def _run(model_path: str, end_id: int):
    end = array("i", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model_path)
        for batch in batches:
            for a in range(0, len(batch), HELD_TEXTS):
                part = batch.slice(a, HELD_TEXTS)
                found = list(tokenizer.encode([text or "" for text in part.column(1).to_pylist()]))
                ids = [i + end for i, _ in found]
                offsets = np.cumsum([0, *[len(i) // 4 for i in ids]])
                values = pa.array(np.frombuffer(b"".join(ids), "i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                     pa.array([text.decode() for _, text in found], pa.string())], ["doc_id", "ids", "decoded"])

    return run


def encode_pieces(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = 2) -> DataFrame:
    """``doc_id, ids, decoded``: the piece ids of every text followed by ``end_id``, and the text
    that they decode to.

    The vocabulary must be of the merge type and leave texts as they are.  A null or empty text
    is the end id alone and decodes to an empty text; a null id stays null, and repeated rows are
    encoded each.  Texts stay whole, however long.

    ``model_path`` is by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(_run(path, end_id), SCHEMA)
