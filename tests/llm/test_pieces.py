"""Piece encoding against the sentencepiece library."""

import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from murmuration.llm import pieces, queries
from tests.llm.rows import documents, frame

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# made-up texts with runs of spaces, word marks, bytes without a piece and a very long word
ODD = ["", " ", "  a", "a  ", "a   b", "▁", "a▁▁b ▁", "\x00", "a\nb\t c", " x", "字漢 😀é",
       "<s> </s> <unk> <0x41>", "the" * 40_000, " " * 5_000 + "x", "a b " * 50_000]


def _check(got, rows):
    library = SentencePieceProcessor(model_file=MODEL)
    wanted = []
    for doc, text in rows:
        ids = library.encode(text or "", add_eos=True)
        wanted.append((doc, ids, library.decode(ids)))
    assert sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in got), key=repr) == sorted(wanted, key=repr)


def test_odd_texts(spark):
    rows = list(enumerate(ODD))
    _check(pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string")).collect(), rows)


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    _check(pieces.encode_pieces(frame(spark)).collect(), [r[:2] for r in documents()])
    assert pieces.encode_pieces(frame(spark, [])).count() == 0


def test_random_words(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("aeinrst  .é漢▁\n") for _ in range(rng.randrange(200)))) for i in range(500)]
    _check(pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string")).collect(), rows)


def test_query_digests(spark, tables):
    library = SentencePieceProcessor(model_file=MODEL)
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.piece_encoding(spark, tables).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_eos=True)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256(library.decode(ids).encode()).hexdigest())
