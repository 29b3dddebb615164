"""Small made-up documents with nulls, repeats, blanks, ties and columns named like internals."""

import random

SCHEMA = "doc_id long, text string, lang string, doc string, bucket int, rest string, n_words string, drop int"


def documents():
    rng = random.Random(7)
    words = ["the", "and", "tree", "river", "stone", "of", "to", "light", "été", "a", "house", "near"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [
        " ".join(rng.choice(words) for _ in range(80)),
        f"Start here.\n{passage}\nsame closing line\nx",
        f"Another start, {passage}  and more\n  SAME closing line \n\nx",
        f"Start here.\n{passage}\nsame closing line\nx",
        None, "", " \n\t", "été", "... 123 ###", "word",
        "go " * 150, "ab" * 4000 + " " + "ab" * 200,
        passage[30:260] + " tail " + passage,
    ]
    ids = [4, 9, 2, 30, 5, 6, 7, 8, 10, 11, 12, 13, 14]
    rows = [(i, t, "en" if i % 2 else None, "doc", 1, "rest", "n", 0) for i, t in zip(ids, texts)]
    return rows + [rows[1], (None, texts[0], "fr", None, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
