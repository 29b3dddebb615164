"""Word, character and hashtag rules on hand-made texts."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmuration.functions.hashing import term_feature
from murmuration.functions.text import (char_count, code_point_units, code_points, hashtags,
                                        tokens, word_count)

# made-up post texts with their expected words, counts and hashtags
CASES = [
    ("a b", ["a", "b"], 2, 3, []),
    ("a  b", ["a", "", "b"], 3, 4, []),
    (" a", ["", "a"], 2, 2, []),
    ("a b  ", ["a", "b"], 2, 5, []),
    ("", [""], 1, 1, []),
    ("   ", [], 0, 3, []),
    ("a\tb\n#c", ["a\tb\n#c"], 1, 6, []),
    ("hi 😀", ["hi", "😀"], 2, 5, []),
    ("#A #a, # x#y", ["#A", "#a,", "#", "x#y"], 4, 12, ["#A", "#a,", "#"]),
    ("é  x", ["é", " x"], 2, 5, []),
]


def java_split_space(text):
    """String.split(" ") of a JVM string: trailing empty pieces dropped."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_units(text):
    return 1 if text == "" else len(text.encode("utf-16-be")) // 2


def test_golden_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "text string")
    got = {r["text"]: r for r in df.select(
        "text", tokens("text").alias("t"), word_count("text").alias("w"),
        char_count("text").alias("c"), hashtags("text").alias("h")).collect()}
    for text, toks, words, chars, tags in CASES:
        r = got[text]
        assert r["t"] == toks and r["w"] == words and r["c"] == chars and r["h"] == tags, text
    assert got[None]["t"] is None and got[None]["w"] is None and got[None]["c"] is None
    assert got[None]["h"] == []


def test_batch_of_two_averages(spark):
    df = spark.createDataFrame([("a b",), ("a  b",)], "text string")
    row = df.agg(F.sum(word_count("text")).alias("w"), F.sum(char_count("text")).alias("c")).first()
    assert (row["w"], row["c"], row["w"] // 2, row["c"] // 2) == (5, 7, 2, 3)


def test_code_points_sum_to_char_count(spark):
    texts = ["hi 😀", "", "abc", "\U0001F600\U0001F601x", "é"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", F.posexplode(code_points("text")).alias("pos", "ch")) \
        .withColumn("u", F.when(F.col("ch") == "", 1).otherwise(code_point_units("ch"))) \
        .groupBy("text").agg(F.sum("u").alias("u"), F.count("*").alias("n")).collect()
    for r in rows:
        assert r["u"] == utf16_units(r["text"])
        assert r["n"] == max(1, len(r["text"]))


def test_feature_pins(spark):
    words = ["good", "bad", "movie", "", "é", "😀"]
    row = spark.range(1).select(*[term_feature(F.lit(w)).alias(f"w{i}")
                                  for i, w in enumerate(words)]).first()
    assert list(row) == [6168, 7086, 1305, 3372, 6806, 5379]


alphabet = st.sampled_from([" ", " ", "a", "b", "#", "\t", "\n", ",", "😀", "é", " "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=20))
def test_tokens_match_jvm_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", tokens("text").alias("t"), char_count("text").alias("c"),
                     hashtags("text").alias("h")).collect()
    for r in rows:
        expected = java_split_space(r["text"])
        assert r["t"] == expected
        assert " ".join(r["t"]) == re.sub(r" +\Z", "", r["text"])
        assert r["c"] == utf16_units(r["text"])
        assert r["h"] == [w for w in expected if w.startswith("#")]
