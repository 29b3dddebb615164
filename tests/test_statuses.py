"""A status delivered with different texts, or without one, counts once."""

import datetime as dt

from murmuration.operators import hashtags as ht
from murmuration.plans import feed
from murmuration.streaming.feed_stream import FEED_SCHEMA


def _write(spark, tmp_path, deliveries):
    start = dt.datetime(2026, 1, 1)
    rows = [(status, 1, start, start + dt.timedelta(seconds=s), "en", text) for status, s, text in deliveries]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{tmp_path}/feed_posts.parquet")
    return str(tmp_path)


def test_the_earliest_text_counts(spark, tmp_path):
    # made-up deliveries; status 1 changes its text, status 2 lacks it at first
    tables = _write(spark, tmp_path, [(1, 5, "#a #c y"), (1, 0, "#a #b x"), (2, 0, None), (2, 9, "#a"), (3, 0, None)])
    posts = feed.feed(spark, tables)
    assert sorted(map(tuple, ht.tag_pairs(ht.status_tags(posts)).collect())) == [("#a", "#b", 1, 2, 1, 0.5)]
    words = [(r["status_id"], r["pos"], r["word"]) for r in feed.post_words(spark, tables).collect()]
    assert sorted(words) == [(1, 0, "#a"), (1, 1, "#b"), (1, 2, "x"), (2, 0, "#a")]
    assert {r["status_id"] for r in feed.post_chars(spark, tables).collect()} == {1, 2}
    arrivals = {r["status_id"]: r["first_received_at"].second for r in ht.status_tags(posts, arrival=True).collect()}
    assert arrivals == {1: 0, 2: 0}
