"""Word weights, sessions, station outliers and late texts on small rows made up for the tests."""

from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from murmuration.functions.hashing import term_feature
from murmuration.operators.sentiment import text_margin, word_weights
from murmuration.operators.sessions import activity_spans, sessions
from murmuration.operators.stations import mark_outliers
from murmuration.session import scratch_path
from murmuration.streaming.feed_stream import (FEED_SCHEMA, GROUPS, FirstDeliveries, first_deliveries,
                                               read_feed_stream)
from murmuration.streaming.jobs import StatusIngest, _tag_list, _tags
from murmuration.streaming.windowed import run_checkpointed

START = datetime(2026, 1, 1)


def _weights(spark, **by_word):
    words = spark.createDataFrame(list(by_word.items()), "word string, weight double")
    return words.select(term_feature("word").alias("feature"), "weight")


def test_words_rank_by_weight_within_their_direction(spark):
    reviews = spark.createDataFrame([("good good film",), ("good bad",), ("awful film",)], "text string")
    got = word_weights(reviews, _weights(spark, good=1.0, bad=-1.0, awful=-2.0))
    assert sorted(map(tuple, got.collect())) == [
        ("negative", 1, "awful", -2.0, 1), ("negative", 2, "bad", -1.0, 1), ("positive", 1, "good", 1.0, 2)]


def test_text_margin_counts_repeats(spark):
    texts = spark.createDataFrame([(1, "good good bad"), (2, ""), (3, None), (4, "   ")], "id int, text string")
    margin = text_margin("text", _weights(spark, good=1.0, bad=-0.5))
    assert dict(map(tuple, texts.select("id", margin).collect())) == {1: 1.5, 2: 0.0, 3: None, 4: 0.0}


def test_a_late_status_joins_two_sessions(spark):
    def run(seconds):
        rows = [(7, START + timedelta(seconds=s)) for s in seconds]
        spans = activity_spans(spark.createDataFrame(rows, "user_id long, created_at timestamp"), 300)
        got = sessions(spans, 300).orderBy("session_start").collect()
        return [((r["session_start"] - START).seconds, (r["session_end"] - START).seconds, r["n_posts"]) for r in got]

    assert run([0, 300, 901]) == [(0, 300, 2), (901, 901, 1)]
    assert run([0, 300, 901, 601]) == [(0, 300, 2), (601, 901, 2)]
    assert run([0, 300, 901, 600, 600]) == [(0, 600, 4), (901, 901, 1)]
    assert run([0, 300, 900, 600]) == [(0, 900, 4)]


def test_outliers_need_a_city_time_and_temperature(spark):
    rows = [(1, "A", 8, 10.0), (2, "A", 8, 12.0), (3, "A", 8, 26.1), (4, "A", 8, float("nan")), (5, None, 8, 99.0),
            (6, "A", None, 99.0), (7, "A", 8, None), (8, "A", 8, 11.0)]
    readings = spark.createDataFrame(rows, "station_id long, city string, time int, temperature double")
    marked = {r["station_id"]: (r["usual"], r["outlier"]) for r in mark_outliers(readings, 14.0).collect()}
    assert marked == {**{i: (11.5, False) for i in (1, 2, 8)}, 3: (11.5, True), **{i: (None, False) for i in (4, 5, 6, 7)}}


def test_a_text_that_comes_in_a_later_batch_is_taken(spark):
    inbox, root = scratch_path(spark, "t-late-inbox"), scratch_path(spark, "t-late-text")
    batches = [[(1, 0, None), (2, 1, "b")], [(1, 5, "a"), (2, 6, "b")], [(1, 9, "a")]]
    seen, written = [], Counter()
    for rows in batches:
        spark.createDataFrame([(i, 1, START, START + timedelta(seconds=s), "en", t) for i, s, t in rows],
                              FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        statuses = first_deliveries(read_feed_stream(spark, inbox), "text")
        run_checkpointed(statuses, f"{root}/checkpoint", f"{root}/rows", trigger_seconds=None)
        now = Counter((r["status_id"], r["text"], r["seen_before"], r["first_received_at"])
                      for r in spark.read.parquet(f"{root}/rows").collect())
        seen.append(sorted((now - written).elements()))
        written = now
    later = START + timedelta(seconds=1)
    assert seen == [[(1, None, False, START), (2, "b", False, later)], [(1, "a", True, START)], []]
    texts = spark.read.parquet(f"{root}/rows").groupBy("status_id").agg({"text": "min"}).collect()
    assert sorted(map(tuple, texts)) == [(1, "a"), (2, "b")]


def test_deliveries_are_taken_as_columns():
    class Saved:
        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    # made-up deliveries of two neighbouring statuses, one of them delivered very often
    often, other = 2**60 + 1, 2**60 + 2
    parts = [pd.DataFrame({"id_": [often] * 9999 + [other], "at_": range(start, start + 10000), "period_": 0,
                           "given_": [0] * 9998 + [1, 1], "text": [None] * 9998 + ["late", "x"]})
             for start in (20000, 0, 10000)]
    keep = FirstDeliveries(["text"], (), None, False)
    keep.seen = Saved()

    def passed():
        rows = pd.concat(keep.handleInputRows((2**45, True), iter(parts), None))
        return rows[["id_", "first_received_at", "n_deliveries", "text"]].values.tolist()

    assert passed() == [[often, 0, 29997, "late"], [other, 9999, 3, "x"]]
    assert passed() == []


def test_ids_that_lie_far_apart_share_groups(spark):
    inbox, job = scratch_path(spark, "t-far-inbox"), StatusIngest(spark, scratch_path(spark, "t-far"))
    n = 6000
    # made-up deliveries, each status twice in the second batch
    for repeats in (1, 2):
        far = spark.range(n * repeats).select((F.col("id") % n * 2**40).alias("status_id"), F.lit(1).cast("long").alias("user_id"),
                                              F.lit(START).alias("created_at"), F.lit(START).alias("received_at"),
                                              F.lit("en").alias("lang"), F.lit("a").alias("text"))
        far.coalesce(1).write.mode("append").parquet(inbox)
        query = job.run(read_feed_stream(spark, inbox), trigger_seconds=None)
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert 0 < kept <= GROUPS < n
    assert job.written().count() == job.result().count() == n


def test_hashtags_pass_as_one_string(spark):
    texts = ["#a #a x #b,c", "#", "#\t#x  #", "x", "", "  ", None]
    joined = spark.createDataFrame([(t,) for t in texts], "text string").select(_tags())
    assert joined.schema["tags"].dataType.typeName() == "string"
    assert [r["tags"] for r in joined.select(_tag_list()).collect()] == [
        ["#a", "#a", "#b,c"], ["#"], ["#\t#x", "#"], None, None, None, None]
