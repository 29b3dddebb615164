"""Jobs that train, score or compare, on small tables with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmuration.functions.hashing import term_feature
from murmuration.operators import hashtags as ht
from murmuration.operators import sentiment as sm
from murmuration.operators import stations as stn
from murmuration.plans import feed, geo, reviews
from murmuration.session import scratch_path
from murmuration.streaming.feed_stream import FEED_SCHEMA

# made-up reviews in which one word decides the label
REVIEWS = [(i, "film" if i % 2 else "shop", f"{word} place number {i % 7}\t{label}")
           for i in range(120) for word, label in [("great", 1) if i % 3 else ("awful", 0)]]

# few steps of training do for so few words
STEPS = 5


@pytest.fixture(scope="module")
def review_tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reviews"))
    spark.createDataFrame(REVIEWS, "line_id long, source string, line string").write.parquet(f"{path}/review_lines.parquet")
    start = dt.date(2025, 1, 15)
    dates = [(i, start + dt.timedelta(days=92 * (i % 4)) if i % 10 else None) for i in range(120)]
    spark.createDataFrame(dates, "line_id long, reviewed_on date").write.parquet(f"{path}/review_dates.parquet")
    return path


@pytest.fixture(scope="module")
def weights(spark):
    """Positive for "great", negative for "awful"."""
    words = spark.createDataFrame([("great", 2.0), ("awful", -3.0)], "word string, weight double")
    return spark.createDataFrame(words.select(term_feature("word").cast("int"), "weight").collect(),
                                 "feature int, weight double")


def test_term_frequencies_count_every_word(spark, tmp_path):
    # the empty word between two spaces counts
    spark.createDataFrame([(1, "film", "good good  movie\t1"), (2, "film", "good\t2"), (3, "film", "\t0")],
                          "line_id long, source string, line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    got = sorted(map(tuple, reviews.review_term_frequencies(spark, str(tmp_path)).collect()))
    assert got == [(1, 1305, 1), (1, 3372, 1), (1, 6168, 2), (3, 3372, 1)]


def test_feed_posts_are_scored_once(spark, tmp_path, review_tables):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, 1, t, t, "en", None), (1, 1, t, t + dt.timedelta(seconds=5), "en", "great"), (2, 1, t, t, "en", "awful"),
            (3, 1, t, t, "en", None)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{tmp_path}/feed_posts.parquet")
    spark.read.parquet(f"{review_tables}/review_lines.parquet").write.parquet(f"{tmp_path}/review_lines.parquet")
    got = {r["status_id"]: r["prediction"] for r in reviews.feed_sentiment_scores(spark, str(tmp_path)).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: None}


def test_model_of_one_site_is_measured_on_the_others(spark, tmp_path):
    spark.createDataFrame(REVIEWS, "line_id long, source string, line string").select("source", "line") \
        .write.partitionBy("source").text(f"{tmp_path}/files")
    got = reviews.site_transfer_job(spark, f"{tmp_path}/files", max_iter=STEPS).collect()
    assert [tuple(r) for r in got] == [("shop", 60, 40, 1.0)]


def test_sentiment_of_areas(spark, tmp_path, weights):
    # made-up posts in two places
    lines = ["0,0,great day", "0,1,awful", "0,0,x", "100,100,great great", "no point"]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.parquet(f"{tmp_path}/geo_lines.parquet")
    got = geo.cluster_sentiment_job(spark, str(tmp_path), [(0.0, 0.0), (100.0, 100.0), (-900.0, 0.0)], weights)
    assert [tuple(r) for r in got.orderBy("cluster").select("cluster", "n_posts", "n_positive", "positive_share").collect()] == [
        (0, 3, 1, 1 / 3), (1, 1, 1, 1.0), (2, 0, 0, None)]


def test_regularisation_search_takes_the_greatest_of_equal_weights(spark, review_tables):
    got = reviews.svm_regularisation_search(spark, review_tables, (0.001, 0.01), STEPS).orderBy("l2").collect()
    assert [tuple(r) for r in got] == [(0.001, 1.0, False), (0.01, 1.0, True)]


def test_flipped_labels_are_suspect(spark, tmp_path):
    flipped = {5, 60, 61}
    rows = [(i, site, line[:-1] + str(1 - int(line[-1])) if i in flipped else line) for i, site, line in REVIEWS]
    spark.createDataFrame(rows, "line_id long, source string, line string").write.parquet(f"{tmp_path}/review_lines.parquet")
    kept = scratch_path(spark, "t-kept")
    suspects = {r["line_id"] for r in reviews.suspect_labels_job(spark, str(tmp_path), kept_path=kept, max_iter=STEPS).collect()}
    assert suspects == flipped
    assert {r["line_id"] for r in spark.read.parquet(kept).collect()} == set(range(120)) - flipped


def test_equal_vectors_share_a_fold(spark, review_tables):
    examples = sm.labelled_examples(reviews.valid_reviews(spark, review_tables))
    scored = sm.cross_scored(examples, max_iter=STEPS)
    assert scored.count() == 120
    assert scored.groupBy("indices", "values").agg(F.countDistinct("margin").alias("n")).where("n > 1").count() == 0


def test_model_is_replaced_by_a_better_one_only(spark, review_tables):
    models = scratch_path(spark, "t-models")
    runs = reviews.model_refresh_job(spark, review_tables, models, STEPS).orderBy("quarter").collect()
    assert [(str(r["quarter"]), r["replaced"]) for r in runs] == [("2025-04-01", True), ("2025-07-01", False), ("2025-10-01", False)]
    assert runs[0]["saved_auc"] is None and [r["n_train"] for r in runs] == sorted(r["n_train"] for r in runs)
    assert spark.read.parquet(f"{models}/2025-04-01").count() == 10_000


def test_first_reports_can_wait(spark, odd_tables):
    statuses = ht.status_tags(feed.feed(spark, odd_tables), "created_at", arrival=True)
    changes = [ht.revised_trends(statuses, delay).count() for delay in (0, 60, 86_400)]
    assert changes[0] > changes[1] > changes[2] == 0


def test_day_curve_fills_gaps_round_the_clock(spark):
    nan = float("nan")
    readings = [(1, 22, 10.0), (1, 22, 14.0), (1, 2, 4.0), (1, 6, 8.0), (1, 7, nan), (1, 24, 99.0), (1, None, 5.0), (1, 8, None),
                (2, 5, 3.0), (3, 9, nan), (3, 9, float("inf"))]
    got = {}
    for r in stn.day_curves(spark.createDataFrame(readings, "station_id long, time int, temperature double")).collect():
        got.setdefault(r["station_id"], {})[r["hour"]] = (r["temperature"], r["n_readings"])
    assert set(got) == {1, 2} and set(got[1]) == set(range(24))
    assert [got[1][h] for h in (22, 23, 0, 1, 2, 4, 6)] == [(12.0, 2), (10.0, 0), (8.0, 0), (6.0, 0), (4.0, 1), (6.0, 0), (8.0, 1)]
    assert got[1][14] == (10.0, 0)
    assert all(got[2][h] == (3.0, int(h == 5)) for h in range(24))
