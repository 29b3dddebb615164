"""Hashed features, split, training and scoring of the linear classifier."""

import random

import pytest
from pyspark.sql import functions as F

from murmuration.operators import sentiment as sm
from murmuration.plans import reviews


def test_term_vectors_count_collisions_and_empty_text(spark):
    # made-up reviews
    df = spark.createDataFrame([(1, "good good movie", 1), (2, "", 0), (3, None, 0)],
                               "line_id long, text string, label int")
    rows = {r["line_id"]: r for r in sm.labelled_examples(df).collect()}
    assert rows[1]["indices"] == [1305, 6168] and rows[1]["values"] == [1.0, 2.0]
    assert rows[2]["indices"] == [3372] and rows[2]["values"] == [1.0]
    assert rows[3]["indices"] is None
    assert rows[1]["label"] == 1.0 and rows[1]["size"] == 10000


def test_hard_auc_is_balanced_accuracy(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0),
                                (0.0, 1.0)], "label double, prediction double")
    r = sm.hard_auc(df).first()
    assert r["auc"] == pytest.approx(0.625) and (r["n_pos"], r["n_neg"]) == (4, 2)
    one_class = sm.hard_auc(df.where("label = 1")).first()
    assert one_class["auc"] is None


def test_margin_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.5), (0.0, 0.5), (0.0, -1.0)],
                               "label double, margin double")
    # pairs: (2,.5)=1 (2,-1)=1 (.5,.5)=.5 (.5,-1)=1 -> 3.5 / 4
    assert sm.margin_auc(df).first()["auc"] == pytest.approx(0.875)


def test_margin_auc_equals_a_count_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(float(rng.random() < 0.4), round(rng.gauss(0, 2))) for _ in range(300)]
    rows = [(label, float(m + label)) for label, m in rows]
    pos, neg = [m for label, m in rows if label], [m for label, m in rows if not label]
    pairs = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
    df = spark.createDataFrame(rows, "label double, margin double")
    assert tuple(sm.margin_auc(df).first()) == (pytest.approx(pairs / len(pos) / len(neg), abs=1e-12), len(pos), len(neg))
    assert tuple(sm.margin_auc(df.where("label = 1")).first()) == (None, len(pos), 0)
    assert tuple(sm.margin_auc(df.where("false")).first()) == (None, 0, 0)


def test_test_set_excludes_training_equals(spark):
    rows = [(i, "a", 1) for i in range(2)] + [(10 + i, "b", 1) for i in range(2)] + [(20, "c", 0)]
    ex = sm.labelled_examples(spark.createDataFrame(rows, "line_id long, text string, label int"))
    split = {r["line_id"]: r["split"] for r in sm.train_test_split(ex, fraction=0.5, seed=3).collect()}
    by_text = {}
    for lid, s in split.items():
        by_text.setdefault(lid // 10, set()).add(s)
    for groups in by_text.values():
        assert groups != {"train", "test"}


def test_score_uses_given_weights(spark):
    # made-up reviews and weights
    ex = sm.labelled_examples(spark.createDataFrame(
        [(1, "good good bad", 1), (2, "bad", 0), (3, "movie", 0)], "line_id long, text string, label int"))
    weights = spark.createDataFrame([(6168, 1.0), (7086, -1.5)], "feature int, weight double")
    got = {r["line_id"]: (r["margin"], r["prediction"]) for r in sm.score(ex, weights).collect()}
    assert got == {1: (0.5, 1.0), 2: (-1.5, 0.0), 3: (0.0, 0.0)}


def test_split_and_model_laws(spark, tables):
    examples = reviews.labelled_examples(spark, tables)
    n = examples.count()
    split = reviews.review_train_test_split(spark, tables)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert abs(counts["train"] - 0.6 * n) <= 3 * (0.24 * n) ** 0.5
    assert split.select("line_id").distinct().count() == split.count()
    train = examples.join(split.where("split = 'train'").select("line_id"), "line_id")
    test = examples.join(split.where("split = 'test'").select("line_id"), "line_id")
    assert test.join(train, ["label", "indices", "values"], "left_semi").count() == 0
    weights = sm.svm_train(train)
    assert weights.count() == 10000
    w = {r["feature"]: r["weight"] for r in weights.collect()}
    scored = sm.score(train, weights)
    hinge = scored.select(F.avg(F.greatest(F.lit(0.0), 1 - (2 * F.col("label") - 1) * F.col("margin"))))
    objective = hinge.first()[0] + 0.005 * sum(v * v for v in w.values())
    assert objective < 1.0
    assert sm.hard_auc(sm.score(test, weights)).first()["auc"] >= 0.75


def test_whole_job(spark, tables):
    r = reviews.sentiment_svm_job(spark, tables).first()
    assert r["n_train"] + r["n_test"] <= r["n_valid"] and r["auc"] >= 0.75


def test_calibration_groups(spark):
    # made-up scores: higher margins hold more positives
    rows = [(i, float(i % 2 if i < 50 else 1), float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "line_id long, label double, margin double")
    got = sorted(sm.calibration(df, 10).collect())
    assert [r["group"] for r in got] == list(range(10))
    assert all(r["n"] == 10 for r in got)
    assert got[0]["share_pos"] == 0.5 and got[-1]["share_pos"] == 1.0
    assert got[0]["min_margin"] == 0.0 and got[-1]["max_margin"] == 99.0


def test_given_weights_and_ids_need_no_training(spark, tables, monkeypatch):
    monkeypatch.setattr(sm, "svm_train", None)
    weights = spark.createDataFrame([(6168, 1.0), (7086, -1.5)], "feature int, weight double")
    examples = reviews.labelled_examples(spark, tables)
    for query in (reviews.prediction_area_under_roc, reviews.margin_area_under_roc):
        every = query(spark, tables, weights, examples.select("line_id")).first()
        assert every["n_pos"] + every["n_neg"] == examples.count()
    held_out = reviews.prediction_area_under_roc(spark, tables, weights).first()
    split = reviews.review_train_test_split(spark, tables)
    assert held_out["n_pos"] + held_out["n_neg"] == split.where("split = 'test'").count()
    assert reviews.svm_score_reviews(spark, tables, weights).count() == examples.count()


def test_older_reviews_predict_newer_ones(spark, tables):
    got = reviews.time_split_sentiment_job(spark, tables).first()
    dates = spark.read.parquet(f"{tables}/review_dates.parquet").where("reviewed_on is not null")
    dated = reviews.labelled_examples(spark, tables).join(dates, "line_id")
    assert got["n_train"] == dated.where(dated["reviewed_on"] <= got["cutoff"]).count() >= 0.6 * dated.count()
    assert dated.where(dated["reviewed_on"] < got["cutoff"]).count() < 0.6 * dated.count()
    assert got["auc"] >= 0.75
