"""k-means fitting and assignment."""

import pytest
from pyspark.sql import functions as F

from murmuration.operators import clustering as cl
from murmuration.plans import geo

BLOBS = [(float(cx + dx), float(cy + dy)) for cx, cy in [(0, 0), (0, 100), (100, 0), (100, 100)]
         for dx in (-1, 1) for dy in (-1, 1)]


def test_four_blobs(spark):
    pts = spark.createDataFrame(BLOBS, "x double, y double")
    centres = cl.fit_centres(pts, k=4, max_iter=40, seed=10)
    assert centres == [pytest.approx((0, 0)), pytest.approx((0, 100)),
                       pytest.approx((100, 0)), pytest.approx((100, 100))]
    cost = cl.cluster_cost(pts, centres).collect()
    assert [r["n_points"] for r in cost] == [4, 4, 4, 4]
    assert sum(r["cost"] for r in cost) == pytest.approx(32.0)


@pytest.mark.parametrize("points,k", [
    ([(0, 0), (0.01, 0), (0, 0.01), (100, 100)], 4),  # one far point
    ([(0, 0)] * 500 + [(1, 1), (1, 1.001), (1e6, 0)], 4),  # most points in one place
    ([(0.1, 0.1)] * 3 + [(0.3, 0.7)] * 7, 2),  # fewer places than clusters
    ([], 0)])
def test_no_cluster_is_empty_on_any_spread(spark, points, k):
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    centres = cl.fit_centres(pts, k=4)
    assert len(centres) == k
    assert k == 0 or cl.assign(pts, centres).select("cluster").distinct().count() == k


def test_ties_go_to_lower_number(spark):
    pts = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    r = cl.assign(pts, [(1.0, 0.0), (-1.0, 0.0)]).first()
    assert r["cluster"] == 0 and r["distance2"] == 1.0


def test_fit_laws_on_table(spark, tables):
    fit = geo.kmeans_fit(spark, tables).orderBy("cluster").collect()
    points = geo._points(spark, tables)
    assert sum(r["n_points"] for r in fit) == points.count()
    centres = [(r["x"], r["y"]) for r in fit]
    assert centres == sorted(centres) and all(r["n_points"] > 0 for r in fit)
    means = {r["cluster"]: (r["mx"], r["my"]) for r in cl.assign(points, centres)
             .groupBy("cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()}
    for r in fit:
        assert abs(means[r["cluster"]][0] - r["x"]) <= 1e-3
        assert abs(means[r["cluster"]][1] - r["y"]) <= 1e-3


def test_sweep_costs(spark, tables):
    sweep = geo.kmeans_k_sweep(spark, tables).collect()
    n = geo._points(spark, tables).count()
    for k in range(2, 9):
        rows = [r for r in sweep if r["k"] == k]
        assert len(rows) == k and sum(r["n_points"] for r in rows) == n
        assert len({round(r["cost"], 6) for r in rows}) == 1


def test_job_writes_every_point(spark, tables):
    out = geo.geo_cluster_job(spark, tables)
    assert out.count() == geo._points(spark, tables).count()
    assert out.select("line_id").distinct().count() == out.count()


def test_centres_settle_for_every_k(spark, tables):
    points = geo.parse_geo_lines(spark, tables).select("x", "y").cache()
    for k in range(2, 9):
        centres = cl.fit_centres(points, k)
        means = cl.assign(points, centres).groupBy("cluster").agg({"x": "avg", "y": "avg"}).collect()
        assert len(means) == k
        for r in means:
            assert abs(r["avg(x)"] - centres[r["cluster"]][0]) + abs(r["avg(y)"] - centres[r["cluster"]][1]) < 1e-3


def test_slowly_moving_centres_settle(spark):
    # made-up points along a line, thinner towards its end: plain steps need hundreds of moves
    points = spark.range(100_000).selectExpr("id * id / 1e7 as x", "0D as y").cache()
    centres = cl.fit_centres(points, 8)
    means = cl.assign(points, centres).groupBy("cluster").agg({"x": "avg"}).collect()
    assert len(means) == 8
    assert all(abs(r["avg(x)"] - centres[r["cluster"]][0]) < 1e-3 for r in means)
