"""Error bounds of the approximate queries against exact answers."""

from pyspark.sql import functions as F

from murmuration.operators.sketches import heavy_hitters
from murmuration.plans import stations, trending
from tests.compare import duck


def test_heavy_hitter_bounds_on_skewed_items(spark):
    # a Zipf-like made-up stream: item i appears about 20000 / (i + 1) times
    df = spark.range(1, 20001).select(
        F.concat(F.lit("t"), F.floor(F.lit(20000.0) / F.col("id")).cast("string")).alias("item"))
    df = df.repartition(7)
    total = df.count()
    exact = {r["item"]: r["count"] for r in df.groupBy("item").count().collect()}
    got = {r["item"]: r["n_est"] for r in heavy_hitters(df, "item", 0.01, 0.005).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.005 * total
        assert abs(exact[item] - est) <= 0.005 * total / 2


def test_approx_hashtag_counts_table(spark, tables):
    got = {r["tag"]: r["n_est"] for r in trending.approx_hashtag_counts(spark, tables).collect()}
    exact = {r["tag"]: r["n"] for r in trending.hashtag_counts(spark, tables).collect()}
    total = sum(exact.values())
    assert {t for t, n in exact.items() if n >= 0.001 * total} <= set(got)
    for tag, est in got.items():
        assert exact[tag] >= 0.0005 * total and abs(exact[tag] - est) <= 0.0005 * total


def _within(est, true):
    return abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_distinct_authors_per_window(spark, tables):
    got = {r["window_start"]: r["n_users_est"]
           for r in trending.approx_distinct_authors_per_window(spark, tables).collect()}
    exact = duck(tables, "SELECT time_bucket(INTERVAL 30 SECOND, created_at) - k * INTERVAL 30 "
                         "SECOND AS w, count(DISTINCT user_id) AS n FROM feed_posts, range(10) r(k) "
                         "GROUP BY w")
    assert len(got) == len(exact)
    for w, n in zip(exact["w"], exact["n"]):
        assert _within(got[w.tz_localize(None).to_pydatetime()], n)


def test_quantiles_have_bounded_rank_error(spark, tables):
    got = stations.approx_temperature_quantiles(spark, tables).collect()
    readings = stations.flatten_stations(spark, tables).where("city IS NOT NULL AND temperature IS NOT NULL")
    values = {}
    for r in readings.select("city", "temperature").collect():
        values.setdefault(r["city"], []).append(r["temperature"])
    assert len(got) == len(values)
    for r in got:
        vs = values[r["city"]]
        n = len(vs)
        assert r["n_readings"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_distinct_hashtags_per_window(spark, tables):
    got = {r["window_start"]: r["n_tags_est"]
           for r in trending.approx_distinct_hashtags_per_window(spark, tables).collect()}
    exact = duck(tables, "SELECT w, count(DISTINCT tag) AS n FROM (SELECT "
                         "time_bucket(INTERVAL 30 SECOND, created_at) - k * INTERVAL 30 SECOND AS w, "
                         "unnest(list_filter(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' "
                         "THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END, "
                         "lambda x: starts_with(x, '#'))) AS tag FROM feed_posts, range(10) r(k)) "
                         "GROUP BY w")
    assert len(got) == len(exact)
    for w, n in zip(exact["w"], exact["n"]):
        assert _within(got[w.tz_localize(None).to_pydatetime()], n)
