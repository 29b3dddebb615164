"""Equal-width buckets and global positions, with hand-made draws."""

from pyspark.sql import functions as F

from murmuration.operators import buckets as bk
from murmuration.operators.ranking import global_positions

SAMPLE = [29, 3, 49, 10, 0, 29, 37, 9, 20, 41]


def _draws(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "draw_id long, value int")


def _grouped(rows, order_key):
    out = {}
    for r in sorted(rows, key=order_key):
        out.setdefault(r["bucket"], []).append(r["value"])
    return [out[b] for b in sorted(out)]


def test_ascending_sample(spark):
    rows = bk.bucket_sort(_draws(spark, SAMPLE), "draw_id").collect()
    assert _grouped(rows, lambda r: r["pos"]) == [[0, 3, 9], [10], [20, 29, 29], [37], [41, 49]]
    assert sorted(r["pos"] for r in rows) == list(range(len(SAMPLE)))


def test_descending_sample(spark):
    rows = bk.bucket_sort(_draws(spark, SAMPLE), "draw_id", descending=True).collect()
    assert _grouped(rows, lambda r: r["pos"]) == [[9, 3, 0], [10], [29, 29, 20], [37], [49, 41]]
    for r in rows:
        assert r["pos_in_bucket"] <= r["pos"]


def test_ties_and_extremes(spark):
    same = bk.with_bucket(_draws(spark, [7, 7, 7]), buckets=5).collect()
    assert {r["bucket"] for r in same} == {0}
    wide = bk.with_bucket(_draws(spark, [-2147483648, 2147483647]), buckets=5).collect()
    assert sorted(r["bucket"] for r in wide) == [0, 4]
    one = bk.bucket_sort(_draws(spark, [5]), "draw_id").collect()
    assert [(r["bucket"], r["pos"]) for r in one] == [(0, 0)]
    assert bk.bucket_sort(_draws(spark, []), "draw_id").count() == 0


def test_sizes_list_every_bucket(spark):
    sizes = {r["bucket"]: (r["n"], r["lo_value"], r["hi_value"])
             for r in bk.bucket_sizes(_draws(spark, [0, 1, 100])).collect()}
    assert sizes == {0: (2, 0, 1), 1: (0, None, None), 2: (0, None, None),
                     3: (0, None, None), 4: (1, 100, 100)}


def test_positions_with_a_hot_value(spark):
    # a third of the rows share one value; positions must still be 0..n-1 in order
    n = 30000
    df = spark.range(n).select(F.col("id").alias("k"),
                               F.when(F.col("id") % 3 == 0, F.lit(7))
                               .otherwise(F.col("id") % 1000).alias("v"))
    ranked = global_positions(df, [F.col("v").asc(), F.col("k").asc()], "pos", num_ranges=16)
    got = [(r["v"], r["k"]) for r in ranked.orderBy("pos").collect()]
    assert got == sorted((r["v"], r["k"]) for r in df.collect())
    sizes = ranked.groupBy(F.floor(F.col("pos") / 1000)).count().collect()
    assert all(s["count"] <= 1000 for s in sizes)


def test_positions_size_ranges_from_rows(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_positions(df, [F.col("v").desc(), F.col("k").asc()], "pos", rows_per_range=300)
    got = [(r["v"], r["k"]) for r in ranked.orderBy("pos").collect()]
    assert got == sorted(((r["v"], r["k"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))


def test_generated_draws_are_stable(spark):
    from murmuration.sources.generated import random_integers
    a = random_integers(spark, 1000, 50, seed=3).collect()
    b = random_integers(spark, 1000, 50, seed=3).repartition(7).orderBy("draw_id").collect()
    assert a == b and all(0 <= r["value"] < 50 for r in a)


def test_caller_order_within_buckets(spark):
    df = _draws(spark, SAMPLE).withColumn("parity", F.col("value") % 2)
    rows = bk.sort_within_buckets(df, "draw_id", [F.col("parity").asc(), F.col("value").desc()]).collect()
    assert _grouped(rows, lambda r: r["pos"]) == [[0, 9, 3], [10], [20, 29, 29], [37], [49, 41]]


def test_subtract_keeps_remaining_duplicates(spark):
    from murmuration.operators.sets import subtract_rows
    a = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), ("c",)], "v string")
    b = spark.createDataFrame([("a",)], "v string")
    assert sorted(r["v"] for r in subtract_rows(a, b, ["v"]).collect()) == ["b", "b", "c"]
