"""Parsing and k-means clustering of the geotagged posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.text import hashtags
from murmuration.operators import clustering as cl
from murmuration.operators import sentiment as sm
from murmuration.operators.ranking import ROWS_PER_RANGE, global_positions, top_k_per_group
from murmuration.plans.reviews import svm_train
from murmuration.session import materialize, scratch_path
from murmuration.sources.lines import parse_geo_lines as parse_lines
from murmuration.sources.tables import read_table

K = 4
MAX_ITER = 40
SEED = 10


def _parsed(spark: SparkSession, tables_dir: str):
    return parse_lines(read_table(spark, tables_dir, "geo_lines"))


def parse_geo_lines(spark: SparkSession, tables_dir: str,
                    quarantine_path: str | None = None) -> DataFrame:
    """Well-formed lines as ``line_id, x, y, text``; rejected lines are written to the
    quarantine folder."""
    parsed = _parsed(spark, tables_dir)
    parsed.malformed.write.mode("overwrite").parquet(
        quarantine_path or scratch_path(spark, "geo-quarantine"))
    return parsed.rows.select("line_id", "x", "y", "text")


def malformed_geo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).malformed.select("line_id", "line")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).rows.select("line_id", "x", "y", "text")


def geo_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.feature_vectors(_points(spark, tables_dir)).select("line_id", "features")


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four centres, numbered by x then y, with their point counts."""
    points = materialize(_points(spark, tables_dir).select("x", "y"))
    centres = cl.fit_centres(points, K, MAX_ITER, SEED)
    return cl.centres_frame(points, centres).select("cluster", "x", "y", "n_points")


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits for k = 2..8 with centres, counts and the total cost of each fit."""
    points = materialize(_points(spark, tables_dir).select("x", "y"))
    frames = []
    for k in range(2, 9):
        centres = cl.fit_centres(points, k, MAX_ITER, SEED)
        f = cl.centres_frame(points, centres, k_col=k)
        frames.append(f.withColumn("cost", F.sum("cost").over(Window.partitionBy("k"))))
    out = reduce(DataFrame.unionByName, frames)
    return out.select("k", "cluster", "x", "y", "n_points", "cost")


def nearest_centre_assignment(spark: SparkSession, tables_dir: str,
                              centres=cl.DEFAULT_CENTRES) -> DataFrame:
    return cl.assign(_points(spark, tables_dir), centres) \
        .select("line_id", "x", "y", "text", "cluster", "distance2")


def kmeans_cost(spark: SparkSession, tables_dir: str, centres=cl.DEFAULT_CENTRES) -> DataFrame:
    return cl.cluster_cost(_points(spark, tables_dir), centres)


def cluster_report_lines(spark: SparkSession, tables_dir: str,
                         centres=cl.DEFAULT_CENTRES) -> DataFrame:
    """The printed cluster report, positioned by cluster, text and line id."""
    assigned = cl.assign(_points(spark, tables_dir), centres)
    order = [F.col("cluster").asc(), F.col("text").asc(), F.col("line_id").asc()]
    ranked = global_positions(assigned, order, "pos")
    return ranked.select("pos", "line_id", cl.report_lines(ranked).alias("line"))


def cluster_hashtags(spark: SparkSession, tables_dir: str,
                     centres=cl.DEFAULT_CENTRES) -> DataFrame:
    """Top five hashtags of each cluster."""
    assigned = cl.assign(_points(spark, tables_dir), centres)
    counts = (assigned.select("cluster", F.explode(hashtags("text")).alias("tag"))
              .groupBy("cluster", "tag").agg(F.count(F.lit(1)).alias("n")))
    top = top_k_per_group(counts, ["cluster"], [F.col("n").desc(), F.col("tag").asc()], 5)
    return top.select("cluster", F.col("rank").cast("int"), "tag", "n")


def geo_cluster_job(spark: SparkSession, tables_dir: str,
                    out_path: str | None = None) -> DataFrame:
    """The whole clustering job: parse with quarantine, fit four centres, print them,
    and write every post with its cluster in report order."""
    path = out_path or scratch_path(spark, "geo-cluster")
    parsed = _parsed(spark, tables_dir)
    parsed.malformed.write.mode("overwrite").parquet(f"{path}/quarantine")
    points = materialize(parsed.rows.select("line_id", "x", "y", "text"))
    centres = cl.fit_centres(points, K, MAX_ITER, SEED)
    for i, (x, y) in enumerate(centres):
        print(f"Cluster {i} centre: [{x}, {y}]")
    assigned = cl.assign(points, centres).select("line_id", "cluster", "text")
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-points.count() // ROWS_PER_RANGE))
    (assigned.repartitionByRange(n, "cluster", "text", "line_id")
     .sortWithinPartitions("cluster", "text", "line_id")
     .write.mode("overwrite").parquet(f"{path}/report"))
    return spark.read.parquet(f"{path}/report")


def cluster_sentiment_job(spark: SparkSession, tables_dir: str, centres=None, weights: DataFrame | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """How positive the posts of each area are: ``cluster, x, y, n_posts, n_positive,
    positive_share``.

    Without ``centres`` (pairs) they are fitted to the posts, and without ``weights``
    (feature, weight) the classifier is trained on the reviews.
    """
    points = materialize(parse_geo_lines(spark, tables_dir, quarantine_path))
    centres = centres or cl.fit_centres(points, K, MAX_ITER, SEED)
    margin = sm.text_margin("text", weights or svm_train(spark, tables_dir))
    found = (cl.assign(points, centres).groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(margin > 0).alias("n_positive")))
    areas = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(centres)],
                                  "cluster int, x double, y double")
    return (areas.join(found, "cluster", "left").fillna(0, ["n_posts", "n_positive"])
            .withColumn("positive_share", F.when(F.col("n_posts") > 0, F.col("n_positive") / F.col("n_posts"))))


_CENTRES = "(VALUES (0, 12.0, 48.0), (1, 14.0, 47.0), (2, 11.0, 46.5), (3, 15.0, 49.5)) c(cluster, cx, cy)"

_PARSED = (
    "(SELECT line_id, CAST(trim(f[1]) AS DOUBLE) AS x, CAST(trim(f[2]) AS DOUBLE) AS y, "
    "f[len(f)] AS text FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') "
    "AS f FROM geo_lines) WHERE len(f) >= 2 "
    "AND regexp_full_match(f[1], '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "AND regexp_full_match(f[2], '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*'))")

PARSE_GEO_LINES_SQL = f"SELECT * FROM {_PARSED}"

MALFORMED_GEO_LINES_SQL = (f"SELECT line_id, line FROM geo_lines WHERE line_id NOT IN "
                           f"(SELECT line_id FROM {_PARSED})")

GEO_FEATURE_VECTORS_SQL = f"SELECT line_id, [x, y] AS features FROM {_PARSED}"

NEAREST_CENTRE_ASSIGNMENT_SQL = (
    "SELECT line_id, x, y, text, CAST(cluster AS INTEGER) AS cluster, distance2 FROM "
    "(SELECT p.*, c.cluster, (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) "
    "AS distance2, row_number() OVER (PARTITION BY p.line_id ORDER BY "
    "(p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.cluster) AS rk "
    f"FROM {_PARSED} p, {_CENTRES}) WHERE rk = 1")

KMEANS_COST_SQL = (
    "SELECT CAST(c.cluster AS INTEGER) AS cluster, count(a.line_id) AS n_points, "
    f"coalesce(sum(a.distance2), 0.0) AS cost FROM {_CENTRES} LEFT JOIN "
    f"({NEAREST_CENTRE_ASSIGNMENT_SQL}) a ON a.cluster = c.cluster GROUP BY c.cluster")

CLUSTER_REPORT_LINES_SQL = (
    "SELECT row_number() OVER (ORDER BY cluster, text, line_id) - 1 AS pos, line_id, "
    "'TWEET ' || text || 'is in cluster:' || CAST(cluster AS VARCHAR) AS line "
    f"FROM ({NEAREST_CENTRE_ASSIGNMENT_SQL})")

CLUSTER_HASHTAGS_SQL = (
    "SELECT cluster, CAST(rank AS INTEGER) AS rank, tag, n FROM (SELECT cluster, tag, n, "
    "row_number() OVER (PARTITION BY cluster ORDER BY n DESC, tag) AS rank FROM "
    "(SELECT cluster, tag, count(*) AS n FROM (SELECT cluster, unnest(list_filter("
    "CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(text, ' '), ' ') END, lambda w: starts_with(w, '#'))) AS tag "
    f"FROM ({NEAREST_CENTRE_ASSIGNMENT_SQL})) GROUP BY cluster, tag)) WHERE rank <= 5")
