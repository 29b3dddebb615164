"""k-means on planar coordinates.

Fitting uses Spark ML's ``KMeans`` (parallel k-means++ start, Lloyd iterations that
broadcast the k centres and aggregate partial sums).  Clusters are then renumbered by
centre ``x``, then ``y``, and refined with extra Lloyd steps written as DataFrame
aggregates until every centre is the mean of the points nearest to it.  Assignment to
a given set of centres is a per-row expression over k literal centres: no shuffle, and
only the k centres ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CENTRES = [(12.0, 48.0), (14.0, 47.0), (11.0, 46.5), (15.0, 49.5)]


def feature_vectors(points: DataFrame) -> DataFrame:
    """``features = [x, y]`` exactly as parsed."""
    return points.withColumn("features", F.array(F.col("x").cast("double"),
                                                 F.col("y").cast("double")))


def _distances(k: int) -> list[Column]:
    return [(F.col("x") - F.col(f"_cx{i}")) * (F.col("x") - F.col(f"_cx{i}"))
            + (F.col("y") - F.col(f"_cy{i}")) * (F.col("y") - F.col(f"_cy{i}"))
            for i in range(k)]


def assign(points: DataFrame, centres) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and ``distance2``.

    The k centres ride along as one broadcast row of 2k doubles rather than as
    literals, so repeated calls with new centres reuse the same generated code.
    """
    spark = points.sparkSession
    names = [n for i in range(len(centres)) for n in (f"_cx{i}", f"_cy{i}")]
    values = [float(v) for c in centres for v in c]
    row = spark.createDataFrame([tuple(values)], ", ".join(f"{n} double" for n in names))
    d = _distances(len(centres))
    best = F.least(*d) if len(d) > 1 else d[0]
    with_d = points.crossJoin(F.broadcast(row)).withColumn("distance2", best)
    cluster = reduce(lambda acc, i: acc.when(d[i] == F.col("distance2"), F.lit(i)),
                     range(1, len(d)), F.when(d[0] == F.col("distance2"), F.lit(0)))
    return with_d.withColumn("cluster", cluster.cast("int")).drop(*names)


def cluster_cost(points: DataFrame, centres) -> DataFrame:
    """``cluster, n_points, cost`` for every centre, zero for centres with no point."""
    spark = points.sparkSession
    per = (assign(points, centres).groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("n_points"), F.sum("distance2").alias("cost")))
    ids = spark.range(len(centres)).select(F.col("id").cast("int").alias("cluster"))
    return (ids.join(F.broadcast(per), "cluster", "left")
            .select("cluster", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


def _ordered(centres) -> list[tuple[float, float]]:
    return sorted((float(x), float(y)) for x, y in centres)


def _farthest(points: DataFrame, centres) -> tuple[float, float] | None:
    """The point farthest from its nearest centre, or None if every point is a centre.

    A centre can differ from the points whose mean it is by a rounding error.
    """
    far = assign(points, centres).agg(F.max(F.struct("distance2", "x", "y"))).first()[0]
    apart = far["distance2"] ** 0.5 > 1e-12 * (abs(far["x"]) + abs(far["y"]))
    return (far["x"], far["y"]) if apart else None


def _fill(points: DataFrame, centres, k: int) -> list[tuple[float, float]]:
    """Add the farthest points to ``centres`` until there are ``k``, or no other points."""
    centres = _ordered(set(centres))
    while len(centres) < k and (far := _farthest(points, centres)):
        centres = _ordered([*centres, far])
    return centres


def _means(points: DataFrame, centres) -> list[tuple[float, float]]:
    """The mean of each centre's points, in the order of the centres, without those that have none."""
    rows = assign(points, centres).groupBy("cluster").agg(F.avg("x"), F.avg("y")).collect()  # one row per centre
    return [(x, y) for _, x, y in sorted(rows)]


def _ahead(steps) -> list[tuple[float, float]]:
    """Where the last few ``steps`` (centres, means of their points) lead to.

    Among many points, centres creep towards their place by ever shorter moves.  The mix of the
    steps whose moves cancel out best is taken for that place (Anderson acceleration).  After a
    move longer than the one before, the next centres are simply the means.
    """
    centres, means = (np.array(s, dtype=float).reshape(len(steps), -1) for s in zip(*steps))
    moves = means - centres
    ahead = means[-1]
    if len(steps) > 1 and np.linalg.norm(moves[-1]) <= np.linalg.norm(moves[-2]):
        ahead = ahead - np.linalg.lstsq(np.diff(moves, axis=0).T, moves[-1])[0] @ np.diff(means, axis=0)
    return [(float(x), float(y)) for x, y in ahead.reshape(-1, 2)]


def _cells(points: DataFrame, per_axis: int = 200) -> DataFrame:
    """The means and numbers of points in the cells of a grid that is finer where the points
    are denser: as many points lie between two grid lines as between any others."""
    grid = QuantileDiscretizer(numBuckets=per_axis, relativeError=0.1 / per_axis,
                               inputCols=["x", "y"], outputCols=["_column", "_row"]).fit(points)
    return (grid.transform(points).groupBy("_column", "_row")
            .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count(F.lit(1)).cast("double").alias("n"))
            .select("x", "y", "n"))


def fit_centres(points: DataFrame, k: int = 4, max_iter: int = 40, seed: int = 10,
                tol: float = 1e-4) -> list[tuple[float, float]]:
    """Fit k centres on ``x, y`` and return them ordered by ``x``, then ``y``.

    Spark's fit on grid cells, weighted by their points, gives the start.  At most
    ``max_iter`` steps over the points follow, each from where the last ones lead to, until no
    centre moves more than ``tol``, so each returned centre lies within about ``tol`` of the
    mean of its points.  Centres that have not settled by then are an error.

    A centre without points moves to the point farthest from the others.  There are thus
    fewer than k centres only if there are fewer distinct points, and none without points.
    """
    points = points.select(F.col("x").cast("double"), F.col("y").cast("double")).dropna()
    if points.isEmpty():
        return []
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(_cells(points))
    model = KMeans(k=k, maxIter=200, seed=seed, tol=tol / 100, featuresCol="features",
                   weightCol="n").fit(vec)
    centres = _fill(points, [(float(x), float(y)) for x, y in model.clusterCenters()], k)
    steps = []
    for _ in range(max_iter):
        means = _means(points, centres)
        if len(means) < len(centres):
            centres, steps = _fill(points, means, k), []
            continue
        if all(abs(a - c) + abs(b - d) <= tol for (a, b), (c, d) in zip(means, centres)):
            return _ordered(means)
        steps = [*steps[-5:], (centres, means)]
        centres = _ahead(steps)
    raise RuntimeError(f"the centres still move after {max_iter} steps")


def centres_frame(points: DataFrame, centres, k_col: int | None = None) -> DataFrame:
    """``cluster, x, y, n_points`` for the given centres over ``points``."""
    spark = points.sparkSession
    counts = cluster_cost(points, centres).select("cluster", "n_points", "cost")
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(centres)]
    cdf = spark.createDataFrame(rows, "cluster int, x double, y double")
    out = cdf.join(counts, "cluster")
    if k_col is not None:
        out = out.withColumn("k", F.lit(k_col).cast("int"))
    return out


def report_lines(assigned: DataFrame) -> Column:
    """The printed report line of an assigned post."""
    return F.concat(F.lit("TWEET "), F.col("text"), F.lit("is in cluster:"),
                    F.col("cluster").cast("string"))
