"""Connected components of an undirected graph of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import materialize


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each component, as rows (node, root) for all other nodes.

    ``edges`` has long columns a and b; loops, repeats and either direction are fine.  Large
    and small stars alternate: every node links its larger neighbours, then its smaller ones,
    to the smallest node it knows, until nothing changes.  Each round is checkpointed, and the
    number of rounds grows with the logarithm of the graph's size.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        edges = materialize(small)
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
