"""Hashed term features.

A term's feature index is ``pmod(hash(term), num_features)`` where ``hash`` is Spark's
32-bit MurmurHash3 (seed 42) over the UTF-8 bytes, the same index space as the
RDD-based ``HashingTF`` of Spark MLlib.  Known indices at 10,000 features:
'good' 6168, 'bad' 7086, 'movie' 1305, '' 3372, 'é' 6806, '😀' 5379.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 10000


def term_feature(term, num_features: int = NUM_FEATURES) -> Column:
    """Non-negative feature index of a term."""
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.hash(t), F.lit(num_features)).cast("int")


def with_term_counts(df: DataFrame, terms: Column, num_features: int = NUM_FEATURES,
                     indices: str = "indices", values: str = "values") -> DataFrame:
    """Add sparse term counts of an array of terms, computed inside each row.

    ``indices`` are the distinct feature indices in ascending order and ``values`` how
    many terms map to each (colliding terms add).  The feature array is sorted once and
    run-length encoded in separate projections, so every step is linear in the number
    of terms (after the sort) and nothing is shuffled.  A null array gives nulls.
    """
    feats = F.sort_array(F.transform(terms, lambda t: term_feature(t, num_features)))
    staged = df.withColumn("_feats", feats).withColumn("_n", F.size("_feats"))
    starts = F.filter(F.sequence(F.lit(0), F.col("_n") - 1),
                      lambda i: (i == 0) | (F.get(F.col("_feats"), i)
                                            != F.get(F.col("_feats"), i - 1)))
    staged = staged.withColumn("_starts", F.when(F.col("_n").isNull(), F.lit(None))
                               .when(F.col("_n") > 0, starts)
                               .otherwise(F.array().cast("array<int>")))
    idx = F.transform("_starts", lambda s: F.get(F.col("_feats"), s))
    vals = F.transform("_starts", lambda s, j: (F.coalesce(F.get(F.col("_starts"), j + 1),
                                                           F.col("_n")) - s).cast("double"))
    return (staged.withColumn(indices, idx).withColumn(values, vals)
            .drop("_feats", "_n", "_starts"))
