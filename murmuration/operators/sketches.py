"""Approximate aggregates with stated error bounds.

* ``heavy_hitters`` -- Spark's frequent-items sketch, sized from the requested error.
* ``sliding_distinct`` -- distinct counts per sliding window from HyperLogLog sketches:
  one sketch per pane, pane sketches unioned into windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.operators.windows import expand_to_windows, pane_start, window_end


def heavy_hitters(items: DataFrame, item_col: str, min_share: float,
                  max_error_share: float) -> DataFrame:
    """Frequent items with estimated counts, in one pass with bounded memory.

    With ``T`` the number of non-null items and ``e = max_error_share / 2``: every item
    whose count is at least ``min_share * T`` is returned, every returned item has a
    count of at least ``(min_share - 2 * e) * T``, and each ``n_est`` is off by at most
    ``e * T``.
    """
    most = math.ceil(1 / (min_share - max_error_share / 2))
    # the sketch's error is 3.5 / size, and it tracks three quarters of its size
    size = 2 ** math.ceil(math.log2(7 / max_error_share))
    found = (items.select(F.col(item_col).alias("item")).where(F.col("item").isNotNull())
             .agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(item, {most}, {size * 3 // 4})").alias("top")))
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.lit(min_share - max_error_share / 2) * F.col("total"))
            .select(F.col("top.item").alias(item_col), F.col("top.count").alias("n_est")))


def sliding_distinct(rows: DataFrame, ts: str, value: str, size_seconds: int = 300,
                     slide_seconds: int = 30, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ``value`` per epoch-aligned sliding window.

    ``lg_k = 14`` gives a relative standard error near 0.8%; small counts are exact.
    Windows without a value give no row.
    """
    panes = (rows.where(F.col(value).isNotNull())
             .select(pane_start(ts, slide_seconds).alias("pane_start"), value)
             .groupBy("pane_start").agg(F.hll_sketch_agg(value, lg_k).alias("sk")))
    windows = (expand_to_windows(panes, size_seconds, slide_seconds)
               .groupBy("window_start").agg(F.hll_union_agg("sk").alias("sk")))
    return windows.select("window_start", window_end(size_seconds).alias("window_end"),
                          F.hll_sketch_estimate("sk").alias("n_est"))
