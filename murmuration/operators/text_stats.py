"""Word and character totals with truncated per-post averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import char_count, word_count


def text_measures(text: Column | str = "text") -> list[Column]:
    """Per-row measures to compute before any shuffle: n_words and n_chars, both null
    exactly when the text is null."""
    t = F.col(text) if isinstance(text, str) else text
    return [word_count(t).alias("n_words"), char_count(t).alias("n_chars")]


def stats_aggregates(count_name: str = "n_posts") -> list[Column]:
    """Partial-aggregatable sums over rows carrying ``text_measures``."""
    return [F.count("n_words").alias(count_name),
            F.sum("n_words").cast("long").alias("n_words"),
            F.sum("n_chars").cast("long").alias("n_chars")]


def with_averages(df: DataFrame, count_name: str = "n_posts") -> DataFrame:
    """Drop empty groups and add ``avg_words`` and ``avg_chars`` truncated to integers."""
    n = F.col(count_name)
    return (df.where(n > 0)
            .withColumn("avg_words", F.floor(F.col("n_words") / n).cast("long"))
            .withColumn("avg_chars", F.floor(F.col("n_chars") / n).cast("long")))


def text_stats(rows: DataFrame, by: list[str] | tuple[str, ...] = (),
               text: str = "text", count_name: str = "n_posts") -> DataFrame:
    """Statistics of ``text`` over ``rows``, overall or per ``by`` group.

    Rows with null text are left out of every figure; groups with no text give no row.
    Sums are algebraic, so a skewed group key is combined map-side before the shuffle.
    """
    measured = rows.select(*by, *text_measures(text))
    grouped = measured.groupBy(*by).agg(*stats_aggregates(count_name))
    out = with_averages(grouped, count_name)
    return out.select(*by, count_name, "n_words", "n_chars", "avg_words", "avg_chars")
