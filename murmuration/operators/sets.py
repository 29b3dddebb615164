"""Set difference with bag semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame


def subtract_rows(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` equal to no row of ``other`` on ``on``; duplicates among the kept
    rows stay.  For ``a, a, b, b, c`` minus ``a`` this gives ``b, b, c`` (a left anti
    join), unlike ``DataFrame.subtract`` (``b, c``) or ``exceptAll`` (``a, b, b, c``)."""
    # distinct combines the copies of a common row before the shuffle
    return df.join(other.select(*on).distinct(), on, "left_anti")
