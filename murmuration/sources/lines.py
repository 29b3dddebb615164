"""Raw line formats: tab-separated labelled reviews and comma-separated geotagged posts.

Both readers split by field position, like ``String.split`` in Java: a line is cut at
every separator and trailing empty fields are dropped, while leading and inner empty
fields stay.  Lines that do not have the required fields are not silently lost: each
parser returns the good rows and a quarantine of the rejected lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An optionally signed decimal number with optional exponent and surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


class Parsed(NamedTuple):
    """Well-formed rows and the quarantined lines of one parse."""
    rows: DataFrame
    malformed: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, as column ``value``."""
    return spark.read.text(path)


def split_fields(line: Column, separator: str) -> Column:
    """Fields of a line: cut at every separator, trailing empty fields dropped."""
    trailing = F.regexp_replace(line, f"{separator}+\\z", "")
    return F.split(trailing, separator)


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``text<TAB>label`` lines into ``text`` and the raw ``label_raw`` field.

    Fields after the second are ignored, so a tab inside a review truncates its text.
    Lines with fewer than two fields (no tab, empty, or only ``text<TAB>``) go to the
    quarantine.  Nothing is trimmed.
    """
    fields = split_fields(F.col(line_col), "\t")
    with_fields = lines.withColumn("_fields", fields)
    ok = F.size("_fields") >= 2
    rows = (with_fields.where(ok)
            .withColumn("text", F.get("_fields", 0))
            .withColumn("label_raw", F.get("_fields", 1))
            .drop("_fields", line_col))
    malformed = with_fields.where(~ok).drop("_fields")
    return Parsed(rows, malformed)


def valid_reviews(parsed_rows: DataFrame) -> DataFrame:
    """Keep labels that are exactly ``'0'`` or ``'1'`` and make them integers.

    Any other value (``'2'``, ``'1.0'``, ``' 1'``, ``'1\\r'``...) is dropped silently.
    """
    return (parsed_rows.where(F.col("label_raw").isin("0", "1"))
            .withColumn("label", F.col("label_raw").cast("int"))
            .drop("label_raw"))


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & (F.abs(F.col(c)) < float("inf"))


def parse_geo_lines(lines: DataFrame, line_col: str = "line") -> Parsed:
    """``x,y[,...],text`` lines into ``x``, ``y`` and ``text``.

    x and y are the first two fields and must be finite decimal numbers; ``text`` is the
    last field, so a text containing commas keeps only its part after the last comma,
    and a two-field line's text is its y field as written.  Middle fields are ignored.
    Lines with fewer than two fields or unreadable coordinates go to the quarantine.
    """
    fields = split_fields(F.col(line_col), ",")
    fx, fy = F.get("_fields", 0), F.get("_fields", 1)
    with_fields = (lines.withColumn("_fields", fields)
                   .withColumn("x", F.when(fx.rlike(DECIMAL_PATTERN), fx.try_cast("double")))
                   .withColumn("y", F.when(fy.rlike(DECIMAL_PATTERN), fy.try_cast("double"))))
    ok = F.coalesce((F.size("_fields") >= 2) & _finite("x") & _finite("y"), F.lit(False))
    rows = (with_fields.where(ok)
            .withColumn("text", F.element_at("_fields", -1))
            .drop("_fields", line_col))
    malformed = with_fields.where(~ok).drop("_fields", "x", "y")
    return Parsed(rows, malformed)
