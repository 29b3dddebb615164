"""Readers for the raw tables and line formats."""

from murmuration.sources.tables import read_table
from murmuration.sources.lines import (parse_geo_lines, parse_review_lines, read_lines,
                                       valid_reviews)

__all__ = ["read_table", "read_lines", "parse_geo_lines", "parse_review_lines",
           "valid_reviews"]
