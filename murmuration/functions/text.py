"""Word, character and hashtag rules for post text.

The rules follow a classic ``String.split(" ")`` word count:

* words are the pieces between single spaces (U+0020); tabs, newlines and other
  white space are ordinary characters;
* leading and inner empty pieces are kept, trailing empty pieces are dropped;
* empty text is one empty word, text made only of spaces has no words;
* characters are counted in UTF-16 code units (a code point above U+FFFF counts 2)
  and empty text counts 1;
* a hashtag is any word that starts with ``#``, kept exactly as written.

Every helper is a built-in expression, so it runs inside whole-stage code generation.
Null text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Split text at single spaces, keeping leading and inner empty words."""
    t = _col(text)
    trimmed = F.rtrim(t)  # rtrim removes trailing U+0020 only
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def word_count(text) -> Column:
    """Number of words of ``tokens``; 1 for empty text, 0 for all-space text."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(tokens(t))).cast("int")


def char_count(text) -> Column:
    """Length in UTF-16 code units; empty text counts 1."""
    t = _col(text)
    utf16_units = F.octet_length(F.encode(t, "UTF-16BE")) / 2
    return F.when(t == "", F.lit(1)).otherwise(utf16_units.cast("int")).cast("int")


def hashtags(text, null_as_empty: bool = True) -> Column:
    """Words that start with ``#``, in text order, repeats kept.

    Null text gives an empty array, or null with ``null_as_empty=False`` (used before
    deduplication, so a delivery missing its text does not hide another's tags).
    """
    t = _col(text)
    tags = F.filter(tokens(t), lambda w: w.startswith("#"))
    return F.coalesce(tags, F.array().cast("array<string>")) if null_as_empty else tags


def code_points(text) -> Column:
    """The code points of text as one-character strings; empty text gives ``[""]``."""
    t = _col(text)
    return F.when(t == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(t, F.lit("(?s)."), 0))


def code_point_units(ch) -> Column:
    """UTF-16 width of a one-code-point string: 2 above U+FFFF, else 1."""
    c = _col(ch)
    return F.when(F.octet_length(c) == 4, F.lit(2)).otherwise(F.lit(1)).cast("int")
