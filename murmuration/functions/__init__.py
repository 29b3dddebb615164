"""Column -> Column helpers."""

from murmuration.functions.text import (char_count, code_points, hashtags, tokens,
                                        word_count)
from murmuration.functions.hashing import term_feature

__all__ = ["tokens", "word_count", "char_count", "hashtags", "code_points", "term_feature"]
