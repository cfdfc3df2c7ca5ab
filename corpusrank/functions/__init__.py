"""Column expressions used by the operators."""

from corpusrank.functions.text import (
    ascii_normalize,
    ascii_tokens,
    long_enough,
    markup_clean,
    normalize_query,
    search_terms,
    split_lines,
    strip_controls,
    utc_day,
    utc_hour,
)

__all__ = [
    "ascii_normalize",
    "ascii_tokens",
    "long_enough",
    "markup_clean",
    "normalize_query",
    "search_terms",
    "split_lines",
    "strip_controls",
    "utc_day",
    "utc_hour",
]
