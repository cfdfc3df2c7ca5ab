"""Column expressions for cleaning and tokenizing text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation on the executors.
Regular expressions use the Java dialect that Spark's ``regexp_*`` functions use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 (controls and the ASCII space), which servers and Java's trim() strip from both ends.
CONTROLS = "".join(map(chr, range(0x21)))
# Line breaks: a CR LF pair, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# Markup: every shortest span from '<' to the next '>'.
MARKUP_SPAN = r"<[^>]*>"
# Unicode punctuation (general category P) and ASCII digits.
PUNCT_OR_DIGIT = r"[\p{P}0-9]"
# Whitespace runs as Java's \s sees them: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"\s+"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 at both ends; unlike Spark's trim() this also removes tabs and CRs."""
    return F.btrim(col_of(c), F.lit(CONTROLS))


def ascii_normalize(c: Column | str) -> Column:
    """Replace every character other than a-z and A-Z by a space, then lowercase.

    Replacing first matters: lowercasing some non-ASCII letters (such as a dotted capital I) yields ASCII.
    """
    return F.lower(F.regexp_replace(col_of(c), "[^a-zA-Z]", " "))


def ascii_tokens(c: Column | str) -> Column:
    """Lower-case ASCII-letter words of a line, in order; a null or blank line gives an empty list."""
    words = F.split(F.lower(F.regexp_replace(col_of(c), "[^a-zA-Z]+", " ")), " ")
    return F.coalesce(F.array_remove(words, ""), _empty_strings())


def words_in(c: Column | str) -> Column:
    """Number of words in a text that joins them by single spaces."""
    return F.octet_length(col_of(c)) - F.octet_length(F.replace(col_of(c), F.lit(" "), F.lit(""))) + 1


def markup_clean(c: Column | str) -> Column:
    """Searchable text of a marked-up body.

    In order: markup spans, the two characters backslash-n, Unicode punctuation and ASCII digits become
    spaces; then Unicode lowercase; then U+0000..U+0020 are stripped at both ends. Symbols such as ``$ + ©``
    and accented letters stay; inner whitespace runs stay as they are. A null body gives null.
    """
    x = F.regexp_replace(col_of(c), MARKUP_SPAN, " ")
    x = F.replace(x, F.lit("\\n"), F.lit(" "))
    x = F.regexp_replace(x, PUNCT_OR_DIGIT, " ")
    return strip_controls(F.lower(x))


def search_terms(clean: Column | str) -> Column:
    """Terms of cleaned text: split on whitespace runs, no empty term; null text gives an empty list."""
    return F.coalesce(F.array_remove(F.split(col_of(clean), WHITESPACE_RUN), ""), _empty_strings())


def normalize_query(c: Column | str) -> Column:
    """Lookup key of a typed query: strip U+0000..U+0020 at both ends, then Unicode lowercase."""
    return F.lower(strip_controls(c))


def long_enough(c: Column | str, min_length: int) -> Column:
    """True when the raw value is not null and has at least ``min_length`` code points."""
    c = col_of(c)
    return c.isNotNull() & (F.char_length(c) >= min_length)


def split_lines(c: Column | str) -> Column:
    """Lines of a text, split at CR LF, lone CR or lone LF; empty lines and a trailing empty line are kept."""
    return F.split(col_of(c), LINE_BREAK, -1)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / hour) * hour)
