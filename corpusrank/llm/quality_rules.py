"""Rule-based text quality: repetition counts, and divergence from how a language usually looks.

Every language in the corpus gets a reference: the shares of its character classes and of its most common words.
A document is held against all references by Jensen-Shannon distance and passes if it is near enough to one of
them. Everything runs as built-in Spark expressions on one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Runs of lower-case letters, capitals, digits, white space and characters beyond ASCII; the rest is one more class.
CHARACTER_CLASSES = ("[a-z]+", "[A-Z]+", "[0-9]+", r"[\x20\x09-\x0D]+", r"[^\x00-\x7F]+")
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LanguageReference:
    """Shares of the character classes, and of the common words followed by all other words."""

    classes: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def class_counts(text: Column) -> Column:
    """Characters of each class, as an array. Each class is taken out before the next one is looked for."""
    def lengths(rest: Column, classes: tuple[str, ...]) -> Column:
        own = F.array(F.length(rest))
        if not classes:
            return own
        return F.concat(own, _let(F.regexp_replace(rest, classes[0], ""), lambda left: lengths(left, classes[1:])))

    return _let(lengths(text, CHARACTER_CLASSES), lambda n: F.zip_with(
        n, F.slice(n, 2, len(CHARACTER_CLASSES)), lambda before, after: before - F.coalesce(after, F.lit(0))))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def repeated_words(words: Column) -> Column:
    """Number of words in windows of ``REPEAT_WINDOW`` words that occur more than once in the text."""
    count = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    window = lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, REPEAT_WINDOW)]))
    grams = F.slice(_let(F.transform(words, lambda w: F.xxhash64(w)), window), 1, count)

    def beside(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
        return _let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(same(F.get(s, i - 1), x), F.lit(False))
                                                | F.coalesce(same(F.get(s, i + 1), x), F.lit(False))))

    def covered(g: Column) -> Column:
        # Half of each hash and its place fit in one number, which sorts fast; whole hashes then settle the few matches.
        low = (1 << 31) - 1
        halves = F.sort_array(F.transform(g, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
        places = F.transform(beside(halves, lambda a, b: a.bitwiseXOR(b) <= low), lambda x: x.bitwiseAND(F.lit(low)).cast("int"))
        likely = F.sort_array(F.transform(places, lambda i: F.struct(F.get(g, i).alias("h"), i.alias("i"))))
        twice = F.transform(beside(likely, lambda a, b: a["h"] == b["h"]), lambda x: x["i"])
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("until"))
        return F.aggregate(F.sort_array(twice), state, lambda s, i: F.struct(
            (s["n"] + i + REPEAT_WINDOW - F.greatest(i, s["until"])).alias("n"), (i + REPEAT_WINDOW).alias("until")), lambda s: s["n"])

    return _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = 12) -> list[LanguageReference]:
    """Learn the references from all rows with a language; one entry per language."""
    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    classes = known.select("lang", class_counts(F.col("text")).alias("n")).groupBy("lang").agg(
        F.array(*[F.sum(F.col("n")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]).alias("classes"))
    counts = known.select("lang", F.explode(text_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common_words)
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    words = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("top"))
    found = []
    for row in classes.join(words, "lang").join(totals, "lang").orderBy("lang").collect():
        shares = [w["count"] / row.total for w in row.top]
        found.append(LanguageReference(tuple(n / max(sum(row.classes), 1) for n in row.classes),
                                       tuple(w.word for w in row.top), (*shares, max(0.0, 1 - sum(shares)))))
    return found


def js_distance(counts: Column, shares: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and reference shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    found = _let(counts, lambda c: _let(F.greatest(_total(c), F.lit(1)), lambda total: F.transform(c, lambda n: n / total)))
    terms = F.zip_with(found, F.array(*map(F.lit, shares)), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def divergence(references: list[LanguageReference], words: Column, classes: Column) -> Column:
    """Mean of the character-class and common-word distances to the nearest language; 0 without references."""
    if not references:
        return F.lit(0.0)
    common = sorted({w for r in references for w in r.words})
    listed = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(common)), "  "), F.lit(" "))

    def distances(text: Column) -> Column:
        each = []
        for r in references:
            counts = [((F.length(text) - F.length(F.replace(text, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("int") for w in r.words]
            all_counts = _let(F.array(*counts), lambda c: F.concat(c, F.array(F.size(words) - _total(c))))
            each.append((js_distance(classes, r.classes) + js_distance(all_counts, r.word_shares)) / 2)
        return F.array_min(F.array(*each))

    return _let(listed, distances)


def judge_quality(docs: DataFrame, references: list[LanguageReference], doc_id: str = "doc_id", text: str = "text",
                  most_divergence: float = 0.25, least_words: int = 50) -> DataFrame:
    """Counts and verdict for every row of ``docs``: its id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``divergence``, ``base_failed`` and ``kept``.

    A text fails at once with under 10 words, or with over a fifth of them in repeated five-word windows. Others
    are kept if they lie within ``most_divergence`` of a language; texts under ``least_words`` words are too short
    to measure and are kept. Null counts as empty. Other columns of ``docs`` play no part.
    """
    t = F.col("text")
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("id", "text", text_words(t).alias("words"), class_counts(t).alias("classes"),
                       F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    rows = rows.select(
        F.col("id"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        divergence(references, F.col("words"), F.col("classes")).alias("divergence"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = (F.col("n_words") < least_words) | (F.col("divergence") <= most_divergence)
    return rows.select(F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "divergence", failed.alias("base_failed"), (~failed & usual).alias("kept"))
