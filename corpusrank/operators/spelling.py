"""Likely intended words for misspelt ones, by edit distance.

Only words that could be within two edits of each other are compared. Two short words that near share what is left of
them after taking out up to two characters each. Of a long word cut into three parts, one must stand unchanged in any
word that near, shifted by at most two places. So every word gives a bounded number of keys, whatever its length, and an
equi-join on them finds all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FARTHEST = 2
#: Words of up to this many characters are compared by what is left of them.
SHORT = 12


def _without_one(word: Column) -> Column:
    """The word without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.char_length(word))
    return F.when(F.char_length(word) > 0, F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))).otherwise(
        F.array().cast("array<string>"))


def _remains(word: Column) -> Column:
    """The word with up to two characters taken out."""
    once = _without_one(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _without_one))))


def _part(word: Column, length: Column, part: Column, shift: Column) -> Column:
    """Key of the ``part``-th third of a word of ``length`` characters, read from ``word`` with a shift."""
    size = F.floor(length / 3)
    start = part * size + 1 + shift
    taken = F.substr(word, F.greatest(start, F.lit(1)), F.when(part == 2, length - 2 * size).otherwise(size))
    return F.when(start >= 1, F.concat_ws("\n", length.cast("string"), part.cast("string"), taken))


def _keys(word: Column, known: bool) -> Column:
    """Keys of a word. A known one also gives the parts that longer, shorter and shifted words could have."""
    length, thirds = F.char_length(word), F.array(*map(F.lit, range(3)))
    reach = F.array(*map(F.lit, range(-FARTHEST, FARTHEST + 1))) if known else F.array(F.lit(0))
    parts = F.flatten(F.transform(reach, lambda longer: F.flatten(F.transform(thirds, lambda part: F.transform(
        reach, lambda shift: _part(word, length + longer, part, shift))))))
    # Words around the limit give both kinds, as a searched word may be short and a known one long.
    short, long = length <= SHORT + (FARTHEST if known else 0), length > SHORT - (FARTHEST if known else 0)
    none = F.array().cast("array<string>")
    return F.array_compact(F.array_distinct(F.concat(F.when(short, _remains(word)).otherwise(none), F.when(long, parts).otherwise(none))))


def suggest_spellings(words: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest known word of each of ``words``: ``word, suggestion, distance``.

    ``known`` has ``term, df``. Only words within two inserted, deleted or replaced characters count; ties go to the one
    in more documents, then in byte order. A word without any so near gives no row.
    """
    asked = words.select("word", F.explode(_keys(F.col("word"), known=False)).alias("key"))
    terms = known.select("term", "df", F.explode(_keys(F.col("term"), known=True)).alias("key"))
    pairs = asked.join(terms, "key").select("word", "term", "df").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "term", FARTHEST)).where(F.col("distance").between(1, FARTHEST))
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("often"), "term")).alias("best"))
    return best.select("word", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"))
