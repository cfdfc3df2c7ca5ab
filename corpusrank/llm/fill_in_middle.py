"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut in three, and its middle is moved to the end behind marks: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
(form ``psm``) or ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form ``spm``). Some texts stay as they are (``plain``).
Each row gets a regular expression of its own that counts the characters of prefix and middle, so one match captures
all three parts and one replacement puts them in their new order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One code point; with ``(?s)``, line ends count too.
UNIT = "."
COUNTED_AT_ONCE = 64


def count_units(text: Column) -> Column:
    """Number of code points: whole blocks first, then the rest, so a long text never becomes a list of characters."""
    blocks = F.regexp_count(text, F.lit(f"(?s){UNIT}{{{COUNTED_AT_ONCE}}}")) * COUNTED_AT_ONCE
    return (blocks + F.regexp_count(F.substr(text, blocks + 1), F.lit(f"(?s){UNIT}"))).cast("long")


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th eight hex digits of a checksum as an unsigned integer."""
    return F.conv(F.substring(key, 8 * number - 7, 8), 16, 10).cast("long")


def rearrange_middles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                      spm_percent: int = 20, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """One row per input row: the id, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Cuts and form follow from ``seed`` and the id, so a rerun and repeated rows give the same; a null id counts as
    empty. About ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the others get the form ``spm``. A
    text that is null, empty or holds one of the ``marks`` is always plain, with null for the two lengths; a null text
    gives an empty output. Other columns play no part.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(doc_id), F.coalesce(text, F.lit("")).alias("_text"), key.alias("_key"))
    rows = rows.withColumn("n", count_units(F.col("_text")))
    first, second = (_draw(F.col("_key"), i) % (F.col("n") + 1) for i in (1, 2))
    marked = F.col("_text").rlike("|".join(map(re.escape, marks)))
    form = (F.when((F.col("n") == 0) | marked | (_draw(F.col("_key"), 3) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(F.col("_key"), 4) % 100 < spm_percent, "spm").otherwise("psm"))
    rows = rows.select(F.col(doc_id), "_text", "n", form.alias("form"), F.least(first, second).alias("_prefix"),
                       F.abs(first - second).alias("_middle"))

    parts = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)({UNIT}*+)\z", "_prefix", "_middle")
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", m) for m in marks)
    order = F.when(F.col("form") == "spm", f"{suffix}$3{prefix}$1{middle}$2").otherwise(f"{prefix}$1{suffix}$3{middle}$2")
    moved = F.col("form") != "plain"
    return rows.select(doc_id, "n", "form", F.when(moved, F.col("_prefix")).alias("prefix_chars"),
                       F.when(moved, F.col("_middle")).alias("middle_chars"),
                       F.when(moved, F.regexp_replace("_text", parts, order)).otherwise(F.col("_text")).alias("output"))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``rearrange_middles`` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
