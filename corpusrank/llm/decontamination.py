"""Find and remove benchmark passages in training text.

The windows of ten consecutive words of every benchmark item are hashed into a table small enough to broadcast.
Each document's windows are looked up in it, and hits are confirmed word by word. Everything runs as built-in
Spark expressions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
WINDOWS_PER_BROADCAST = 1_000_000


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normalized_words(text: Column) -> Column:
    """The text's words in lower case: runs of a-z, 0-9 and characters beyond ASCII. Null has none."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _pair(left: Column, right: Column, shift: int) -> Column:
    """Hash of each element with the one ``shift`` places on; the last ``shift`` elements are of no use."""
    return F.zip_with(left, F.slice(right, shift + 1, F.greatest(F.size(right) - shift, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _with_window_hashes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``hashes``: for each length in turn, the hash of the window that starts at each word."""
    df = df.withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
    size = 1
    while 2 * size <= max(lengths):
        df = df.withColumn(f"h{2 * size}", _pair(F.col(f"h{size}"), F.col(f"h{size}"), size))
        size *= 2
    windows = []
    for length in lengths:
        parts = [1 << i for i in reversed(range(length.bit_length())) if length >> i & 1]
        grams, done = F.col(f"h{parts[0]}"), parts[0]
        for part in parts[1:]:
            grams, done = _pair(grams, F.col(f"h{part}"), done), done + part
        windows.append(F.slice(grams, 1, F.greatest(F.size("words") - length + 1, F.lit(0))))
    return df.withColumn("hashes", F.concat(*windows))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows ``window`` (their words) with ``items``, the ids of the items that hold them.

    An item with fewer words than ``window_words`` is a single window; one without words has none.
    """
    items = benchmark.select(F.col(item_id).alias("item"), normalized_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.lit(window_words)))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark windows occur in each document.

    One row per document id: ``n_words``, ``hits`` (sorted array of ``start`` and ``end`` word positions, end
    excluded) and ``items`` (ids of the items found). Documents without hits have empty arrays. Ids name one text;
    copies of a row count once. More windows than one broadcast may hold are looked up in several passes.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, window_words)
    n_windows, lengths = windows.agg(F.count("*"), F.sort_array(F.collect_set(F.size("window")))).first()
    lengths = lengths or [window_words]
    table = _with_window_hashes(windows.withColumnRenamed("window", "words"), lengths).select(
        F.col("words").alias("window"), "items", F.size("words").alias("length"),
        F.element_at("hashes", 1 + _first_window(lengths, F.size("words"), F.size("words"))).alias("hash"))
    scanned = _with_window_hashes(
        docs.select(F.col(doc_id).alias("id"), normalized_words(F.col(text)).alias("words")), lengths)
    scanned = scanned.select("id", "words", F.size("words").alias("n_words"), F.posexplode_outer("hashes").alias("pos", "doc_hash"))
    start = F.col("pos") - _first_window(lengths, F.col("length"), F.col("n_words"))
    passes = -(-n_windows // WINDOWS_PER_BROADCAST) or 1
    found = []
    for i in range(passes):
        part = table if passes == 1 else table.where(F.pmod("hash", F.lit(passes)) == i)
        same = (F.col("doc_hash") == F.col("hash")) & (F.slice("words", start + 1, F.col("length")) == F.col("window"))
        found.append(scanned.join(F.broadcast(part), same, "left")
                     .where(F.col("length").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
                     .select("id", "n_words", "items", F.when(F.col("length").isNotNull(), F.struct(
                         start.alias("start"), (start + F.col("length")).alias("end"))).alias("hit")))
    hits = reduce(DataFrame.union, found).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("hit")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return hits.withColumnRenamed("id", doc_id)


def _first_window(lengths: list[int], length: Column, n_words: Column) -> Column:
    """Where the windows of ``length`` begin among all window hashes of a text: after those of smaller lengths."""
    before = [F.when(length > n, F.greatest(n_words - n + 1, F.lit(0))).otherwise(0) for n in lengths]
    return reduce(Column.__add__, before)


def merged_spans(hits: Column) -> Column:
    """Sorted hits joined where they touch or overlap."""
    spans = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(hits, spans, lambda done, hit: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= hit["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1))["end"], hit["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(hit))))


def hit_words(hits: Column) -> Column:
    """Number of words inside at least one of the sorted hits."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("until"))
    return F.aggregate(hits, state, lambda s, hit: F.struct(
        (s["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], s["until"]), F.lit(0))).alias("n"),
        F.greatest(s["until"], hit["end"]).alias("until")), lambda s: s["n"])


def remove_hits(docs: DataFrame, hits: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every hit word cut from its text, together with what stands before it since the last word.

    ``hits`` is the result of :func:`benchmark_hits`. Texts without a hit stay as they are, byte for byte.
    """
    spans = hits.where(F.size("hits") > 0).select(F.col(doc_id).alias("_hit_id"), merged_spans(F.col("hits")).alias("_hit_spans"))
    gap = ANY_CASE_WORD.replace("[^", "[").replace("]+", "]*")
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"(?s){gap}{ANY_CASE_WORD}(?:{gap}\\z)?"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("_hit_spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cleaned = F.when(F.col("_hit_id").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
    joined = docs.join(spans, F.col(doc_id) == F.col("_hit_id"), "left")
    return joined.withColumn(text, cleaned).select(*[F.col(c) for c in docs.columns])
