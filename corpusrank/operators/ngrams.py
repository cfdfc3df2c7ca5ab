"""N-gram expansion and counting.

An n-gram is a run of n adjacent tokens of one line (n = 1..max_n), its words joined by single spaces;
n-grams never cross lines. Expansion zips the token array with copies of itself shifted by 1..max_n-1
positions and explodes the zipped array once, so every output row carries at most max_n words instead
of the whole line: a line of L tokens costs O(L * max_n), even for lines of thousands of words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.functions.text import ascii_tokens, words_in
from corpusrank.operators.common import membership, spread
from corpusrank.session import materialize


def _window_struct(tokens: Column, max_n: int) -> Column:
    """Array of structs (w0 .. w{max_n-1}): element i holds tokens i .. i+max_n-1, null past the end."""
    size = F.size(tokens)
    shifted = [tokens] + [F.slice(tokens, k + 1, F.greatest(size - k, F.lit(0))) for k in range(1, max_n)]
    fields = ", ".join(f"w{k}: string" for k in range(max_n))
    return F.arrays_zip(*shifted).cast(f"array<struct<{fields}>>")


def _ngram_rows(max_n: int, min_n: int = 1) -> Column:
    """Per zipped position, one struct (n, ngram) per order; null where the n-gram runs past the line end."""
    entries = []
    for n in range(min_n, max_n + 1):
        words = [F.col(f"_w.w{k}") for k in range(n)]
        entries.append(
            F.when(F.col(f"_w.w{n - 1}").isNotNull(), F.struct(F.lit(n).alias("n"), F.concat_ws(" ", *words).alias("ngram")))
        )
    return F.array(*entries)


def expand_tokens(df: DataFrame, tokens: str = "tokens", max_n: int = 5, keep: list[str] | None = None,
                  with_pos: bool = False) -> DataFrame:
    """One row per n-gram occurrence of orders 1..max_n in each token array.

    Columns: ``keep`` columns, optional ``pos`` (0-based start), ``n int``, ``ngram string``.
    """
    keep = list(keep or [])
    zipped = df.select(*keep, F.posexplode(_window_struct(F.col(tokens), max_n)).alias("pos", "_w"))
    rows = zipped.select(*keep, "pos", F.explode(_ngram_rows(max_n)).alias("_g")).where(F.col("_g").isNotNull())
    cols = [*keep] + (["pos"] if with_pos else []) + [F.col("_g.n").alias("n"), F.col("_g.ngram").alias("ngram")]
    return rows.select(*cols)


def line_ngrams(lines: DataFrame, line: str = "line", max_n: int = 5, keep: list[str] | None = None,
                with_pos: bool = False) -> DataFrame:
    """N-gram occurrences of raw text lines, tokenized to lower-case ASCII-letter words."""
    keep = list(keep or [])
    tokens = spread(lines).select(*keep, ascii_tokens(line).alias("tokens"))
    return expand_tokens(tokens, "tokens", max_n, keep, with_pos)


def count_ngrams(occurrences: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Occurrences per distinct n-gram: ``group..., ngram, n, cnt``. Partial counts are combined map-side."""
    group = list(group or [])
    return occurrences.groupBy(*group, "ngram", "n").agg(F.count(F.lit(1)).alias("cnt")).select(
        *group, "ngram", F.col("n").cast("int").alias("n"), "cnt"
    )


#: Words of text whose longer n-grams one task counts: what a task holds in memory stays the same as the text grows.
WORDS_PER_TASK = 250_000
#: Lines in a file of ``distinct_texts``. A task that deals them out holds about five times their text in memory.
LINES_PER_FILE = 10_000


def distinct_texts(lines: DataFrame, line: str = "line", group: list[str] | None = None) -> DataFrame:
    """The words of text lines, stored once for all lines that say the same: ``group..., words, times``.

    ``words`` joins the line's words by spaces. Lines without words are left out.
    """
    group = list(group or [])
    words = spread(lines).select(*group, F.concat_ws(" ", ascii_tokens(line)).alias("words")).where(F.col("words") != "")
    return materialize(words.groupBy(*group, "words").agg(F.count(F.lit(1)).alias("times")), "distinct_texts", LINES_PER_FILE)


def _windows(texts: DataFrame, max_n: int, group: list[str]) -> DataFrame:
    tokens = texts.select(*group, "times", F.split("words", " ").alias("tokens"))
    return tokens.select(*group, "times", F.explode(_window_struct(F.col("tokens"), max_n)).alias("_w"))


def _deal_windows(windows: DataFrame, n_words: int, by_range: bool = True) -> DataFrame:
    """``windows`` dealt by the first three words of each ``window``, in parts of bounded size.

    ``by_range`` puts similar n-grams together, so that they take less space; ``windows`` is then read twice.
    """
    deal = windows.repartitionByRange if by_range else windows.repartition
    return deal(max(1, -(-n_words // WORDS_PER_TASK)), F.substring_index("window", " ", 3))


def _long_ngrams(dealt: DataFrame, max_n: int, group: list[str]) -> DataFrame:
    """The n-grams of three words or more at the start of each ``window``, as rows of ``ngram_occurrences``."""
    longer = F.array(*[F.substring_index("window", " ", n) for n in range(3, max_n + 1)])
    found = F.slice(longer, F.lit(1), F.greatest(words_in("window") - 2, F.lit(0)))
    if "counted" in dealt.columns:
        found = F.when(F.col("counted"), F.array("window")).otherwise(found)
    return dealt.select(*group, "times", F.substring_index("window", " ", 3).alias("start"), F.explode(found).alias("ngram"))


def _short_ngrams(dealt: DataFrame, group: list[str]) -> DataFrame:
    """The word and the pair at the start of each ``window``, as rows of ``ngram_occurrences``."""
    fresh = dealt.where(~F.col("counted")) if "counted" in dealt.columns else dealt
    shorter = F.array(*[F.substring_index("window", " ", n) for n in (1, 2)])
    found = F.slice(shorter, F.lit(1), F.least(words_in("window"), F.lit(2)))
    return fresh.select(*group, "times", F.lit("").alias("start"), F.explode(found).alias("ngram"))


def ngram_occurrences(texts: DataFrame, max_n: int = 5, group: list[str] | None = None,
                      known: DataFrame | None = None) -> list[DataFrame]:
    """N-grams of ``distinct_texts`` to be counted by ``start`` and ``ngram``: ``group..., times, start, ngram``.

    Each word is sent once with those that follow it, not once for every length, to a task that gets all n-grams with the
    same first three words. The first table has words and pairs. The same ones lie together in few of these tasks, so each
    task sums up nearly all of them itself, and holds few different ones in memory however long the text is. The second
    table has longer n-grams. Grouping it by ``start``, and anything else, moves no more rows. Counts that are ``known``
    already, as ``group..., ngram, cnt``, go the same ways, each as one row.
    """
    group = list(group or [])
    if known is not None:
        known = known.select(*group, F.col("cnt").alias("times"), "ngram")
    if max_n < 3:
        tokens = texts.select(*group, "times", F.split("words", " ").alias("tokens"))
        found = [expand_tokens(tokens, max_n=max_n, keep=[*group, "times"]).select(*group, "times", F.lit("").alias("start"), "ngram")]
        few = known
    else:
        whole = _windows(texts, max_n, group).select(*group, "times", F.concat_ws(" ", *[F.col(f"_w.w{k}") for k in range(max_n)]).alias("window"))
        if known is not None:
            few = known.where(words_in("ngram") < 3)
            more = known.where(words_in("ngram") > 2).select(*group, "times", F.col("ngram").alias("window"), F.lit(True).alias("counted"))
            whole = whole.withColumn("counted", F.lit(False)).unionByName(more)
        dealt = _deal_windows(whole, number_of_words(texts))
        found = [_short_ngrams(dealt, group), _long_ngrams(dealt, max_n, group)]
    if known is not None:
        found[0] = found[0].unionByName(few.withColumn("start", F.lit("")))
    return found


def number_of_words(texts: DataFrame) -> int:
    """Words in ``distinct_texts``, each different line counted once."""
    return texts.agg(F.sum(words_in("words"))).first()[0] or 0


def _sum_up(occurrences: DataFrame, group: list[str]) -> DataFrame:
    counts = occurrences.groupBy("start", *group, "ngram").agg(F.sum("times").alias("cnt"))
    return counts.select(*group, "ngram", words_in("ngram").cast("int").alias("n"), "cnt")


def ngram_counts_of_lines(lines: DataFrame, line: str = "line", max_n: int = 5, group: list[str] | None = None,
                          known: DataFrame | None = None) -> DataFrame:
    """Counts of every n-gram of orders 1..max_n over text lines: ``group..., ngram, n, cnt``.

    Counts that are ``known`` already, of n-grams of any length, are added in the same step.
    """
    group = list(group or [])
    counts = [_sum_up(rows, group) for rows in ngram_occurrences(distinct_texts(lines, line, group), max_n, group, known)]
    return reduce(DataFrame.unionByName, counts)


def prune_counts(counts: DataFrame, threshold: int = 2) -> DataFrame:
    """Keep n-grams whose count is strictly above ``threshold``."""
    return counts.where(F.col("cnt") > threshold)


def frequent_ngram_counts(lines: DataFrame, line: str = "line", threshold: int = 2, max_n: int = 5,
                          group: list[str] | None = None) -> DataFrame:
    """The n-grams that occur more than ``threshold`` times: the same rows as pruning ``ngram_counts_of_lines``.

    No n-gram is more frequent than a pair of neighbouring words in it. So words and pairs are counted first, and
    longer n-grams only where all of their pairs are frequent. Most long n-grams are rare and then never reach the
    shuffle.
    """
    group = list(group or [])
    texts = distinct_texts(lines, line, group)
    pairs = _sum_up(ngram_occurrences(texts, min(max_n, 2), group)[0], group)
    short = materialize(prune_counts(pairs, threshold), "frequent_pairs")
    if max_n < 3:
        return short
    first, second = F.substring_index("ngram", " ", 1), F.substring_index("ngram", " ", -1)
    frequent = membership(short.where(F.col("n") == 2).select(F.xxhash64(*group, first, second)))
    length = F.lit(max_n)
    for k in reversed(range(max_n - 1)):
        word, following = F.col(f"_w.w{k}"), F.col(f"_w.w{k + 1}")
        length = F.when(following.isNotNull() & frequent(F.xxhash64(*group, word, following)), length).otherwise(k + 1)
    cut = F.array(*[F.when(F.lit(n > 2), F.concat_ws(" ", *[F.col(f"_w.w{k}") for k in range(n)])) for n in range(1, max_n + 1)])
    windows = _windows(texts, max_n, group).where(F.col("_w.w2").isNotNull()).select(
        *group, "times", F.explode(F.slice(cut, length, F.lit(1))).alias("window")).where(F.col("window").isNotNull())
    longer = _sum_up(_long_ngrams(_deal_windows(windows, number_of_words(texts), by_range=False), max_n, group), group)
    return short.unionByName(prune_counts(longer, threshold))


def occurrences_per_order(lines: DataFrame, line: str = "line", max_n: int = 5) -> DataFrame:
    """Exact occurrences per order without expanding: a line of L tokens has max(L - n + 1, 0) n-grams of order n."""
    sizes = lines.select(F.size(ascii_tokens(line)).alias("L"))
    sums = [F.sum(F.greatest(F.col("L") - (n - 1), F.lit(0))).alias(f"o{n}") for n in range(1, max_n + 1)]
    wide = sizes.agg(*sums)
    stack = ", ".join(f"{n}, o{n}" for n in range(1, max_n + 1))
    return wide.selectExpr(f"stack({max_n}, {stack}) as (n, occurrences)").select(
        F.col("n").cast("int").alias("n"), F.col("occurrences").cast("long").alias("occurrences")
    ).where(F.col("occurrences") > 0)


#: With more frequent words than this, ``runs_of_frequent_words`` leaves lines whole.
MOST_FREQUENT_WORDS = 10_000


def runs_of_frequent_words(lines: DataFrame, least: float, line: str = "line") -> DataFrame:
    """Text lines as ``tokens``, cut at each word that occurs fewer than ``least`` times in all of them.

    No n-gram is more frequent than its rarest word, so every n-gram that occurs at least that often is still there, as
    often as before.
    """
    tokens = spread(lines).select(ascii_tokens(line).alias("tokens"))
    counts = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    frequent = [r["word"] for r in counts.where(F.col("cnt") >= least).select("word").limit(MOST_FREQUENT_WORDS + 1).collect()]
    if len(frequent) > MOST_FREQUENT_WORDS:
        return tokens
    marked = F.array_join(F.transform("tokens", lambda word: F.when(word.isin(frequent), word).otherwise("|")), " ")
    runs = tokens.select(F.explode(F.split(marked, r"\|")).alias("run")).select(F.trim("run").alias("run")).where(F.col("run") != "")
    return runs.select(F.split("run", " ").alias("tokens"))


def order_summary(counts: DataFrame, threshold: int = 2) -> DataFrame:
    """Per order: distinct n-grams, occurrences, and survivors (distinct n-grams with count above threshold)."""
    return counts.groupBy("n").agg(
        F.count(F.lit(1)).alias("distinct_ngrams"),
        F.sum("cnt").alias("occurrences"),
        F.count(F.when(F.col("cnt") > threshold, True)).alias("survivors"),
    ).select(F.col("n").cast("int"), "distinct_ngrams", F.col("occurrences").cast("long"), "survivors")


def top_ngrams(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent n-grams of each order, ties by n-gram ascending; rank 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which also cuts each partition to k rows per
    order before the shuffle, so a huge order never lands whole in one task.
    """
    w = Window.partitionBy("n").orderBy(F.col("cnt").desc(), F.col("ngram").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", "cnt")


def approx_distinct_per_order(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct n-grams per order (HyperLogLog++, relative standard deviation ``rsd``) and exact
    occurrences. Sketches merge map-side, so no n-gram string is shuffled."""
    return occurrences.groupBy("n").agg(
        F.approx_count_distinct("ngram", rsd).cast("long").alias("distinct_estimate"),
        F.count(F.lit(1)).alias("occurrences"),
    ).select(F.col("n").cast("int"), "distinct_estimate", "occurrences")
