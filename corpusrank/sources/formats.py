"""Text formats: n-gram count files, article dumps, edge lists, model text and rankings.

Parsers never drop a bad line silently. Each returns every input line with a ``valid`` flag and a
``reason``; ``accepted`` and ``rejected`` split that result, and ``quarantine`` writes the rejected lines to
a table of their own so they can be inspected and replayed. Parsing is a narrow projection, so it runs in
the scan stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.functions.text import words_in
from corpusrank.sources.tables import VersionedTable

# A decimal integer id, as Java's Long.parseLong reads it.
DECIMAL_INTEGER = r"\A[+-]?[0-9]+\z"


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that parsed, projected to ``columns``."""
    return parsed.where(F.col("valid")).select(*columns)


def rejected(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that did not parse, with their ``reason``."""
    return parsed.where(~F.col("valid")).select(*columns, "reason")


def quarantine(bad: DataFrame, table_path: str) -> int:
    """Write rejected lines as a new version of the quarantine table at ``table_path``."""
    return VersionedTable(bad.sparkSession, table_path).write(bad)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` per record (line breaks LF, CR LF or CR end a record)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Text files of records as one ``line`` each. Only LF ends a record, so a field may hold a lone CR."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


# ---------------------------------------------------------------- n-gram counts: phrase TAB count


def parse_ngram_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Parse ``phrase<TAB>count`` records.

    Valid: at least two tab-separated fields, a non-empty phrase, and a count of decimal digits only that
    fits a signed 64-bit integer; further fields are ignored. Invalid records get the first failing check
    as ``reason``: ``no_count`` (fewer than two fields or an empty count), ``empty_phrase``, ``bad_count``.
    Adds ``ngram string, n int, cnt bigint, valid boolean, reason string`` (null for invalid records).

    Only plain string functions are used (no regular expressions), so parsing runs at scan speed.
    """
    c = F.col(record)
    tab = F.instr(c, "\t")
    parts = records.select(
        "*",
        tab.alias("_tab"),
        F.substring_index(c, "\t", 1).alias("_phrase"),
        F.substring_index(c.substr(tab + 1, F.length(c)), "\t", 1).alias("_count"),
    )
    count = F.col("_count").try_cast("bigint")
    digits_only = F.translate(F.col("_count"), "0123456789", "") == ""
    reason = (
        F.when(F.col(record).isNull() | (F.col("_tab") == 0) | (F.col("_count") == ""), F.lit("no_count"))
        .when(F.col("_phrase") == "", F.lit("empty_phrase"))
        .when(~digits_only | count.isNull(), F.lit("bad_count"))
    )
    checked = parts.select("*", reason.alias("reason"), count.alias("_cnt"))
    valid = F.col("reason").isNull()
    phrase = F.col("_phrase")
    words = F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1
    return checked.select(
        *records.columns,
        F.when(valid, phrase).alias("ngram"),
        F.when(valid, words).cast("int").alias("n"),
        F.when(valid, F.col("_cnt")).alias("cnt"),
        valid.alias("valid"),
        "reason",
    )


def summed_ngram_counts(parsed: DataFrame) -> DataFrame:
    """Valid records summed per exact phrase (repeated records and shards all add): ``ngram, n, cnt``."""
    good = parsed.where(F.col("valid"))
    return good.groupBy("ngram", "n").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def ngram_tsv_lines(counts: DataFrame) -> DataFrame:
    """``ngram<TAB>cnt`` text lines of a count table."""
    return counts.select(F.concat_ws("\t", "ngram", F.col("cnt").cast("string")).alias("value"))


def write_ngram_tsv(counts: DataFrame, folder: str) -> int:
    """Write counts as gzipped ``ngram<TAB>cnt`` text part files, as a new committed version under ``folder``."""
    table = VersionedTable(counts.sparkSession, folder, fmt="text")
    return table.write(ngram_tsv_lines(counts), configure=lambda writer: writer.option("compression", "gzip"))


def saved_ngram_counts(spark: SparkSession, path: str) -> DataFrame:
    """``ngram, n, cnt`` of a version that ``write_ngram_tsv`` wrote, where every line is known to be good."""
    lines = spark.read.text(path).select(F.substring_index("value", "\t", 1).alias("ngram"), F.substring_index("value", "\t", -1).cast("bigint").alias("cnt"))
    return lines.select("ngram", words_in("ngram").cast("int").alias("n"), "cnt")


def read_ngram_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``ngram<TAB>cnt`` text files written by ``write_ngram_tsv`` (one version folder or any path)."""
    lines = spark.read.text(path).withColumnRenamed("value", "record")
    return parse_ngram_records(lines)


# ---------------------------------------------------------------- article dumps: id TAB title TAB revision TAB body


def parse_article_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse tab-separated article rows, no quoting.

    Valid: at least four fields; further fields are ignored. ``doc`` is field 2 (the title) and ``text`` field 4
    (the body) as written, an empty string kept. Shorter lines get reason ``too_few_fields``.
    """
    parts = F.split(F.col(line), "\t", -1)
    valid = F.col(line).isNotNull() & (F.size(parts) >= 4)
    return lines.select(
        "*",
        F.when(valid, F.get(parts, 1)).alias("doc"),
        F.when(valid, F.get(parts, 3)).alias("text"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(~valid, F.lit("too_few_fields")).alias("reason"),
    )


def article_tsv_lines(articles: DataFrame) -> DataFrame:
    """One dump line per article row: id, title, revision time and body joined by tabs, null as empty."""
    fields = [F.col("article_id").cast("string"), F.col("title"),
              F.date_format("revised_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"), F.col("body")]
    return articles.select(F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))


# ---------------------------------------------------------------- edge lists: src WHITESPACE dst


def parse_edge_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``src dst`` link lines separated by runs of whitespace.

    Valid: after removing leading whitespace and splitting on whitespace runs, at least two fields that are
    both decimal 64-bit integers; further fields are ignored. Reasons: ``too_few_fields``, ``bad_id``.
    """
    parts = F.split(F.regexp_replace(F.col(line), r"^\s+", ""), r"\s+", -1)
    a, b = F.get(parts, 0), F.get(parts, 1)
    ia, ib = a.try_cast("bigint"), b.try_cast("bigint")
    reason = (
        F.when(F.col(line).isNull() | (F.size(parts) < 2) | (a == "") | (b == ""), F.lit("too_few_fields"))
        .when(~a.rlike(DECIMAL_INTEGER) | ~b.rlike(DECIMAL_INTEGER) | ia.isNull() | ib.isNull(), F.lit("bad_id"))
    )
    valid = reason.isNull()
    return lines.select(
        "*",
        F.when(valid, ia).alias("src_id"),
        F.when(valid, ib).alias("dst_id"),
        valid.alias("valid"),
        reason.alias("reason"),
    )


def edge_list_lines(edges: DataFrame, src: str = "src_id", dst: str = "dst_id") -> DataFrame:
    """``src dst`` text lines of an edge table."""
    return edges.select(F.concat_ws(" ", F.col(src).cast("string"), F.col(dst).cast("string")).alias("value"))


# ---------------------------------------------------------------- model text: prefix TAB word_probability


def model_text_line(prefix: Column | str = "prefix", word: Column | str = "word",
                    probability: Column | str = "probability") -> Column:
    """``prefix<TAB>word_probability``; the probability is printed so that it parses back to the same double."""
    return F.concat(F.col(prefix) if isinstance(prefix, str) else prefix, F.lit("\t"),
                    F.col(word) if isinstance(word, str) else word, F.lit("_"),
                    (F.col(probability) if isinstance(probability, str) else probability).cast("string"))


def write_model_text(model: DataFrame, folder: str) -> int:
    """Write a model as text lines, as a new committed version under ``folder``."""
    lines = model.select(model_text_line().alias("value"))
    return VersionedTable(model.sparkSession, folder, fmt="text").write(lines)


def parse_model_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``prefix<TAB>word_probability`` lines.

    Valid: the line has a tab, the part after the first tab has an underscore, the text after the last
    underscore parses as a finite double, and prefix and word are non-empty. Reasons: ``no_tab``,
    ``no_underscore``, ``bad_probability``, ``empty_prefix``, ``empty_word``.
    """
    c = F.col(line)
    tab = F.instr(c, "\t")
    prefix = F.substring_index(c, "\t", 1)
    rest = c.substr(tab + 1, F.length(c))
    number_text = F.substring_index(rest, "_", -1)
    word = rest.substr(F.lit(1), F.length(rest) - F.length(number_text) - 1)
    number = number_text.try_cast("double")
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    reason = (
        F.when(c.isNull() | (tab == 0), F.lit("no_tab"))
        .when(F.instr(rest, "_") == 0, F.lit("no_underscore"))
        .when(~finite, F.lit("bad_probability"))
        .when(prefix == "", F.lit("empty_prefix"))
        .when(word == "", F.lit("empty_word"))
    )
    valid = reason.isNull()
    return lines.select(
        "*",
        F.when(valid, prefix).alias("prefix"),
        F.when(valid, word).alias("word"),
        F.when(valid, number).alias("probability"),
        valid.alias("valid"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------- rankings: title TAB score


def ranking_lines(ranking: DataFrame, doc: str = "doc", score: str = "score") -> DataFrame:
    """``rank, line`` with line = ``title<TAB>score`` (the score printed so it parses back exactly)."""
    return ranking.select(F.col("rank").cast("int").alias("rank"),
                          F.concat(F.col(doc), F.lit("\t"), F.col(score).cast("string")).alias("line"))


def write_ranking_text(ranking: DataFrame, folder: str, doc: str = "doc", score: str = "score") -> int:
    """Write each term's ranking as ``title<TAB>score`` lines in rank order, as a new committed version.

    Every term has a folder ``term=...`` of its own with a single file, which holds at most the top k lines.
    """
    lines = ranking.select("term", "rank", F.concat(F.col(doc), F.lit("\t"), F.col(score).cast("string")).alias("value"))
    ordered = lines.repartition("term").sortWithinPartitions("term", "rank").select("term", "value")
    return VersionedTable(ranking.sparkSession, folder, fmt="text").write(ordered, configure=lambda w: w.partitionBy("term"))
