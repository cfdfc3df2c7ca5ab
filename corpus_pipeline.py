"""From a ``documents`` table to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as ``(spark, docs, folder)``; ``folder`` holds the other
input tables. All but the last return the columns of ``documents``. Between stages the table is written as Parquet
to shared storage and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.llm import decontamination, language_id, near_duplicates, packing, repeated_passages
from corpusrank.llm.jobs import SHINGLE_WORDS, SIMHASH_RADIUS, tokenizer_file
from corpusrank.session import materialize


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with new texts and their lengths; a document with nothing left but white space goes."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, null texts and texts without a letter, and label the others.

    A document without a language gets the predicted one; a language that is given stays. Without any labelled
    document there is no model to ask, and the letters alone decide.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = docs.withColumn("_told", model.predict(F.col("text"))["lang"]).where(F.col("_told") != language_id.UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "_told")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of each id."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=SHINGLE_WORDS, radius=SIMHASH_RADIUS)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; half a character left at a cut goes too."""
    cuts = repeated_passages.cut_repeats(docs)
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    texts = cuts.select(F.col("doc_id").alias("_cut_id"), F.when(
        F.size("removed") > 0, F.replace(left, F.lit("�"), F.lit(""))).otherwise(left).alias("_cut_text"))
    rest = docs.drop("text").join(texts, F.col("doc_id") == F.col("_cut_id"))
    return _with_text(rest, F.col("_cut_text")).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every passage that repeats ten words or more of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _with_text(decontamination.remove_hits(docs, hits), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences; one row per piece, with its token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_{name}")
    return docs
