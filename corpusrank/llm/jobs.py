"""Training-data jobs ``(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    html_text,
    language_id,
    language_model_scores,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    url_filter,
    vector_codes,
)

#: Which sites to take pages from, and which parts of them to leave out.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> F.Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages to take, by their URLs."""
    rules = url_filter.site_rules(spark, SITE_RULES).union(url_filter.host_word_rules(spark))
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words(F.col("hits"))
    items = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them; the rest is held out to measure accuracy."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold("doc_id", 3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents look like ordinary text."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_rules.language_references(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; one row per piece, with a checksum of its token ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.near_duplicate_groups(
        _table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, radius=SIMHASH_RADIUS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of each document; a fifth of the labels is held out to measure it."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0).select("doc_id", "quality")
    model = quality_model.fit(docs, labels)
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under a language model learned from six sevenths of them."""
    held_out = _fold("doc_id", 7) == 2
    scores = language_model_scores.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each crawled page."""
    texts = html_text.extract_pages(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def middle_filling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged to train filling in a middle, with checksums of the result and of the text rebuilt from it."""
    moved = fill_in_middle.rearrange_middles(_table(spark, folder, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with what is lost by each and by all of its label."""
    vectors = _table(spark, folder, "embeddings").select(F.struct("vec_id", "label").alias("key"), "embedding")
    codes, books = vector_codes.encode_vectors(vectors, "key")
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = codes.select("key.*", F.lower(F.hex("code")).alias("code"), "error")
    lost = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(lost, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's tokens, and the checksum of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
