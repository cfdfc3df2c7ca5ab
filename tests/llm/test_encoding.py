"""Rearranged documents, vector codes and byte-level tokens against plain versions, over made-up odd rows."""

import os
import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from corpusrank.llm import byte_bpe, fill_in_middle, jobs, packing, vector_codes


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    import tiktoken

    return tiktoken.Encoding("library", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, texts with the marks in them, an id that is null, and repeated rows."""
    texts = [*plain.ODD_TEXTS, "has <P> in it", "$1 \\2 <p>\n</P>", "a\U0001f600", "  two  spaces ", "<", "P><S"]
    rows = [*enumerate(texts), (None, "no id at all"), (3, "word"), (3, "word")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit("clash"), "ids": F.lit(0)}).repartition(3).persist()


def test_middles(spark, docs):
    many = docs.select("doc_id", "text").union(spark.range(100, 400).select("id", F.concat(F.lit("text\nü"), F.col("id").cast("string"))))
    rows = fill_in_middle.rearrange_middles(many).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    source = [tuple(r) for r in many.collect()]
    assert sorted(map(repr, map(tuple, rows))) == sorted(repr((d, *plain.middle_filling(d, t), t or "")) for d, t in source)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_middles_with_other_marks_and_clashing_columns(docs):
    marks = ("$1", "\\", "[M]")
    moved = fill_in_middle.rearrange_middles(docs, marks=marks, plain_percent=0, spm_percent=50, seed=2)
    rows = moved.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"), marks)).collect()
    assert sorted(repr((r.doc_id, r.restored)) for r in rows) == sorted(repr((r.doc_id, r.text or "")) for r in docs.collect())
    assert {r.form for r in rows if r.doc_id == 12} == {"plain"}


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, _id int").repartition(3)


@pytest.mark.parametrize("n, spread", [(400, 0.2), (300, 0.0004), (16, 1.0), (5, 0.3)])
def test_vector_codes(spark, n, spread):
    """A narrow spread makes many equal parts and equal distances."""
    values = np.random.default_rng(n).normal(0, spread, (n, 16)).astype(np.float32).tolist()
    nan, inf = [float("nan")] + [0.0] * 15, [0.0] * 15 + [float("-inf")]
    rows = [*((3 * i + 5, v) for i, v in enumerate(values)), (0, None), (1, nan), (2, inf), (3, [None] + [0.0] * 15), (5, values[0]), (5, values[0])]
    codes, books = vector_codes.encode_vectors(vectors(spark, [(*r, 1) for r in rows]))
    expected, expected_books = plain.vector_codes(rows)
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == sorted(expected)


def test_no_usable_vector(spark):
    codes, books = vector_codes.encode_vectors(vectors(spark, [(1, None, 1), (2, [float("inf")] * 8, 1)]))
    assert codes.columns == ["vec_id", "code", "error"] and codes.count() == 0 and books.size == 0


def test_tokens_of_odd_texts(docs, ranks_path, library):
    tokens = docs.select("doc_id", "text", byte_bpe.encode_text(F.col("text"), ranks_path).alias("found"))
    rows = tokens.withColumn("decoded", byte_bpe.decode_ids(F.col("found"), ranks_path)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.found == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_no_texts_and_no_ids(docs, ranks_path):
    none = docs.where("doc_id < 0").select(byte_bpe.encode_text(F.col("text"), ranks_path).alias("found"))
    assert none.select(byte_bpe.decode_ids(F.col("found"), ranks_path)).count() == 0
    assert docs.select(byte_bpe.decode_ids(F.lit(None).cast("array<int>"), ranks_path)).distinct().collect() == [(bytearray(),)]


def test_tokens_of_random_texts(ranks_path, library):
    """Long runs, several scripts, characters of every kind; also in short stretches."""
    draw, encoder = random.Random(1), byte_bpe.Encoder(byte_bpe.read_ranks(ranks_path))
    kinds = ["ab", "etaoinshrdlu", "  \t\n\x1c\x85　a'", "的一是不了人我在有他这", "аеиостнрвлк", "\U0001f468‍\U0001f469é̀", "=-_*#", "0123456789 "]
    texts = ["".join(draw.choices("".join(draw.sample(kinds, draw.choice([1, 1, 2, 3]))), k=draw.choice([1, 9, 60, 256, 257, 700]))) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(60)) for _ in range(500)]
    texts += ["x" * n for n in (255, 256, 257, 5001)] + [" " * 400]
    expected = [library.encode_ordinary(t) for t in texts]
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)] == expected


def test_long_texts_are_cut_between_words(ranks_path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 20)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 10)
    text = "some words,  and\n\n more of them; they're made up for 123 tests   \n" * 20
    found = byte_bpe.Encoder(byte_bpe.read_ranks(ranks_path)).encode([text, None, text[5:]])
    assert [np.frombuffer(x, np.int32).tolist() for x in found] == [library.encode_ordinary(text), [], library.encode_ordinary(text[5:])]


def test_words_are_split_like_the_tokenizer_does():
    encoder = packing.WordEncoder(jobs.tokenizer_file())
    # Made-up texts: each Latin-1 character among others, then characters beyond and marks that look like special tokens.
    texts = [f"a{c}b {c}{c} 1{c}2 '{c} {c}'s" for c in map(chr, range(256))] + ["X’s a“b a<|b İstanbul ŸÀ don't'll 'RE é É", "É <|b c|>"]
    assert [t for t in texts if encoder.encode(t) != encoder.whole(t)] == []
