import random

import pytest
from pyspark.sql import functions as F
from corpusrank.operators.common import membership
from corpusrank.operators.ngrams import frequent_ngram_counts, ngram_counts_of_lines, prune_counts
from corpusrank.sources import formats

F1_MODEL = {("cat", "sat"): 0.75, ("cat sat", "on"): 1.0, ("cat sat on", "the"): 1.0, ("on", "the"): 1.0,
            ("sat", "on"): 1.0, ("sat on", "the"): 1.0, ("the", "cat"): 0.5, ("the cat", "sat"): 0.75,
            ("the cat sat", "on"): 1.0, ("the cat sat on", "the"): 1.0}

F2 = ["a\t40", "a b\t9", "a c\t7", "a d\t7", "a e\t4", "a f\t3", "a g\t2", "a b c\t6", "a b c d\t4", "a b c d e\t3", "x y\t5"]


def counts_of(spark, records):
    df = spark.createDataFrame([("s0", r) for r in records], "shard string, record string")
    return formats.summed_ngram_counts(formats.parse_ngram_records(df))


@pytest.mark.parametrize("record,reason", [("a", "no_count"), ("a\t", "no_count"), ("\t5", "empty_phrase"),
                                           ("a\t-3", "bad_count"), ("a\t5x", "bad_count"),
                                           ("a\t99999999999999999999", "bad_count"), ("a\t7\textra", None)])
def test_record_validation(spark, record, reason):
    df = spark.createDataFrame([("s", record)], "shard string, record string")
    r = formats.parse_ngram_records(df).first()
    assert r.reason == reason
    assert r.valid == (reason is None)


def test_counting_by_level_finds_the_same_frequent_ngrams(spark):
    draw = random.Random(4)
    # Made-up lines of few words, so that many long n-grams repeat, with some that have no pair or no word at all.
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choices("abcdefgh", k=draw.randint(0, 7)))) for _ in range(600)] + [("en", None)]
    df = spark.createDataFrame(rows, "language string, line string").persist()
    for max_n, group in ((5, []), (5, ["language"]), (3, []), (2, []), (1, [])):
        found = frequent_ngram_counts(df, max_n=max_n, group=group)
        plain = prune_counts(ngram_counts_of_lines(df, max_n=max_n, group=group))
        assert found.columns == plain.columns
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert frequent_ngram_counts(df.limit(0)).count() == 0


def test_membership_keeps_all_keys_and_few_others(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    likely = membership(keys)
    assert spark.range(2000).where(likely(F.xxhash64("id"))).count() == 2000
    assert spark.range(10_000, 30_000).where(likely(F.xxhash64("id"))).count() < 20_000 / 7
    none = membership(keys.limit(0))
    assert spark.range(100).where(none(F.xxhash64("id"))).count() == 0
