"""Spelling suggestions, phrase use and model releases, on rows made up for the tests and against their reference SQL."""

import datetime as dt
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpusrank.operators.spelling import suggest_spellings
from corpusrank.plans import releases
from corpusrank.session import job_path

T = dt.datetime(2026, 3, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_words_of_any_length(spark):
    """Words of 1 to 40 characters with up to three changes, against comparing every pair."""
    draw = random.Random(3)
    known = {"".join(draw.choices("abcdé", k=draw.randint(1, 40))): draw.randint(1, 3) for _ in range(150)}
    asked = set()
    for word in list(known) * 3:
        letters = list(word)
        for _ in range(draw.randint(1, 3)):
            at, kind = draw.randrange(len(letters) + 1), draw.choice("idr")
            letters[at:at + (kind != "i")] = [] if kind == "d" else [draw.choice("abcdé")]
        asked.add("".join(letters))
    expected = {}
    for word in asked:
        near = [(distance(word, k), -df, k.encode()) for k, df in known.items() if 1 <= distance(word, k) <= 2]
        if near:
            expected[word] = (min(near)[2].decode(), min(near)[0])
    found = suggest_spellings(spark.createDataFrame([(w,) for w in sorted(asked)], "word string"),
                              spark.createDataFrame(list(known.items()), "term string, df long")).collect()
    assert {r.word: (r.suggestion, r.distance) for r in found} == expected


def test_a_better_model_is_served_as_a_whole(spark, scratch):
    from corpusrank.plans.tables import corpus_key
    from corpusrank.session import job_path
    from corpusrank.sources.tables import VersionedTable
    requests = [(i, i, t, "web", T, T) for i, t in enumerate(["good morning", "good morning", "good night"])]
    spark.createDataFrame(requests, "request_id long, session_id long, term string, client string, requested_at timestamp, received_at timestamp").write.parquet(f"{scratch}/suggest_requests.parquet")
    spark.createDataFrame([("good", "night", 0.5, T)], "prefix string, word string, probability double, written_at timestamp").write.parquet(f"{scratch}/model_cells.parquet")
    spark.createDataFrame([("s", "good\t10"), ("s", "good morning\t8")], "shard string, record string").write.parquet(f"{scratch}/ngram_counts.parquet")
    found = {r.model: tuple(r)[1:] for r in releases.model_release(spark, scratch).collect()}
    assert found == {"stored": (1, 3, 3, 1, 1, False), "new": (1, 3, 3, 2, 2, True)}
    served = VersionedTable(spark, job_path(spark, "tables", "served_model", corpus_key(scratch))).read()
    assert served.select("prefix", "word", F.round("probability", 3)).collect() == [("good", "morning", 0.8)]
