"""Stored tables of which a change rewrites only a part, and filters by many keys. All rows are made up for the tests."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from corpusrank.operators import common

CELLS = "prefix string, word string, probability double"
LINES = "book_id bigint, line_no bigint, line string, ingested_at timestamp"
ARTICLES = "article_id bigint, title string, revised_at timestamp, body string"
T = dt.datetime(2026, 1, 1)


def files(path):
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_likely_among_keeps_all_that_match_and_few_others(spark, monkeypatch):
    rows = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), "id").union(spark.createDataFrame([(None, -1)], "key string, id long"))
    keys = rows.where("id % 100 = 7").select(F.col("key").alias("wanted"))
    found = {r.id for r in common.likely_among(rows, "key", keys).collect()}
    assert found >= set(range(7, 20_000, 100)) and len(found) < 2500
    assert common.likely_among(rows, "key", keys.limit(0)).count() == 0
    monkeypatch.setattr(common, "LARGEST_FILTER_KEYS", 10)
    assert common.likely_among(rows, "key", keys).count() == 20_001


def line_stream(spark, folder):
    return spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")
