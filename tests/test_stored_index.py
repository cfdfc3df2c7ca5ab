"""Searches from stored indexes and ranks. All rows are made up for the tests."""

import datetime as dt
import time

import pytest
from corpusrank.plans import articles

T = dt.datetime(2026, 3, 1)
ARTICLES = "article_id long, title string, revised_at timestamp, body string"


def test_revisions_are_counted_once_as_files_arrive(spark, scratch):
    add = lambda *rows: spark.createDataFrame(rows, ARTICLES).coalesce(1).write.mode("append").parquet(f"{scratch}/articles.parquet")
    found = lambda: {r.article_id: (r.body, r.revisions) for r in articles.article_latest_revision(spark, scratch).collect()}
    add((1, "a", T, "one"), (2, "b", T, "two"))
    assert found() == {1: ("one", 1), 2: ("two", 1)}
    add((1, "a", T + dt.timedelta(1), "newer"))
    assert found() == found() == {1: ("newer", 2), 2: ("two", 1)}
    spark.createDataFrame([(3, "c", T, "all else is gone")], ARTICLES).write.mode("overwrite").parquet(f"{scratch}/articles.parquet")
    assert found() == {3: ("all else is gone", 1)}
