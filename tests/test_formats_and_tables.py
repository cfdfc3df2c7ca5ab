import pytest
from pyspark.sql import functions as F

from corpusrank.sources import formats
from corpusrank.sources.tables import VersionedTable


def test_versioned_table_publishes_whole_versions(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.latest_version() is None
    assert t.write(spark.range(3)) == 1
    assert t.write(spark.range(5)) == 2
    assert t.read().count() == 5 and t.read(1).count() == 3
    assert t.write(spark.range(7), version=2) == 2
    assert t.read().count() == 5


def test_versioned_table_retries_a_dead_attempt(spark, scratch):
    import os
    os.makedirs(f"{scratch}/t/v=00000003")
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.committed_versions() == []
    t.write(spark.range(2), version=3)
    assert t.committed_versions() == [3] and t.read().count() == 2


def test_ngram_tsv_round_trip(spark, scratch):
    counts = spark.createDataFrame([("a b", 2, 7), ("c", 1, 1)], "ngram string, n int, cnt bigint")
    v = formats.write_ngram_tsv(counts, f"{scratch}/tsv")
    text = sorted(r.value for r in spark.read.text(VersionedTable(spark, f"{scratch}/tsv", "text").version_path(v)).collect())
    assert text == ["a b\t7", "c\t1"]
    back = formats.read_ngram_tsv(spark, f"{scratch}/tsv")
    assert sorted(formats.accepted(back, ["ngram", "n", "cnt"]).collect()) == sorted(counts.collect())


def test_model_text_round_trip_and_quarantine(spark):
    model = spark.createDataFrame([("the cat", "sat", 0.75), ("a", "b_c", 1e-4), ("x y", "z", 1 / 3)],
                                  "prefix string, word string, probability double")
    lines = model.select(formats.model_text_line().alias("line"))
    # Malformed lines made up for the parser.
    bad = spark.createDataFrame([("no tab",), ("p\tnounderscore",), ("p\tw_NaN",), ("\tw_0.5",), ("p\t_0.5",), ("p\tw_abc",)],
                                "line string")
    parsed = formats.parse_model_lines(lines.unionByName(bad))
    assert sorted(formats.accepted(parsed, ["prefix", "word", "probability"]).collect()) == sorted(model.collect())
    reasons = sorted(r.reason for r in formats.rejected(parsed, ["line"]).collect())
    assert reasons == ["bad_probability", "bad_probability", "empty_prefix", "empty_word", "no_tab", "no_underscore"]


def test_edge_and_article_lines(spark):
    # Made-up link and article lines, good and bad.
    edges = spark.createDataFrame([("1 2",), ("  3\t\t4 extra",), ("5",), ("x 6",), ("",), ("7 -8",)], "line string")
    p = formats.parse_edge_lines(edges)
    assert sorted((r.src_id, r.dst_id) for r in formats.accepted(p, ["src_id", "dst_id"]).collect()) == [(1, 2), (3, 4), (7, -8)]
    assert formats.rejected(p, ["line"]).count() == 3
    arts = spark.createDataFrame([("1\tT\tr\tbody\textra",), ("2\tU\tr\t",), ("3\tshort",)], "line string")
    a = formats.parse_article_lines(arts)
    assert sorted(formats.accepted(a, ["doc", "text"]).collect()) == [("T", "body"), ("U", "")]
    assert [r.reason for r in formats.rejected(a, ["line"]).collect()] == ["too_few_fields"]


def test_edge_list_write_then_parse_round_trip(spark):
    edges = spark.createDataFrame([(1, 2), (2, 2), (9000000000000000000, 3)], "src_id bigint, dst_id bigint")
    lines = formats.edge_list_lines(edges).withColumnRenamed("value", "line")
    back = formats.accepted(formats.parse_edge_lines(lines), ["src_id", "dst_id"])
    assert sorted(back.collect()) == sorted(edges.collect())
