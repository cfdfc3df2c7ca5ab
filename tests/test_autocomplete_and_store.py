import json

from pyspark.sql import functions as F

from corpusrank.operators import autocomplete as ac
from corpusrank.operators import model_store as ms


def requests(spark, terms):
    return spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "request_id bigint, term string")


def test_suggestions_are_ordered_with_ties_by_label(spark):
    model = spark.createDataFrame([("ab cd", "z", 0.2), ("ab cd", "b", 0.5), ("ab cd", "a", 0.2), ("ab cd", "c", 0.1)],
                                  "prefix string, word string, probability double")
    out = ac.autocomplete(model, spark.createDataFrame([("ab cd",)], "query string")).first()
    assert [s.label for s in out.suggestions] == ["b", "a", "z", "c"]
    ranked = ms.rank_suggestions(ac.prefix_lookup(model, spark.createDataFrame([("ab cd",)], "query string")))
    assert {r.word: r.rank for r in ranked.collect()} == {"b": 1, "a": 2, "z": 3, "c": 4}


def test_current_cells_newest_version_wins_then_larger_probability(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    cells = spark.createDataFrame([("a", "b", 0.5, t1), ("a", "b", 0.4, t2), ("a", "b", 0.3, t2), ("a", "c", 0.2, t1)],
                                  "prefix string, word string, probability double, written_at timestamp")
    got = {(r.prefix, r.word): (r.probability, r.versions) for r in ms.current_cells(cells).collect()}
    assert got == {("a", "b"): (0.4, 3), ("a", "c"): (0.2, 1)}


def test_upsert_keeps_old_cells_and_diff_labels_changes(spark):
    schema = "prefix string, word string, probability double"
    old = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.2)], schema)
    new = spark.createDataFrame([("a", "b", 0.4), ("a", "d", 0.1)], schema)
    got = {(r.prefix, r.word, r.probability, r.source) for r in ms.upsert(old, new).collect()}
    assert got == {("a", "b", 0.4, "new"), ("a", "c", 0.2, "old"), ("a", "d", 0.1, "new")}
    diff = {(r.word, r.change) for r in ms.diff(old, new).collect()}
    assert diff == {("b", "changed"), ("c", "removed"), ("d", "added")}


def test_rows_wide(spark):
    model = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.2), ("x", "y", 1.0)], "prefix string, word string, probability double")
    got = {r.prefix: (dict(r.predictions), r.n_words) for r in ms.rows_wide(model).collect()}
    assert got == {"a": ({"b": 0.5, "c": 0.2}, 2), "x": ({"y": 1.0}, 1)}


def test_bulk_load_is_sorted_and_published_atomically(spark, scratch):
    from corpusrank.sources.tables import VersionedTable
    model = spark.createDataFrame([(f"p{i % 37}", f"w{i}", i / 1000) for i in range(500)],
                                  "prefix string, word string, probability double")
    path = f"{scratch}/served"
    v1 = ms.bulk_load(model, path, partitions=4)
    v2 = ms.bulk_load(model.where("prefix < 'p2'"), path, partitions=4)
    t = VersionedTable(spark, path)
    assert (v1, v2) == (1, 2) and t.latest_version() == 2
    assert t.read().count() == model.where("prefix < 'p2'").count()
    assert t.read(1).count() == 500
    per_file = t.read(1).withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("prefix").alias("lo"), F.max("prefix").alias("hi")).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo


def test_old_cell_versions_go_but_every_recent_state_stays(spark):
    import datetime as dt
    day = lambda n: dt.datetime(2026, 3, 1) + dt.timedelta(days=n)
    rows = [("a", "b", 0.1, day(0)), ("a", "b", 0.2, day(5)), ("a", "b", 0.3, day(20)), ("a", "b", 0.1, day(20)), ("a", "b", 0.4, day(40)),
            ("a", "b", 0.4, day(40)), ("old", "cell", 0.5, day(-400)), ("at", "start", 0.6, day(9)), ("at", "start", 0.7, day(10))]
    versions = spark.createDataFrame(rows, "prefix string, word string, probability double, written_at timestamp")
    kept = ms.readable_versions(versions, 30)
    found = {tuple(r) for r in kept.collect()}
    assert kept.count() == len(found) and found == {rows[i] for i in (1, 2, 4, 6, 8)}
    assert {tuple(r) for r in ms.readable_versions(kept, 30).collect()} == found
    assert ms.readable_versions(versions.limit(0), 30).count() == 0


def test_intermediate_tables_go_after_the_job(spark):
    from corpusrank.session import materialize, temporary_stages
    from corpusrank.sources.tables import path_exists
    folder = lambda df: df.inputFiles()[0].rsplit("/", 1)[0]
    before = materialize(spark.range(5))
    with temporary_stages(spark):
        outer = folder(materialize(spark.range(5)))
        with temporary_stages(spark):
            inner = folder(materialize(spark.range(5)))
        assert path_exists(spark, outer) and not path_exists(spark, inner)
    assert not path_exists(spark, outer) and before.count() == 5
