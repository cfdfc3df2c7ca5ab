"""Tables stored as several files, late and changed inputs, and text with unusual characters.

All rows are made up for the tests.
"""

import datetime as dt
import glob
import time

from corpusrank.functions.text import markup_clean, strip_controls
from corpusrank.plans import articles, books
from corpusrank.sources import formats

DAY = dt.timedelta(days=1)
T = dt.datetime(2026, 3, 1)


def requests(spark, rows):
    return spark.createDataFrame([(i, s, t, "web", T + d * DAY, T + d * DAY) for i, s, t, d in rows],
                                 "request_id long, session_id long, term string, client string, requested_at timestamp, received_at timestamp")


def test_pagerank_starts_anew_when_the_links_changed(spark, scratch):
    def write(rows, name):
        spark.createDataFrame(rows, "src_id long, dst_id long").write.parquet(f"{scratch}/{name}/arcs.parquet")
        return f"{scratch}/{name}"

    first, second = write([(1, 2), (2, 3), (3, 1)], "a"), write([(1, 2), (2, 3), (3, 1), (1, 5)], "b")
    articles.all_node_ranks(spark, first, 3)
    ranks = {r.id: r.pagerank for r in articles.all_node_ranks(spark, second, 10).collect()}
    assert set(ranks) == {1, 2, 3, 5} and abs(sum(ranks.values()) - 4) < 1e-9


def test_trimming_keeps_other_separators_and_is_fast_on_long_gaps(spark):
    texts = ["foo  ", "foo \u0085", "\t foo\x00", "a" + " " * 100_000 + "b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    start = time.time()
    rows = df.orderBy("i").select(strip_controls("t"), markup_clean("t")).collect()
    assert [r[0] for r in rows] == ["foo  ", "foo \u0085", "foo", texts[3]] and rows[3][1] == texts[3]
    assert time.time() - start < 10


def test_records_keep_a_lone_carriage_return(spark, scratch):
    rows = spark.createDataFrame([(1, "title", T, "one\rtwo")], "article_id long, title string, revised_at timestamp, body string")
    formats.article_tsv_lines(rows).select("value").write.text(f"{scratch}/dump")
    assert [tuple(r) for r in articles.import_articles(spark, f"{scratch}/dump").collect()] == [("title", "one\rtwo")]


def test_each_term_has_a_ranking_file_in_rank_order(spark, scratch):
    ranking = spark.createDataFrame([(t, r, f"{t}{r}", 1.0 / r) for r in (3, 1, 2) for t in ("x", "y")], "term string, rank int, doc string, score double")
    formats.write_ranking_text(ranking, f"{scratch}/out")
    for term in "xy":
        (path,) = glob.glob(f"{scratch}/out/v=*/term={term}/part-*")
        assert [line.split("\t")[0] for line in open(path).read().splitlines()] == [f"{term}1", f"{term}2", f"{term}3"]


def test_dumps_merge_and_a_rerun_changes_nothing(spark, scratch):
    dump = lambda rows: spark.createDataFrame([(i, "t", T + d * DAY, b) for i, d, b in rows], "article_id long, title string, revised_at timestamp, body string")
    first, second = dump([(1, 0, "old"), (2, 5, "new")]), dump([(1, 1, "newer"), (2, 1, "late"), (3, 0, None)])
    expect = {(1, "newer", 2), (2, "new", 2), (3, None, 1)}
    articles.merge_dump(first, f"{scratch}/t")
    for part in (second, second, first):
        assert {(r.article_id, r.body, r.revisions) for r in articles.merge_dump(part, f"{scratch}/t").collect()} == expect


def test_snapshots_fold_only_new_batches(spark, scratch):
    updates = lambda rows: spark.createDataFrame(rows, "batch_id long, ngram string, cnt long")
    log = [(1, "a b", 2), (1, "a b", 2), (1, "c", 1), (2, "a b", 3)]
    books.compact_updates(updates(log), f"{scratch}/s")
    log += [(3, "c", 4)]
    for _ in range(2):
        rows = books.compact_updates(updates(log), f"{scratch}/s").collect()
        assert sorted(map(tuple, rows)) == [("a b", 2, 5), ("c", 1, 5)]


def test_text_folder_counts(spark, scratch):
    spark.createDataFrame([("One two\rone",), ("Two",)], "value string").repartition(2).write.text(f"{scratch}/in")
    found = {r.ngram: r.cnt for r in books.count_text_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert found == {"one": 2, "two": 2, "one two": 1}
