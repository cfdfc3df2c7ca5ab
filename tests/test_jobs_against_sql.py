"""Jobs over the small table folders, compared with their DuckDB reference SQL."""

import os

import pytest

from corpusrank.plans import books, models


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_approx_distinct_within_five_percent(spark, data_dir):
    from helpers import duck_rows
    for folder in folders(data_dir):
        got = {r.n: (r.distinct_estimate, r.occurrences) for r in books.approx_distinct_ngrams(spark, folder).collect()}
        exact = {n: (d, o) for n, d, o in duck_rows(folder, books.APPROX_DISTINCT_SQL, ["n", "distinct_estimate", "occurrences"])}
        assert got.keys() == exact.keys()
        for n, (d, o) in exact.items():
            assert got[n][1] == o and abs(got[n][0] - d) <= 0.05 * d


def test_holdout_accuracy_counts(spark, data_dir):
    r = books.next_word_holdout_accuracy(spark, os.path.join(data_dir, "sf0.001")).first()
    assert 0 <= r.top1 <= r.top5 <= r.covered <= r.positions and r.positions > 0


def test_delay_quantiles_meet_the_rank_bound(spark, data_dir):
    import bisect

    import duckdb
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.client: r for r in models.request_delay_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        select client, (epoch_us(received_at) - epoch_us(requested_at)) / 1000.0 as d
        from (select distinct on (request_id) * from read_parquet('{folder}/suggest_requests.parquet'))""").fetchall()
    groups = {}
    for c, d in rows:
        groups.setdefault(c, []).append(d)
    assert set(groups) == set(got)
    for c, delays in groups.items():
        delays.sort()
        n = len(delays)
        assert got[c].requests == n
        for q, v in ((0.5, got[c].p50), (0.95, got[c].p95), (0.99, got[c].p99)):
            lo, hi = bisect.bisect_left(delays, v), bisect.bisect_right(delays, v)
            assert hi > lo, "the quantile must be one of the delays"
            target = q * n
            assert min(abs(r - target) for r in (lo, hi - 1, lo + 1, hi)) <= 0.01 * n + 1


def test_back_off_against_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    model = {}
    for r in models.stored_model(spark, folder).collect():
        model.setdefault(r.prefix, []).append((r.word, r.probability))
    got = {r.query: (r.context, r.dropped, [s.label for s in r.suggestions])
           for r in models.autocomplete_back_off(spark, folder).collect()}
    queries = {r.query for r in models.query_normalize(spark, folder).collect()}
    assert set(got) == queries
    for q in queries:
        if q in model:
            expect = (q, 0)
        else:
            words = q.split()
            expect = (None, None)
            for k in range(len(words), 0, -1):
                tail = " ".join(words[-k:])
                if tail in model:
                    expect = (tail, len(words) - k)
                    break
        assert got[q][:2] == expect, q
        if expect[0] is not None:
            ordered = [w for w, _ in sorted(model[expect[0]], key=lambda x: (-x[1], x[0]))]
            assert got[q][2] == ordered


def test_count_job_text_files_hold_the_counts(spark, data_dir):
    from corpusrank.plans.tables import corpus_key
    from corpusrank.session import job_path
    from corpusrank.sources import formats
    from corpusrank.sources.tables import VersionedTable
    folder = os.path.join(data_dir, "sf0.001")
    counts = books.ngram_count_job(spark, folder)
    table = VersionedTable(spark, job_path(spark, "tables", "ngram_counts_tsv", corpus_key(folder)), fmt="text")
    back = formats.accepted(formats.read_ngram_tsv(spark, table.version_path(table.latest_version())), ["ngram", "n", "cnt"])
    assert sorted(back.collect()) == sorted(counts.collect())


def test_heavy_hitters_meet_the_frequent_item_bounds(spark, data_dir):
    from helpers import duck_rows
    for folder in folders(data_dir) + [os.path.join(data_dir, "sf0.01")]:
        got = {(r.n, r.ngram): r.cnt_estimate for r in books.ngram_heavy_hitters(spark, folder).collect()}
        exact = {(n, g): (c, t) for n, g, c, t in duck_rows(folder, books.NGRAM_SHARES_SQL, ["n", "ngram", "cnt", "total"])}
        for key, (c, t) in exact.items():
            if c >= 0.001 * t:
                assert key in got, key
            if key in got:
                assert c >= 0.0009 * t and c - 0.0001 * t <= got[key] <= c, key
        assert set(got) <= set(exact)
