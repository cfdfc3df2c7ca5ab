"""Ranks updated after a change of links, against PageRank computed anew on graphs made up for the test."""

import random

from corpusrank.operators.rank_updates import StoredRanks

SCHEMA = "src_id bigint, dst_id bigint"


def exact(links, damping=0.85):
    nodes = sorted({n for link in links for n in link})
    out = {n: [d for s, d in links if s == n] for n in nodes}
    rank = dict.fromkeys(nodes, 1.0)
    for _ in range(200):
        lost = sum(rank[n] for n in nodes if not out[n]) / len(nodes)
        new = dict.fromkeys(nodes, 1 - damping + damping * lost)
        for n in nodes:
            for d in out[n]:
                new[d] += damping * rank[n] / len(out[n])
        rank = new
    return rank


ACCURACY = 0.01


def assert_close(found, links):
    expected = exact(links)
    found = {r.id: r.pagerank for r in found.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[n] - r) <= 2 * ACCURACY * r for n, r in expected.items())


def test_ranks_follow_changed_links(spark, scratch):
    draw = random.Random(5)
    links = {(draw.randrange(60), int(60 * draw.random() ** 2)) for _ in range(150)} | {(7, n) for n in range(50)}
    links |= {(100 + n, 100 + (n + 1) % 40) for n in range(40)}
    ranks = StoredRanks(spark, scratch)
    refresh = lambda rows: ranks.refresh(spark.createDataFrame(sorted(rows), SCHEMA), ACCURACY)
    found, from_nothing = refresh(links)
    assert_close(found, links)
    # A new node, a node that loses all its links, a removed node, and a node whose only link moves.
    changed = (links | {(200, 105), (3, 201)}) - {l for l in links if l[0] == 11 or 59 in l} - {(110, 111)} | {(110, 112)}
    found, used = refresh(changed)
    assert_close(found, changed)
    assert 0 < used < from_nothing
    found, used = refresh(changed)
    assert_close(found, changed)
    assert used == 0
    assert refresh([])[0].count() == 0
