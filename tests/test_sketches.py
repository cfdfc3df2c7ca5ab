import random
from collections import Counter

from corpusrank.operators import ngrams, sketches


def test_summary_bounds_hold_when_partitions_truncate(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    weights = [1.0 / (i + 1) for i in range(60)]
    lines = [" ".join(rng.choices(vocab, weights, k=rng.randint(1, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(x.replace("0", "a").replace("1", "b").replace("2", "c"),) for x in lines],
                               "line string").repartition(6)
    occ = ngrams.line_ngrams(df)
    exact = Counter((r.n, r.ngram) for r in occ.collect())
    totals = Counter()
    for (n, _), c in exact.items():
        totals[n] += c
    share, slack = 0.05, 0.02
    got = {(r.n, r.ngram): r.cnt_estimate for r in sketches.frequent_ngrams(occ, dict(totals), share, slack).collect()}
    for key, c in exact.items():
        t = totals[key[0]]
        if c >= share * t:
            assert key in got
        if key in got:
            assert c >= (share - slack) * t
            assert c - slack * t <= got[key] <= c
