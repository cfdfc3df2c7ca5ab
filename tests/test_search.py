import math
from corpusrank.operators import search as s

# Made-up article dump rows: (id, title, body); the \n below is a literal backslash and n.
F4 = [(1, "Alpha", "<p>Cloud cloud, CLOUD!</p>\\nrain"), (2, "Beta", '<a href="cloud">cloud9</a> sun'),
      (3, "Gamma", "cloud-based c++ $5 Café"), (4, "Delta", "clouds rain"), (5, "Beta", "cloud &amp; sun"),
      (6, "Empty", "<br/> 42"), (7, "Aardvark", "cloud")]


def articles(spark):
    return spark.createDataFrame(F4, "article_id bigint, title string, body string")


def test_search_by_tf_with_scores(spark):
    got = [(r.term, r.rank, r.doc, r.tf, r.df, round(r.score, 6))
           for r in s.search(articles(spark), ["cloud", "rain", "snow"]).orderBy("term", "rank").collect()]
    assert got == [("cloud", 1, "Alpha", 3, 4, 1.678847), ("cloud", 2, "Beta", 2, 4, 1.119232),
                   ("cloud", 3, "Aardvark", 1, 4, 0.559616), ("cloud", 4, "Gamma", 1, 4, 0.559616),
                   ("rain", 1, "Alpha", 1, 2, 1.252763), ("rain", 2, "Delta", 1, 2, 1.252763)]


def test_index_laws(spark):
    a = articles(spark)
    tf = s.term_frequency(s.postings(a))
    df = {r.term: r.df for r in s.document_frequency(tf).collect()}
    titles = a.select("title").distinct().count()
    assert all(1 <= v <= titles for v in df.values())
    idf = {r.term: r.idf for r in s.inverse_document_frequency(s.document_frequency(tf), s.corpus_size(a)).collect()}
    assert math.isclose(idf["cloud"], math.log(7 / 4))
    assert set(df) >= {"cloud", "based", "c++", "$", "café", "sun", "rain", "clouds", "p", "amp"} - {"p"}


def test_term_filter_is_applied_before_the_shuffle(spark):
    tf = s.term_frequency(s.restrict_terms(s.postings(articles(spark)), ["cloud"]))
    plan = tf._jdf.queryExecution().optimizedPlan().toString().splitlines()
    first_aggregate = min(i for i, line in enumerate(plan) if "Aggregate" in line)
    term_filters = [i for i, line in enumerate(plan) if "Filter" in line and "cloud" in line]
    assert term_filters and min(term_filters) > first_aggregate


def test_latest_revision_and_upsert(spark):
    import datetime as dt
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [(1, "A", t[0], "old"), (1, "A2", t[1], "new"), (2, "B", t[1], None), (2, "B", t[1], "x")]
    df = spark.createDataFrame(rows, "article_id bigint, title string, revised_at timestamp, body string")
    got = {r.article_id: (r.title, r.body, r.revisions) for r in s.latest_revisions(df).collect()}
    assert got == {1: ("A2", "new", 2), 2: ("B", "x", 2)}
    late = spark.createDataFrame([(1, "A0", t[0], "older")], df.schema)
    merged = {r.article_id: (r.body, r.revisions) for r in s.upsert_revisions(s.latest_revisions(df), late).collect()}
    assert merged == {1: ("new", 3), 2: ("x", 2)}


def test_word_positions_are_found_within_each_row(spark):
    rows = [(1, "<b>Fox</b> hen, fox\\nowl fox"), (2, None), (3, " <br/> 42"), (4, "hen"), (None, "fox")]
    index = s.word_positions(spark.createDataFrame(rows, "article_id long, body string"))
    assert sorted(map(tuple, index.collect())) == [("fox", 1, 3, [0, 2, 4]), ("hen", 1, 1, [1]), ("hen", 4, 1, [0]), ("owl", 1, 1, [3])]
    # Occurrences are not gathered or sorted as rows, which would fill the disk for a large dump.
    assert "Aggregate" not in index._jdf.queryExecution().optimizedPlan().toString()


# Made-up articles and queries: "red fox" in most articles, with other words and other orders between.
GROUPED = [(i, " ".join(["red fox"] * (i % 4) + ["fox red"] * (i % 3) + ["hen"] * (i % 7 == 0) + ["end"])) for i in range(1, 60)] + [(99, None)]
ASKED = ["red fox", "Fox, red", "fox red fox", "hen end", "end", "fox fox", "red owl", "..."]


def _plain_answers(k, idf, ranks):
    texts = {i: t.split() for i, t in GROUPED if t}
    by_score, by_rank = set(), set()
    for query in ASKED:
        words = query.lower().replace(",", "").replace(".", "").split()
        if not words:
            continue
        full = [(-round(sum(t.count(w) * idf(w) for w in set(words)), 6), i) for i, t in texts.items() if set(words) <= set(t)]
        by_score |= {(query, r, i, -s) for r, (s, i) in enumerate(sorted(full)[:k], 1)}
        times = {i: sum(t[a:a + len(words)] == words for a in range(len(t))) for i, t in texts.items()}
        order = sorted((i for i in times if times[i]), key=lambda i: (i not in ranks, -round(ranks.get(i, 0), 6), i))
        by_rank |= {(query, r, i, times[i], ranks.get(i)) for r, i in enumerate(order[:k], 1)}
    return by_score, by_rank
