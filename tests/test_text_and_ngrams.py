from pyspark.sql import functions as F

from corpusrank.functions.text import ascii_tokens, markup_clean, normalize_query, search_terms, split_lines
from corpusrank.operators import ngrams

CORPUS = ["The cat sat on the mat.", "the cat sat on the rug", "THE CAT, sat on the mat!", "the cat ran",
          "The dog's 2 cafés", "", "1234 ---", None]


def lines(spark, values=CORPUS):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_ascii_tokens_split_on_non_letters(spark):
    got = [r.t for r in lines(spark, ["The dog's 2 cafés", "\tTab\r", "İstanbul", None, ""]).select(
        ascii_tokens("line").alias("t")).collect()]
    assert got == [["the", "dog", "s", "caf", "s"], ["tab"], ["stanbul"], [], []]


def test_ngram_counts_per_order(spark):
    counts = ngrams.ngram_counts_of_lines(lines(spark))
    per = {r.n: (r.d, r.o) for r in counts.groupBy("n").agg(F.count("*").alias("d"), F.sum("cnt").alias("o")).collect()}
    assert per == {1: (10, 26), 2: (11, 21), 3: (9, 16), 4: (6, 11), 5: (4, 7)}
    uni = {r.ngram: r.cnt for r in counts.where("n = 1").collect()}
    assert uni == {"the": 8, "cat": 4, "on": 3, "sat": 3, "mat": 2, "s": 2, "caf": 1, "dog": 1, "ran": 1, "rug": 1}


def test_expansion_law_on_long_and_short_lines(spark):
    long_line = " ".join(f"w{i % 50}x" for i in range(3000)).replace("0", "a").replace("1", "b")
    values = ["a", "a b", "a b c d e f g", long_line, "  ", None]
    occ = ngrams.line_ngrams(lines(spark, values), keep=["line"], with_pos=True)
    per_line = {r.line: r.c for r in occ.groupBy("line").agg(F.count("*").alias("c")).collect()}
    for v in values:
        size = len([t for t in (v or "").split() if t])
        tokens = len(ascii_tokens_py(v))
        expected = sum(max(tokens - n + 1, 0) for n in range(1, 6))
        assert per_line.get(v, 0) == expected, (v[:20] if v else v, size)
    sample = occ.where("line = 'a b c d e f g' and pos = 2 and n = 3").collect()
    assert [r.ngram for r in sample] == ["c d e"]


def ascii_tokens_py(v):
    import re
    return re.findall("[a-z]+", re.sub("[^a-zA-Z]", " ", v or "").lower())


def test_occurrences_per_order_matches_expansion(spark):
    df = lines(spark)
    exact = {r.n: r.occurrences for r in ngrams.occurrences_per_order(df).collect()}
    assert exact == {1: 26, 2: 21, 3: 16, 4: 11, 5: 7}


def test_markup_clean_and_terms(spark):
    # Made-up article bodies for the cleaner.
    bodies = ["<p>Cloud cloud, CLOUD!</p>\\nrain", '<a href="cloud">cloud9</a> sun', "cloud-based c++ $5 Café",
              "<br/> 42", None, "\t<b>x</b>—y“z” \t"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [(r.c, r.t) for r in df.select(markup_clean("body").alias("c")).select("c", search_terms("c").alias("t")).collect()]
    assert got[0][1] == ["cloud", "cloud", "cloud", "rain"]
    assert got[1][1] == ["cloud", "sun"]
    assert got[2][1] == ["cloud", "based", "c++", "$", "café"]
    assert got[3] == ("", [])
    assert got[4] == (None, [])
    assert got[5][1] == ["x", "y", "z"]


def test_normalize_query_and_lines(spark):
    df = spark.createDataFrame([(" The Cat \t",), ("the cat,",), ("a\r\nb\rc\nd\n",), ("",)], "v string")
    assert [r.q for r in df.select(normalize_query("v").alias("q")).collect()] == ["the cat", "the cat,", "a\r\nb\rc\nd", ""]
    assert [r.l for r in df.select(split_lines("v").alias("l")).collect()][2:] == [["a", "b", "c", "d", ""], [""]]


def test_spread_runs_no_job_and_leaves_shuffled_plans_alone(spark):
    from corpusrank.operators.common import spread
    tracker = spark.sparkContext.statusTracker()
    shuffled = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    scan = lines(spark)
    spark.sparkContext.setJobGroup("spread-check", "spread-check")
    try:
        assert spread(shuffled) is shuffled
        spread(scan)
        assert tracker.getJobIdsForGroup("spread-check") == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_counting_sends_each_word_once_for_all_longer_ngrams(spark):
    words = [chr(97 + i) + chr(97 + j) for i in range(26) for j in range(26)]
    different = [" ".join(words[k:k + 20]) for k in range(0, 660, 20)]
    long, plan = ngrams.ngram_occurrences(ngrams.distinct_texts(lines(spark, different * 3)))[1], lambda df: df._jdf.queryExecution().executedPlan().toString()
    counts = long.groupBy("start", "ngram").agg(F.sum("times").alias("cnt"))
    assert plan(counts).count("Exchange") == plan(long).count("Exchange") == 1
    assert {r.cnt for r in counts.collect()} == {3} and counts.count() == 33 * (18 + 17 + 16)


def test_known_counts_are_added_where_ngrams_are_counted(spark):
    # Made-up counts: one twice, one longer than any that is counted here, one with a word that the lines lack.
    known = spark.createDataFrame([("the cat", 5), ("the cat", 1), ("the cat sat", 7), ("a b c d e f g", 2), ("cafés", 3)], "ngram string, cnt long")
    new = {(r.ngram, r.n): r.cnt for r in ngrams.ngram_counts_of_lines(lines(spark)).collect()}
    both = ngrams.ngram_counts_of_lines(lines(spark), known=known)
    expected = new | {("the cat", 2): new["the cat", 2] + 6, ("the cat sat", 3): new["the cat sat", 3] + 7, ("a b c d e f g", 7): 2, ("cafés", 1): 3}
    rows = both.collect()
    assert {(r.ngram, r.n): r.cnt for r in rows} == expected and len(rows) == len(expected)


def test_a_task_holds_few_different_pairs_however_long_the_text(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "WORDS_PER_TASK", 100)
    words = [chr(97 + i) + chr(97 + j) for i in range(26) for j in range(26)]
    texts = ngrams.distinct_texts(lines(spark, [" ".join(words[k % 26::k]) for k in range(1, 200)]).coalesce(1))
    short = ngrams.ngram_occurrences(texts)[0].withColumn("task", F.spark_partition_id())
    assert short.count() > 4000
    assert short.groupBy("task").agg(F.countDistinct("ngram").alias("held")).agg(F.max("held")).first()[0] <= 400


def test_text_is_stored_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "LINES_PER_FILE", 50)
    texts = ngrams.distinct_texts(lines(spark, [f"{chr(97 + i)} {chr(97 + j)}" for i in range(26) for j in range(26)]).coalesce(1))
    rows = texts.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in rows) == 676 and max(r["count"] for r in rows) <= 50


def test_lines_are_cut_at_rare_words(spark, monkeypatch):
    text = ["a b a b x a b", "x", "y a a", "b b", "", None]
    got = sorted(" ".join(r.tokens) for r in ngrams.runs_of_frequent_words(lines(spark, text), 4).collect())
    assert got == ["a a", "a b", "a b a b", "b b"]
    monkeypatch.setattr(ngrams, "MOST_FREQUENT_WORDS", 1)
    assert ngrams.runs_of_frequent_words(lines(spark, text), 4).where(F.size("tokens") > 0).count() == 4
