"""Autocomplete: turning typed terms into lookup keys and answering them from the stored model in batch.

A typed term is answered only when it is present and has at least ``min_length`` characters as typed; the
lookup key strips U+0000..U+0020 at both ends and lowercases, nothing else, so inner spaces and
punctuation stay and an exact-match lookup misses them. Lookups are equi-joins of the distinct queries
with the model on ``prefix``; the planner broadcasts the model only when its measured size is under the
broadcast threshold and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.functions.text import long_enough, normalize_query, utc_day

MIN_LENGTH = 4
SUGGESTION_TYPE = "array<struct<label:string,probability:double>>"


def normalize_requests(requests: DataFrame, term: str = "term", min_length: int = MIN_LENGTH,
                       keep: list[str] | None = None) -> DataFrame:
    """One row per request whose term is present and long enough: ``keep..., term, query``."""
    keep = ["request_id"] if keep is None else list(keep)
    return requests.where(long_enough(F.col(term), min_length)).select(
        *keep, F.col(term).alias("term"), normalize_query(term).alias("query")
    )


def distinct_queries(requests: DataFrame, term: str = "term", min_length: int = MIN_LENGTH) -> DataFrame:
    """The distinct lookup keys of a request log: ``query``. Partial distinct runs map-side."""
    return normalize_requests(requests, term, min_length, keep=[]).select("query").distinct()


def prefix_lookup(model: DataFrame, queries: DataFrame) -> DataFrame:
    """Exact-match lookup: one row per (query, word) whose cell prefix equals the query. No back-off."""
    m = model.select(F.col("prefix").alias("query"), "word", "probability")
    return queries.select("query").join(m, "query", "inner")


def _suggestion_list(word: Column, probability: Column) -> Column:
    """Aggregate: the (label, probability) list ordered by probability descending, then label ascending.

    Sorting structs whose first field is the negated probability gives that order without a lambda; rows
    with a null word (a lookup miss) are skipped, so a miss gives an empty list.
    """
    entry = F.when(word.isNotNull(), F.struct((-probability).alias("k"), word.alias("label"),
                                               probability.alias("probability")))
    ordered = F.sort_array(F.collect_list(entry))
    return F.arrays_zip(ordered.getField("label"), ordered.getField("probability")).cast(SUGGESTION_TYPE)


def suggestions(model: DataFrame, queries: DataFrame, key: str = "query") -> DataFrame:
    """``key, query, suggestions``: each row of ``queries`` (unique on ``key``) with its ordered suggestion list.

    The left join and the aggregation share the ``query`` key, so the aggregation reuses the join's
    partitioning. A list holds the cells of one prefix, which a model keeps to a handful.
    """
    m = model.select(F.col("prefix").alias("query"), "word", "probability")
    joined = queries.join(m, "query", "left")
    group = [key] if key == "query" else [key, "query"]
    return joined.groupBy(*group).agg(_suggestion_list(F.col("word"), F.col("probability")).alias("suggestions"))


def autocomplete(model: DataFrame, queries: DataFrame) -> DataFrame:
    """Ordered suggestions and their JSON for each distinct query: ``query, suggestions, json``."""
    s = suggestions(model, queries.select("query").distinct())
    return s.select("query", "suggestions", F.to_json("suggestions").alias("json"))


def miss_report(requests: DataFrame, model: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Queries the model cannot answer: ``query, requests, sessions`` (distinct request and session ids)."""
    q = normalize_requests(requests.dropDuplicates(["request_id"]), "term", min_length,
                           keep=["request_id", "session_id"])
    prefixes = model.select(F.col("prefix").alias("query")).distinct()
    # Request ids are unique after the dedup, so counting rows counts distinct requests.
    per_query = q.groupBy("query").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("session_id").alias("sessions"))
    return per_query.join(prefixes, "query", "left_anti")


def daily_hit_rate(requests: DataFrame, model: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per UTC day of the keystroke: ``day, requests, eligible, hits, hit_rate``."""
    r = requests.dropDuplicates(["request_id"]).select(
        "request_id", utc_day("requested_at").alias("day"),
        F.when(long_enough(F.col("term"), min_length), normalize_query("term")).alias("query"),
    )
    prefixes = model.select(F.col("prefix").alias("_p")).distinct().withColumn("_hit", F.lit(True))
    # Request ids are unique after the dedup and prefixes are distinct, so plain counts are distinct counts.
    per_query = r.groupBy("day", "query").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_query.join(prefixes, per_query["query"] == prefixes["_p"], "left")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")
    agg = tagged.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        total(F.col("query").isNotNull()).alias("eligible"),
        total(F.col("_hit").isNotNull()).alias("hits"),
    )
    rate = F.when(F.col("eligible") > 0, F.col("hits") / F.col("eligible"))
    return agg.select("day", "requests", "eligible", "hits", rate.alias("hit_rate"))


def back_off(model: DataFrame, queries: DataFrame, max_context: int | None = None) -> DataFrame:
    """Suggestions with back-off: ``query, context, dropped, suggestions``.

    The whole query is tried first; when it has no cells, its trailing word runs are tried from the longest
    to the shortest, and the first one the model knows answers. ``dropped`` counts the leading words left
    out (0 for the whole query), ``context`` is the prefix that answered (null on a total miss). Trailing
    runs longer than the model's longest prefix cannot match, so they are not generated; ``max_context``
    defaults to that length, read from the model.
    """
    if max_context is None:
        longest = model.select(F.max(F.size(F.split("prefix", " "))).alias("m")).first()["m"]
        max_context = int(longest or 0)
    q = queries.select("query").distinct()
    words = F.array_remove(F.split(F.col("query"), r"\s+"), "")
    size = F.size(words)
    ks = F.when((size > 0) & F.lit(max_context > 0),
                F.sequence(F.lit(1), F.least(size, F.lit(max(max_context, 1))))).otherwise(F.array().cast("array<int>"))
    tails = q.select("query", size.alias("_len"), words.alias("_words"), F.explode(ks).alias("_k"))
    tails = tails.select("query", F.array_join(F.slice("_words", -F.col("_k"), F.col("_k")), " ").alias("context"),
                         (F.col("_len") - F.col("_k")).alias("dropped"), (F.col("_len") - F.col("_k") + 1).alias("_prio"))
    # Priority 0 is the whole query as typed; then trailing runs, longest first. Contexts are unique per priority.
    cands = q.select("query", F.col("query").alias("context"), F.lit(0).alias("dropped"),
                     F.lit(0).alias("_prio")).unionByName(tails.where(F.col("context") != F.col("query")))
    m = model.select(F.col("prefix").alias("context"), "word", "probability")
    hits = cands.join(m, "context", "inner")
    w = Window.partitionBy("query")
    best = hits.withColumn("_best", F.min("_prio").over(w)).where(F.col("_prio") == F.col("_best"))
    answered = best.groupBy("query", "context", "dropped").agg(
        _suggestion_list(F.col("word"), F.col("probability")).alias("suggestions"))
    out = q.join(answered, "query", "left")
    return out.select("query", "context", F.col("dropped").cast("int"),
                      F.coalesce("suggestions", F.array().cast(SUGGESTION_TYPE)).alias("suggestions"))


def delay_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per client (null its own group): exact ``requests`` and approximate p50/p95/p99 of the delay between
    keystroke and logging, in milliseconds. ``percentile_approx`` keeps a bounded sketch per group (rank error
    about 1/accuracy), so a client with a third of all rows costs no more memory than a small one."""
    r = requests.dropDuplicates(["request_id"]).select(
        "client", ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1000.0)).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy("client").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select("client", "requests", *[F.col("_q")[i].cast("double").alias(n)
                                              for i, n in enumerate(["p50", "p95", "p99"])])


def session_summary(requests: DataFrame) -> DataFrame:
    """Per typing session: ``session_id, first_at, last_at, requests, final_query``.

    ``final_query`` is the normalized term of the session's latest keystroke with a term (ties by the larger
    request id), found with a max over structs instead of sorting the session's rows.
    """
    r = requests.dropDuplicates(["request_id"])
    last = F.max(F.when(F.col("term").isNotNull(),
                        F.struct("requested_at", "request_id", normalize_query("term").alias("q"))))
    agg = r.groupBy("session_id").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
        F.count(F.lit(1)).alias("requests"), last.alias("_last"))
    return agg.select("session_id", "first_at", "last_at", "requests", F.col("_last.q").alias("final_query"))


def final_queries(requests: DataFrame) -> DataFrame:
    """The full query each session ended on: ``session_id, query``, its latest term that is not null, normalized.

    Ties go to the larger request id. Sessions without any term give no row.
    """
    last = F.max(F.struct("requested_at", "request_id", normalize_query("term").alias("query")))
    return requests.where(F.col("term").isNotNull()).groupBy("session_id").agg(last.alias("_last")).select(
        "session_id", F.col("_last.query").alias("query"))


def completions(requests: DataFrame, top_n: int = 5, min_length: int = MIN_LENGTH) -> DataFrame:
    """Full queries that users went on to type after each partly typed one: ``query, completion, sessions, rank``.

    A session counts once for each query it typed on the way to its final one. Each query keeps the ``top_n``
    completions of most sessions (ties in byte order).
    """
    typed = normalize_requests(requests, min_length=min_length, keep=["session_id"]).where(F.col("query") != "")
    final = final_queries(requests).withColumnRenamed("query", "completion")
    pairs = typed.select("session_id", "query").distinct().join(final, "session_id").where(
        F.startswith("completion", "query") & (F.col("completion") != F.col("query")))
    counted = pairs.groupBy("query", "completion").agg(F.count(F.lit(1)).alias("sessions"))
    order = Window.partitionBy("query").orderBy(F.col("sessions").desc(), "completion")
    return counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top_n)


def replay_accuracy(requests: DataFrame, model: DataFrame, max_context: int = 4, min_length: int = MIN_LENGTH) -> DataFrame:
    """How often the model suggests the next word of the queries that sessions ended on.

    Every word after the first is a position, and all words before it are its context, looked up as it stands.
    One row per context length: ``context_words, positions, covered`` (with any suggestion), ``listed`` (the word
    is among them) and ``top1`` (it is the first).
    """
    words = final_queries(requests).select(F.split("query", " +").alias("words"))
    sizes = F.filter(F.sequence(F.lit(1), F.lit(max_context)), lambda n: n < F.size("words"))
    positions = words.select("words", F.explode(sizes).alias("context_words")).select(
        "context_words", F.array_join(F.slice("words", F.lit(1), F.col("context_words")), " ").alias("context"),
        F.get("words", F.col("context_words")).alias("word"))
    # Many sessions type the same phrase: only distinct positions, with their counts, meet the model.
    asked = positions.where(F.char_length("context") >= min_length).groupBy("context_words", "context", "word").agg(
        F.count(F.lit(1)).alias("n"))
    known = model.groupBy(F.col("prefix").alias("context")).agg(
        _suggestion_list(F.col("word"), F.col("probability"))["label"].alias("labels"))
    total = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0)).cast("bigint")
    return asked.join(known, "context", "left").groupBy("context_words").agg(
        total(F.lit(True)).alias("positions"), total(F.col("labels").isNotNull()).alias("covered"),
        total(F.array_contains("labels", F.col("word"))).alias("listed"), total(F.get("labels", F.lit(0)) == F.col("word")).alias("top1"))
