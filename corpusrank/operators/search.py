"""TF-IDF search over a dump of marked-up articles.

Terms come from bodies cleaned by ``markup_clean`` and split on whitespace. ``tf`` is the raw number of
occurrences of a term in a document, ``df`` the number of documents containing it, ``N`` the number of
rows of the dump, and ``score = tf * ln(N / df)`` with no smoothing. By default a document is a title:
rows sharing a title merge in ``tf`` and ``df`` but each row counts in ``N``; rows with a null title count
only in ``N``. Results are ranked by ``tf`` (ties by document), and the score is reported beside it.

Plan shape: postings are produced by a narrow explode; a term filter is applied right after the explode,
before anything is shuffled; ``tf`` and ``df`` are hash aggregates with map-side partial counts, so a very
common term never gathers its occurrences in one task; ``N`` is a single number; the per-term top-k is a
WindowGroupLimit that cuts every partition to k rows per term before the final shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.functions.text import markup_clean, search_terms
from corpusrank.operators.common import latest_by, spread
from corpusrank.operators.document_groups import answer_in_groups, best_phrases, best_scores
from corpusrank.session import materialize


def cleaned(articles: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``keep..., clean`` for every article row (null body gives null)."""
    keep = list(keep or [])
    return articles.select(*keep, markup_clean(body).alias("clean"))


def postings(articles: DataFrame, doc: str = "title", body: str = "body") -> DataFrame:
    """One ``term, doc`` row per term occurrence; rows whose document key is null give none."""
    rows = spread(articles.select(F.col(doc).alias("doc"), body)).where(F.col("doc").isNotNull())
    return rows.select(F.explode(search_terms(markup_clean(body))).alias("term"), "doc")


def restrict_terms(post: DataFrame, terms: list[str] | DataFrame | None) -> DataFrame:
    """Keep postings of the searched terms: a short list is an IN filter, a table of terms a semi join."""
    if terms is None:
        return post
    if isinstance(terms, DataFrame):
        return post.join(terms.select("term").distinct(), "term", "left_semi")
    return post.where(F.col("term").isin([t.lower() for t in terms]))


def term_frequency(post: DataFrame) -> DataFrame:
    """The inverted index: ``term, doc, tf``."""
    return post.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: the number of distinct documents containing each term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_size(articles: DataFrame) -> int:
    """N: every row of the dump counts, including null or empty bodies, repeated ids and old revisions."""
    return articles.count()


def inverse_document_frequency(df: DataFrame, n_docs: int) -> DataFrame:
    """``term, n_docs, df, idf`` with the unsmoothed ``idf = ln(N / df)``."""
    return df.select("term", F.lit(n_docs).cast("bigint").alias("n_docs"), "df",
                     F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf"))


def scores(tf: DataFrame, n_docs: int, stage: bool = True) -> DataFrame:
    """``term, doc, tf, df, score`` for every (term, document) pair of the index.

    ``tf`` feeds both the document frequencies and the join back to them; with ``stage`` it is written
    once to the storage root, so the postings (the expensive cleaning) are not produced twice.
    """
    if stage:
        tf = materialize(tf, "term_frequency")
    df = document_frequency(tf)
    j = tf.join(df, "term")
    return j.select("term", "doc", "tf", "df",
                    (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))


def top_documents(scored: DataFrame, k: int = 100, order: str = "tf", doc: str = "doc") -> DataFrame:
    """Per term, the k documents with the highest ``order`` value (ties by document ascending); adds ``rank``."""
    w = Window.partitionBy("term").orderBy(F.col(order).desc_nulls_last(), F.col(doc).asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def search(articles: DataFrame, terms: list[str] | DataFrame | None, k: int = 100, doc: str = "title",
           body: str = "body", n_docs: int | None = None) -> DataFrame:
    """Rank documents for each term: ``term, rank, doc, tf, df, score``; top k per term by tf.

    ``n_docs`` defaults to the number of rows of ``articles``. An absent term gives no rows.
    """
    n = corpus_size(articles) if n_docs is None else n_docs
    tf = term_frequency(restrict_terms(postings(articles, doc, body), terms))
    ranked = top_documents(scores(tf, n), k)
    return ranked.select("term", "rank", "doc", "tf", "df", "score")


def latest_revisions(articles: DataFrame, revisions: str | None = None) -> DataFrame:
    """Newest revision per article id: ``article_id, title, revised_at, body, revisions``.

    Newest = greatest ``revised_at``; ties by body, non-null before null, then the greater body. ``revisions``
    counts the rows merged (or sums an existing ``revisions`` column, for incremental upserts).
    """
    count = F.sum(revisions) if revisions else F.count(F.lit(1))
    agg = articles.groupBy("article_id").agg(
        latest_by(["revised_at", F.col("body").isNotNull(), "body"], ["title"]).alias("_m"),
        count.cast("bigint").alias("revisions"),
    )
    return agg.select("article_id", F.col("_m.title").alias("title"), F.col("_m._o0").alias("revised_at"),
                      F.col("_m._o2").alias("body"), "revisions")


def upsert_revisions(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Fold incoming revisions into a table of newest revisions keyed by article id; newer revisions win
    and an older revision arriving late changes nothing but the revision count."""
    new = incoming.select("article_id", "title", "revised_at", "body", F.lit(1).cast("bigint").alias("revisions"))
    both = new if stored is None else stored.select(*new.columns).unionByName(new)
    return latest_revisions(both, revisions="revisions")


def word_positions(articles: DataFrame, doc: str = "article_id", body: str = "body") -> DataFrame:
    """Where each term stands in each document: ``term, doc, tf, positions``. ``articles`` has one row per document.

    The words of a document are put together within its row. They never become rows to be sorted, shuffled or spilled.
    """
    rows = spread(articles.select(F.col(doc).alias("doc"), body)).where(F.col("doc").isNotNull())
    words = F.sort_array(F.transform(search_terms(markup_clean(body)), lambda term, at: F.struct(term.alias("term"), at.alias("at"))))
    return rows.select("doc", F.inline(F.flatten(_computed_once(words, _term_lists)))).select("term", "doc", "tf", "positions")


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``[use(value)]``, where ``value`` is computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)


def _term_lists(words: Column) -> Column:
    """``term, tf, positions`` of each term in an array of ``term, at`` sorted by both."""
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    first = F.filter(places, lambda i: (i == 0) | (F.get(words, i - 1)["term"] != F.get(words, i)["term"]))

    def lists(starts: Column) -> Column:
        def of_term(start: Column, k: Column) -> Column:
            tf = F.coalesce(F.get(starts, k + 1), F.size(words)) - start
            return F.struct(F.get(words, start)["term"].alias("term"), tf.cast("long").alias("tf"),
                            F.slice(words, start + 1, tf)["at"].alias("positions"))
        return F.transform(starts, of_term)

    return F.flatten(_computed_once(first, lists))


def asked_words(queries: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Queries that could match, with their words, the rarest first: ``query, words``.

    Queries are cleaned like bodies. Each word is a struct ``df, term, offset, n_docs``; queries with a word that no
    document holds are left out.
    """
    terms = search_terms(markup_clean("query"))
    asked = queries.select("query").distinct().select("query", F.size(terms).alias("n_words"), F.posexplode(terms).alias("offset", "term"))
    words = F.sort_array(F.collect_list(F.struct("df", "term", "offset", "n_docs"))).alias("words")
    known = asked.join(frequencies, "term").groupBy("query", "n_words").agg(words)
    return known.where(F.size("words") == F.col("n_words")).select("query", "words")


def _best_of_groups(found: DataFrame, value: Column, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(value.desc_nulls_last(), "doc")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).withColumnRenamed("doc", "article_id")


def search_all_words(postings: DataFrame, frequencies: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best documents for queries of several words: ``query, rank, article_id, score``.

    ``postings`` is an index ``term, doc, tf`` and ``frequencies`` its ``term, df, n_docs``. A document must hold every
    word of the query; its score is the sum of the words' TF-IDF scores, compared at 6 decimals (ties by article id).
    Repeated words count once. Each group of documents is searched on its own and gives at most ``k`` of them for a query.
    """
    weight = lambda w: F.log(w["n_docs"].cast("double") / w["df"]).alias("weight")
    words = F.array_distinct(F.transform("words", lambda w: F.struct(w["term"].alias("term"), weight(w))))
    asked = materialize(asked_words(queries, frequencies).select("query", words.alias("words")), "asked_words")
    found = answer_in_groups(postings.select("term", "doc", "tf"), asked, best_scores(k),
                             f"query string, doc {postings.schema['doc'].dataType.simpleString()}, score double")
    return _best_of_groups(found, F.round("score", 6), k).select("query", "rank", "article_id", "score")


def search_phrases(postings: DataFrame, frequencies: DataFrame, ranks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Most important documents that hold each query as a phrase: ``query, rank, article_id, occurrences, pagerank``.

    ``postings`` is an index with ``positions``, ``ranks`` has ``id, pagerank``. The query's words must stand side by side
    in its order, repeated ones included. Each group of documents is searched on its own, with their ranks at hand, and
    gives at most ``k`` of them for a query. Documents without a rank come last, ties by article id.
    """
    words = F.transform("words", lambda w: F.struct(w["term"].alias("term"), w["offset"].alias("offset")))
    asked = materialize(asked_words(queries, frequencies).select("query", words.alias("words")), "asked_words")
    ranked = ranks.select(F.col("id").alias("doc"), "pagerank", F.round("pagerank", 6).alias("rounded"))
    rows = postings.select("term", "doc", "positions").unionByName(ranked, allowMissingColumns=True)
    found = answer_in_groups(rows, asked, best_phrases(k),
                             f"query string, doc {postings.schema['doc'].dataType.simpleString()}, occurrences long, pagerank double")
    return _best_of_groups(found, F.round("pagerank", 6), k).select("query", "rank", "article_id", "occurrences", "pagerank")
