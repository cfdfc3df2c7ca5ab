"""Jobs over the encyclopedia dump (``articles``), its link graph (``arcs``) and the request log.

Every job takes ``(spark, folder)`` and returns a DataFrame; the ``*_SQL`` constants state results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusrank.functions.text import markup_clean as clean_expr, strip_controls
from corpusrank.operators import autocomplete as ac
from corpusrank.operators import graph as g
from corpusrank.operators import search as s
from corpusrank.operators.rank_updates import StoredRanks
from corpusrank.operators.term_index import TermIndex
from corpusrank.plans.tables import corpus_key, read, table_path
from corpusrank.session import job_path, materialize, temporary_stages
from corpusrank.sources import formats
from corpusrank.sources.tables import VersionedTable, data_files, source_state

DEFAULT_TERMS = ("cloud",)

# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN = ("trim(lower(regexp_replace(replace(regexp_replace(body, '<[^>]*>', ' ', 'g'), '\\n', ' '), "
          "'[\\p{P}0-9]', ' ', 'g')), chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || "
          "chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17) || "
          "chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || "
          "chr(28) || chr(29) || chr(30) || chr(31) || chr(32))")

MARKUP_CLEAN_SQL = f"select article_id, revised_at, title, {_CLEAN} as clean from articles"

POSTINGS_SQL = f"""
select title as doc, term from (
  select title, unnest(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+')) as term from articles where title is not null)
where term <> ''
"""

TERM_FREQUENCY_SQL = f"select term, doc, count(*) as tf from ({POSTINGS_SQL}) group by term, doc"
DOCUMENT_FREQUENCY_SQL = f"select term, count(distinct doc) as df from ({POSTINGS_SQL}) group by term"
CORPUS_SIZE_SQL = "select count(*) as n_docs from articles"
IDF_SQL = f"""
select term, (select count(*) from articles) as n_docs, df, ln((select count(*) from articles) / df) as idf
from ({DOCUMENT_FREQUENCY_SQL})
"""
ALL_SCORES_SQL = f"""
select t.term, t.doc, t.tf, d.df, t.tf * ln((select count(*) from articles) / d.df) as score
from ({TERM_FREQUENCY_SQL}) t join ({DOCUMENT_FREQUENCY_SQL}) d using (term)
"""


def search_sql(terms: tuple[str, ...] = DEFAULT_TERMS, k: int = 100) -> str:
    """DuckDB SQL of the TF-IDF search for the given terms."""
    listed = ", ".join("'" + t.lower().replace("'", "''") + "'" for t in terms)
    return f"""
select term, rank, doc, tf, df, score from (
  select *, (row_number() over (partition by term order by tf desc, doc))::int as rank from ({ALL_SCORES_SQL})
  where term in ({listed})) where rank <= {k}
"""


TFIDF_SEARCH_SQL = search_sql()

LATEST_REVISION_SQL = """
select article_id, w.title as title, w.revised_at as revised_at, w.body as body, revisions from (
  select article_id, arg_max({'title': title, 'revised_at': revised_at, 'body': body},
                             (revised_at, body is not null, body)) as w, count(*) as revisions
  from articles group by article_id)
"""

SEARCH_LATEST_SQL = f"""
with l as ({LATEST_REVISION_SQL}),
p as (select article_id, term from (
        select article_id, unnest(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+')) as term from l) where term <> ''),
tf as (select term, article_id, count(*) as tf from p group by term, article_id),
df as (select term, count(*) as df from tf group by term),
sc as (select term, article_id, tf, tf * ln((select count(*) from l) / df) as score from tf join df using (term)
       where term in ('cloud'))
select term, rank, article_id, tf, score from (
  select *, (row_number() over (partition by term order by tf desc, article_id))::int as rank from sc) where rank <= 100
"""

SEARCH_LOGGED_TERMS_SQL = f"""
with q as (select distinct unnest(regexp_split_to_array(lower(regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
                                                        '[\\s\\x0B]+')) as w
           from suggest_requests where term is not null and length(term) >= 4),
sc as ({ALL_SCORES_SQL})
select term, rank, doc, tf, score from (
  select sc.*, (row_number() over (partition by sc.term order by tf desc, doc))::int as rank
  from sc where sc.term in (select w from q where w <> '')) where rank <= 10
"""

SEARCH_SESSION_QUERIES_SQL = f"""
with l as ({LATEST_REVISION_SQL}),
tf as (select term, article_id, count(*) as tf from (
        select article_id, unnest(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+')) as term from l) where term <> ''
       group by term, article_id),
df as (select term, count(*) as df from tf group by term),
f as (select distinct lower(regexp_replace(arg_max(term, (requested_at, request_id)), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as body
      from suggest_requests where term is not null group by session_id),
w as (select distinct query, term from (
        select body as query, unnest(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+')) as term from f) where term <> ''),
n as (select query, count(*) as n from w group by query),
sc as (select query, article_id, count(*) as found, sum(tf * ln((select count(*) from l) / df)) as score
       from w join tf using (term) join df using (term) group by query, article_id)
select query, rank, article_id, score from (
  select query, article_id, score, (row_number() over (partition by query order by round(score, 6) desc, article_id))::int as rank
  from sc join n using (query) where found = n) where rank <= 10
"""

ARTICLE_LINKS_SQL = """
with l as (select article_id, arg_max({'title': title, 'body': body}, (revised_at, body is not null, body, title)) as w
           from articles group by article_id),
t as (select w.title as target, min(article_id) as dst_id from l group by w.title),
k as (select article_id as src_id, replace(unnest(regexp_extract_all(w.body, 'href="/wiki/([^"]+)"', 1)), '_', ' ') as target from l)
select src_id, target, dst_id, count(*) as n_links from k left join t using (target) group by src_id, target, dst_id
"""

RANKING_EXPORT_SQL = f"select rank, doc || chr(9) || cast(score as varchar) as line from ({TFIDF_SEARCH_SQL})"

DISTINCT_EDGES_SQL = "select distinct src_id, dst_id from arcs"
ADJACENCY_SQL = f"""
select src_id, list(dst_id order by dst_id) as neighbors, count(*) as out_degree from ({DISTINCT_EDGES_SQL}) group by src_id
"""
DANGLING_COUNT_SQL = f"""
with e as ({DISTINCT_EDGES_SQL}), n as (select src_id as id from e union select dst_id from e)
select (select count(*) from n) as n_nodes,
       (select count(*) from n where id not in (select src_id from e)) as n_dangling,
       (select count(*) from e) as n_edges
"""
DEGREE_STATS_SQL = f"""
with e as ({DISTINCT_EDGES_SQL}), n as (select src_id as id from e union select dst_id from e)
select n.id, (select count(*) from e where e.dst_id = n.id) as in_degree,
       (select count(*) from e where e.src_id = n.id) as out_degree,
       exists (select 1 from e where e.src_id = n.id and e.dst_id = n.id) as self_loop
from n
"""
ONE_ROUND_SQL = f"""
with e as ({DISTINCT_EDGES_SQL}), d as (select src_id, count(*) as out_degree from e group by src_id)
select e.dst_id as id, sum(1.0 / d.out_degree) as contributions, 0.15 + 0.85 * sum(1.0 / d.out_degree) as pagerank
from e join d using (src_id) group by e.dst_id
"""
MISSING_PAGES_SQL = """
select dst_id, count(distinct src_id) as n_sources, count(*) as n_links from arcs
where dst_id not in (select article_id from articles) group by dst_id
"""


def pagerank_sql(rounds: int = 10) -> str:
    """PageRank keeping only nodes that receive rank, as chained CTEs."""
    ctes = [f"e as ({DISTINCT_EDGES_SQL})",
            "d as (select src_id, count(*) as out_degree from e group by src_id)",
            "r0 as (select distinct src_id as id, 1.0::double as pagerank from e)"]
    for k in range(1, rounds + 1):
        ctes.append(f"r{k} as (select e.dst_id as id, 0.15 + 0.85 * sum(r.pagerank / d.out_degree) as pagerank "
                    f"from e join d using (src_id) join r{k - 1} r on r.id = e.src_id group by e.dst_id)")
    return "with " + ",\n".join(ctes) + f"\nselect id, pagerank from r{rounds}"


def pagerank_dangling_sql(rounds: int = 10) -> str:
    """All-node PageRank with the dangling rank shared evenly, as chained CTEs."""
    ctes = [f"e as ({DISTINCT_EDGES_SQL})",
            "d as (select src_id, count(*) as out_degree from e group by src_id)",
            "n as (select src_id as id from e union select dst_id from e)",
            "v as (select count(*)::double as v from n)",
            "r0 as (select id, 1.0::double as pagerank from n)"]
    for k in range(1, rounds + 1):
        p = f"r{k - 1}"
        ctes.append(
            f"s{k} as (select coalesce(sum(pagerank), 0) as dang from {p} where id not in (select src_id from d))")
        ctes.append(
            f"c{k} as (select e.dst_id as id, sum(r.pagerank / d.out_degree) as recv from e join d using (src_id) "
            f"join {p} r on r.id = e.src_id group by e.dst_id)")
        ctes.append(
            f"r{k} as (select n.id, 0.15 + 0.85 * (coalesce(c.recv, 0) + (select dang from s{k}) / (select v from v)) "
            f"as pagerank from n left join c{k} c using (id))")
    return "with " + ",\n".join(ctes) + f"\nselect id, pagerank from r{rounds}"


PAGERANK_SQL = pagerank_sql()
PAGERANK_DANGLING_SQL = pagerank_dangling_sql()
TOP_PAGES_SQL = f"""
with r as ({PAGERANK_DANGLING_SQL}),
t as (select article_id as id, arg_max(title, (revised_at, title)) as title from articles group by article_id),
top as (select id, pagerank, (row_number() over (order by round(pagerank, 6) desc, id))::int as rank from r)
select top.rank, top.id, top.pagerank, t.title from top left join t using (id) where top.rank <= 100
"""

TOP_BY_LANGUAGE_SQL = f"""
with r as ({PAGERANK_DANGLING_SQL}),
t as (select article_id as id, arg_max(title, (revised_at, title)) as title from articles group by article_id),
l as (select article_id as id, lower(regexp_replace(language, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as language from article_languages)
select language, rank, id, pagerank, title from (
  select language, id, pagerank, title,
         (row_number() over (partition by language order by round(pagerank, 6) desc, id))::int as rank
  from r join t using (id) left join l using (id))
where rank <= 100
"""

PHRASE_SEARCH_SQL = f"""
with l as ({LATEST_REVISION_SQL}),
a as (select article_id, unnest(ws) as term, generate_subscripts(ws, 1) as at from (
        select article_id, list_filter(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+'), lambda x: x <> '') as ws from l)),
f as (select distinct lower(regexp_replace(arg_max(term, (requested_at, request_id)), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as body
      from suggest_requests where term is not null group by session_id),
q as (select query, len(ws) as n, unnest(ws) as term, generate_subscripts(ws, 1) as at from (
        select body as query, list_filter(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+'), lambda x: x <> '') as ws from f)),
m as (select query, article_id, count(*) as occurrences from (
        select query, n, article_id, a.at - q.at as start from q join a using (term) group by all having count(*) = n)
      group by query, article_id),
r as ({PAGERANK_DANGLING_SQL})
select query, rank, article_id, occurrences, pagerank from (
  select m.*, pagerank, (row_number() over (partition by query order by round(pagerank, 6) desc nulls last, article_id))::int as rank
  from m left join r on r.id = article_id) where rank <= 10
"""

SEARCH_WITH_PAGERANK_SQL = f"""
with l as ({LATEST_REVISION_SQL}),
p as (select article_id, term from (
        select article_id, unnest(regexp_split_to_array({_CLEAN}, '[\\s\\x0B]+')) as term from l) where term <> ''),
tf as (select term, article_id, count(*) as tf from p group by term, article_id),
df as (select term, count(*) as df from tf group by term),
sc as (select term, article_id, tf * ln((select count(*) from l) / df) as score from tf join df using (term)
       where term in ('cloud')),
pr as ({PAGERANK_DANGLING_SQL}),
j as (select sc.term, sc.article_id, sc.score, pr.pagerank, sc.score * pr.pagerank as combined
      from sc left join pr on pr.id = sc.article_id)
select term, rank, article_id, score, pagerank, combined from (
  select *, (row_number() over (partition by term order by combined desc nulls last, article_id))::int as rank from j)
where rank <= 100
"""

# ---------------------------------------------------------------- jobs over the article dump


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article dump."""
    return read(spark, folder, "articles")


def markup_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Searchable text of every article row."""
    a = articles(spark, folder)
    return a.select("article_id", "revised_at", "title", clean_expr("body").alias("clean"))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """N, the number of rows of the article dump."""
    return articles(spark, folder).agg(F.count(F.lit(1)).alias("n_docs"))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inverted index (term, title, tf) and store it as a table clustered by term."""
    tf = s.term_frequency(s.postings(articles(spark, folder)))
    table = VersionedTable(spark, job_path(spark, "tables", "term_index", corpus_key(folder)))
    v = table.write(tf.repartitionByRange("term", "doc").sortWithinPartitions("term", "doc"))
    return table.read(v)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct titles containing each term."""
    return s.document_frequency(s.term_frequency(s.postings(articles(spark, folder))))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed idf = ln(N / df) for every term of the dump."""
    a = articles(spark, folder)
    return s.inverse_document_frequency(s.document_frequency(s.term_frequency(s.postings(a))), s.corpus_size(a))


def tfidf_all_scores(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF score of every (term, title) pair of the dump."""
    a = articles(spark, folder)
    return s.scores(s.term_frequency(s.postings(a)), s.corpus_size(a))


def title_index(spark: SparkSession, folder: str) -> TermIndex:
    """The stored index of all rows of the dump by title. It is built when the dump has none in its present state."""
    index = TermIndex(spark, job_path(spark, "tables", "title_index", source_state(spark, table_path(folder, "articles"))))
    if not index.exists():
        dump = articles(spark, folder)
        index.build(s.term_frequency(s.postings(dump)), s.corpus_size(dump))
    return index


def article_index(spark: SparkSession, folder: str) -> TermIndex:
    """The stored index of the newest revisions by article id, with word positions; built like ``title_index``."""
    index = TermIndex(spark, job_path(spark, "tables", "article_index", source_state(spark, table_path(folder, "articles"))))
    if not index.exists():
        dump = articles(spark, folder)
        index.build(s.word_positions(s.latest_revisions(dump)), distinct_articles(dump))
    return index


def tfidf_search(spark: SparkSession, folder: str, terms: tuple[str, ...] = DEFAULT_TERMS, k: int = 100) -> DataFrame:
    """Rank titles for each term and also write each term's ranking as ``title<TAB>score`` lines."""
    result = title_index(spark, folder).search(list(terms), k)
    table = VersionedTable(spark, job_path(spark, "tables", "tfidf_search", corpus_key(folder)))
    v = table.write(result)
    stored = table.read(v)
    formats.write_ranking_text(stored, job_path(spark, "exports", "tfidf_ranking", corpus_key(folder)))
    return stored


def ranking_export(spark: SparkSession, folder: str, term: str = "cloud", k: int = 100) -> DataFrame:
    """Write one term's ranking as ``title<TAB>score`` lines, in rank order, to a single text file."""
    ranking = materialize(title_index(spark, folder).search([term], k), "ranking")
    formats.write_ranking_text(ranking, job_path(spark, "exports", "ranking", corpus_key(folder)))
    return formats.ranking_lines(ranking)


def article_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dump into the table of newest revisions keyed by article id (newer revisions win).

    Files that were merged before are not read again. If one of them is gone or changed, the table starts anew.
    """
    path = job_path(spark, "tables", "latest_articles", corpus_key(folder))
    files, merged = data_files(spark, table_path(folder, "articles")), merged_parts(spark, path)
    grown = merged <= files.keys()
    parts = sorted(files.keys() - merged if grown else files)
    if not parts:
        return VersionedTable(spark, path).read()
    return merge_dump(spark.read.parquet(*[files[f] for f in parts]), path, parts, anew=not grown)


def merged_parts(spark: SparkSession, table_path: str) -> set[str]:
    """Names of the parts that the newest version of a table of newest revisions was made of."""
    version = VersionedTable(spark, table_path).latest_version()
    return {r[0] for r in VersionedTable(spark, f"{table_path}_parts").read(version).collect()} if version else set()


def merge_dump(dump: DataFrame, table_path: str, parts: list[str] | None = None, anew: bool = False) -> DataFrame:
    """Fold a dump into the stored table of newest revisions and return the table.

    ``parts`` names what the dump consists of, by default its checksum. The names of all merged parts are kept in a small
    table of the same version, so merging a dump again changes nothing. With ``anew`` the stored rows are left out.
    """
    spark = dump.sparkSession
    table = VersionedTable(spark, table_path)
    parts = parts or [_checksum(dump.select("article_id", "title", "revised_at", "body"))]
    merged = set() if anew else merged_parts(spark, table_path)
    if merged.issuperset(parts):
        return table.read()
    rows = s.upsert_revisions(table.read() if merged else None, dump)
    # The names go first: they count only once the table has a version of the same number.
    names = spark.createDataFrame([(p,) for p in sorted(merged.union(parts))], "part string").coalesce(1)
    version = VersionedTable(spark, f"{table_path}_parts").write(names)
    return table.read(table.write(rows.repartitionByRange("article_id").sortWithinPartitions("article_id"), version))


def _checksum(rows: DataFrame) -> str:
    """Identifies a table's rows whatever their order: their number, and two sums over their hashes."""
    h = F.xxhash64(*rows.columns)
    n, mixed, total = rows.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first()
    return f"{n}-{mixed or 0}-{total or 0}"


def tfidf_search_latest(spark: SparkSession, folder: str, terms: tuple[str, ...] = DEFAULT_TERMS,
                        k: int = 100) -> DataFrame:
    """TF-IDF search over the newest revision per article, with the article id as the document."""
    found = article_index(spark, folder).search(list(terms), k)
    return found.select("term", "rank", F.col("doc").alias("article_id"), "tf", "score")


def distinct_articles(dump: DataFrame) -> int:
    """Number of articles, from the id column alone."""
    return dump.select("article_id").distinct().count()


def search_logged_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Search every distinct word typed into the autocomplete box; top ``k`` titles per word."""
    q = ac.normalize_requests(read(spark, folder, "suggest_requests"), keep=[])
    words = q.select(F.explode(F.split("query", r"\s+")).alias("term")).where(F.col("term") != "").distinct()
    return title_index(spark, folder).search(words, k).select("term", "rank", "doc", "tf", "score")


def search_session_queries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Search every full query that a session ended on; the ``k`` best articles that hold all of its words."""
    index = article_index(spark, folder)
    queries = ac.final_queries(read(spark, folder, "suggest_requests"))
    return s.search_all_words(index.postings(), index.document_frequency(), queries, k)


def article_phrase_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Search every full query that a session ended on as a phrase; the ``k`` articles of highest PageRank that hold it."""
    index = article_index(spark, folder)
    queries = ac.final_queries(read(spark, folder, "suggest_requests"))
    return s.search_phrases(index.postings(), index.document_frequency(), stored_ranks(spark, folder), queries, k)


def article_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Links between articles, read from their newest markup; those that lead to an article are saved as an edge table."""
    links = materialize(g.markup_links(s.latest_revisions(articles(spark, folder))), "article_links")
    table = VersionedTable(spark, job_path(spark, "tables", "article_links", corpus_key(folder)))
    table.write(g.distinct_edges(links.where(F.col("dst_id").isNotNull())))
    return links


def import_articles(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read article dump text files into ``doc, text``; lines with fewer than four fields are quarantined."""
    parsed = formats.parse_article_lines(formats.read_records(spark, path))
    if quarantine_path:
        formats.quarantine(formats.rejected(parsed, ["line"]), quarantine_path)
    return formats.accepted(parsed, ["doc", "text"])


# ---------------------------------------------------------------- jobs over the link graph


def arcs(spark: SparkSession, folder: str) -> DataFrame:
    """The raw link table."""
    return read(spark, folder, "arcs")


def edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links of the link table."""
    return g.distinct_edges(arcs(spark, folder))


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links, self-loops and links to unknown pages kept."""
    return edges(spark, folder)


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's distinct link targets as a sorted list, with its out-degree."""
    return g.adjacency(edges(spark, folder))


def dangling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of nodes, of nodes without out-links and of distinct links."""
    return g.dangling_count(edges(spark, folder))


def degree_stats(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree, out-degree and self-loop flag of every node."""
    return g.degree_stats(edges(spark, folder))


def pagerank_one_round(spark: SparkSession, folder: str) -> DataFrame:
    """One rank update from rank 1.0 at every source."""
    return g.one_round(edges(spark, folder))


def missing_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets with no article, with their linking pages and links."""
    return g.missing_pages(arcs(spark, folder), articles(spark, folder))


def pagerank(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Ten rounds of PageRank keeping only nodes that receive rank; ranks saved as a table."""
    store = g.RoundStore(job_path(spark, "runs", "pagerank", corpus_key(folder), f"{_run_id()}"))
    return g.pagerank(materialize(edges(spark, folder), "edges"), iterations, store=store)


def _run_id() -> str:
    import uuid
    return uuid.uuid4().hex


def all_node_ranks(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """All-node PageRank; a stopped run over the same links resumes from its last finished round."""
    links = materialize(edges(spark, folder), "edges")
    base = job_path(spark, "runs", "pagerank_dangling", f"{_checksum(links)}-i{iterations}")
    store = g.RoundStore(g.resumable_run_folder(spark, base))
    ranks, _ = g.pagerank_all_nodes(links, iterations, store=store)
    return ranks


def stored_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """All-node PageRank from a stored table. It is computed when the links have none in their present state."""
    table = VersionedTable(spark, job_path(spark, "tables", "page_ranks", source_state(spark, table_path(folder, "arcs"))))
    if not table.exists():
        with temporary_stages(spark):
            table.write(all_node_ranks(spark, folder))
    return table.read()


def pagerank_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of all-node PageRank with the dangling rank shared; resumable."""
    return all_node_ranks(spark, folder)


def pagerank_converged(spark: SparkSession, folder: str, max_rounds: int = 100, epsilon: float = 1e-6) -> DataFrame:
    """All-node PageRank iterated until sum |new - old| < epsilon * V (or ``max_rounds``), with the round count."""
    store = g.RoundStore(job_path(spark, "runs", "pagerank_converged", _run_id()))
    ranks, rounds = g.pagerank_all_nodes(materialize(edges(spark, folder), "edges"), max_rounds, store=store, tolerance=epsilon)
    return ranks.withColumn("rounds", F.lit(rounds).cast("int"))


def pagerank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All-node PageRank within 0.2% of its limit, kept as a table: a later run spreads only what changed in the links."""
    stored = StoredRanks(spark, job_path(spark, "tables", "link_ranks", corpus_key(folder)))
    with temporary_stages(spark):
        return stored.refresh(edges(spark, folder))[0]


def top_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The 100 most important articles by all-node PageRank, with their latest titles."""
    return g.top_pages(stored_ranks(spark, folder), articles(spark, folder), k)


def pagerank_top_by_language(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most important articles of each language, ranked within the link graph of all languages.

    Language codes count as equal whatever their case and outer spaces; articles without one are a group of
    their own. Ids that only occur in links are not listed.
    """
    languages = read(spark, folder, "article_languages").select(
        F.col("article_id").alias("id"), F.lower(strip_controls("language")).alias("language"))
    pages = stored_ranks(spark, folder).join(g.latest_titles(articles(spark, folder)), "id").join(languages, "id", "left")
    order = Window.partitionBy("language").orderBy(F.round("pagerank", 6).desc(), "id")
    ranked = pages.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("language", "rank", "id", "pagerank", "title")


def search_with_pagerank(spark: SparkSession, folder: str, terms: tuple[str, ...] = DEFAULT_TERMS,
                         k: int = 100) -> DataFrame:
    """Rank a term's articles by TF-IDF score times the article's all-node PageRank (nulls last)."""
    index = article_index(spark, folder)
    score = F.col("tf") * F.log(F.col("n_docs").cast("double") / F.col("df"))
    scored = index.postings(list(terms)).join(index.document_frequency(list(terms)), "term").select(
        "term", F.col("doc").alias("article_id"), score.alias("score"))
    ranks = stored_ranks(spark, folder).withColumnRenamed("id", "article_id")
    j = scored.join(ranks, "article_id", "left").withColumn("combined", F.col("score") * F.col("pagerank"))
    w = Window.partitionBy("term").orderBy(F.col("combined").desc_nulls_last(), F.col("article_id").asc())
    top = j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("term", "rank", "article_id", "score", "pagerank", "combined")


def import_edges(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read whitespace-separated link files into typed edges; malformed lines are quarantined."""
    parsed = formats.parse_edge_lines(formats.read_text_lines(spark, path))
    if quarantine_path:
        formats.quarantine(formats.rejected(parsed, ["line"]), quarantine_path)
    return formats.accepted(parsed, ["src_id", "dst_id"])


