"""Jobs over the book corpus (``book_lines``, ``books``) and the shared ``documents`` table.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables, and returns a DataFrame.
Jobs whose product is a stored table write it as a new committed version under the storage root and
return the DataFrame read back from that version. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusrank.functions.text import ascii_tokens, split_lines, strip_controls
from corpusrank.operators import language_model as lm
from corpusrank.operators import ngrams, search, sketches
from corpusrank.operators.common import spread
from corpusrank.plans.tables import corpus_key, read, table_path
from corpusrank.session import job_path, materialize, temporary_stages
from corpusrank.sources import formats
from corpusrank.sources.tables import VersionedTable, source_key

# DuckDB: lower-case ASCII-letter tokens of book lines, one row per line.
TOKENS_SQL = """
select book_id, line_no,
       coalesce(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+'), []) as tokens
from book_lines
"""

# DuckDB: every n-gram occurrence of orders 1..5 with its 0-based start position.
NGRAM_OCCURRENCES_SQL = f"""
with t as ({TOKENS_SQL}),
p as (select book_id, line_no, tokens, unnest(range(0, len(tokens))) as pos from t),
q as (select *, unnest(range(1, 6)) as n from p)
select book_id, line_no, pos::int as pos, n::int as n, array_to_string(tokens[pos + 1:pos + n], ' ') as ngram
from q where pos + n <= len(tokens)
"""

# DuckDB: counts of every n-gram of orders 1..5 over all book lines.
NGRAM_COUNTS_SQL = f"""
select ngram, n, count(*) as cnt from ({NGRAM_OCCURRENCES_SQL}) group by ngram, n
"""

ORDER_SUMMARY_SQL = f"""
select n, count(*) as distinct_ngrams, sum(cnt)::bigint as occurrences, count(*) filter (where cnt > 2) as survivors
from ({NGRAM_COUNTS_SQL}) group by n
"""

TOP_NGRAMS_SQL = f"""
select n, rank, ngram, cnt from (
  select n, ngram, cnt, (row_number() over (partition by n order by cnt desc, ngram))::int as rank
  from ({NGRAM_COUNTS_SQL})) where rank <= 100
"""

# DuckDB: the next-word model of counted n-grams; threshold 2, top 5, orders up to 5.
def model_sql(counts_sql: str, threshold: int = 2, top_n: int = 5, max_order: int = 5, group: str = "") -> str:
    """DuckDB SQL of the next-word model built from an n-gram count query (optionally per group column)."""
    g = f"{group}, " if group else ""
    on_group = f" and c.{group} is not distinct from b.{group}" if group else ""
    return f"""
with counts as ({counts_sql}),
kept as (select * from counts where cnt > {threshold} and n <= {max_order}),
cont as (select {g}regexp_replace(ngram, ' [^ ]*$', '') as prefix, regexp_extract(ngram, '[^ ]*$') as word, cnt
         from kept where n >= 2),
ranked as (select *, row_number() over (partition by {g}prefix order by cnt desc, word) as rank from cont)
select {', '.join('c.' + x for x in ([group] if group else []))}{', ' if group else ''}c.prefix, c.word,
       c.cnt / b.cnt as probability, c.rank::int as rank
from ranked c join kept b on c.prefix = b.ngram{on_group}
where c.rank <= {top_n}
"""


LANGUAGE_MODEL_SQL = model_sql(NGRAM_COUNTS_SQL)

LINE_DEDUP_SQL = """
select book_id, line_no, arg_min(line, ingested_at) as line, min(ingested_at) as ingested_at, count(*) as copies
from book_lines group by book_id, line_no
"""

BOILERPLATE_SQL = """
with k as (select book_id, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') as line_key
           from book_lines where line is not null)
select line_key, count(distinct book_id) as n_books, count(*) as n_rows from k
where line_key <> '' group by line_key having count(distinct book_id) >= 3
"""

VOCABULARY_SQL = f"""
with d as (select distinct on (book_id, line_no) book_id, line_no, line from book_lines),
t as (select book_id, line_no,
       coalesce(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+'), []) as tokens from d),
s as (select book_id, count(*) as n_lines, sum(len(tokens))::bigint as n_tokens,
             count(*) filter (where len(tokens) = 0) as blank_lines from t group by book_id),
v as (select book_id, count(distinct w) as n_types from (select book_id, unnest(tokens) as w from t) group by book_id)
select s.book_id, b.title, s.n_lines, s.n_tokens, coalesce(v.n_types, 0) as n_types, s.blank_lines
from s left join v using (book_id) left join books b using (book_id)
"""

_LANG_LINES = """
select l.line, lower(regexp_replace(b.language, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) as language
from book_lines l left join books b using (book_id)
"""

LANGUAGE_MODEL_BY_LANGUAGE_SQL = model_sql(f"""
with t as (select language,
       coalesce(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+'), []) as tokens
       from ({_LANG_LINES})),
p as (select language, tokens, unnest(range(0, len(tokens))) as pos from t),
q as (select *, unnest(range(1, 6)) as n from p)
select language, array_to_string(tokens[pos + 1:pos + n], ' ') as ngram, n::int as n, count(*) as cnt
from q where pos + n <= len(tokens) group by all
""", group="language")

DOCUMENT_LINES_SQL = """
select doc_id, (row_number() over (partition by doc_id order by i))::int as line_no, line from (
  select doc_id, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) as line,
         unnest(range(len(regexp_split_to_array(text, '\\r\\n|\\r|\\n')))) as i
  from documents where text is not null)
"""

LANGUAGE_MODEL_DOCUMENTS_SQL = model_sql(f"""
with t as (select coalesce(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+'), []) as tokens
           from ({DOCUMENT_LINES_SQL})),
p as (select tokens, unnest(range(0, len(tokens))) as pos from t),
q as (select *, unnest(range(1, 6)) as n from p)
select array_to_string(tokens[pos + 1:pos + n], ' ') as ngram, n::int as n, count(*) as cnt
from q where pos + n <= len(tokens) group by all
""")

APPROX_DISTINCT_SQL = f"""
select n, count(*) as distinct_estimate, sum(cnt)::bigint as occurrences from ({NGRAM_COUNTS_SQL}) group by n
"""

# DuckDB: exact counts and per-order totals, to check the frequent-item bounds.
NGRAM_SHARES_SQL = f"""
with c as ({NGRAM_COUNTS_SQL}), t as (select n, sum(cnt) as total from c group by n)
select c.n, c.ngram, c.cnt, t.total from c join t using (n)
"""

_EXISTING_COUNTS_SQL = """
with p as (select string_split(record, chr(9)) as parts from ngram_counts),
v as (select parts[1] as ngram, try_cast(parts[2] as bigint) as cnt from p
      where len(parts) >= 2 and parts[1] <> '' and regexp_full_match(parts[2], '[0-9]+') and try_cast(parts[2] as bigint) is not null)
select ngram, len(string_split(ngram, ' '))::int as n, sum(cnt) as cnt from v group by ngram
"""

INCREMENTAL_MERGE_SQL = f"""
select ngram, n, sum(cnt)::bigint as cnt from (
  select ngram, n, cnt from ({_EXISTING_COUNTS_SQL}) union all select ngram, n, cnt from ({NGRAM_COUNTS_SQL}))
group by ngram, n
"""

_HOLDOUT_LINES = """
select coalesce(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+'), []) as tokens, held from (
  select line, line_no % 10 = 0 as held from ({dedup}))
"""

HOLDOUT_ACCURACY_SQL = f"""
with lines as ({_HOLDOUT_LINES.format(dedup=LINE_DEDUP_SQL)}),
train_p as (select tokens, unnest(range(0, len(tokens))) as pos from lines where not held),
train_q as (select *, unnest(range(1, 6)) as n from train_p),
counts as (select array_to_string(tokens[pos + 1:pos + n], ' ') as ngram, n::int as n, count(*) as cnt
           from train_q where pos + n <= len(tokens) group by all),
model as ({model_sql("select * from counts")}),
test_p as (select tokens, unnest(range(1, len(tokens))) as i from lines where held),
cases as (select array_to_string(tokens[greatest(1, i - 3):i], ' ') as context, tokens[i + 1] as token from test_p)
select count(*) as positions,
       count(*) filter (where context in (select prefix from model)) as covered,
       count(*) filter (where exists (select 1 from model m where m.prefix = context and m.word = token and m.rank = 1)) as top1,
       count(*) filter (where exists (select 1 from model m where m.prefix = context and m.word = token)) as top5
from cases
"""

# ---------------------------------------------------------------- jobs


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw book lines table."""
    return read(spark, folder, "book_lines")


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (book_id, line_no): the copy with the earliest ingested_at, and the number of copies."""
    agg = lines.groupBy("book_id", "line_no").agg(
        F.min(F.struct("ingested_at", "line")).alias("_m"), F.count(F.lit(1)).alias("copies"))
    return agg.select("book_id", "line_no", F.col("_m.line").alias("line"),
                      F.col("_m.ingested_at").alias("ingested_at"), "copies")


def book_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove re-ingested copies of book lines and store the result as a table clustered by book."""
    out = dedup_lines(book_lines(spark, folder))
    table = VersionedTable(spark, job_path(spark, "tables", "book_lines_dedup", corpus_key(folder)))
    v = table.write(out.repartitionByRange("book_id", "line_no").sortWithinPartitions("book_id", "line_no"))
    return table.read(v)


COMPACTION_SQL = """
select ngram, (length(ngram) - length(replace(ngram, ' ', '')) + 1)::int as n, sum(cnt)::bigint as cnt
from (select distinct batch_id, ngram, cnt from ngram_updates) group by ngram
"""

KEYWORDS_SQL = """
with l as (select distinct on (book_id, line_no) * from book_lines),
w as (select book_id, unnest(regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z]', ' ', 'g')), '[a-z]+')) as word from l),
tf as (select book_id, word, count(*) as tf from w group by all),
df as (select word, count(*) as df from tf group by word),
s as (select book_id, word, tf, tf * ln((select count(distinct book_id) from book_lines) / df) as score from tf join df using (word)),
r as (select *, (row_number() over (partition by book_id order by round(score, 6) desc, word))::int as rank from s)
select book_id, title, rank, word, tf, score from r left join books using (book_id) where rank <= 10
"""


def ascii_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each book line as its list of lower-case ASCII-letter words."""
    lines = book_lines(spark, folder)
    return lines.select("book_id", "line_no", ascii_tokens("line").alias("tokens"))


def ngram_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Every n-gram occurrence of orders 1..5 of every line, with its position."""
    lines = book_lines(spark, folder)
    return ngrams.line_ngrams(lines, keep=["book_id", "line_no"], with_pos=True).select(
        "book_id", "line_no", F.col("pos").cast("int"), "n", "ngram")


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N-gram counts of orders 1..5 over every row of book_lines."""
    return ngrams.ngram_counts_of_lines(book_lines(spark, folder))


def ngram_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count n-grams of the book corpus and save them as ``ngram<TAB>cnt`` text files.

    A restarted job writes a new version of the text folder and never adds to a half-written one.
    """
    return save_counts(book_lines(spark, folder), job_path(spark, "tables", "ngram_counts_tsv", corpus_key(folder)))


def save_counts(lines: DataFrame, out: str) -> DataFrame:
    """Count the n-grams of text lines, save them as ``ngram<TAB>cnt`` text under ``out`` and return what was saved.

    The text is the only copy of the counts. It is sorted within each file, which lets it compress to a fraction.
    """
    spark = lines.sparkSession
    with temporary_stages(spark):
        version = formats.write_ngram_tsv(ngrams.ngram_counts_of_lines(lines).sortWithinPartitions("ngram"), out)
    return formats.saved_ngram_counts(spark, VersionedTable(spark, out, fmt="text").version_path(version))


def count_text_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Count the n-grams of all text files in a folder and save them as ``ngram<TAB>cnt`` text under ``out``."""
    return save_counts(formats.read_text_lines(spark, path), out)


def compact_updates(updates: DataFrame, out: str) -> DataFrame:
    """Fold a log of per-batch n-gram counts into the newest snapshot under ``out`` and return it.

    Rows of one batch and n-gram are copies and count once. Each snapshot names the stored list of batches that it
    holds, so batches already folded are left out; without new ones the snapshot stays as it is. A reader sees the
    old snapshot or the new one.
    """
    spark = updates.sparkSession
    snapshots, lists = VersionedTable(spark, f"{out}/counts"), VersionedTable(spark, f"{out}/batches")
    stored = snapshots.read() if snapshots.exists() else None
    newest = stored.select("batches_version").first() if stored is not None else None
    held = lists.read(newest[0]) if newest else spark.createDataFrame([], "batch_id long")
    new = updates.join(held, "batch_id", "left_anti")
    batches = new.select("batch_id").distinct()
    if stored is not None and batches.isEmpty():
        return stored.drop("batches_version")
    version = lists.write(held.union(batches))
    counts = new.dropDuplicates(["batch_id", "ngram"]).select("ngram", "cnt")
    if stored is not None:
        counts = counts.union(stored.select("ngram", "cnt"))
    total = counts.groupBy("ngram").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    words = F.length("ngram") - F.length(F.replace("ngram", F.lit(" "), F.lit(""))) + 1
    snapshot = total.select("ngram", words.cast("int").alias("n"), "cnt", F.lit(version).alias("batches_version"))
    return snapshots.read(snapshots.write(snapshot)).drop("batches_version")


def ngram_count_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot of the n-gram count stream's update log."""
    key = source_key(spark, table_path(folder, "ngram_updates"))
    return compact_updates(read(spark, folder, "ngram_updates"), job_path(spark, "tables", "ngram_snapshots", key))


def book_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each book, by ``tf * ln(N / df)`` with books as documents.

    Re-ingested copies of a line count once; books without words count in ``N`` only.
    """
    lines = book_lines(spark, folder)
    n_books = lines.select("book_id").distinct().count()
    words = lines.dropDuplicates(["book_id", "line_no"]).select(
        F.col("book_id").alias("doc"), F.explode(ascii_tokens("line")).alias("term"))
    scored = search.scores(search.term_frequency(words), n_books)
    order = Window.partitionBy("doc").orderBy(F.round("score", 6).desc(), "term")
    top = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    titles = read(spark, folder, "books").select(F.col("book_id").alias("doc"), "title")
    return top.join(titles, "doc", "left").select(
        F.col("doc").alias("book_id"), "title", "rank", F.col("term").alias("word"), "tf", "score")


def ngram_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per n-gram order: distinct n-grams, occurrences, and survivors (count above 2) over all book lines."""
    return ngrams.order_summary(corpus_counts(spark, folder))


def top_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent n-grams of each order in the book corpus, ties by n-gram."""
    return ngrams.top_ngrams(corpus_counts(spark, folder), 100)


def approx_distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct n-grams per order (HyperLogLog++) with exact occurrence counts."""
    return ngrams.approx_distinct_per_order(ngrams.line_ngrams(book_lines(spark, folder)))


def ngram_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.001, slack: float = 0.0001) -> DataFrame:
    """N-grams making up at least ``share`` of all occurrences of their order, with estimated counts.

    Per-order totals come from line lengths alone (no expansion). N-grams with a word that is too rare for any of
    them are left out early; all others go through a per-partition frequent-item summary, so only bounded summaries
    are shuffled (see ``sketches``).
    """
    lines = book_lines(spark, folder)
    totals = {int(r["n"]): int(r["occurrences"]) for r in ngrams.occurrences_per_order(lines).collect()}
    runs = ngrams.runs_of_frequent_words(lines, (share - slack) * min(totals.values(), default=0))
    return sketches.frequent_ngrams(ngrams.expand_tokens(runs), totals, share, slack)


def boilerplate_lines(spark: SparkSession, folder: str, min_books: int = 3) -> DataFrame:
    """Lines repeated in at least ``min_books`` books (license text, headers), keyed by the stripped line."""
    lines = book_lines(spark, folder).where(F.col("line").isNotNull())
    keyed = lines.select("book_id", strip_controls("line").alias("line_key")).where(F.col("line_key") != "")
    per_book = keyed.groupBy("line_key", "book_id").agg(F.count(F.lit(1)).alias("c"))
    agg = per_book.groupBy("line_key").agg(F.count(F.lit(1)).alias("n_books"), F.sum("c").cast("bigint").alias("n_rows"))
    return agg.where(F.col("n_books") >= min_books)


def book_vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: distinct lines, tokens, distinct words and blank lines, with the catalogue title."""
    lines = dedup_lines(book_lines(spark, folder)).select("book_id", "line_no", ascii_tokens("line").alias("tokens"))
    sizes = lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.size("tokens")).cast("bigint").alias("n_tokens"),
        F.count(F.when(F.size("tokens") == 0, True)).alias("blank_lines"))
    words = lines.select("book_id", F.explode("tokens").alias("w")).groupBy("book_id", "w").agg(F.lit(1).alias("one"))
    types = words.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_types"))
    titles = read(spark, folder, "books").select("book_id", "title")
    j = sizes.join(types, "book_id", "left").join(titles, "book_id", "left")
    return j.select("book_id", "title", "n_lines", "n_tokens", F.coalesce("n_types", F.lit(0)).cast("bigint").alias("n_types"),
                    "blank_lines")


def language_model_build(spark: SparkSession, folder: str, threshold: int = 2, top_n: int = 5) -> DataFrame:
    """Build the next-word model from raw book lines and store it as a table clustered by prefix.

    N-grams count if they occur more than ``threshold`` times; each prefix keeps its ``top_n`` next words.
    """
    from corpusrank.operators.model_store import write_model
    path = job_path(spark, "tables", "language_model", corpus_key(folder))
    with temporary_stages(spark):
        v = write_model(lm.model_from_lines(book_lines(spark, folder), threshold=threshold, top_n=top_n), path)
    return VersionedTable(spark, path).read(v)


def language_model_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """One next-word model per catalogue language (trimmed, lowercased; unknown language is its own group)."""
    books = read(spark, folder, "books").select("book_id", F.lower(strip_controls("language")).alias("language"))
    lines = spread(book_lines(spark, folder).select("book_id", "line")).join(books, "book_id", "left")
    model = lm.model_from_lines(lines, group=["language"])
    return model.select("language", "prefix", "word", "probability", "rank")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each shared document split into numbered lines (CR LF, CR or LF; empty lines kept)."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    x = docs.select("doc_id", F.posexplode(split_lines("text")).alias("pos", "line"))
    return x.select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def language_model_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The next-word model of the shared documents, split into lines first."""
    docs = spread(read(spark, folder, "documents").select("text"))
    lines = docs.select(F.explode(split_lines("text")).alias("line"))
    return lm.model_from_lines(lines, by_level=True)


def ngram_count_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the counts of the book lines into the existing count dump and publish the sum as a new version.

    Existing counts join the new lines' n-grams where those are counted, so no count is moved again to be added up. The
    existing table is read and never re-derived from text. A rerun writes another version with the same content.
    """
    existing = formats.parse_ngram_records(read(spark, folder, "ngram_counts")).where(F.col("valid"))
    table = VersionedTable(spark, job_path(spark, "tables", "ngram_counts_merged", corpus_key(folder)))
    with temporary_stages(spark):
        merged = ngrams.ngram_counts_of_lines(book_lines(spark, folder), known=existing)
        v = table.write(merged.sortWithinPartitions("ngram"))
    return table.read(v)


def next_word_holdout_accuracy(spark: SparkSession, folder: str, holdout_every: int = 10) -> DataFrame:
    """Train on lines whose line_no is not a multiple of ``holdout_every``; test next-word guesses on the rest.

    Each held-out token at position i >= 1 is predicted from the preceding min(i, 4) tokens (exact prefix
    match). Positions are first counted per (context, token), so a common context is shipped once with its
    count instead of once per occurrence; the model is gathered to a word-to-rank map per prefix (at most
    five entries) and joined once.
    """
    lines = dedup_lines(book_lines(spark, folder))
    held = F.col("line_no") % holdout_every == 0
    model = lm.model_from_lines(lines.where(~held))
    tokens = spread(lines.where(held)).select(ascii_tokens("line").alias("t"))
    size = F.size("t")
    prev = [F.concat(F.array_repeat(F.lit(None).cast("string"), k), F.col("t")) for k in range(1, 5)]
    zipped = F.arrays_zip(F.col("t"), *prev).cast("array<struct<w:string,p1:string,p2:string,p3:string,p4:string>>")
    pos = tokens.where(size > 1).select(F.explode(zipped).alias("z")).where(
        F.col("z.w").isNotNull() & F.col("z.p1").isNotNull())
    ctx = F.concat_ws(" ", "z.p4", "z.p3", "z.p2", "z.p1")
    cases = pos.groupBy(ctx.alias("context"), F.col("z.w").alias("token")).agg(F.count(F.lit(1)).alias("c"))
    ranks = model.groupBy("prefix").agg(F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("ranks"))
    j = cases.join(ranks, cases["context"] == ranks["prefix"], "left")
    return j.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("positions"),
        F.coalesce(F.sum(F.when(F.col("ranks").isNotNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce(F.sum(F.when(F.col("ranks").isNotNull() & (F.try_element_at("ranks", F.col("token")) == 1), F.col("c"))),
                   F.lit(0)).cast("bigint").alias("top1"),
        F.coalesce(F.sum(F.when(F.col("ranks").isNotNull() & F.try_element_at("ranks", F.col("token")).isNotNull(), F.col("c"))),
                   F.lit(0)).cast("bigint").alias("top5"),
    )
