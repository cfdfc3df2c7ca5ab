"""Jobs over the n-gram count dump (``ngram_counts``), the stored model (``model_cells``) and the
autocomplete request log (``suggest_requests``).

Every job takes ``(spark, folder)`` and returns a DataFrame; stored products are written as new committed
versions under the storage root. The ``*_SQL`` constants state the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.operators import autocomplete as ac
from corpusrank.operators import language_model as lm
from corpusrank.operators import model_store as ms
from corpusrank.operators.common import likely_among
from corpusrank.plans.tables import corpus_key, read, table_path
from corpusrank.session import job_path, materialize, temporary_stages
from corpusrank.sources import formats
from corpusrank.sources.bucketed import BucketedTable
from corpusrank.sources.tables import VersionedTable, source_state

# ---------------------------------------------------------------- reference SQL (DuckDB)

NGRAM_PARSE_SQL = """
with p as (select shard, record, string_split(record, chr(9)) as parts from ngram_counts),
r as (select *, parts[1] as f1, case when len(parts) >= 2 then parts[2] end as f2 from p),
c as (select *, case when len(parts) < 2 or f2 = '' then 'no_count'
                     when f1 = '' then 'empty_phrase'
                     when not regexp_full_match(f2, '[0-9]+') or try_cast(f2 as bigint) is null then 'bad_count' end as reason
      from r)
select shard, record,
       case when reason is null then f1 end as ngram,
       case when reason is null then len(string_split(f1, ' ')) end::int as n,
       case when reason is null then try_cast(f2 as bigint) end as cnt,
       reason is null as valid, reason
from c
"""

SUMMED_COUNTS_SQL = f"""
select ngram, n, sum(cnt)::bigint as cnt from ({NGRAM_PARSE_SQL}) where valid group by ngram, n
"""

NGRAM_PRUNE_SQL = f"select ngram, n, cnt from ({SUMMED_COUNTS_SQL}) where cnt > 2"

PREFIX_SPLIT_SQL = f"""
select regexp_replace(ngram, ' [^ ]*$', '') as prefix, regexp_extract(ngram, '[^ ]*$') as word, cnt
from ({SUMMED_COUNTS_SQL}) where n >= 2
"""

NEXT_WORD_PROBABILITY_SQL = f"""
with kept as (select * from ({SUMMED_COUNTS_SQL}) where cnt > 2 and n <= 5),
cont as (select regexp_replace(ngram, ' [^ ]*$', '') as prefix, regexp_extract(ngram, '[^ ]*$') as word, cnt
         from kept where n >= 2)
select c.prefix, c.word, c.cnt, b.cnt as base, c.cnt / b.cnt as probability
from cont c join kept b on c.prefix = b.ngram
"""


def _model_from_counts_sql(top_n: int = 5, max_order: int = 5) -> str:
    return f"""
with kept as (select * from ({SUMMED_COUNTS_SQL}) where cnt > 2 and n <= {max_order}),
cont as (select regexp_replace(ngram, ' [^ ]*$', '') as prefix, regexp_extract(ngram, '[^ ]*$') as word, cnt
         from kept where n >= 2),
ranked as (select *, row_number() over (partition by prefix order by cnt desc, word) as rank from cont)
select c.prefix, c.word, c.cnt / b.cnt as probability, c.rank::int as rank
from ranked c join kept b on c.prefix = b.ngram where c.rank <= {top_n}
"""


MODEL_FROM_COUNTS_SQL = _model_from_counts_sql()
HEAP_MODEL_SQL = _model_from_counts_sql(top_n=6, max_order=4)
BULK_LOAD_SQL = f"select prefix, word, probability from ({MODEL_FROM_COUNTS_SQL})"

CURRENT_CELLS_SQL = """
select prefix, word, arg_max(probability, (written_at, probability)) as probability, max(written_at) as written_at,
       count(*) as versions
from model_cells group by prefix, word
"""

READABLE_VERSIONS_SQL = """
with c as (select max(written_at) - interval 30 day as cutoff from model_cells),
v as (select prefix, word, written_at, max(probability) as probability from model_cells group by all),
n as (select *, lead(written_at) over (partition by prefix, word order by written_at) as replaced_at from v)
select prefix, word, probability, written_at from n, c where replaced_at is null or replaced_at > cutoff
"""

CURRENT_MODEL_SQL = f"select prefix, word, probability from ({CURRENT_CELLS_SQL})"

UPSERT_SQL = f"""
with new as ({BULK_LOAD_SQL}), old as ({CURRENT_MODEL_SQL})
select prefix, word, probability, 'new' as source from new
union all
select o.prefix, o.word, o.probability, 'old' from old o anti join new n using (prefix, word)
"""

DIFF_SQL = f"""
with new as ({BULK_LOAD_SQL}), old as ({CURRENT_MODEL_SQL})
select coalesce(o.prefix, n.prefix) as prefix, coalesce(o.word, n.word) as word,
       o.probability as old_probability, n.probability as new_probability,
       case when o.probability is null then 'added' when n.probability is null then 'removed'
            when o.probability = n.probability then 'same' else 'changed' end as change
from old o full outer join new n on o.prefix = n.prefix and o.word = n.word
"""

ROWS_WIDE_SQL = f"""
select prefix, map_from_entries(list((word, probability) order by word)) as predictions, count(*)::int as n_words
from ({CURRENT_MODEL_SQL}) group by prefix
"""

_STRIP = "regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

QUERY_NORMALIZE_SQL = f"""
select request_id, term, lower({_STRIP}) as query from suggest_requests
where term is not null and length(term) >= 4
"""

DISTINCT_QUERIES_SQL = f"select distinct query from ({QUERY_NORMALIZE_SQL})"

PREFIX_LOOKUP_SQL = f"""
select q.query, m.word, m.probability from ({DISTINCT_QUERIES_SQL}) q join ({CURRENT_MODEL_SQL}) m on m.prefix = q.query
"""

SUGGESTION_ORDER_SQL = f"""
select query, word, probability, (row_number() over (partition by query order by probability desc, word))::int as rank
from ({PREFIX_LOOKUP_SQL})
"""

AUTOCOMPLETE_SQL = f"""
with s as (select q.query, list({{'label': m.word, 'probability': m.probability}} order by m.probability desc, m.word)
                  filter (where m.word is not null) as suggestions
           from ({DISTINCT_QUERIES_SQL}) q left join ({CURRENT_MODEL_SQL}) m on m.prefix = q.query group by q.query)
select query, coalesce(suggestions, []) as suggestions, to_json(coalesce(suggestions, [])) as json from s
"""

MISS_REPORT_SQL = f"""
with r as (select distinct on (request_id) * from suggest_requests),
q as (select request_id, session_id, lower({_STRIP}) as query from r where term is not null and length(term) >= 4)
select query, count(distinct request_id) as requests, count(distinct session_id) as sessions from q
where query not in (select prefix from model_cells) group by query
"""

DAILY_HIT_RATE_SQL = f"""
with r as (select distinct on (request_id) * from suggest_requests),
q as (select request_id, cast(timezone('UTC', requested_at) as date) as day,
             case when term is not null and length(term) >= 4 then lower({_STRIP}) end as query from r),
h as (select q.*, q.query in (select prefix from model_cells) as hit from q)
select day, count(distinct request_id) as requests, count(distinct request_id) filter (where query is not null) as eligible,
       count(distinct request_id) filter (where hit) as hits,
       case when count(distinct request_id) filter (where query is not null) > 0
            then (count(distinct request_id) filter (where hit)) / (count(distinct request_id) filter (where query is not null)) end as hit_rate
from h group by day
"""

FINAL_QUERIES_SQL = f"""
select session_id, lower({_STRIP.replace('term', 'last', 1)}) as query from (
  select session_id, arg_max(term, (requested_at, request_id)) as last from suggest_requests where term is not null group by session_id)
"""

COMPLETIONS_SQL = f"""
with t as (select distinct session_id, lower({_STRIP}) as query from suggest_requests where length(term) >= 4),
p as (select t.query, f.query as completion, count(*) as sessions from t join ({FINAL_QUERIES_SQL}) f using (session_id)
      where t.query <> '' and starts_with(f.query, t.query) and f.query <> t.query group by all)
select * from (select *, (row_number() over (partition by query order by sessions desc, completion))::int as rank from p) where rank <= 5
"""

REPLAY_ACCURACY_SQL = f"""
with w as (select regexp_split_to_array(query, ' +') as words from ({FINAL_QUERIES_SQL})),
p as (select n as context_words, array_to_string(words[:n], ' ') as context, words[n + 1] as word
      from w, (select unnest([1, 2, 3, 4]) as n) where n < len(words)),
m as (select prefix, list(word order by probability desc, word) as found from ({CURRENT_MODEL_SQL}) group by prefix)
select context_words, count(*) as positions, count(found) as covered,
       count(*) filter (where list_contains(found, word)) as listed, count(*) filter (where found[1] = word) as top1
from p left join m on prefix = context where length(context) >= 4 group by context_words
"""

# ---------------------------------------------------------------- jobs over the count dump


def parsed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the n-gram count dump with its parse."""
    return formats.parse_ngram_records(read(spark, folder, "ngram_counts"))


def _quarantine_bad_records(parsed: DataFrame, name: str) -> None:
    bad = formats.rejected(parsed, ["shard", "record"])
    formats.quarantine(bad, job_path(parsed.sparkSession, "quarantine", name))


def ngram_tsv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the count dump with its parse; invalid records also go to a quarantine table."""
    parsed = parsed_counts(spark, folder)
    _quarantine_bad_records(parsed, "ngram_counts")
    return parsed.select("shard", "record", "ngram", "n", "cnt", "valid", "reason")


def summed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid count records summed per exact phrase."""
    return formats.summed_ngram_counts(parsed_counts(spark, folder))


def ngram_prune(spark: SparkSession, folder: str, threshold: int = 2) -> DataFrame:
    """Phrases of the count dump whose summed count is strictly above the threshold."""
    return summed_counts(spark, folder).where(F.col("cnt") > threshold).select("ngram", "n", "cnt")


def prefix_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every multi-word phrase of the count dump split into leading words and last word, with its count."""
    return lm.split_prefix(summed_counts(spark, folder))


def next_word_probability(spark: SparkSession, folder: str) -> DataFrame:
    """All continuation probabilities of the count dump before any top-n cut."""
    return lm.next_word_probability(summed_counts(spark, folder))


def model_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The next-word model of the count dump (valid records only, phrase counts summed)."""
    return lm.build_model(summed_counts(spark, folder))


def language_model_from_counts(spark: SparkSession, folder: str, threshold: int = 2, top_n: int = 5) -> DataFrame:
    """Validate the dump, quarantine bad records with their shard, build the model and store it.

    N-grams count if they occur more than ``threshold`` times; each prefix keeps its ``top_n`` next words.
    """
    parsed = parsed_counts(spark, folder)
    _quarantine_bad_records(parsed, "ngram_counts")
    model = lm.build_model(formats.summed_ngram_counts(parsed), threshold, top_n)
    path = job_path(spark, "tables", "model_from_counts", corpus_key(folder))
    v = ms.write_model(model, path)
    return VersionedTable(spark, path).read(v)


def language_model_heap_variant(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative model of the count dump: phrases up to four words, top six continuations."""
    return lm.build_heap_model(summed_counts(spark, folder))


def model_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the served model wholesale with the model of the count dump, range-partitioned and sorted."""
    path = job_path(spark, "tables", "served_model", corpus_key(folder))
    with temporary_stages(spark):
        v = ms.bulk_load(model_from_counts(spark, folder).select("prefix", "word", "probability"), path)
    return VersionedTable(spark, path).read(v)


def stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model's cell versions."""
    return read(spark, folder, "model_cells")


def stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """The current value of every stored model cell."""
    return ms.current_model(stored_cells(spark, folder))


def model_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the model of the count dump into the stored model, written as a new version (the old one stays).

    The stored model is first laid out in buckets of its prefixes, unless it already is in its present state.
    """
    key = source_state(spark, table_path(folder, "model_cells"))
    store = BucketedTable(spark, job_path(spark, "tables", "model_store", key), "prefix")
    if not store.versions.has(1):
        ms.store_model(store, stored_model(spark, folder), version=1)
    return ms.upsert_stored(store, model_from_counts(spark, folder), base=1)


def model_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-by-cell comparison of the model built from the count dump with the stored model."""
    return ms.diff(stored_model(spark, folder), model_from_counts(spark, folder))


def model_current_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every stored model cell, with its number of versions."""
    return ms.current_cells(stored_cells(spark, folder))


def model_version_cleanup(spark: SparkSession, folder: str, keep_days: int = 30) -> DataFrame:
    """Store the model without the cell versions that no state of its last ``keep_days`` days needs.

    The kept versions become the stored model as a whole, by one new version of its table. The input is left as it is.
    """
    table = VersionedTable(spark, job_path(spark, "tables", "model_history", corpus_key(folder)))
    kept = ms.readable_versions(stored_cells(spark, folder), keep_days)
    return table.read(table.write(kept.repartitionByRange(*ms.CELL_KEY).sortWithinPartitions(*ms.CELL_KEY, "written_at")))


def model_rows_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each prefix's current predictions gathered into one map, as a key-value store serves them."""
    return ms.rows_wide(stored_model(spark, folder))


def model_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current stored model as ``prefix<TAB>word_probability`` text files and return the lines."""
    out = job_path(spark, "tables", "model_text", corpus_key(folder))
    v = formats.write_model_text(stored_model(spark, folder), out)
    return formats.read_records(spark, VersionedTable(spark, out, fmt="text").version_path(v))


def import_model_text(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read model text files into typed cells; malformed lines go to the quarantine table."""
    parsed = formats.parse_model_lines(formats.read_records(spark, path))
    if quarantine_path:
        formats.quarantine(formats.rejected(parsed, ["line"]), quarantine_path)
    return formats.accepted(parsed, ["prefix", "word", "probability"])


# ---------------------------------------------------------------- jobs over the request log


def requests_log(spark: SparkSession, folder: str) -> DataFrame:
    """The autocomplete request log."""
    return read(spark, folder, "suggest_requests")


def query_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys of logged requests whose term is present and long enough."""
    return ac.normalize_requests(requests_log(spark, folder))


def _asked_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The distinct logged queries, and the current model of little more than their prefixes.

    Cells that no query asks for are left out before the newest version of each is looked for, so that the shuffle grows
    with the matches and not with the stored model.
    """
    queries = materialize(ac.distinct_queries(requests_log(spark, folder)), "asked_queries")
    return ms.current_model(likely_among(stored_cells(spark, folder), "prefix", queries)), queries


def prefix_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-match lookup of the distinct logged queries in the current stored model."""
    return ac.prefix_lookup(*_asked_model(spark, folder))


def suggestion_order(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the distinct logged queries ranked for display."""
    return ms.rank_suggestions(prefix_lookup(spark, folder))


def autocomplete_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged query with its ordered suggestion list and its JSON."""
    return ac.autocomplete(*_asked_model(spark, folder))


def autocomplete_back_off(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions for the distinct logged queries, falling back to shorter trailing word runs."""
    return ac.back_off(stored_model(spark, folder), ac.distinct_queries(requests_log(spark, folder)))


def autocomplete_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logged queries the stored model cannot answer, with their requests and sessions."""
    return ac.miss_report(requests_log(spark, folder), stored_cells(spark, folder))


def autocomplete_daily_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many logged requests the stored model could answer."""
    return ac.daily_hit_rate(requests_log(spark, folder), stored_cells(spark, folder))


def request_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, approximate quantiles of the keystroke-to-log delay."""
    return ac.delay_quantiles(requests_log(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per typing session: span, requests and the final normalized query."""
    return ac.session_summary(requests_log(spark, folder))


def query_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Full queries that users go on to type, per partly typed query; stored sorted by query for lookups."""
    table = VersionedTable(spark, job_path(spark, "tables", "query_completions", corpus_key(folder)))
    learned = ac.completions(requests_log(spark, folder))
    return table.read(table.write(learned.repartitionByRange("query").sortWithinPartitions("query", "rank")))


def suggestion_replay_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the stored model would have suggested the word that users typed next."""
    return ac.replay_accuracy(requests_log(spark, folder), stored_model(spark, folder))
