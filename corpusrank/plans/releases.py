"""Release of a new next-word model: test it beside the stored one on real queries, and serve the better of the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.operators import autocomplete as ac
from corpusrank.operators import model_store as ms
from corpusrank.plans import models
from corpusrank.plans.tables import corpus_key
from corpusrank.session import job_path, materialize

_REPLAY_SQL = f"""
select cells, count(*) as positions, count(found) as covered, count(*) filter (where list_contains(found, word)) as listed,
       count(*) filter (where found[1] = word) as top1
from (select array_to_string(words[:n], ' ') as context, words[n + 1] as word
      from (select regexp_split_to_array(query, ' +') as words from ({models.FINAL_QUERIES_SQL})), (select unnest([1, 2, 3, 4]) as n)
      where n < len(words)) left join (
  select prefix, (list(word order by probability desc, word))[:5] as found from (MODEL) group by prefix) on prefix = context,
  (select count(*) as cells from (MODEL)) where length(context) >= 4 group by cells
"""

RELEASE_SQL = f"""
with s as ({_REPLAY_SQL.replace('MODEL', models.CURRENT_MODEL_SQL)}), n as ({_REPLAY_SQL.replace('MODEL', models.BULK_LOAD_SQL)})
select 'stored' as model, s.*, n.listed <= s.listed as published from s, n
union all select 'new', n.*, n.listed > s.listed from s, n
"""


def replay(requests: DataFrame, model: DataFrame, top_n: int = 5) -> dict[str, int]:
    """``positions, covered, listed, top1`` of ``replay_accuracy`` over all context lengths, with ``top_n`` suggestions each."""
    best = ms.rank_suggestions(model, key="prefix").where(F.col("rank") <= top_n)
    names = ["positions", "covered", "listed", "top1"]
    return ac.replay_accuracy(requests, best).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first().asDict()


def model_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model of the count dump, and serve it if it lists more of the words that users typed than the stored one.

    The new model is stored in any case. The served model changes as a whole, by one new version of its table. One row for
    each model: ``model, cells, positions, covered, listed, top1, published``.
    """
    requests = models.requests_log(spark, folder)
    candidates = {"stored": materialize(models.stored_model(spark, folder), "stored_model"),
                  "new": models.language_model_from_counts(spark, folder).select(*ms.CELL_KEY, "probability")}
    found = {name: {"cells": model.count()} | replay(requests, model) for name, model in candidates.items()}
    served = "new" if found["new"]["listed"] > found["stored"]["listed"] else "stored"
    ms.bulk_load(candidates[served], job_path(spark, "tables", "served_model", corpus_key(folder)))
    rows = [(name, *counts.values(), name == served) for name, counts in found.items()]
    return spark.createDataFrame(rows, "model string, cells long, positions long, covered long, listed long, top1 long, published boolean")
