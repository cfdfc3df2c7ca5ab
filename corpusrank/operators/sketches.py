"""Frequent-item summaries for n-gram streams.

``frequent_ngrams`` finds the n-grams that make up at least a given share of all occurrences of their order
without shuffling every distinct n-gram. Each partition counts its own n-grams with vectorized Arrow
aggregation and keeps a Misra-Gries summary of ``counters`` entries per order, cut while it reads, so that a
task's memory is bounded too. Cutting takes at most T_p / (counters + 1) off a count in a partition with T_p
occurrences. Spark then sums the summaries by n-gram. The summed estimate of an n-gram with c occurrences
lies in ``[c - T / (counters + 1), c]``, and only ``counters`` rows per order and partition are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "n int, ngram string, est long"


def _summaries(counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for b in batches:
            if b.num_rows:
                counts = pa.Table.from_batches([b]).group_by(["n", "ngram"]).aggregate([([], "count_all")])
                counts = counts.rename_columns(["n", "ngram", "c"])
                summary = counts if summary is None else _summed([summary, counts])
                if summary.num_rows > 16 * counters:
                    summary = _cut(summary, counters)
        if summary is not None:
            part = _cut(summary, counters)
            yield from pa.table({"n": part["n"].cast(pa.int32()), "ngram": part["ngram"],
                                 "est": part["c"].cast(pa.int64())}).to_batches()
    return run


def _summed(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["n", "ngram"]).aggregate([("c", "sum")]).rename_columns(["n", "ngram", "c"])


def _cut(summary: pa.Table, counters: int) -> pa.Table:
    """The ``counters`` largest entries of each order, less the next largest count.

    Taking a count off that entry and all larger ones uses up ``counters + 1`` times as many occurrences, so
    however often a summary is cut, an estimate never falls short by more than ``T_p / (counters + 1)``.
    """
    kept = []
    for n in pc.unique(summary["n"]).to_pylist():
        part = summary.filter(pc.equal(summary["n"], n))
        if part.num_rows > counters:
            order = pc.array_sort_indices(part["c"], order="descending")
            next_largest = part["c"][order[counters].as_py()].as_py()
            part = part.take(order[:counters])
            part = part.set_column(2, "c", pc.subtract(part["c"], next_largest))
            part = part.filter(pc.greater(part["c"], 0))
        kept.append(part)
    return pa.concat_tables(kept)


def frequent_ngrams(occurrences: DataFrame, totals: dict[int, int], share: float = 0.001,
                    slack: float = 0.0001) -> DataFrame:
    """N-grams with an estimated count of at least ``(share - slack) * T(n)``: ``n, ngram, cnt_estimate``.

    ``occurrences`` has one ``n, ngram`` row per occurrence and ``totals`` the exact occurrences per order.
    With ``counters = ceil(1 / slack) - 1`` every n-gram at or above ``share * T(n)`` is returned, none below
    ``(share - slack) * T(n)``, and each estimate lies in ``[c - slack * T(n), c]``.
    """
    counters = max(1, math.ceil(1 / slack) - 1)
    summaries = occurrences.select(F.col("n").cast("int"), "ngram").mapInArrow(_summaries(counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy("n", "ngram").agg(F.sum("est").alias("cnt_estimate"))
    keep = F.lit(False)
    for n, total in totals.items():
        keep = keep | ((F.col("n") == n) & (F.col("cnt_estimate") >= F.lit((share - slack) * total)))
    return merged.where(keep).select("n", "ngram", F.col("cnt_estimate").cast("bigint"))
