"""The stored next-word model: cell versions, merges, wholesale replacement and comparisons.

A stored model is a long table of cells ``prefix, word, probability``. The log of cell versions adds
``written_at``; the current value of a cell is its newest version, ties to the larger probability.
Stored tables are never rewritten in place: every merge or rebuild is a new committed version of a
``VersionedTable``, so readers keep reading the old model until the new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.operators.common import latest_by
from corpusrank.session import materialize
from corpusrank.sources.bucketed import BucketedTable
from corpusrank.sources.tables import VersionedTable

CELL_KEY = ["prefix", "word"]


def current_cells(versions: DataFrame) -> DataFrame:
    """Newest version of every (prefix, word) cell: ``prefix, word, probability, written_at, versions``.

    A single hash aggregate on the cell key with a map-side partial step: a cell with many versions never
    has them gathered in one place.
    """
    agg = versions.groupBy(*CELL_KEY).agg(
        latest_by(["written_at", "probability"], []).alias("_m"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(*CELL_KEY, F.col("_m._o1").alias("probability"), F.col("_m._o0").alias("written_at"),
                      "versions")


def readable_versions(versions: DataFrame, keep_days: int) -> DataFrame:
    """The cell versions that some reader of the last ``keep_days`` days needs: ``prefix, word, probability, written_at``.

    The days end with the newest version of all. A cell keeps every version written since they began, and the one that was
    current at that moment, however old. Of versions written at the same time only the current one, with the larger
    probability, stays. Cleaning the result again changes nothing.
    """
    begin = versions.agg(F.max("written_at") - F.make_dt_interval(F.lit(keep_days))).scalar()
    dated = versions.withColumn("_since", F.when(F.col("written_at") > begin, F.col("written_at")))
    kept = dated.groupBy(*CELL_KEY, "_since").agg(F.max(F.struct("written_at", "probability")).alias("_v"))
    return kept.select(*CELL_KEY, "_v.probability", "_v.written_at")


def current_model(versions: DataFrame) -> DataFrame:
    """Current cells as a plain model: ``prefix, word, probability``."""
    return current_cells(versions).select(*CELL_KEY, "probability")


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a new model into an old one: new cells replace old ones of the same (prefix, word), other old
    cells stay. Adds ``source`` ('new' or 'old'). A prefix may end up with more words than either side."""
    kept_old = old.select(*CELL_KEY, "probability").join(new.select(*CELL_KEY), CELL_KEY, "left_anti")
    return new.select(*CELL_KEY, "probability", F.lit("new").alias("source")).unionByName(
        kept_old.withColumn("source", F.lit("old"))
    )


def store_model(store: BucketedTable, model: DataFrame, version: int | None = None) -> int:
    """Store a whole model in buckets of its prefixes."""
    rows = model.select(*CELL_KEY, "probability", F.lit(None).cast("string").alias("merge"))
    return store.replace(set(store.folders()), rows, version)


def upsert_stored(store: BucketedTable, new: DataFrame, base: int | None = None) -> DataFrame:
    """``upsert`` into a stored model: only the buckets that hold a prefix of ``new`` are written.

    Each merged cell carries the name of its merge, which tells new cells from old ones in the result. ``base`` is the
    version to merge into, by default the newest; it stays readable.
    """
    merge = uuid.uuid4().hex

    def merged(old: DataFrame | None, cells: DataFrame) -> DataFrame:
        both = upsert(cells.limit(0) if old is None else old, cells)
        return both.select(*CELL_KEY, "probability", F.when(F.col("source") == "new", merge).alias("merge"))

    version = store.update(materialize(new.select(*CELL_KEY, "probability"), "new_cells"), merged, base=base)
    rows = store.read(version)
    if rows is None:
        return new.select(*CELL_KEY, "probability", F.lit("new").alias("source")).limit(0)
    return rows.select(*CELL_KEY, "probability", F.when(F.col("merge") == merge, "new").otherwise("old").alias("source"))


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cell-by-cell comparison: ``prefix, word, old_probability, new_probability, change``.

    ``change`` is 'added' (new only), 'removed' (old only), 'same' (equal values) or 'changed'.
    """
    o = old.select(*CELL_KEY, F.col("probability").alias("old_probability"))
    n = new.select(*CELL_KEY, F.col("probability").alias("new_probability"))
    j = o.join(n, CELL_KEY, "full_outer")
    change = (
        F.when(F.col("old_probability").isNull(), F.lit("added"))
        .when(F.col("new_probability").isNull(), F.lit("removed"))
        .when(F.col("old_probability") == F.col("new_probability"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(*CELL_KEY, "old_probability", "new_probability", change.alias("change"))


def rows_wide(model: DataFrame) -> DataFrame:
    """One wide row per prefix, as a served key-value model stores it: ``prefix, predictions, n_words``.

    ``predictions`` maps word to probability. A prefix's row holds all of its cells by definition; a model
    keeps a handful of words per prefix, so the row stays small.
    """
    wide = model.groupBy("prefix").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("word", "probability")))).alias("predictions")
    )
    return wide.select("prefix", "predictions", F.size("predictions").cast("int").alias("n_words"))


def bulk_load(model: DataFrame, table_path: str, partitions: int | None = None) -> int:
    """Replace the stored model wholesale with ``model``, laid out for key lookups.

    The rows are range-partitioned by prefix and sorted by prefix then word inside every file, so Parquet
    min/max statistics let a lookup of one prefix skip nearly all row groups. The new layout is published as
    a new committed version of the table: readers switch from the old model to the new one atomically.
    """
    spark = model.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (model.select(*CELL_KEY, "probability")
                .repartitionByRange(n, "prefix")
                .sortWithinPartitions("prefix", "word"))
    return VersionedTable(spark, table_path).write(laid_out)


def write_model(model: DataFrame, table_path: str) -> int:
    """Write a model as a new committed version, clustered by prefix so lookups by key prune row groups."""
    spark = model.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = model.repartitionByRange(n, "prefix").sortWithinPartitions("prefix", "word")
    return VersionedTable(spark, table_path).write(laid_out)


def rank_suggestions(matches: DataFrame, key: str = "query") -> DataFrame:
    """Rank suggestions per key by probability descending, then word ascending (byte order)."""
    w = Window.partitionBy(key).orderBy(F.col("probability").desc(), F.col("word").asc())
    return matches.withColumn("rank", F.row_number().over(w).cast("int"))
