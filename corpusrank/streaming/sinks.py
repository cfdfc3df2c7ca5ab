"""Exactly-once sinks for ``foreachBatch``: an update log of versioned tables.

Stateful streaming aggregations in update mode emit, per micro-batch, the new value of every key that
changed. ``UpdateLog`` writes each batch's rows as version ``batch_id + 1`` of a ``VersionedTable``;
a replayed batch (after a restart) finds its version committed and writes nothing, so with the query's
checkpoint every row is counted once. The current table is, per key, the row of the newest version.

Every ``snapshot_every`` batches the current table is also written as a snapshot (a version of a second
table, numbered by the batch it includes), so readers scan one snapshot plus the batches after it instead
of the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.sources.tables import VersionedTable


class SummedLog:
    """A table of sums, kept as a log of signed changes: each batch adds its own, and readers add them up.

    Every ``snapshot_every`` versions the sums so far are written as one, so that readers scan that and what came after.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], value: str, snapshot_every: int = 20):
        self.spark, self.key, self.value, self.snapshot_every = spark, list(key), value, snapshot_every
        self.changes, self.snapshots = VersionedTable(spark, f"{path}/changes"), VersionedTable(spark, f"{path}/snapshots")

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(F.sum(self.value).alias(self.value)).where(F.col(self.value) != 0)

    def write_batch(self, changes: DataFrame, version: int) -> None:
        """Add a batch's changes. Writing a version again changes nothing."""
        self.write_sums(self._summed(changes), version)

    def write_sums(self, sums: DataFrame, version: int) -> None:
        """Add a batch's changes that have each key once and no zeros."""
        self.changes.write(sums, version)
        if version % self.snapshot_every == 0:
            self.snapshots.write(self.current(), version)

    def current(self) -> DataFrame:
        """The sums that are not zero."""
        base = self.snapshots.latest_version() or 0
        paths = [self.snapshots.version_path(base)] if base else []
        paths += [self.changes.version_path(v) for v in self.changes.committed_versions() if v > base]
        rows = self.spark.read.parquet(*paths)
        return self._summed(rows) if len(paths) > 1 else rows


class UpdateLog:
    def __init__(self, spark: SparkSession, path: str, key: list[str], snapshot_every: int = 20):
        self.spark = spark
        self.table = VersionedTable(spark, f"{path}/batches")
        self.snapshots = VersionedTable(spark, f"{path}/snapshots")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.table.write(batch, version=version)
        if self.snapshot_every and version % self.snapshot_every == 0:
            self.snapshots.write(self.current(), version=version)

    def _tagged(self, path: str) -> DataFrame:
        rows = self.spark.read.parquet(path)
        return rows.select("*", F.regexp_extract(F.col("_metadata.file_path"), r"/v=(\d+)", 1).cast("long").alias("_v"))

    def current(self) -> DataFrame | None:
        """Per key, the row from the newest committed batch; None before the first batch."""
        base = self.snapshots.latest_version() or 0
        versions = [v for v in self.table.committed_versions() if v > base]
        parts = [self._tagged(self.snapshots.version_path(base))] if base else []
        parts += [self._tagged(self.table.version_path(v)) for v in versions]
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in rows.columns if c not in self.key and c != "_v"]
        latest = rows.groupBy(*self.key).agg(F.max(F.struct("_v", *values)).alias("_m"))
        return latest.select(*self.key, *[F.col(f"_m.{c}").alias(c) for c in values])
