"""All-node PageRank kept up to date as links come and go, by spreading only what changed.

Sharing the rank of nodes without out-links evenly is the same as losing it and scaling all ranks to sum to the number
of nodes. The stored ``weight`` of a node is its rank before that scaling, ``(1 - d) + d * received``, which a change far
away in the graph does not touch. Beside it stands the node's ``residual``: weight it has received but not passed on.

A change of links turns into residuals at the targets of the changed sources alone. Nodes with more than ``limit`` then add
their residual to their weight and send it on, until none is left. At that point every weight is within
``limit / (1 - d)`` of its true value, as a part of it, whatever the graph and however many updates came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.operators import graph as g
from corpusrank.session import materialize, temporary_path
from corpusrank.sources.tables import VersionedTable


def changed_sources(old: DataFrame, new: DataFrame) -> DataFrame:
    """``src_id`` of nodes whose out-links differ. Links are compared by number and checksum, so none is shuffled."""
    digest = lambda edges, side: edges.groupBy("src_id").agg(F.struct(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("dst_id")), F.bit_xor(F.xxhash64("dst_id", F.lit(1)))).alias(side))
    both = digest(old, "was").join(digest(new, "is"), "src_id", "full")
    return both.where(~F.col("was").eqNullSafe(F.col("is"))).select("src_id")


def residuals_of_change(state: DataFrame, old: DataFrame, new: DataFrame, damping: float = g.DAMPING) -> DataFrame:
    """What each node gains or loses when links ``old`` become ``new``: ``id, residual``."""
    changed = materialize(changed_sources(old, new), "changed_sources")
    weights = materialize(changed.join(state.select(F.col("id").alias("src_id"), "weight"), "src_id"), "changed_weights")

    def passed_on(edges: DataFrame, sign: float) -> DataFrame:
        own = edges.join(changed, "src_id", "left_semi")
        share = g.out_degrees(own).join(weights, "src_id").select("src_id", (sign * damping * F.col("weight") / F.col("out_degree")).alias("share"))
        return own.join(share, "src_id").select(F.col("dst_id").alias("id"), F.col("share").alias("residual"))

    return passed_on(new, 1.0).unionByName(passed_on(old, -1.0)).groupBy("id").agg(F.sum("residual").alias("residual"))


def spread_residuals(state: DataFrame, edges: DataFrame, limit: float, damping: float = g.DAMPING) -> tuple[DataFrame, int]:
    """Pass residuals on until none is above ``limit``. Returns the new ``id, weight, residual`` and the number of links used.

    Each round is written to shared storage, which cuts the lineage.
    """
    spark = edges.sparkSession
    rounds = VersionedTable(spark, temporary_path(spark, "runs", "rank_updates"))
    due = F.abs("residual") > limit
    table, used, links = None, 0, F.lit(0)
    while True:
        waiting, newly_used = state.agg(F.count_if(due), F.sum(links)).first()
        used += newly_used or 0
        if not waiting:
            break
        table, links = table or g.weighted_edges(edges), F.col("links")
        sent = g.sent(state.where(due).select("id", F.col("residual").alias("pagerank")), table)
        received = sent.select(F.col("dst").alias("id"), F.lit(0.0).alias("weight"), (damping * F.col("c")).alias("residual"), F.lit(1).alias("links"))
        kept = state.select("id", F.when(due, F.col("weight") + F.col("residual")).otherwise(F.col("weight")).alias("weight"),
                            F.when(due, 0.0).otherwise(F.col("residual")).alias("residual"), F.lit(0).alias("links"))
        merged = kept.unionByName(received).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("weight", "residual", "links")])
        state = rounds.read(rounds.write(merged))
    if table:
        g.release_edges(table)
    return state.select("id", "weight", "residual"), used


def scaled_ranks(state: DataFrame) -> DataFrame:
    """``id, pagerank`` of stored weights; ranks sum to the number of nodes."""
    n, total = state.agg(F.count(F.lit(1)), F.sum("weight")).first()
    return state.select("id", (F.col("weight") * F.lit(n / total if n else 1.0)).alias("pagerank"))


class StoredRanks:
    """Links and the weights that belong to them, as tables under ``path`` with versions of the same number."""

    def __init__(self, spark: SparkSession, path: str):
        self._links = VersionedTable(spark, f"{path}/links")
        self._weights = VersionedTable(spark, f"{path}/weights")

    def refresh(self, edges: DataFrame, accuracy: float = 1e-3, damping: float = g.DAMPING) -> tuple[DataFrame, int]:
        """Bring the ranks up to the distinct links ``edges``. Returns ``id, pagerank`` and the number of links used.

        The first call starts from nothing. Each weight is exact to ``accuracy``, as a part of it. Weights are stored last: a
        refresh that dies on the way leaves the earlier state, from which the next one starts.
        """
        before = self._weights.latest_version()
        version = self._links.write(edges.repartitionByRange("src_id").sortWithinPartitions("src_id", "dst_id"))
        edges, nodes = self._links.read(version), g.nodes_of(self._links.read(version)).select("id")
        start = nodes.select("id", F.lit(0.0).alias("weight"), F.lit(1 - damping).alias("residual"))
        if before is not None:
            state, old = self._weights.read(before), self._links.read(before)
            change = residuals_of_change(state, old, edges, damping).withColumnRenamed("residual", "change")
            known = nodes.join(state, "id", "left").join(change, "id", "left")
            start = known.select("id", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                                 (F.coalesce("residual", F.lit(1 - damping)) + F.coalesce("change", F.lit(0.0))).alias("residual"))
        state, used = spread_residuals(materialize(start, "rank_residuals"), edges, accuracy * (1 - damping), damping)
        self._weights.write(state, version)
        return scaled_ranks(self._weights.read(version)), used
