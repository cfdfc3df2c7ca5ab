"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of its word shingles' hashes. All pairs of different
fingerprints within a few bits are found exactly: fingerprints are dealt into tiles, and tiles are compared with
exclusive-or and bit counts in numpy. Two rules leave out tile pairs that cannot hold a link: fingerprints within
``r`` bits agree on at least one of ``r + 1`` bit bands, and their population counts differ by at most ``r``.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.session import materialize

HASH_SEED = 42
TILE = 4096
STRIP = 256


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The text's fingerprint as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer words
    than ``shingle_words`` is one shingle; a text without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return fingerprints(text)


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of every linked pair ``(a, b)``; each node ends up pointing at its tree's smallest node."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low < high
        if not apart.any():
            return parent
        np.minimum.at(parent, high[apart], low[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of ``left`` and ``right`` that are within ``radius`` bits of each other.

    Positions count through ``left`` and then ``right``. Instead of every pair, the result has one link per
    connected fingerprint, to the first one of its group.
    """
    nodes = np.concatenate([left, right])
    parent = np.arange(len(nodes))
    for i in range(0, len(left), STRIP):
        a, b = np.nonzero(np.bitwise_count(left[i:i + STRIP, None] ^ right[None, :]) <= radius)
        parent = _join_roots(parent, a + i, b + len(left))
    linked = np.flatnonzero(parent != np.arange(len(nodes)))
    return linked, parent[linked]


def _bands(radius: int) -> list[tuple[int, int]]:
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return list(zip(edges, (b - a for a, b in zip(edges, edges[1:]))))


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)``, ``a > b``, that connect the ids of all fingerprints within ``radius`` bits of each other.

    ``nodes`` has distinct fingerprints ``fp`` with an ``id`` each. A tile holds fingerprints that agree on the
    first bits of a band and have the same population count. Every two tiles whose counts differ by at most
    ``radius`` meet in a group of their own; a crowded tile is first cut into several, so no group grows with it.
    """
    prefix = min(64 // (radius + 1), max(0, (nodes.count() // (8 * TILE)).bit_length()))
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fp", start + width - prefix).bitwiseAND((1 << prefix) - 1).alias("part"))
        for i, (start, width) in enumerate(_bands(radius))])
    dealt = nodes.select("id", "fp", F.bit_count("fp").alias("ones"), F.explode(bands).alias("key")).select(
        "id", "fp", "key.*", "ones")
    tiles = dealt.groupBy("band", "part", "ones").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    others = tiles.withColumnsRenamed({"ones": "other", "tiles": "other_tiles"})
    placed = (dealt.join(tiles, ["band", "part", "ones"])
              .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.col("ones") - radius, F.col("ones") + radius)))
              .join(others, ["band", "part", "other"])
              .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))))
    own, met = F.struct("ones", "tile"), F.struct(F.col("other").alias("ones"), F.col("other_tile").alias("tile"))
    meetings = placed.select("id", "fp", "band", "part", F.least(own, met).alias("low"), F.greatest(own, met).alias("high"),
                             (own <= met).alias("is_low"), (own == met).alias("alone"))

    def compare(table: pa.Table) -> pa.Table:
        ids, fps = table["id"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
        low = table["is_low"].to_numpy()
        high = low if table["alone"][0].as_py() else ~low
        order = np.concatenate([ids[low], ids[high]])
        a, b = tile_links(fps[low], fps[high], radius)
        a, b = order[a], order[b]
        apart = a != b
        return pa.table({"a": np.maximum(a, b)[apart], "b": np.minimum(a, b)[apart]})

    return meetings.groupBy("band", "part", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over the links ``(a, b)``; unlinked ids have no row.

    Each round points all neighbours of a node at the smallest of them, first the larger neighbours and then the
    smaller ones, until every component is a star around its smallest id. Rounds are written to shared storage.
    """
    edges, before = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("root").alias("b"))
        larger = materialize(larger.where("a > b").distinct(), "links")
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
        edges = materialize(smaller.union(roots).distinct(), "links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          radius: int = 2) -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``, the smallest id reachable over near duplicates.

    Documents whose fingerprints differ in at most ``radius`` bits are linked. The result has one row per input row,
    with the id column and these two; ids are whole numbers. Rows with an equal id and text fall together, and a
    null text counts as empty. Other columns of ``docs`` play no part.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text), shingle_words).alias("fp")), "fingerprints")
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("id")), "fingerprints")
    components = connected_components(fingerprint_links(nodes, radius))
    groups = nodes.join(components, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
