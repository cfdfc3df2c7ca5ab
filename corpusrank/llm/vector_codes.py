"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks come from Lloyd's method on whole numbers, so results are exact and the same on any cluster. Rows keep
their entries and exact distances from round to round. A part whose entry did not move is compared only with entries
that did; all others are compared with the whole codebook.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components stay below this after scaling, so that squared distances fit 64 bits.
LARGEST = 1 << 28
UNSEEN = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` and which of them moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def assign(self, parts: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
        """Bring ``code`` and ``distance`` of ``parts[row, part]`` up to date; of equally near entries the first wins."""
        for p, (entries, moved) in enumerate(zip(self.entries, self.moved)):
            stale = moved[code[:, p]]
            distance[stale, p] = UNSEEN
            rescanned = np.flatnonzero(stale)
            for e, entry in enumerate(entries):
                rows = slice(None) if moved[e] else rescanned
                found, best, held = ((parts[rows, p] - entry) ** 2).sum(1), distance[rows, p], code[rows, p]
                nearer = (found < best) | (found == best) & (e < held)
                distance[rows, p], code[rows, p] = np.where(nearer, found, best), np.where(nearer, e, held)

    def updated(self, sums: np.ndarray, counts: np.ndarray) -> Codebooks:
        """Entries moved to the rounded-down mean of their parts. Unused entries stay."""
        entries = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], self.entries)
        return Codebooks(entries, (entries != self.entries).any(2))


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """A column of equally long binary values as one array that may be changed."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), kind).reshape(len(column), *shape).copy()


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def scaled_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Usable rows with their vector times ``SCALE``, rounded down, as 32-bit numbers in ``_vector``."""
    @F.arrow_udf("binary")
    def scaled(column: pa.Array) -> pa.Array:
        sizes = np.diff(column.offsets.to_numpy())
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if (np.abs(values) >= LARGEST).any():
            raise ValueError(f"a vector has a component of {LARGEST // SCALE} or more")
        return pa.array([v.tobytes() for v in np.split(values.astype(np.int32), np.cumsum(sizes)[:-1])], pa.binary())

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite).select(F.col(vec_id).alias("_id"), scaled(F.col(vector)).alias("_vector"))


def _assign(state: DataFrame, books: Codebooks) -> DataFrame:
    """``state`` with codes and distances brought up to date; at first it has none."""
    parts, _, width = books.entries.shape
    new = "_code" not in state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["_vector"], np.int32, parts, width).astype(np.int64)
            code = np.zeros((len(batch), parts), np.uint8) if new else _matrix(batch["_code"], np.uint8, parts)
            distance = np.full(code.shape, UNSEEN) if new else _matrix(batch["_distance"], np.int64, parts)
            books.assign(vectors, code, distance)
            yield pa.record_batch({"_id": batch["_id"], "_vector": batch["_vector"], "_code": _binary(code), "_distance": _binary(distance)})

    id_type = state.schema["_id"].dataType.simpleString()
    return state.mapInArrow(assign, f"_id {id_type}, _vector binary, _code binary, _distance binary")


def _sums(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts of each entry. Tasks add up their own; one row an entry comes back."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            slot = _matrix(batch["_code"], np.uint8, parts) + np.arange(parts) * entries
            vectors = _matrix(batch["_vector"], np.int32, parts, width)
            np.add.at(total, slot, np.concatenate([vectors, np.ones((len(batch), parts, 1), np.int32)], 2))
        slot, column = np.nonzero(total)
        yield pa.record_batch({"slot": slot, "place": column, "total": total[slot, column]})

    added = state.select("_vector", "_code").mapInArrow(add, "slot long, place long, total long")
    total = np.zeros((parts * entries, width + 1), np.int64)
    for slot, place, value in added.groupBy("slot", "place").agg(F.sum("total")).collect():
        total[slot, place] = value
    total = total.reshape(parts, entries, width + 1)
    return total[..., :width], total[..., width]


def encode_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks ``[part, entry, component]`` they refer to.

    The codes have one row per usable vector: its id (of any type that sorts, also a struct), ``code`` (binary, one byte a part) and ``error`` (squared distance
    of the scaled vector from what the code stands for). Codebooks start from the vectors with the smallest ids, or from
    all if there are fewer than ``entries``. Rows whose vector is null, or holds null or a number that is not finite, are
    left out; repeated rows are encoded one by one. All vectors must have one length that ``parts`` divides, and
    components below 65,536 in size. Without any usable vector both results are empty. Other columns play no part.
    """
    rows = scaled_vectors(vectors, vec_id, vector)
    first = rows.orderBy("_id", "_vector").limit(entries).collect()
    if not first:
        none = rows.select(F.col("_id").alias(vec_id), F.col("_vector").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    start = np.array([np.frombuffer(r["_vector"], np.int32) for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    state = rows
    for _ in range(rounds):
        before, state = state, _assign(state, books).persist()
        books = books.updated(*_sums(state, start.shape))
        before.unpersist()
        if not books.moved.any():
            break

    @F.arrow_udf("long")
    def total(distance: pa.Array) -> pa.Array:
        return pa.array(_matrix(distance, np.int64, parts).sum(1))

    codes = _assign(state, books).select(F.col("_id").alias(vec_id), F.col("_code").alias("code"), total("_distance").alias("error"))
    codes = materialize(codes, "vector_codes")
    state.unpersist()
    return codes, books.entries
