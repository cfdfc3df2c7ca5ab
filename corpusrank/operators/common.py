"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition an input that has fewer partitions than the cluster can run at once.

    A single unsplittable file gives one scan task; expanding it (n-grams, postings) in one task would
    serialize the heaviest step. Large inputs already have many partitions and pass through unchanged,
    so this never adds a shuffle at scale; plans that already shuffle are left as they are.
    """
    if df.isStreaming or _has_shuffle(df):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _has_shuffle(df: DataFrame) -> bool:
    """True when the plan already shuffles: its partition count then comes from the shuffle, and asking an
    adaptive plan for its partitions would run the upstream stages just to find out."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.nodeName() == "AdaptiveSparkPlan" or "Exchange" in plan.toString()


BITS_PER_KEY = 16
#: A larger filter, of more than about 50 MB in memory, is not sent to every task.
LARGEST_FILTER_KEYS = 4_000_000


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among ``keys``, and about one in sixteen of the others, without a shuffle of ``rows``.

    ``keys`` has one column, without repeats, of the same type; it is read twice. They become a Bloom filter with one hash,
    in words of 64 bits that are broadcast. With more than ``LARGEST_FILTER_KEYS`` keys all rows pass.
    """
    n = keys.count()
    if n > LARGEST_FILTER_KEYS:
        return rows
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(max(n, 1) * BITS_PER_KEY))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_place") % 64).cast("int"))
    words = keys.select(place(keys.columns[0]).alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    hit = (F.shiftright(place(rows[column]), 6) == words["_word"]) & (F.getbit(words["_bits"], (place(rows[column]) % 64).cast("int")) == 1)
    return rows.join(F.broadcast(words), hit, "left_semi")


#: 64-bit words of a ``membership`` filter at most, a power of two: 8 MB.
LARGEST_MEMBERSHIP_WORDS = 1 << 20


def membership(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash is among ``keys``, which has one column of such hashes.

    The test is an expression to use anywhere in a plan. It is always true for the keys and seldom for others: for one in
    eight at most while the filter has room, that is up to eight million keys, and for more and more beyond. The bits are
    put together here, as at most ``LARGEST_MEMBERSHIP_WORDS`` numbers, and reach the tasks as one array.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_key") % 64).cast("int"))
    place = F.pmod(F.col(keys.columns[0]), F.lit(LARGEST_MEMBERSHIP_WORDS * 64)).alias("_key")
    found = keys.select(place).groupBy(F.shiftright("_key", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(LARGEST_MEMBERSHIP_WORDS, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    # Few keys need fewer bits. A place modulo half the size is the same place in either half.
    while len(bits) > 1 and np.bitwise_count(bits.view(np.uint64)).sum() * 16 < len(bits) * 64:
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    row = pa.table({"bits": pa.ListArray.from_arrays(pa.array([0, len(bits)], pa.int32()), pa.array(bits))})
    stored = keys.sparkSession.createDataFrame(row).scalar()
    place = lambda key: F.pmod(key, F.lit(len(bits) * 64))
    return lambda key: F.getbit(F.get(stored, F.shiftright(place(key), 6).cast("int")), (place(key) % 64).cast("int")) == 1


def latest_by(order: list[Column | str], value: list[str]) -> Column:
    """Aggregate expression: the struct of ``value`` columns from the row with the greatest ``order`` struct.

    ``max(struct(order..., value...))`` is a plain hash aggregate with a map-side partial step, so a key with
    very many rows never has its rows gathered in one place.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)], *[F.col(v) for v in value]))
