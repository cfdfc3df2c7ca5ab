"""Remove passages that an earlier document already has, found with a Burrows-Wheeler transform.

Two windows of ``length`` bytes are equal exactly if their suffixes share a common prefix that long. Finding that
takes four steps, each a Spark job over blocks of documents or buckets of passages:

1. Every window is keyed by the 16 bytes in it that hash lowest, so equal windows have equal keys. Neighbouring
   windows with one key form a run. Blocks send each distinct key once, as four bytes.
2. Buckets of keys answer which ones more than one document has; all other text is left out from here on.
3. Blocks send each distinct shared run once, with the smallest document id that has it. A bucket builds the
   transform over its runs and extends all intervals backwards, breadth first, by one byte a round. Round ``k``
   separates the suffixes whose common prefix is ``k`` bytes; after ``length`` rounds an interval is a set of equal
   windows, and its smallest document id goes back to the blocks.
4. Blocks cut the windows that started earlier elsewhere.

A passage that very many documents share is sent once by each block, so no task depends on its number of copies. A
phrase that stands in very many different passages would gather them all under one key: its windows are keyed one by
one instead, by all their bytes, and so spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.text_arrays import utf8_bytes

ANCHOR = 16
BLOCK_BYTES = 4 << 20
CHUNK = 1 << 15
TRANSFORM_BYTES = 1 << 18
#: Different runs that one key may gather, at most.
CROWDED_RUNS = 1 << 13


@dataclass
class Runs:
    """Neighbouring windows with one key: first window, number of windows, document row and key."""

    start: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    key: np.ndarray


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``ANCHOR`` bytes from each position on."""
    parts = []
    for i in range(0, len(data) - ANCHOR + 1, CHUNK):
        h = data[i:i + CHUNK + ANCHOR - 1].astype(np.uint32)
        for shift, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (4, 0xC2B2AE3D), (8, 0x27D4EB2F)):
            h = h[:-shift] * np.uint32(factor) + h[shift:]
            h ^= h >> np.uint32(15)
        parts.append(h * np.uint32(0x165667B1))
    return np.concatenate(parts)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    parts = []
    for i in range(0, len(values) - width + 1, CHUNK):
        low, size = values[i:i + CHUNK + width - 1], 1
        while 2 * size <= width:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        parts.append(np.minimum(low[:len(low) - (width - size)], low[width - size:]))
    return np.concatenate(parts)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(len(data) - 7, 0),), np.uint64, data.tobytes(), strides=(1,))


def _window_hashes(words: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of all bytes of the windows that begin at ``start``."""
    found = np.zeros(len(start), np.uint64)
    for i in (*range(0, length - 8, 8), length - 8):
        found = (found ^ words[start + i]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """The runs of all windows of ``length`` bytes that lie within one text."""
    texts = np.flatnonzero(np.diff(offsets) >= length)
    if not len(texts):
        return Runs(*(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64))
    hashes, width = _anchor_hashes(data), length - ANCHOR + 1
    least = _sliding_minima(hashes, width)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    first, last = offsets[texts], offsets[texts + 1] - length + 1
    new[first] = new[last] = True
    bounds = np.flatnonzero(new)
    at = np.searchsorted(first, bounds[:-1], side="right") - 1
    inside = (at >= 0) & (bounds[:-1] < last[at])
    start, windows, row = bounds[:-1][inside], np.diff(bounds)[inside], texts[at[inside]]
    spans = np.lib.stride_tricks.sliding_window_view(hashes, width)
    anchor = lambda s: np.concatenate([s[i:i + CHUNK] + spans[s[i:i + CHUNK]].argmin(1) for i in range(0, len(s), CHUNK)] or [s])
    found = anchor(start)
    # A run that outlasts its anchor repeats the lowest hash: its windows are keyed one by one.
    tied = found < start + windows - 1
    singles = np.where(tied, windows, 1)
    step = np.arange(singles.sum()) - np.repeat(np.cumsum(singles) - singles, singles)
    start, row = np.repeat(start, singles) + step, np.repeat(row, singles)
    alone = np.repeat(tied, singles)
    found, windows = np.repeat(found, singles), np.where(alone, 1, np.repeat(windows, singles))
    found[alone] = anchor(start[alone])
    words = _words(data)
    key = words[found] * np.uint64(0x9E3779B97F4A7C15) ^ (words[found + 8] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return Runs(start, windows, row, key ^ key >> np.uint64(29))


def equal_windows(runs: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Class number of every window of the runs, in order, and the run it is in; equal windows share a class.

    Suffixes are sorted by their first bytes, up to at least ``length`` of them, which gives the transform. The
    intervals of equal prefixes then grow backwards by one byte a round, all together.
    """
    sizes = np.array([len(r) + 1 for r in runs])
    ends = np.cumsum(sizes)
    code = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8)
    alphabet = np.zeros(256, np.int64)
    alphabet[np.unique(code)] = 1
    code = np.cumsum(alphabet)[code]
    code[ends - 1] = 0
    left = np.repeat(ends, sizes) - np.arange(len(code))
    # Sort keys hold a rank and, in the low bits, the position: sorting them is faster than sorting indirectly.
    place, digit = len(code).bit_length(), int(code.max()).bit_length()
    rank, depth = code, (63 - place) // digit
    for i in range(1, depth):
        shifted = np.zeros_like(code)
        shifted[:-i] = code[i:]
        rank = (rank << digit) | np.where(left > i, shifted, 0)
    while True:
        ordered = np.sort((rank << place) | np.arange(len(code)))
        suffixes = ordered & ((1 << place) - 1)
        if depth >= length:
            break
        ordered >>= place
        rank = np.empty_like(code)
        rank[suffixes] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        shifted = np.zeros_like(rank)
        shifted[:-depth] = rank[depth:]
        shifted = np.where(left > depth, shifted, 0)
        depth *= 2
        if 3 * place > 63:
            # Two ranks and a position do not fit one number: the ranks are joined into a single one first.
            order = np.lexsort((shifted, rank))
            new = (np.diff(rank[order], prepend=-1) != 0) | (np.diff(shifted[order], prepend=-1) != 0)
            rank[order] = np.cumsum(new)
        else:
            rank = (rank << place) | shifted
    before = np.concatenate([[0], code[:-1]])[suffixes].astype(np.int16)
    extended = np.argsort(before, kind="stable")[len(runs):]
    head = code[suffixes]
    new_head = np.concatenate([[True], head[1:] != head[:-1]])
    new, interval = new_head.copy(), np.cumsum(new_head, dtype=np.int32)
    for _ in range(length - 1):
        tails = interval.take(extended)
        np.not_equal(tails[1:], tails[:-1], out=new[len(runs) + 1:])
        new |= new_head
        interval = np.cumsum(new, dtype=np.int32)
    by_position = np.empty(len(code), np.int32)
    by_position[suffixes] = interval
    whole = left > length
    return by_position[whole], np.repeat(np.arange(len(runs)), sizes)[whole]


def _batches(runs: np.ndarray, group: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Cut runs that are sorted by group into parts of about ``TRANSFORM_BYTES``; a group stays in one part."""
    part = (np.cumsum(sizes) - sizes) // TRANSFORM_BYTES
    first = np.concatenate([[True], group[runs][1:] != group[runs][:-1]]) if len(runs) else np.empty(0, bool)
    part = part[np.flatnonzero(first)][np.cumsum(first) - 1]
    yield from np.split(runs, np.flatnonzero(np.diff(part)) + 1) if len(runs) else ()


def earliest_documents(runs: list[bytes], keys: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the distinct ``runs`` in turn, the smallest of ``docs`` that has it; and its run."""
    windows = np.array([len(r) for r in runs]) - length + 1
    run = np.repeat(np.arange(len(runs)), windows)
    first = docs[run].copy()
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    varied = np.argsort(group, kind="stable")
    varied = varied[size[group[varied]] > 1]
    begin = np.cumsum(windows) - windows
    for part in _batches(varied, group, np.array([len(runs[i]) for i in varied])):
        classes, of = equal_windows([runs[i] for i in part], length)
        least = np.full(classes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, classes, docs[part][of])
        count = windows[part]
        at = np.repeat(begin[part] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        first[at] = least[classes]
    return first, run


def _pack(**columns) -> dict:
    return {name: pa.array([np.ascontiguousarray(x).tobytes() for x in values], pa.binary()) for name, values in columns.items()}


def _numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


class _Block:
    """One block of documents in a fixed order, its runs, and the distinct keys of each bucket."""

    def __init__(self, table: pa.Table, length: int, buckets: int) -> None:
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = self.table["id"].to_numpy()
        self.data, self.offsets = utf8_bytes(self.table["text"])
        self.length, self.buckets = length, buckets
        self._deal(find_runs(self.data, self.offsets, length))

    def _deal(self, runs: Runs) -> None:
        self.runs = runs
        self.bucket = (runs.key >> np.uint64(32)) % np.uint64(self.buckets)
        self.short = runs.key.astype(np.uint32)

    def split(self, crowded: np.ndarray) -> np.ndarray:
        """Key the windows of all runs with a ``crowded`` key (bucket and short key in one number) one by one.

        Returns which runs are such windows now.
        """
        alone, runs = np.isin(self.bucket << np.uint64(32) | self.short, crowded), self.runs
        if alone.any():
            count = np.where(alone, runs.windows, 1)
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            alone, start, key = np.repeat(alone, count), np.repeat(runs.start, count) + step, np.repeat(runs.key, count)
            key[alone] = _window_hashes(_words(self.data), start[alone], self.length)
            self._deal(Runs(start, np.where(alone, 1, np.repeat(runs.windows, count)), np.repeat(runs.row, count), key))
        return alone

    def different_runs(self, order: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many different passages the runs ``order`` have in each group; groups begin ``at``."""
        size = np.diff(np.append(at, len(order)))
        group = np.repeat(np.arange(len(at)), size)
        several = size[group] > 1
        group, run = group[several], order[several]
        # The first and the last window of a run cover all of it.
        words, start = _words(self.data), self.runs.start[run]
        first, last = (_window_hashes(words, s, self.length) for s in (start, start + self.runs.windows[run] - 1))
        mixed = (first * np.uint64(3) + last) ^ (group.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        return np.maximum(np.bincount(group[np.unique(mixed, return_index=True)[1]], minlength=len(at)), 1)

    def order(self) -> np.ndarray:
        """Runs by bucket and key, then by document."""
        return np.lexsort((self.short, self.bucket))

    def shared_runs(self, order: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The distinct passages among the runs ``order``, the place of each run among them, and their first runs."""
        whole, place, known, first = self.data.tobytes(), [], {}, []
        for i, a, n in zip(order.tolist(), self.runs.start[order].tolist(), self.runs.windows[order].tolist()):
            p = known.setdefault(whole[a:a + n + self.length - 1], len(known))
            if p == len(first):
                first.append(i)
            place.append(p)
        return list(known), np.array(place, np.int64), np.array(first, np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Cut every byte of a text that lies in a window of ``length`` bytes which also starts in an earlier document.

    Earlier means a smaller id; ids are whole numbers. Texts are judged as given, in UTF-8, and never across
    documents. One row per input row: the id, ``n_bytes``, ``removed`` (array of ``start`` and ``end`` byte
    positions, end excluded) and ``kept`` (the other bytes, as binary: a cut may fall within a character). Null
    counts as empty, rows with one id never cut each other, and other columns of ``docs`` play no part.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = buckets = max(1, round(size / BLOCK_BYTES))
    dealt = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block"))
    most_runs = CROWDED_RUNS

    def send_keys(table: pa.Table) -> pa.Table:
        b = _Block(table, length, buckets)
        order = b.order()
        bucket, key, row = b.bucket[order], b.short[order], b.ids[b.runs.row[order]]
        at = _starts(bucket, key) if len(order) else order
        several = np.minimum.reduceat(row, at) < np.maximum.reduceat(row, at) if len(order) else at
        # One byte a key: whether several documents have it, and the number of different runs as a power of two.
        spread = (several * 128 + np.ceil(np.log2(b.different_runs(order, at)))).astype(np.uint8) if len(order) else at
        cut = _starts(bucket[at])[1:] if len(at) else at
        return pa.table({"bucket": bucket[at][np.concatenate([[0], cut]).astype(int)].astype(np.int64) if len(at) else pa.array([], pa.int64()),
                         "block": pa.array([table["block"][0].as_py()] * (len(cut) + 1 if len(at) else 0), pa.int64()),
                         **_pack(keys=np.split(key[at], cut) if len(at) else [], spread=np.split(spread, cut) if len(at) else [])})

    def answer_keys(table: pa.Table) -> pa.Table:
        keys = [_numbers(x, "u4") for x in table["keys"]]
        joined, spread = np.concatenate(keys), np.concatenate([_numbers(x, "u1") for x in table["spread"]])
        _, at, count = np.unique(joined, return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(at, spread >> 7, len(count)) > 0)
        crowded = shared & (np.bincount(at, np.exp2(spread & 127), len(count)) > most_runs)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        pick = lambda which: [k[s] for k, s in zip(keys, np.split(which[at], cuts))]
        return pa.table({"block": table["block"], "bucket": table["bucket"], **_pack(keys=pick(shared & ~crowded), crowded=pick(crowded))})

    def shared_order(b: _Block, bucket: int, keys: np.ndarray, order: np.ndarray, edges: np.ndarray) -> np.ndarray:
        own = order[edges[bucket]:edges[bucket + 1]]
        return own[np.isin(b.short[own], keys)]

    def edges_of(b: _Block, order: np.ndarray) -> np.ndarray:
        return np.searchsorted(b.bucket[order], np.arange(buckets + 1, dtype=np.uint64))

    def send_runs(table: pa.Table, shared: pa.Table) -> pa.Table:
        out = {"bucket": [], "runs": [], "sizes": [], "keys": [], "docs": [], "crowded": []}
        b = _Block(table, length, buckets)
        keys_of = {a["bucket"]: np.frombuffer(a["keys"], "u4") for a in shared.to_pylist()}
        crowded = np.concatenate([np.empty(0, np.uint64), *(_numbers(k, "u4") | np.uint64(g << 32) for g, k in zip(keys_of, shared["crowded"]))])
        alone = b.split(crowded)
        order = b.order()
        edges = edges_of(b, order)
        for bucket in sorted({*keys_of, *np.unique(b.bucket[alone]).tolist()}):
            here = order[edges[bucket]:edges[bucket + 1]]
            keys = np.concatenate([keys_of.get(bucket, np.empty(0, "u4")), b.short[here[alone[here]]]])
            own = shared_order(b, bucket, keys, order, edges)
            if len(own):
                passages, place, first = b.shared_runs(own)
                least = np.full(len(passages), np.iinfo(np.int64).max)
                np.minimum.at(least, place, b.ids[b.runs.row[own]])
                for name, value in zip(out, (bucket, b"".join(passages), np.array([len(p) for p in passages], "u4").tobytes(),
                                             b.short[first].tobytes(), least.tobytes(), b"" if out["bucket"] else crowded.tobytes())):
                    out[name].append(value)
        kinds = {"bucket": pa.int64()}
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(out["bucket"]) if len(table) else [], pa.int64()),
                         **{k: pa.array(v, kinds.get(k, pa.binary())) for k, v in out.items()}})

    def answer_runs(table: pa.Table) -> pa.Table:
        known, place, keys, docs_of = {}, [], [], []
        for runs, sizes, key, doc in zip(table["runs"], table["sizes"], table["keys"], table["docs"]):
            ends = np.cumsum(_numbers(sizes, "u4")).tolist()
            whole = runs.as_py()
            place.append(np.array([known.setdefault(whole[a:b], len(known)) for a, b in zip([0, *ends], ends)], np.int64))
            keys.append(_numbers(key, "u4"))
            docs_of.append(_numbers(doc, "i8"))
        at = np.concatenate(place)
        least = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(least, at, np.concatenate(docs_of))
        key = np.empty(len(known), np.uint32)
        key[at] = np.concatenate(keys)
        first, run = earliest_documents(list(known), key, least, length)
        new = _starts(first, run)
        part_run, part_windows, part_doc = run[new], np.diff(np.append(new, len(run))), first[new]
        begin = np.searchsorted(part_run, np.arange(len(known) + 1))
        answers = {"keys": keys, "parts": [], "windows": [], "first": []}
        for p in place:
            count = begin[p + 1] - begin[p]
            of = np.repeat(begin[p] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            answers["parts"].append(count.astype("u4"))
            answers["windows"].append(part_windows[of].astype("u4"))
            answers["first"].append(part_doc[of].astype("i8"))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "crowded": table["crowded"], **_pack(**answers)})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table, length, buckets)
        b.split(np.concatenate([np.empty(0, np.uint64), *(_numbers(x, "u8") for x in answers["crowded"])]))
        order = b.order()
        edges = edges_of(b, order)
        change = np.zeros(len(b.data) + 1, np.int32)
        for answer in answers.to_pylist():
            keys, parts, windows, first = (np.frombuffer(answer[k], t) for k, t in (("keys", "u4"), ("parts", "u4"), ("windows", "u4"), ("first", "i8")))
            own = shared_order(b, answer["bucket"], keys, order, edges)
            _, place, _ = b.shared_runs(own)
            count = parts[place].astype(np.int64)
            begin = (np.cumsum(parts, dtype=np.int64) - parts)[place]
            of = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
            size = windows[of].astype(np.int64)
            within = np.cumsum(size) - size
            within -= np.repeat(within[np.cumsum(count) - count], count)
            start = np.repeat(b.runs.start[own], count) + within
            late = first[of] < np.repeat(b.ids[b.runs.row[own]], count)
            np.add.at(change, start[late], 1)
            np.add.at(change, (start + size + length - 1)[late], -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        for i, (a, e) in enumerate(zip(b.offsets[:-1], b.offsets[1:])):
            flags = gone[a:e]
            edges_at = np.flatnonzero(np.diff(flags, prepend=False, append=False)) if flags.any() else []
            removed.append([{"start": int(x), "end": int(y)} for x, y in zip(edges_at[::2], edges_at[1::2])])
            kept.append(b.data[a:e][~flags].tobytes())
        return pa.table({"id": b.table["id"], "n_bytes": np.diff(b.offsets), "kept": pa.array(kept, pa.binary()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    by_block = dealt.groupBy("block")
    keys = by_block.applyInArrow(send_keys, "bucket long, block long, keys binary, spread binary")
    shared = keys.groupBy("bucket").applyInArrow(answer_keys, "block long, bucket long, keys binary, crowded binary")
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        send_runs, "block long, bucket long, runs binary, sizes binary, keys binary, docs binary, crowded binary")
    answers = runs.groupBy("bucket").applyInArrow(
        answer_runs, "block long, bucket long, crowded binary, keys binary, parts binary, windows binary, first binary")
    result = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    return result.select(F.col("id").alias(doc_id), "n_bytes", "removed", "kept")
