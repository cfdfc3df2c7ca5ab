"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each piece is encoded on its own: of all neighbouring tokens that join to a known one,
the pair with the lowest rank is merged first, the leftmost of equal ones. Each Python worker remembers the pieces it
has met. New ones go through numpy together, in padded matrices of pieces of like length: in every round each row merges
one pair, found by hashing, and closes the gap.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits off contractions, words, numbers, runs of other signs and white space; words take one space before them along.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STRETCH = 1 << 18
MATRIX_ROWS = 1 << 13
LONGEST_ROW = 256
REMEMBERED_PIECES = 200_000
NONE = np.int32(2**31 - 1)
#: Counts as neither letter, number nor white space.
SIGN = "\u0378"


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_letters() -> frozenset[str]:
    """Letters and numbers that this pattern engine knows, but the one of the public tokenizer library does not yet.

    To that library they are signs. It is asked about characters that are new to Python's own tables too.
    """
    import tiktoken

    letter = regex.compile(r"[\p{L}\p{N}]")
    probe = tiktoken.Encoding("letters", pat_str=letter.pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    return frozenset(c for c in every if unicodedata.category(c) == "Cn" and letter.match(c) and not probe.encode_ordinary(c))


class PairTable:
    """Which two tokens join to which third: a hash table with linear probing, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        bits = max(4, int(len(pairs) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.joined = np.full(1 << bits, -1), np.full(1 << bits, NONE)
        key = left << 32 | right
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.joined[slot[placed]] = joined[placed]
            key, joined, slot = key[~placed], joined[~placed], slot[~placed] + 1 & self.mask

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair makes, or ``NONE``. That id is also the pair's rank."""
        key = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(key)
        found, joined = self.keys[slot], self.joined[slot]
        open_ = np.flatnonzero((found != key) & (found != -1))
        joined[found != key] = NONE
        while len(open_):
            slot[open_] = slot[open_] + 1 & self.mask
            found = self.keys[slot[open_]]
            hit = found == key[open_]
            joined[open_[hit]] = self.joined[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return joined.reshape(left.shape)


def merge_rows(ids: np.ndarray, table: PairTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge each row of ``ids``, padded with ``NONE``, to its end. Yields row numbers and their final ids."""
    row, rank = np.arange(len(ids)), table.join(ids[:, :-1], ids[:, 1:])
    while len(row):
        at = rank.argmin(1) if rank.shape[1] else np.zeros(len(row), np.int64)
        joined = rank[np.arange(len(row)), at] if rank.shape[1] else np.full(len(row), NONE)
        more = joined < NONE
        if not more.all():
            yield row[~more], ids[~more]
            row, ids, rank, at, joined = row[more], ids[more], rank[more], at[more], joined[more]
        each, column = np.arange(len(row)), np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
        ids[each, at] = joined
        rank = np.take_along_axis(rank, column[:-1] + (column[:-1] > at[:, None]), 1)
        left, right = at > 0, at < rank.shape[1]
        rank[each[left], at[left] - 1] = table.join(ids[each[left], at[left] - 1], joined[left])
        rank[each[right], at[right]] = table.join(joined[right], ids[each[right], at[right] + 1])


def merge_long(ids: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge one long piece. Equal pairs are merged together, up to the first that makes a pair of lower rank."""
    while len(ids) > 1:
        rank = table.join(ids[:-1], ids[1:])
        lowest = rank.min()
        if lowest == NONE:
            break
        at = np.flatnonzero(rank == lowest)
        # Of pairs that overlap, as in a run of one letter, every other one from the left.
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        joined = np.full(len(at), lowest)
        around = np.concatenate([[NONE], ids, [NONE]])
        left = np.where(np.diff(at, prepend=-2) == 2, lowest, around[at])
        lower = np.minimum(table.join(left, joined), table.join(joined, around[at + 3])) < lowest
        at = at[:int(lower.argmax()) + 1] if lower.any() else at
        ids[at] = lowest
        ids = np.delete(ids, at + 1)
    return ids


class Encoder:
    """Encodes texts and remembers the ids of the pieces that it has met, up to a bound."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.table, self.split = ranks, PairTable(ranks), regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.word_end, self.signs, self.known = regex.compile(r"\S\s"), newer_letters(), {}

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or self.signs.isdisjoint(text):
            return self.split.findall(text)
        same = "".join(SIGN if c in self.signs else c for c in text)
        return [text[m.start():m.end()] for m in self.split.finditer(same)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not known yet."""
        waiting = []
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > LONGEST_ROW:
                self.known[piece] = merge_long(self.byte_ids[np.frombuffer(data, np.uint8)], self.table).astype(np.int32).tobytes()
            else:
                waiting.append((len(data), piece, data))
        waiting.sort(key=lambda w: w[0])
        for _, bucket in groupby(waiting, key=lambda w: (w[0] - 1).bit_length()):
            rows = list(bucket)
            for first in range(0, len(rows), MATRIX_ROWS):
                self._learn_rows(rows[first:first + MATRIX_ROWS])

    def _learn_rows(self, rows: list[tuple[int, str, bytes]]) -> None:
        filled = np.arange(rows[-1][0]) < np.array([r[0] for r in rows])[:, None]
        ids = np.full(filled.shape, NONE)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join([r[2] for r in rows]), np.uint8)]
        for row, final in merge_rows(ids, self.table):
            real = final != NONE
            data, ends = final[real].tobytes(), np.cumsum(real.sum(1)) * 4
            for r, start, end in zip(row.tolist(), [0, *ends.tolist()], ends.tolist()):
                self.known[rows[r][1]] = data[start:end]

    def stretches(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
        """Texts with their places; long ones in stretches that end with a word, so that no piece is cut."""
        for place, text in enumerate(texts):
            text, start = text or "", 0
            while len(text) - start > STRETCH and (gap := self.word_end.search(text, start + STRETCH)):
                yield place, text[start:gap.start() + 1]
                start = gap.start() + 1
            yield place, text[start:]

    def encode(self, texts: Iterable[str | None]) -> list[bytearray]:
        """Ids of each text, four bytes each. A null text has none."""
        found, group, size = [], [], 0
        for place, text in chain(self.stretches(texts), [(-1, "")]):
            if group and (place < 0 or size + len(text) > STRETCH):
                if len(self.known) > REMEMBERED_PIECES:
                    self.known.clear()
                self.learn(set(chain.from_iterable(p for _, p in group)).difference(self.known))
                for i, pieces in group:
                    found.extend(bytearray() for _ in range(len(found), i + 1))
                    found[i] += b"".join(map(self.known.__getitem__, pieces))
                group, size = [], 0
            group.append((place, self.pieces(text)))
            size += len(text)
        return found


@cache
def _encoder(path: str, pattern: str) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    return Encoder(read_ranks(path), pattern)


def encode_text(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text as ``array<int>``. A null or empty text has none; marks of special tokens are plain text.

    ``ranks_path`` must be readable on every worker.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = _encoder(ranks_path, pattern).encode(x.as_py() for x in texts)
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    # Not given as deterministic, so that a text is encoded once and not again for every use of its ids.
    return encode.asNondeterministic()(text)


@cache
def _tokens(path: str) -> pa.Array:
    """Bytes of each token, by id."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that ``ids`` stand for. Null and no ids give no bytes; an id outside the vocabulary is an error."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        _, starts, data = (taken := _tokens(ranks_path).take(lists.flatten())).buffers()
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
        starts = np.frombuffer(starts, np.int32)[ends] if len(taken) else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts.astype(np.int32)), data])

    return decode(ids)
