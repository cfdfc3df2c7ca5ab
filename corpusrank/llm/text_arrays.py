"""Numpy views of Arrow text columns, for operators that work on raw bytes inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the ``n + 1`` offsets of the texts in it. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.chunked_array([c.cast(pa.large_string()) for c in column.chunks], pa.large_string())
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[ends[0]:ends[-1]], ends - ends[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; bytes of other characters stay."""
    return _ASCII_LOWER[data]


def row_slices(offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges of about ``max_bytes`` each, so that work arrays stay small.

    A single longer text is a range of its own.
    """
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


def cut_long_rows(offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of parts of at most ``most`` bytes, each within one text, and the text of each part."""
    lengths = np.diff(offsets)
    parts = np.maximum(-(-lengths // most), 1)
    row = np.repeat(np.arange(len(lengths)), parts)
    number = np.arange(len(row)) - (np.cumsum(parts) - parts)[row]
    return np.append(offsets[:-1][row] + number * most, offsets[-1]), row


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range ``offsets[i]:offsets[i + 1]``; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, np.int64 if values.dtype.kind in "bui" else np.float64), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 2**63, 1 << 14, dtype=np.uint64) | np.uint64(1)


def token_runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens are runs of bytes of one kind within a text; kind 0 separates them.

    ``kinds`` gives the kind of each byte value. Returns each token's 64-bit hash, its text, and its last byte.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    kind = kinds[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(new)
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    hashes = np.add.reduceat(_BYTE_CODES[data] * _PLACE_CODES[place % len(_PLACE_CODES)], start)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    end = np.append(start[1:], len(data)) - 1
    real = kind[start] > 0
    return hashes[real], (np.searchsorted(offsets, start, side="right") - 1)[real], end[real]
