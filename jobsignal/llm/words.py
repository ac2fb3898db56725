"""Words of whole Arrow text columns as numpy arrays, without a Python loop over words.

Words are runs of bytes other than ASCII white space. Each gets a 64-bit hash;
words of up to eight bytes keep distinct hashes by construction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes handled at a time, so that the arrays of a task stay small.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xBF58476D1CE4E5B9)
LONG_WORD = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * MIX2
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some rows: byte ranges in ``data``, and each row's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row_start: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_start) - 1), np.diff(self.row_start))

    def hashes(self) -> np.ndarray:
        """One hash per word, by eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        at8 = np.ndarray(len(self.data) + 1, "<u8", padded, 0, (1,))
        size = self.end - self.start
        left = np.minimum(size, 8).astype(np.uint64)
        keep = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left * np.uint64(8) & np.uint64(63))) - np.uint64(1))
        out = mixed(at8[self.start] & keep)
        far = np.flatnonzero(size > LONG_WORD)
        more = np.flatnonzero((size > 8) & (size <= LONG_WORD))
        k = 8
        while len(more):
            left = np.minimum(size[more] - k, 8).astype(np.uint64)
            keep = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left * np.uint64(8) & np.uint64(63))) - np.uint64(1))
            out[more] = mixed(out[more] * MIX + (at8[self.start[more] + k] & keep) + left)
            k += 8
            more = more[size[more] > k]
        for i in far:
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]].tobytes())
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row starts; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(data: np.ndarray, rows: np.ndarray) -> Words:
    """``rows``: where each row starts in ``data``, and the end."""
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64))
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    last = word.copy()
    last[:-1] &= ~word[1:]
    heads = rows[:-1][rows[:-1] < rows[1:]]
    first[heads] = word[heads]
    last[heads[1:] - 1] = word[heads[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, start, end, np.searchsorted(start, rows))


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column at rows into parts of about ``most`` bytes: first row,
    row after the last, bytes and row starts. A longer text is a part of its own."""
    data, rows = text_bytes(column)
    i, n = 0, len(rows) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(rows, rows[i] + most, "right")) - 1))
        yield i, j, data[rows[i] : rows[j]], rows[i : j + 1] - rows[i]
        i = j


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - size), size)
