"""Words and shingles of whole Arrow text columns, hashed with numpy.

A word is a longest run of characters other than space and the control
characters tab to carriage return.  Those separators are single bytes in UTF-8
and never occur inside another character, so words are found and hashed on the
column's raw bytes, a batch at a time, without a Python string per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; temporary arrays take about forty times as much.
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, _BLOCK), "down": _powers(pow(_BASE, -1, 1 << 64), _BLOCK)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """All words of a column, in order.

    ``first[i]:first[i + 1]`` are row i's words; ``start`` and ``end`` are their
    byte positions in ``data``, and ``hash`` their 64-bit hashes.  Row i's bytes
    are ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(column: pa.Array, *, lower: bool = True) -> Words:
    """Find and hash the words of every row; ``lower`` folds the letters A to Z."""
    data, at = text_bytes(column)
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = at[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(data, _hash(data, start, end, _LOWER if lower else _EXACT), start, end,
                 np.searchsorted(start, at), at)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash stretches of bytes that are not empty, in order and apart from each other."""
    return _hash(data, start, end, _EXACT)


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A polynomial in each word's bytes, from differences of running sums over a block."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + _BLOCK, side="right")))
        n = int(end[j - 1] - base)
        up, down = (_POWERS["up"], _POWERS["down"]) if n <= _BLOCK else (_powers(_BASE, n), np.ones(1, np.uint64))
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(code[data[base:end[j - 1]]] * up[:n], out=sums[1:])
        out[i:j] = (sums[end[i:j] - base] - sums[start[i:j] - base]) * down[start[i:j] - base]
        i = j
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, and each row's bounds in them.

    A row with fewer words, but at least one, has its whole sequence as its only
    shingle.  Repeated shingles are kept, in text order.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    out = np.empty(first[-1], np.uint64)
    long = counts >= size
    if long.any():
        rolled = _combine(words.hash, size)
        take = np.ones(len(rolled), bool)
        # Runs that cross into the next row start at a row's last size - 1 words.
        for back in range(1, size):
            at = words.first[1:] - back
            take[at[(at >= words.first[:-1]) & (at < len(rolled))]] = False
        out[np.repeat(long, n)] = rolled[take]
    for few in range(1, size):
        rows = np.flatnonzero(counts == few)
        if len(rows):
            out[first[rows]] = _combine_at(words.hash, words.first[rows], few)
    return out, first


def _combine_at(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[at + k]
    return mix(out)


def _combine(hashes: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def text_blocks(batch: pa.RecordBatch, column: str, most: int = 1 << 20):
    """Cut a batch into runs of rows with at most ``most`` bytes of text each (one row at least)."""
    _, at = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
