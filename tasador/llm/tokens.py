"""Word hashes of Arrow string columns, computed on whole buffers with numpy.

A word becomes a 64-bit polynomial hash of its bytes.  Prefix sums give the
hash of every word of a block at once, so no Python code runs per word, and
blocks of a quarter megabyte keep memory flat however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

#: Bytes that belong to words: everything but space and 0x09-0x0D.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: The same, with ASCII punctuation as separators too.
PLAIN = SPACED.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random value per byte; upper-case A-Z share those of a-z.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_VALUES[65:91] = _VALUES[97:123]


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            cls.up = np.cumprod(np.r_[1, np.full(n - 1, _BASE, np.uint64)].astype(np.uint64), dtype=np.uint64)
            cls.down = np.cumprod(np.r_[1, np.full(n - 1, inverse, np.uint64)].astype(np.uint64), dtype=np.uint64)
        return cls.up, cls.down


class Words(NamedTuple):
    """Words in order; ``first[r]:first[r + 1]`` are those of row r."""

    hash: np.ndarray
    start: np.ndarray  # byte offset in the row's text
    end: np.ndarray
    first: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string array; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def _blocks(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer near every BLOCK bytes, never inside a word."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + BLOCK, end)
        while to < end:
            row = int(offsets[np.searchsorted(offsets, to)])
            gaps = np.flatnonzero(~inside[data[to:min(row, to + 4096)]])
            if len(gaps) or row <= to + 4096:
                to = to + int(gaps[0]) if len(gaps) else row
                break
            to += 4096
        yield at, to
        at = to


def word_hashes(texts: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """Hash every word of every row; case of A-Z is ignored."""
    data, offsets = buffers(texts)
    hashes, starts, ends = [], [], []
    for at, to in _blocks(data, offsets, inside):
        part = data[at:to]
        word = inside[part]
        row_start = np.zeros(to - at + 1, bool)
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to, "right")]
        row_start[rows - at] = True
        begins = word.copy()
        begins[1:] &= ~word[:-1] | row_start[1:-1]
        finishes = word.copy()
        finishes[:-1] &= ~word[1:] | row_start[1:-1]
        s, e = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        up, down = _Powers.get(max(BLOCK + 8192, to - at + 1))
        total = np.zeros(to - at + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:to - at], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    start, end = np.concatenate(starts), np.concatenate(ends)
    first = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return Words(np.concatenate(hashes), start - base, end - base, first)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def shingles(words: Words, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words and the index of each run's first word.

    Runs never cross rows.  A row of fewer words gives none.
    """
    h = words.hash
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = h[:len(h) - n + 1] + np.uint64(seed)
    for k in range(1, n):
        out = out * np.uint64(_BASE) + h[k:len(h) - n + 1 + k]
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(row[:len(h) - n + 1] == row[n - 1:])
    return mix(out[whole]), whole


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs, or the sum of its weights."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sums = np.diff(np.r_[at, len(keys)]) if weights is None else np.add.reduceat(weights, at)
    return keys[at], sums
