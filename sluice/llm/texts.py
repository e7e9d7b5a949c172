"""Vectorised word hashing over Arrow text columns, for functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts hashed at once stay under this many bytes (a longer text is taken alone).
SLICE_BYTES = 1 << 21

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit of the result depends on every bit of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


@dataclass(frozen=True)
class Words:
    """The words of several texts: text ``i`` holds words ``first[i]`` to ``first[i + 1] - 1``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACES) -> Words:
    """Words between spaces, tabs and line ends, each with a 64-bit hash of its bytes.

    ``gaps`` may name other bytes (256 flags) as those between words.
    """
    size = len(data)
    gap = np.ones(size + 2, dtype=bool)
    np.take(gaps, data, out=gap[1:-1])
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    word = ~gap[1:-1]
    start = np.flatnonzero(word & (gap[:-2] | edge[:-1]))
    end = np.flatnonzero(word & (gap[2:] | edge[1:])) + 1
    return Words(np.searchsorted(start, offsets), start, end, *hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each array of ends, hashes of the bytes between ``start`` and it; equal bytes have equal hashes anywhere."""
    size = len(data)
    span = max(SLICE_BYTES, size) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * _powers(_BASE, span)[:size], out=sums[1:])
    scale = _powers(pow(_BASE, -1, 1 << 64), span)[start]
    return [mix((sums[end] - sums[start]) * scale) for end in ends]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words and the text of each; a shorter text that has words gives one shingle."""
    counts, owner, codes = words.counts, words.owner, words.hash
    left = words.first[1:][owner] - np.arange(len(codes))
    keep = (left >= width) | ((left == counts[owner]) & (left < width))
    out = np.zeros(len(codes), dtype=np.uint64)
    for k in range(min(width, len(codes))):
        part = codes[k:] if k else codes
        out[: len(part)] += np.where(left[: len(part)] > k, part, np.uint64(0)) * _powers(_BASE, 64)[k + 1]
    return mix(out[keep]), owner[keep]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; a null counts as empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, *names: str, limit: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows whose texts together stay under ``limit`` bytes."""
    sizes = sum(np.diff(text_bytes(batch.column(name))[1]) for name in names)
    ends = np.cumsum(sizes)
    begin = 0
    while begin < batch.num_rows:
        done = ends[begin - 1] if begin else 0
        end = min(begin + rows, max(begin + 1, int(np.searchsorted(ends, done + limit, side="right"))))
        yield batch.slice(begin, end - begin)
        begin = end
