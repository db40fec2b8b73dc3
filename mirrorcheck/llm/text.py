"""Helpers to work on whole columns of text as bytes inside Spark tasks.

An Arrow string column is one buffer of UTF-8 bytes with offsets.  The helpers
find and hash the words of all its documents at once, in slices small enough
to bound a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text worked on at once; a longer document is a slice of its own.
SLICE_BYTES = 2_000_000

#: The white space that separates words: space, tab, line ends, \v and \f.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def column(df: DataFrame, name: str, kind: str) -> F.Column:
    """``df``'s column ``name`` as ``kind``, or nulls where there is none."""
    return (df[name] if name in df.columns else F.lit(None)).cast(kind).alias(name)


def slices(batch: pa.RecordBatch | pa.Table, name: str = "text", limit: int = SLICE_BYTES, most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Up to ``most`` consecutive rows at a time, the bytes of their texts and the offsets (nulls are empty)."""
    text = pc.fill_null(batch.column(name), "").cast(pa.large_string())
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    if not len(text):
        return
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = min(first + most, max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of ``inside`` bytes, never across documents, and the number of runs in each document."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, np.uint64))))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes anywhere."""
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of all spans, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of ``values`` along its last axis over consecutive groups of ``counts`` (0 for empty groups)."""
    out = np.zeros((*values.shape[:-1], len(counts)), values.dtype)
    full = counts > 0
    if full.any():
        out[..., full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=-1)
    return out


class Memo:
    """Numbers known keys (64-bit hashes) in the order they came, as sorted runs that at least halve in length."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        numbers = np.full(len(keys), -1)
        for known, number in self.runs:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            numbers = np.where(known[at] == keys, number[at], numbers)
        return numbers

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Number new distinct keys, which ascend."""
        numbers = self.size + np.arange(len(keys))
        self.size += len(keys)
        self.runs.append((keys, numbers.astype(np.int32)))
        while len(self.runs) > 1 and len(self.runs[-1][0]) * 2 > len(self.runs[-2][0]):
            merged, number = (np.concatenate(x) for x in zip(*(self.runs.pop() for _ in range(2))))
            order = np.argsort(merged)
            self.runs.append((merged[order], number[order]))
        return numbers
