"""Fingerprints of documents from their most improbable features.

Every window of bytes is ranked by entropy: the more varied its bytes, the less
likely it turns up in an unrelated text.  Windows that lead many neighbourhoods are
features.  They go, in order, into a chain of Bloom filters; two fingerprints
are alike as far as their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.llm.text import mix, slices

#: Bytes of a window, windows of a neighbourhood, and how many neighbourhoods a feature leads.
WINDOW, NEAR, LEADS = 16, 32, 4
#: Bits of a filter, bits that a feature sets, and features of a filter before the next begins.
BITS, SETS, FULL = 2048, 5, 128

_GAP = WINDOW + NEAR
_CHUNK = 1 << 16
_COUNT = np.arange(WINDOW + 1)
#: What one more byte adds to count * log2(count), in steps of 2**-10.
_STEP = np.diff(np.round(_COUNT * np.log2(np.maximum(_COUNT, 1)) * 1024)).astype(np.int32)


def _sameness(data: np.ndarray) -> np.ndarray:
    """For the window that starts at each byte, the sum of count * log2(count) over its byte values.

    The smaller it is, the higher is the window's entropy.  ``data`` begins with a gap of zeros.
    """
    back, ahead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for at in range(0, len(data), _CHUNK):  # pieces that stay in the processor's cache
        end = min(at + _CHUNK, len(data))
        for k in range(1, WINDOW):
            first = max(at, k)
            same = (data[first:end] == data[first - k : end - k]).view(np.uint8)
            back[first:end] += same
            ahead[first - k : end - k] += same
    change = _STEP[back]
    change[WINDOW:] -= _STEP[ahead[:-WINDOW]]
    change[:WINDOW] = 0
    total = np.cumsum(change, dtype=np.int64) + int(_STEP.sum())
    return np.concatenate((total[WINDOW - 1 :], np.full(WINDOW - 1, total[-1])))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of all documents, in order, and the document of each."""
    sizes = np.diff(offsets)
    docs = len(sizes)
    begins = offsets[:-1] + _GAP * np.arange(1, docs + 1)  # gaps keep neighbourhoods within a document
    spread = np.zeros(offsets[-1] + _GAP * (docs + 2), np.uint8)
    spread[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
    windows = np.where(sizes > 0, np.maximum(1, sizes - WINDOW + 1), 0)  # a shorter text is one window
    edge = np.zeros(len(spread) + 1, np.int8)
    np.add.at(edge, begins, 1)
    np.add.at(edge, begins + windows, -1)
    valid = np.cumsum(edge[:-1], dtype=np.int8) > 0
    place = np.arange(len(spread))
    lead = np.where(valid, _sameness(spread) << 32 | place, np.iinfo(np.int64).max)
    reach = 1
    while reach < NEAR:  # the first of the lowest among 2, 4, 8, ... windows
        lead = np.minimum(lead[:-reach], lead[reach:])
        reach *= 2
    lead = lead[lead != np.iinfo(np.int64).max] & 0xFFFFFFFF
    picked = np.flatnonzero(np.bincount(lead, minlength=1) >= LEADS)
    words = np.lib.stride_tricks.sliding_window_view(spread, WINDOW)[picked].copy().view(np.uint64)
    hashes = np.full(len(picked), WINDOW, np.uint64)
    for k in range(words.shape[1]):
        hashes = mix(hashes ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(hashes), np.searchsorted(begins, picked, "right") - 1


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each document: its filters in base 64, empty for an empty text."""
    docs = len(offsets) - 1
    hashes, doc = _features(data, offsets)
    counts = np.bincount(doc, minlength=docs)
    filters = -(-counts // FULL)
    first = np.cumsum(filters) - filters
    order = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (first[doc] + order // FULL) * BITS
    bits = np.zeros(filters.sum() * BITS, bool)
    for k in range(SETS):
        bits[at + (hashes >> np.uint64(11 * k) & np.uint64(BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).tobytes()
    size = BITS // 8
    return [base64.b64encode(packed[a * size : (a + n) * size]).decode() for a, n in zip(first.tolist(), filters.tolist())]


def likeness(one: str, other: str) -> float:
    """How far two fingerprints overlap, from 0 (no more than by chance) to 1.

    Each filter of the shorter chain is held against the best filter of the
    other; filters with more bits weigh more.  Two empty fingerprints are alike.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, BITS // 64) for x in sorted((one, other), key=lambda x: (len(x), x)))
    if not len(a):
        return 0.0
    set_a, set_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for k, row in enumerate(a):
        chance, most = set_a[k] * set_b / BITS, np.minimum(set_a[k], set_b)
        both = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        best[k] = ((both - chance) / np.maximum(most - chance, 1e-9)).max()
    return float(np.clip((best * set_a).sum() / set_a.sum(), 0, 1))


def fingerprint(df: DataFrame, texts: dict[str, str], likenesses: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Fingerprint whole text columns and compare them within each row.

    ``texts`` maps new fingerprint columns to text columns, and ``likenesses``
    new columns to pairs of those fingerprints.  A null text counts as
    empty, and an empty text has an empty fingerprint.  Equal texts have equal
    fingerprints everywhere.  All other columns and rows are kept; a new column
    replaces one of the same name.
    """
    pairs = likenesses or {}
    new = {**dict.fromkeys(texts, "string"), **dict.fromkeys(pairs, "double")}
    kept = [c for c in df.columns if c not in new and c not in texts.values()]
    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*((c, k) for c, k in df.dtypes if c in kept), *new.items()])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [] for name in new}
            for name, text in texts.items():
                for _, data, offsets in slices(batch, text):
                    found[name] += fingerprints(data, offsets)
            for name, (a, b) in pairs.items():
                found[name] = list(map(likeness, found[a], found[b]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(v, pa.string() if new[c] == "string" else pa.float64()) for c, v in found.items())], [*kept, *new])

    return df.select(*kept, *(F.col(c).cast("string").alias(c) for c in dict.fromkeys(texts.values()))).mapInArrow(compute, schema)
