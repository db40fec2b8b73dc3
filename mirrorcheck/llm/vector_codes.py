"""Compact codes for vectors by product quantisation, with memoised grid cells.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in the codebook
of its position.  Space is a grid of cells.  For each cell that occurs, the entries are kept
that can be nearest to a point in it: an entry drops out if even its least distance to the cell's
box is over the greatest distance of another entry.  Points of a known cell are then measured
against the kept entries only.  All arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.llm.text import mix, sums
from mirrorcheck.session import checkpointed
from mirrorcheck.sources.store import read_table, small

#: Components are counted in steps of one 1024th.
SCALE = 1024
#: Greatest size of a component, so that squared distances stay whole numbers of 64 bits.
LARGEST = 1 << 18
#: Width of a grid cell in steps.
CELL = 32
#: Cells that a task keeps, and points measured at once; both bound its memory.
KNOWN_CELLS, BLOCK = 100_000, 2_000


class Cells:
    """The nearest entries of one codebook, by grid cell."""

    def __init__(self, book: np.ndarray, width: int = CELL):
        self.book, self.width = book, width
        self.keys, self.kept = np.zeros(0, np.uint64), np.zeros((0, len(book)), bool)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries aren't dominated across its box."""
        size, tables = len(self.book), []
        for axis, entry in zip(cells.T, self.book.T):
            places, which = np.unique(axis, return_inverse=True)
            below = places[:, None] * self.width - entry
            above = -below - self.width + 1
            sides = np.concatenate((np.maximum(0, np.maximum(below, above)), np.maximum(-below, -above)), axis=1)
            tables.append((sides**2, which))
        kept = np.empty((len(cells), size), bool)
        for a in range(0, len(cells), 128):
            reach = sum(squares[which[a : a + 128]] for squares, which in tables)
            kept[a : a + 128] = reach[:, :size] <= reach[:, size:].min(axis=1, keepdims=True)
        return kept

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, the first of equals."""
        found = [self._nearest(points[a : a + BLOCK]) for a in range(0, len(points), BLOCK)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = points // self.width
        key = np.zeros(len(points), np.uint64)
        for axis in cells.T:
            key = mix(key * np.uint64(3) + axis.view(np.uint64))
        keys, where, which = np.unique(key, return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) + len(keys) > KNOWN_CELLS:
                self.keys, self.kept, new = self.keys[:0], self.kept[:0], np.ones(len(keys), bool)
            joined = np.concatenate((self.keys, keys[new]))
            order = np.argsort(joined)
            self.keys, self.kept = joined[order], np.concatenate((self.kept, self.candidates(cells[where[new]])))[order]
        row, entry = np.nonzero(self.kept[np.searchsorted(self.keys, keys)[which]])
        distance = np.zeros(len(row), np.int64)
        for axis, place in zip(points.T, self.book.T):
            distance += (axis[row] - place[entry]) ** 2
        size = np.bincount(row, minlength=len(points))
        first = np.cumsum(size) - size
        best = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == best[row])
        hits = hits[np.searchsorted(row[hits], np.arange(len(points)))]
        return entry[hits], best


@dataclass
class Codebooks:
    """Integer entries by part, entry and position in the part."""

    entries: np.ndarray

    def digest(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Key and components of the rows whose vector has only finite components."""
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"), *(F.col(c).alias(f"own {c}") for c in vectors.columns if c not in (key, vector)))
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Whole numbers by part, vector and position in the part."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(np.floor(flat * SCALE).astype(np.int64).reshape(len(batch), parts, -1).transpose(1, 0, 2))


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of up to 256 ``entries`` for each of ``parts`` equal parts, fitted on all usable vectors.

    They start as the parts of the vectors with the smallest keys.  Every round assigns all parts to
    their nearest entry and moves each entry that is used to the mean of its parts, rounded down.  Only the
    sums for each entry leave the tasks.  None if no vector is usable; vectors must be of one
    length that ``parts`` divides, with components of at most 2^18.
    """
    rows = _usable(vectors, key, vector).select("key", "vector")
    size = F.size("vector")
    shape = rows.agg(F.min(size).alias("low"), F.max(size).alias("high"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    if shape.low is None:
        return None
    if shape.low != shape.high or shape.low == 0 or shape.low % parts or shape.largest > LARGEST:
        raise ValueError(f"vectors must have one length that {parts} divides and components up to {LARGEST}")
    first = rows.orderBy("key", "vector").limit(entries).toArrow().combine_chunks().to_batches()[0]
    books = _points(first, parts)
    length = books.shape[2]
    fields = [f"sum{k}" for k in range(length)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book) for book in books]
        total, used = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, points in enumerate(_points(batch, parts)):
                entry, _ = cells[part].nearest(points)
                order = np.argsort(entry, kind="stable")
                count = np.bincount(entry, minlength=len(used[part]))
                total[part] += sums(points[order].T, count).T
                used[part] += count
        at = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(used[at]), *map(pa.array, total[at].T.copy())], ["part", "entry", "n", *fields])

    for _ in range(rounds):
        moved = rows.mapInArrow(tally, f"part long, entry long, n long, {', '.join(f'{c} long' for c in fields)}")
        found = moved.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("n", *fields))).toArrow()
        part, entry, count, *total = (found.column(c).to_numpy() for c in ("part", "entry", "n", *fields))
        books = books.copy()
        books[part, entry] = np.stack(total, axis=1) // count[:, None]
    return Codebooks(books)


def encode(vectors: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, the other columns, ``code`` (a byte for each part) and ``error``, the squared distance in steps, of every usable vector.

    Rows without a vector, or with null or non-finite components, are left out.  Repeated rows are kept.
    Other columns named ``code`` or ``error`` are replaced.
    """
    rows = _usable(vectors, key, vector)
    kinds = dict(rows.dtypes)
    own = [c for c in rows.columns if c.startswith("own ") and c not in ("own code", "own error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book) for book in books.entries]
        for batch in batches:
            found = [x.nearest(points) for x, points in zip(cells, _points(batch, len(cells)))]
            codes = np.stack([entry.astype(np.uint8) for entry, _ in found], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(batch.column(c) for c in own), pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(sum(error for _, error in found))], ["key", *own, "code", "error"])

    out = rows.select("key", "vector", *own).mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in ("key", *own)) + ", code binary, error long")
    return out.select(F.col("key").alias(key), *(F.col(c).alias(c[4:]) for c in own), "code", "error")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = train(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codes = checkpointed(encode(vectors, books))
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(small(labels), F.col("label").eqNullSafe(F.col("same")), "left")
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
