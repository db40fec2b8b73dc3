"""Vector codes against a plain version.  The vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from mirrorcheck.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks, one vector and one entry at a time."""
    kept = sorted((k, [math.floor(1024 * x) for x in v]) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, books):
            of = [nearest(x, book)[1] for x in part]
            for k in range(len(book)):
                own = [x for x, entry in zip(part, of) if entry == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(x, book) for x in part] for part, book in zip(cut, books)]
    return {key: (bytes(f[k][1] for f in found), sum(f[k][0] for f in found)) for k, (key, _) in enumerate(kept)}, books


def test_codes(spark):
    rng = random.Random(2)
    rows = [(k, [rng.choice((rng.gauss(0, 0.2), 0.25, -3.0)) for _ in range(8)]) for k in range(300)]
    rows += [(1000 + k, rows[7][1]) for k in range(50)]  # one vector in many rows
    rows += [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (2003, [1.0] * 7 + [-math.inf])]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(k, v, "x", k) for k, v in rows], "vec_id long, embedding array<double>, code string, key long").repartition(5)
    books = vector_codes.train(frame, parts=4, entries=20, rounds=3)
    got = vector_codes.encode(frame, books)
    codes, plain = plain_codes(rows, 4, 20, 3)
    assert books.entries.tolist() == plain
    assert {r.vec_id: (bytes(r.code), r.error) for r in got.collect()} == codes
    assert got.columns == ["vec_id", "key", "code", "error"]


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<float>"
    assert vector_codes.train(spark.createDataFrame([], kind)) is None
    assert vector_codes.train(spark.createDataFrame([(1, None)], kind)) is None
    one = spark.createDataFrame([(1, [0.5] * 4)] * 3, kind)  # fewer vectors than entries, all equal
    assert [tuple(r) for r in vector_codes.encode(one, vector_codes.train(one)).collect()] == [(1, bytearray(4), 0)] * 3
    with pytest.raises(ValueError, match="one length"):
        vector_codes.train(spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 8)], kind))


@pytest.mark.parametrize("width", [1, 7, 64, 5000])
def test_cells_keep_the_nearest_entry(width):
    """No width of the grid changes a result, ties included."""
    rng = np.random.default_rng(width)
    book, points = rng.integers(-60, 60, (40, 3)), rng.integers(-90, 90, (3000, 3))
    book[9] = book[30]
    cells = vector_codes.Cells(book, width)
    squares = ((points[:, None] - book) ** 2).sum(axis=2)
    for _ in range(2):  # the second time all cells are known
        entry, distance = cells.nearest(points)
        assert (entry == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()
