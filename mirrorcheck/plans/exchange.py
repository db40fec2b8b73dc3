"""Finding the versions that only one side has by exchanging no more than the difference calls for.

Each side sums up its versions in an invertible Bloom lookup table: every version is added to three
cells, as a count and two exclusive-ors.  Subtracting the other side's table cancels all versions that both
have.  What is left can be peeled off: a cell with one version names it, and taking it out of its other
cells lays open more.  The tables' size depends on the difference alone, which small tables over
ever thinner samples estimate first.
"""

from __future__ import annotations

from functools import cache, reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mirrorcheck.session import checkpointed
from mirrorcheck.sources.cells import CELL_COLUMNS
from mirrorcheck.sources.store import small

#: Versions for which a table is made, its cells in each of three rows, and the cells of an estimate's tables.
SHARE, ROW_CELLS, SAMPLE_CELLS = 1000, 600, 60
#: Samples halve in size this often.
SAMPLES = 40
#: Hashes are kept together by this many of their first bits.
RANGE_BITS = 10


@cache
def _seed(number: int) -> int:
    return xxh64_intdigest(number.to_bytes(4, "little"), 42)


def _hashed(number: int, version: int) -> int:
    """What Spark's ``xxhash64(number, version)`` gives."""
    found = xxh64_intdigest(version.to_bytes(8, "little", signed=True), _seed(number))
    return found - (found >> 63 << 64)


def lookup_table(versions: DataFrame, part: Column, row_cells: int) -> DataFrame:
    """The cells of one table for each ``part`` of the versions, which count as ``n``: ``part``, ``cell``, ``n``, ``id`` and ``proof``."""
    cells = F.array(*(F.pmod(F.xxhash64(F.lit(row), "id"), F.lit(row_cells)) + row * row_cells for row in range(3)))
    added = versions.select(part.cast("long").alias("part"), F.explode(cells).alias("cell"), "n", "id", F.xxhash64(F.lit(3), "id").alias("proof"))
    return added.groupBy("part", "cell").agg(F.sum("n").alias("n"), F.bit_xor("id").alias("id"), F.bit_xor("proof").alias("proof"))


def peel(table: pa.Table, row_cells: int) -> dict[int, int] | None:
    """The versions in a difference of tables: 1 for those of the first side, -1 for the other; None if some can't be told apart."""
    cells = {cell: [n, version, proof] for cell, n, version, proof in zip(*(table.column(c).to_pylist() for c in ("cell", "n", "id", "proof")))}
    found: dict[int, int] = {}
    queue = [*cells]
    while queue:
        n, version, proof = cells.get(queue.pop(), (0, 0, 0))
        if abs(n) != 1 or _hashed(3, version) != proof:
            continue
        found[version] = n
        for row in range(3):
            cell = _hashed(row, version) % row_cells + row * row_cells
            held = cells[cell]
            held[0], held[1], held[2] = held[0] - n, held[1] ^ version, held[2] ^ proof
            queue.append(cell)
    return None if any(any(held) for held in cells.values()) else found


def _difference(sides: list[DataFrame], part: Column, row_cells: int) -> DataFrame:
    """The first side's tables less the other's."""
    signed = [side.select("id", F.lit(sign).alias("n")) for side, sign in zip(sides, (1, -1))]
    return lookup_table(signed[0].union(signed[1]), part, row_cells)


def _part(parts: int) -> Column:
    """Which of ``parts`` equal ranges of hashes a version is in."""
    return F.shiftrightunsigned(F.shiftrightunsigned("id", 32) * parts, 32)


def estimate_difference(sides: list[DataFrame]) -> int:
    """About how many versions only one of two sides has.

    One table of fixed size for each sample: half of all versions, a quarter and so on.  The
    thinnest are peeled first, as far as it goes.
    """
    bits = F.col("id").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << SAMPLES))
    sample = F.bit_count(bits.bitwiseAND(-bits) - 1)
    tables = _difference(sides, sample, SAMPLE_CELLS).toArrow()
    total = 0
    for number in reversed(range(SAMPLES + 1)):
        found = peel(tables.filter(pa.compute.equal(tables.column("part"), number)), SAMPLE_CELLS)
        if found is None:
            return max(total, SAMPLE_CELLS) << number + 1
        total += len(found)
    return total


def exchange_versions(src: DataFrame, rep: DataFrame, expected: int | None = None) -> DataFrame:
    """The stored versions that only one side has, with ``side`` ('source' or 'replica'); repeated rows are one version.

    Equal to comparing all versions, but for a hash collision of 64 bits.  ``expected`` is the number of
    differences to start with, by default an estimate.  A table that can't be peeled is made anew as two.

    Hashes are kept by range, so that each task adds up whole tables and passes on no more than those.
    """
    cells = [side.select(*CELL_COLUMNS, F.xxhash64(F.lit(4), *CELL_COLUMNS).alias("id")) for side in (src, rep)]
    sides = [checkpointed(side.select("id").distinct().repartition(F.shiftrightunsigned("id", 64 - RANGE_BITS))) for side in cells]
    parts = max(1, ceil((estimate_difference(sides) if expected is None else expected) / SHARE))

    def decode(table: pa.Table) -> pa.Table:
        found = peel(table, ROW_CELLS)
        rows = {None: 0} if found is None else found
        part = pa.array([table.column("part")[0].as_py()] * len(rows), pa.int64())
        return pa.Table.from_arrays([part, pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.int64())], ["part", "id", "sign"])

    peeled, left = [], sides
    while True:
        found = checkpointed(_difference(left, _part(parts), ROW_CELLS).groupBy("part").applyInArrow(decode, "part long, id long, sign long"))
        peeled.append(found.where("id IS NOT NULL"))
        again = found.where("id IS NULL").select("part")
        if again.isEmpty():
            break
        left = [side.join(small(again), _part(parts) == F.col("part"), "left_semi") for side in left]
        parts *= 2
    found = reduce(DataFrame.union, peeled)
    # Only versions that differ are told apart by all their columns.
    named = [side.join(small(found.where(F.col("sign") == sign).select("id")), "id", "left_semi").distinct() for side, sign in zip(cells, (1, -1))]
    return named[0].select(*CELL_COLUMNS, F.lit("source").alias("side")).union(named[1].select(*CELL_COLUMNS, F.lit("replica")))
