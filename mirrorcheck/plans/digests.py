"""Comparing stored copies by trees of digests, so that parts that are equal are never read.

A snapshot holds the newest cells of one side in leaves, which are ranges of hashed row keys, and a
digest of every leaf.  Digests add up: that of any node above is the sum of those below it.  Two
snapshots are compared from the root down, following only branches that differ, and then only
the cells of differing leaves are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.operators.cells import ROW, latest_cells
from mirrorcheck.operators.pairs import diff_cells, pairs_from_cells
from mirrorcheck.sources.cells import CELL_COLUMNS, CELL_SCHEMA

#: Binary digits by which each level of the tree splits a range.
SPLIT_BITS = 4


def write_snapshot(cells: DataFrame, path: str, depth: int = 2) -> None:
    """Write the newest of ``cells`` and their digests to a new folder ``path``.

    There are 16 ** ``depth`` leaves.  Both sides of a comparison need the same depth; choose it so
    that a leaf is a fair amount of work for one task.
    """
    leaf = F.shiftrightunsigned(F.xxhash64(*ROW), 64 - SPLIT_BITS * depth).cast("int")
    latest_cells(cells).withColumn("leaf", leaf).repartition("leaf").write.partitionBy("leaf").parquet(f"{path}/cells")
    stored = _cells(cells.sparkSession, path)
    sums = [F.sum(F.xxhash64(F.lit(seed), *CELL_COLUMNS).cast("decimal(38,0)")).alias(name) for seed, name in ((1, "one"), (2, "two"))]
    nodes = stored.groupBy(F.col("leaf").alias("node")).agg(F.count("*").alias("cells"), *sums)
    for level in range(depth, 0, -1):
        nodes.write.parquet(f"{path}/digests/level={level}")
        below = cells.sparkSession.read.parquet(f"{path}/digests/level={level}")
        nodes = below.groupBy(F.shiftright("node", SPLIT_BITS).alias("node")).agg(*(F.sum(c).cast(kind).alias(c) for c, kind in below.dtypes[1:]))


def _cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CELL_SCHEMA}, leaf int").parquet(f"{path}/cells")


def differing_leaves(spark: SparkSession, one: str, other: str, depth: int = 2) -> list[int]:
    """The leaves in which two snapshots differ, found from the root down; at most as many as there are leaves."""
    nodes = [0]
    for level in range(1, depth + 1):
        sides = [spark.read.parquet(f"{path}/digests/level={level}").where(F.shiftright("node", SPLIT_BITS).isin(nodes)) for path in (one, other)]
        # A digest that only one side has, or that differs, is left over once.
        lone = sides[0].union(sides[1]).groupBy(*sides[0].columns).count().where("count = 1")
        nodes = sorted(r.node for r in lone.select("node").distinct().collect())
    return nodes


def diff_snapshots(spark: SparkSession, src: str, rep: str, depth: int = 2) -> DataFrame:
    """Every differing cell of each source row, as :func:`~mirrorcheck.operators.pairs.diff_cells` gives it, from differing leaves only."""
    leaves = differing_leaves(spark, src, rep, depth)
    sides = [_cells(spark, path).where(F.col("leaf").isin(leaves)).select(*CELL_COLUMNS) for path in (src, rep)]
    return diff_cells(pairs_from_cells(*sides))
