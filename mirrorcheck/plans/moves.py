"""Rows that a copy holds under another key, for example after its salt or key format changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.operators.cells import ROW, assemble_rows, latest_cells
from mirrorcheck.operators.order import with_running_total
from mirrorcheck.operators.pairs import row_keys
from mirrorcheck.session import checkpointed

CONTENTS = ["table_name", "digest", "before"]
CELL = ["family", "qualifier", "ts", "value"]


def moved_rows(src: DataFrame, rep: DataFrame) -> DataFrame:
    """Pair source rows that the replica lacks with replica rows that the source lacks, by their newest cells.

    First, rows with equal cells are paired one to one; where several rows have the same cells, the smallest
    keys of both sides belong together, and so on.  The others are paired if more than half of the
    cells of each row are shared, counting only cells that one such row on each side holds.  A row can
    share more than half of its cells with one other only, so these pairs are one to one as well, and a
    cell that many rows hold makes no pairs.
    """
    sides = []
    for side, cells, others in (("source", src, rep), ("replica", rep, src)):
        lone = assemble_rows(latest_cells(cells)).join(row_keys(others), list(ROW), "left_anti")
        sides.append(lone.withColumn("side", F.lit(side)))
    digest = F.sha2(F.to_json(F.struct("table_name", "cells")), 256)
    rows = sides[0].union(sides[1]).withColumn("digest", digest).withColumn("group", F.concat("side", "digest")).withColumn("one", F.lit(1))
    placed = with_running_total(rows, "group", ["row_key"], "one")
    named = [
        placed.where(F.col("side") == side).select(*CONTENTS, *(F.col(c).alias(f"{side}_{c}") for c in ("row_key", "cells", "n_cells")))
        for side in ("source", "replica")
    ]
    both = checkpointed(named[0].join(named[1], CONTENTS, "full"))
    keys = ["table_name", F.col("source_row_key").alias("source_key"), F.col("replica_row_key").alias("replica_key")]
    sizes = ["source_n_cells", "replica_n_cells"]
    equal = both.where("source_n_cells = replica_n_cells").select(*keys, F.col("source_n_cells").cast("bigint").alias("shared_cells"), *sizes)
    rest = both.where("source_n_cells IS NULL OR replica_n_cells IS NULL")
    held = rest.select(*keys, *sizes, F.inline(F.coalesce("source_cells", "replica_cells")))
    once = held.groupBy("table_name", *CELL).agg(
        *(F.count(c).alias(f"n_{c}") for c in ("source_key", "replica_key")), *(F.max(c).alias(c) for c in ("source_key", "replica_key", *sizes))
    ).where("n_source_key = 1 AND n_replica_key = 1")
    alike = once.groupBy("table_name", "source_key", "replica_key").agg(F.count(F.lit(1)).alias("shared_cells"), *(F.max(c).alias(c) for c in sizes))
    return equal.unionByName(alike.where("2 * shared_cells > greatest(source_n_cells, replica_n_cells)"))
