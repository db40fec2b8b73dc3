"""Pairing source rows with replica rows, and what follows from a pair.

``pair_rows`` is the distributed form of the original job's per-row remote
lookup: one left outer equi-join on the row identity.  Both sides come out of
``assemble_rows`` hash-partitioned on that identity, so the join reuses the
existing partitioning and adds no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions import compare as C
from mirrorcheck.operators.cells import ROW, assemble_rows, latest_cells

CELLS = "cells"


def pair_rows(src_rows: DataFrame, rep_rows: DataFrame, row: Sequence[str] = ROW, how: str = "left") -> DataFrame:
    """Join assembled rows: ``row..., src_cells, rep_cells``.

    ``how="left"`` keeps every source row (``rep_cells`` NULL when missing),
    as the lookup did; ``how="full"`` also keeps replica-only rows
    (``src_cells`` NULL), for two-way reconciliation.
    """
    s = src_rows.select(*row, F.col(CELLS).alias("src_cells"))
    r = rep_rows.select(*row, F.col(CELLS).alias("rep_cells"))
    return s.join(r, list(row), how)


def pairs_from_cells(src_latest: DataFrame, rep_latest: DataFrame, row: Sequence[str] = ROW, how: str = "left") -> DataFrame:
    """Assemble both sides from latest cells and pair them."""
    return pair_rows(assemble_rows(src_latest, row), assemble_rows(rep_latest, row), row, how)


def with_verdict(pairs: DataFrame) -> DataFrame:
    """Add the positional ``verdict`` (GOOD, BAD, UPDATED)."""
    return pairs.withColumn("verdict", C.verdict("src_cells", "rep_cells"))


def with_reason(classified: DataFrame) -> DataFrame:
    """Add ``reason``, ``possibly_deleted``, ``stale_columns`` and ``max_lag_ms``.

    ``classified`` holds ``src_cells``, ``rep_cells`` and ``verdict``.  The
    name-matched diff is built once per row and summarised inside a
    one-row generator: a later filter or aggregate on the summary then reads
    its output instead of having the optimizer copy the (large) diff
    expression into every place that uses one of its fields.
    """
    d = C.with_cell_diffs(classified, name="_diffs")
    stale = C.stale_columns("_diffs")
    summary = F.struct(
        C.reason("verdict", "rep_cells", "_diffs").alias("reason"),
        C.possibly_deleted("src_cells", "rep_cells").alias("possibly_deleted"),
        F.coalesce(F.size(stale), F.lit(0)).alias("stale_columns"),
        F.array_max(F.transform(stale, lambda c: c["src_ts"] - c["rep_ts"])).alias("max_lag_ms"),
    )
    return d.select(*classified.columns, F.inline(F.array(summary)))


def row_flags(pairs: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """The predicates behind the verdict, per source row; never NULL."""
    return pairs.select(
        *row,
        F.col("rep_cells").isNotNull().alias("replica_present"),
        C.rows_equal("src_cells", "rep_cells").alias("rows_equal"),
        C.has_stale_cell("src_cells", "rep_cells").alias("has_stale_cell"),
        C.possibly_deleted("src_cells", "rep_cells").alias("possibly_deleted"),
    )


def classify_rows(src_latest: DataFrame, rep_latest: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """``row..., verdict`` for every source row with a latest cell."""
    return with_verdict(pairs_from_cells(src_latest, rep_latest, row)).select(*row, "verdict")


def align_cells(pairs: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Cells side by side by position, up to the shorter row's length.

    Only rows present on both sides; ``pos`` counts from 1.
    """
    n = F.least(F.size("src_cells"), F.size("rep_cells"))
    zipped = F.arrays_zip(F.slice("src_cells", 1, n).alias("s"), F.slice("rep_cells", 1, n).alias("r"))
    exploded = pairs.where(F.col("rep_cells").isNotNull()).select(*row, F.posexplode(zipped).alias("p", "z"))
    return exploded.select(
        *row,
        (F.col("p") + 1).cast("int").alias("pos"),
        F.col("z.s.family").alias("src_family"),
        F.col("z.s.qualifier").alias("src_qualifier"),
        F.col("z.s.ts").alias("src_ts"),
        F.col("z.s.value").alias("src_value"),
        F.col("z.r.family").alias("rep_family"),
        F.col("z.r.qualifier").alias("rep_qualifier"),
        F.col("z.r.ts").alias("rep_ts"),
        F.col("z.r.value").alias("rep_value"),
        ((F.col("z.s.family") == F.col("z.r.family")) & (F.col("z.s.qualifier") == F.col("z.r.qualifier"))).alias(
            "same_column"
        ),
    )


def diff_cells(pairs: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Every non-identical column of each source row, matched by name.

    Statuses: STALE_CELL, VALUE_CONFLICT, NEWER_CELL, MISSING_CELL (every
    cell of a missing row too) and EXTRA_CELL.  Works on the paired rows, so
    it needs no shuffle beyond the pairing itself.
    """
    # explode_outer plus a NULL filter: plain explode would make the optimizer
    # add a non-empty check that evaluates the whole diff expression twice.
    d = C.with_cell_diffs(pairs, name="_d").select(*row, F.explode_outer("_d").alias("d")).where(F.col("d").isNotNull())
    return d.select(*row, "d.family", "d.qualifier", "d.src_ts", "d.rep_ts", "d.src_value", "d.rep_value", "d.status")


def row_cell_counts(latest: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Number of latest cells per row, without building the row arrays."""
    return latest.groupBy(*row).agg(F.count(F.lit(1)).cast("int").alias("n_cells"))


def row_keys(cells: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Distinct row identities of a cell set (partial dedup runs map-side)."""
    return cells.select(*row).distinct()


def missing_rows(src_latest: DataFrame, rep_cells: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Source rows the replica lacks entirely, with their latest cell count."""
    counts = row_cell_counts(src_latest, row).withColumnRenamed("n_cells", "n_src_cells")
    return counts.join(row_keys(rep_cells, row), list(row), "left_anti")


def replica_only_rows(src_cells: DataFrame, rep_cells: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Replica rows with no source cell: latest cell count and newest ts."""
    per_row = latest_cells(rep_cells, row).groupBy(*row).agg(
        F.count(F.lit(1)).cast("int").alias("n_cells"), F.max("ts").alias("max_ts")
    )
    return per_row.join(row_keys(src_cells, row), list(row), "left_anti")
