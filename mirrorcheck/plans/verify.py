"""End-to-end verification of a table (or all tables) against a replica.

Shape of the plan, per side: scan with pushed filters -> newest version per
column (partial aggregation, shuffle 1) -> one array per row (shuffle 2).
The two sides are then joined on the row identity without a further
shuffle, and verdict, reason and counts are projections and partial
aggregates of that join.  Skew of a hot row (millions of versions) is
absorbed by the map-side partial aggregation of shuffle 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.functions import compare as C
from mirrorcheck.operators.cells import ROW, filter_families, filter_time_range, latest_cells
from mirrorcheck.operators.counts import fill_groups, verdict_count_aggs
from mirrorcheck.operators.pairs import pairs_from_cells, with_reason, with_verdict
from mirrorcheck.sources.cells import scan_cells


def scoped(cells: DataFrame, start_time: int | None, end_time: int | None, families: Sequence[str] | None) -> DataFrame:
    """Time range first, then families (the order the store applies them)."""
    return filter_families(filter_time_range(cells, start_time, end_time), families)


def verify_pairs(
    src_cells: DataFrame,
    rep_cells: DataFrame,
    *,
    start_time: int | None = None,
    end_time: int | None = None,
    families: Sequence[str] | None = None,
    scope_replica: bool = False,
    row: Sequence[str] = ROW,
    how: str = "left",
) -> DataFrame:
    """Paired rows after the job's options, with ``verdict``.

    The source is filtered by time range and families before its newest
    versions are taken.  The replica is filtered the same way only with
    ``scope_replica``: the original job looked up whole current replica rows,
    so a filter alone could turn identical rows into UPDATED.
    """
    src = scoped(src_cells, start_time, end_time, families)
    rep = scoped(rep_cells, start_time, end_time, families) if scope_replica else rep_cells
    pairs = pairs_from_cells(latest_cells(src, row), latest_cells(rep, row), row, how)
    return with_verdict(pairs)


def verify_table(
    src_cells: DataFrame,
    rep_cells: DataFrame,
    *,
    start_time: int | None = None,
    end_time: int | None = None,
    families: Sequence[str] | None = None,
    scope_replica: bool = False,
    row: Sequence[str] = ROW,
    keep_cells: bool = False,
) -> DataFrame:
    """Verdict, name-matched reason and ``possibly_deleted`` per source row.

    ``src_cells`` and ``rep_cells`` are valid cells of one replica (see
    ``sources.cells``).  Keys only on the replica never appear.
    """
    classified = with_reason(
        verify_pairs(
            src_cells,
            rep_cells,
            start_time=start_time,
            end_time=end_time,
            families=families,
            scope_replica=scope_replica,
            row=row,
        )
    )
    cols = [*row, "verdict", "reason", "possibly_deleted"]
    return classified.select(*cols, "src_cells", "rep_cells") if keep_cells else classified.select(*cols)


def reconcile_counts(src_cells: DataFrame, rep_cells: DataFrame, row: Sequence[str] = ROW, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Two-way row counts and verdict counts from one full outer pairing.

    Columns: source_rows, replica_rows, good_rows, bad_rows, updated_rows,
    missing_rows, replica_only_rows, equal, differ.
    """
    pairs = verify_pairs(src_cells, rep_cells, row=row, how="full")
    s, r = F.col("src_cells").isNotNull(), F.col("rep_cells").isNotNull()
    v = F.col("verdict")
    return pairs.groupBy(*by).agg(
        F.count_if(s).alias("source_rows"),
        F.count_if(r).alias("replica_rows"),
        F.count_if(s & (v == C.GOOD)).alias("good_rows"),
        F.count_if(s & (v == C.BAD)).alias("bad_rows"),
        F.count_if(s & (v == C.UPDATED)).alias("updated_rows"),
        F.count_if(s & ~r).alias("missing_rows"),
        F.count_if(~s & r).alias("replica_only_rows"),
        F.count_if(s & r & (v == C.GOOD)).alias("equal"),
        F.count_if(s & r & (v != C.GOOD)).alias("differ"),
    )


def verify_all_tables(src_cells: DataFrame, rep_cells: DataFrame, tables: DataFrame) -> DataFrame:
    """Cutover check of every catalog table in one job, zeros for empty ones."""
    counts = reconcile_counts(src_cells, rep_cells)
    cols = ["source_rows", "replica_rows", "good_rows", "bad_rows", "updated_rows", "missing_rows", "replica_only_rows"]
    return fill_groups(tables, counts.select("table_name", *cols), ["table_name"], cols)


def verify_named_tables(spark: SparkSession, source: str, replica: str, tables: Sequence[str]) -> DataFrame:
    """Verify tables against those of the same names elsewhere: verdict counts and missing rows, zeros for empty tables.

    ``source`` and ``replica`` are databases or folders, each in any format.  A table that either
    lacks is an error.
    """
    counts = []
    for table in tables:
        pairs = verify_pairs(scan_cells(spark, source, table), scan_cells(spark, replica, table))
        missing = F.count_if(F.col("rep_cells").isNull()).alias("missing_rows")
        counts.append(pairs.agg(*verdict_count_aggs(), missing).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
