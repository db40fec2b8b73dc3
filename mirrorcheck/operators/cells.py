"""Cell operators: time and family filters, newest versions, row assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A stored row is identified by its table and key; typed tables melted into
# cells use the key alone.
ROW = ("table_name", "row_key")


def filter_time_range(cells: DataFrame, start_time: int | None = None, end_time: int | None = None) -> DataFrame:
    """Keep versions with ``start_time <= ts < end_time``; None is unbounded.

    Apply before :func:`latest_cells`: a column whose newest version lies at
    or after the end then shows its newest version inside the range.  Both
    bounds become Parquet pushed filters.
    """
    cond = F.lit(True)
    if start_time is not None:
        cond = cond & (F.col("ts") >= F.lit(start_time))
    if end_time is not None:
        cond = cond & (F.col("ts") < F.lit(end_time))
    return cells if start_time is None and end_time is None else cells.where(cond)


def filter_families(cells: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed column families, matched exactly; None keeps all.

    An empty list is an error: it would silently select nothing.
    """
    if families is None:
        return cells
    families = list(families)
    if not families:
        raise ValueError("families: the list is empty")
    return cells.where(F.col("family").isin(families))


def latest_cells(cells: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """The newest version of every column: greatest ts, then greatest value.

    ``max(struct(ts, value))`` is an ordinary aggregate, so each task
    collapses the versions it holds before the shuffle; a hot column with
    millions of versions sends one row per task, not millions.
    """
    keys = [*row, "family", "qualifier"]
    newest = F.max(F.struct("ts", "value")).alias("_v")
    return cells.groupBy(*keys).agg(newest).select(*keys, "_v.ts", "_v.value")


def cell_struct(prefix: str = "") -> F.Column:
    """The cell as ``struct(family, qualifier, ts, value)``."""
    return F.struct(
        F.col(f"{prefix}family").alias("family"),
        F.col(f"{prefix}qualifier").alias("qualifier"),
        F.col(f"{prefix}ts").alias("ts"),
        F.col(f"{prefix}value").alias("value"),
    )


def assemble_rows(latest: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """One row per key: its newest cells ordered by family, then qualifier.

    The order (UTF-8 bytes, then unsigned bytes) defines the positions the
    verdict compares.  A row holds one cell per column, never per version,
    so its size is bounded by the row's width.
    """
    return latest.groupBy(*row).agg(
        F.sort_array(F.collect_list(cell_struct())).alias("cells")
    ).withColumn("n_cells", F.size("cells"))


def conflicting_versions(cells: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Versions (one column, one ts) that carry two or more distinct values.

    ``kept_value`` is the greatest as unsigned bytes, the one every latest
    view keeps; ``min_value`` the smallest.
    """
    keys = [*row, "family", "qualifier", "ts"]
    return (
        cells.select(*keys, "value")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.max("value").alias("kept_value"),
            F.min("value").alias("min_value"),
        )
        .where(F.col("n_values") >= 2)
    )
