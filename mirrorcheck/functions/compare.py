"""Column expressions comparing a source row with its replica row.

A row is an array of ``struct(family, qualifier, ts, value)`` sorted by
column.  The replica row is NULL when the replica has no such key.

Two views of a difference exist side by side:

* the **verdict** compares cells by *position*, as the original verification
  job did: GOOD when the arrays are identical, UPDATED when the replica row is
  missing, BAD when at some position both rows hold the same column and the
  source timestamp is greater, UPDATED otherwise;
* the **reason** and the per-cell diffs match cells by *column name*, which
  shows what the positional verdict hides (a dropped column shifts every
  later position).

All expressions stay in the JVM (higher-order functions, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, UPDATED = "GOOD", "BAD", "UPDATED"
VERDICTS = (GOOD, BAD, UPDATED)

# Name-matched reasons, in the order in which they win.
IDENTICAL = "IDENTICAL"
MISSING_ROW = "MISSING_ROW"
STALE_CELL = "STALE_CELL"
VALUE_CONFLICT = "VALUE_CONFLICT"
MISSING_CELL = "MISSING_CELL"
NEWER_CELL = "NEWER_CELL"
EXTRA_CELL = "EXTRA_CELL"
REASONS = (IDENTICAL, MISSING_ROW, STALE_CELL, VALUE_CONFLICT, MISSING_CELL, NEWER_CELL, EXTRA_CELL)
# Per-cell statuses of a diff, in the order in which they decide a reason.
CELL_STATUSES = (STALE_CELL, VALUE_CONFLICT, MISSING_CELL, NEWER_CELL, EXTRA_CELL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_equal(src: Column | str, rep: Column | str) -> Column:
    """Both rows hold the same cells at the same positions; never NULL."""
    return F.coalesce(_col(src) == _col(rep), F.lit(False))


def has_stale_cell(src: Column | str, rep: Column | str) -> Column:
    """At some position both rows hold the same column, the source newer.

    Values are ignored and columns at other positions are not matched by
    name.  False when the replica row is missing; never NULL.
    """
    stale = F.zip_with(
        _col(src),
        _col(rep),
        lambda s, r: (s["family"] == r["family"]) & (s["qualifier"] == r["qualifier"]) & (s["ts"] > r["ts"]),
    )
    return F.coalesce(F.exists(stale, lambda x: F.coalesce(x, F.lit(False))), F.lit(False))


def possibly_deleted(src: Column | str, rep: Column | str) -> Column:
    """The replica row exists and has fewer cells (reported, never decisive)."""
    return _col(rep).isNotNull() & F.coalesce(F.size(_col(src)) > F.size(_col(rep)), F.lit(False))


def verdict(src: Column | str, rep: Column | str) -> Column:
    """GOOD, BAD or UPDATED by positional comparison."""
    return (
        F.when(rows_equal(src, rep), GOOD)
        .when(_col(rep).isNull(), UPDATED)
        .when(has_stale_cell(src, rep), BAD)
        .otherwise(UPDATED)
    )


def merged_cells(src: Column | str, rep: Column | str) -> Column:
    """Both rows' cells tagged with their side (0 source, 1 replica), sorted.

    A column present on both sides sits in two neighbouring slots, source
    first.  Materialise it as a column before :func:`cell_diffs`.
    """
    src, rep = _col(src), _col(rep)

    def tag(side: int):
        return lambda c: F.struct(
            c["family"].alias("family"),
            c["qualifier"].alias("qualifier"),
            F.lit(side).alias("side"),
            c["ts"].alias("ts"),
            c["value"].alias("value"),
        )

    no_cells = F.filter(src, lambda c: F.lit(False))
    return F.sort_array(F.concat(F.transform(src, tag(0)), F.transform(F.coalesce(rep, no_cells), tag(1))))


def cell_diffs(merged: Column | str) -> Column:
    """Name-matched differences of two rows, from :func:`merged_cells`.

    Each element is ``struct(family, qualifier, src_ts, rep_ts, src_value,
    rep_value, status)`` for a column that is not identical on both sides.
    Every slot is compared with its neighbours only, so after the one sort
    the pass is linear instead of comparing every pair of cells.
    """
    merged = _col(merged)

    def step(x: Column, i: Column) -> Column:
        nxt = F.get(merged, i + 1)
        prv = F.get(merged, i - 1)
        same_next = F.coalesce((nxt["family"] == x["family"]) & (nxt["qualifier"] == x["qualifier"]), F.lit(False))
        same_prev = F.coalesce((prv["family"] == x["family"]) & (prv["qualifier"] == x["qualifier"]), F.lit(False))
        is_src = x["side"] == 0
        status = F.when(
            is_src,
            F.when(
                same_next,
                F.when(nxt["ts"] < x["ts"], STALE_CELL)
                .when(nxt["ts"] > x["ts"], NEWER_CELL)
                .when(nxt["value"] != x["value"], VALUE_CONFLICT),
            ).otherwise(MISSING_CELL),
        ).when(~same_prev, EXTRA_CELL)
        return F.struct(
            x["family"].alias("family"),
            x["qualifier"].alias("qualifier"),
            F.when(is_src, x["ts"]).alias("src_ts"),
            F.when(is_src & same_next, nxt["ts"]).when(~is_src, x["ts"]).alias("rep_ts"),
            F.when(is_src, x["value"]).alias("src_value"),
            F.when(is_src & same_next, nxt["value"]).when(~is_src, x["value"]).alias("rep_value"),
            status.alias("status"),
        )

    return F.filter(F.transform(merged, step), lambda d: d["status"].isNotNull())


def with_cell_diffs(df: DataFrame, src: str = "src_cells", rep: str = "rep_cells", name: str = "diffs") -> DataFrame:
    """Add the name-matched diff array of two row columns as ``name``.

    The sorted merge is computed once in its own projection, then scanned.  Equal
    rows, usually most of them, skip both and have a NULL diff.
    """
    merged = F.when(~rows_equal(src, rep), merged_cells(src, rep))
    return df.withColumn("_merged", merged).withColumn(name, cell_diffs("_merged")).drop("_merged")


def has_status(diffs: Column | str, status: str) -> Column:
    """Some diff element has the given status."""
    return F.coalesce(F.exists(_col(diffs), lambda d: d["status"] == status), F.lit(False))


def reason(verdict_col: Column | str, rep: Column | str, diffs: Column | str) -> Column:
    """The first name-matched reason that applies (see ``REASONS``)."""
    expr = F.when(_col(verdict_col) == GOOD, IDENTICAL).when(_col(rep).isNull(), MISSING_ROW)
    for s in CELL_STATUSES:
        expr = expr.when(has_status(diffs, s), s)
    return expr


def stale_columns(diffs: Column | str) -> Column:
    """Name-matched columns whose replica version is older."""
    return F.filter(_col(diffs), lambda d: d["status"] == STALE_CELL)
