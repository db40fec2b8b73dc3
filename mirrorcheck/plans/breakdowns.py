"""Verification broken down by time window, family, key prefix and peer.

Each breakdown tags cells with their group *before* the newest version is
taken, and adds the group to the row identity.  A cell belongs to exactly one
window or family, so nothing is duplicated: the whole breakdown costs one
verification, not one per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions import compare as C
from mirrorcheck.functions.keys import key_in_range, key_prefix
from mirrorcheck.operators.cells import ROW, assemble_rows, latest_cells
from mirrorcheck.operators.counts import count_rows, fill_groups, verdict_count_aggs
from mirrorcheck.operators.pairs import pairs_from_cells, with_verdict
from mirrorcheck.sources.store import small

COUNTS = ("good_rows", "bad_rows", "updated_rows")


def zero():
    """A BIGINT 0 literal (built when used, once a session exists)."""
    return F.lit(0).cast("bigint")


def grouped_verdicts(src: DataFrame, rep: DataFrame, group: Sequence[str]) -> DataFrame:
    """Verdict per (group, row) with both sides restricted to the group."""
    row = (*group, *ROW)
    return with_verdict(pairs_from_cells(latest_cells(src, row), latest_cells(rep, row), row))


def source_tables(src: DataFrame) -> DataFrame:
    """Tables with at least one source cell."""
    return src.select("table_name").distinct()


def hourly_verdict_counts(src: DataFrame, rep: DataFrame, first_ms: int, windows: int, width_ms: int = 3_600_000) -> DataFrame:
    """Verdict counts per table and window, both sides cut to the window.

    Windows are ``[first + k * width, first + (k + 1) * width)`` for
    ``k < windows``; cells outside all of them are dropped by a pushed
    filter.  Every (table, window) pair appears, zeros included.
    """
    end = first_ms + windows * width_ms

    def tag(cells: DataFrame) -> DataFrame:
        cut = cells.where((F.col("ts") >= first_ms) & (F.col("ts") < end))
        start = F.lit(first_ms) + F.floor((F.col("ts") - F.lit(first_ms)) / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)
        return cut.withColumn("window_start", start)

    counts = grouped_verdicts(tag(src), tag(rep), ["window_start"]).groupBy("table_name", "window_start").agg(
        *verdict_count_aggs()
    )
    grid = source_tables(src).select(
        "table_name",
        F.explode(F.sequence(F.lit(first_ms), F.lit(end - width_ms), F.lit(width_ms))).alias("window_start"),
    )
    return fill_groups(grid, counts, ["table_name", "window_start"], COUNTS)


def family_verdict_counts(src: DataFrame, rep: DataFrame, catalog: DataFrame) -> DataFrame:
    """Verdict counts per catalog (table, family), both sides cut to it."""
    counts = grouped_verdicts(src, rep, ["family"]).groupBy("table_name", "family").agg(*verdict_count_aggs())
    grid = catalog.select("table_name", "family").distinct()
    return fill_groups(grid, counts, ["table_name", "family"], COUNTS)


def prefix_verdict_counts(classified: DataFrame, n: int = 2) -> DataFrame:
    """Verdict counts per table and key prefix (salt or region bucket)."""
    return classified.withColumn("prefix", key_prefix("row_key", n)).groupBy("table_name", "prefix").agg(
        *verdict_count_aggs()
    )


def peer_grid(tables: DataFrame, peers: DataFrame) -> DataFrame:
    """Every table beside every registered peer, which is the shape of the per-peer reports."""
    return tables.crossJoin(small(peers.select("peer_id").distinct()))


def peer_verdict_counts(src: DataFrame, rep_all: DataFrame, peers: DataFrame) -> DataFrame:
    """Verdict counts per source table and registered peer.

    Each source row meets the replica rows of all peers at once, in one join.  A row a
    peer lacks is UPDATED, so that count is the table's rows minus the good
    and bad ones.  A peer with no cells still gets a row per table.
    """
    peer_row = ("peer_id", *ROW)
    src_rows = assemble_rows(latest_cells(src)).select(*ROW, F.col("cells").alias("src_cells"))
    rep_rows = assemble_rows(latest_cells(rep_all, peer_row), peer_row).groupBy(*ROW).agg(F.collect_list(F.struct("peer_id", "cells")).alias("peers"))
    verdicts = F.transform(F.coalesce("peers", F.array()), lambda p: F.struct(p["peer_id"].alias("peer_id"), C.verdict(F.col("src_cells"), p["cells"]).alias("verdict")))
    # The entry without a peer counts the row itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("peer_id"), F.lit(None).cast("string").alias("verdict")))
    rows = src_rows.join(rep_rows, list(ROW), "left").select("table_name", F.inline(F.concat(whole, verdicts)))
    counts = rows.groupBy("table_name", "peer_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") == C.GOOD).alias("good"), F.count_if(F.col("verdict") == C.BAD).alias("bad"))
    tables = counts.groupBy("table_name").agg(
        F.max(F.when(F.col("peer_id").isNull(), F.col("n"))).alias("n"),
        F.map_from_entries(F.collect_list(F.when(F.col("peer_id").isNotNull(), F.struct("peer_id", F.struct("good", "bad"))))).alias("found"),
    )
    found = F.try_element_at("found", F.col("peer_id"))
    good, bad = F.coalesce(found["good"], zero()), F.coalesce(found["bad"], zero())
    return peer_grid(tables, peers).select("table_name", "peer_id", good.alias("good_rows"), bad.alias("bad_rows"), (F.col("n") - good - bad).alias("updated_rows"))


def verify_key_range(src: DataFrame, rep: DataFrame, start_row: bytes | None, stop_row: bytes | None) -> DataFrame:
    """Verdict counts per source table over the rows with keys in range.

    Only keys in the range are ever looked up, so the replica scan is cut to
    the same range without changing the result.  Tables without such a row count zero.
    """
    in_range = key_in_range(start_row, stop_row)
    counts = (
        with_verdict(pairs_from_cells(latest_cells(src.where(in_range)), latest_cells(rep.where(in_range))))
        .groupBy("table_name")
        .agg(*verdict_count_aggs())
    )
    return fill_groups(source_tables(src), counts, ["table_name"], COUNTS)


def prefix_row_counts(src: DataFrame, rep: DataFrame, n: int = 2) -> DataFrame:
    """Distinct keys per table and key prefix on each side, 0 when absent."""
    s = count_rows(src.withColumn("prefix", key_prefix("row_key", n)), by=("table_name", "prefix"))
    r = count_rows(rep.withColumn("prefix", key_prefix("row_key", n)), by=("table_name", "prefix"))
    j = s.withColumnRenamed("row_count", "source_rows").join(
        r.withColumnRenamed("row_count", "replica_rows"), ["table_name", "prefix"], "full"
    )
    return j.select("table_name", "prefix", F.coalesce("source_rows", zero()).alias("source_rows"),
                    F.coalesce("replica_rows", zero()).alias("replica_rows"))


def compare_row_counts(src: DataFrame, rep_all: DataFrame, catalog: DataFrame, peers: DataFrame) -> DataFrame:
    """Distinct keys per catalog table on the source and on every peer."""
    s = count_rows(src).withColumnRenamed("row_count", "source_rows")
    r = count_rows(rep_all, by=("table_name", "peer_id")).withColumnRenamed("row_count", "replica_rows")
    grid = peer_grid(catalog.select("table_name").distinct(), peers)
    j = grid.join(s, "table_name", "left").join(r, ["table_name", "peer_id"], "left")
    sr, rr = F.coalesce("source_rows", zero()), F.coalesce("replica_rows", zero())
    return j.select("table_name", "peer_id", sr.alias("source_rows"), rr.alias("replica_rows"), (rr - sr).alias("difference"))
