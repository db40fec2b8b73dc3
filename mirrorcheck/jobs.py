"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``, a ``Folder`` with
tables in another format, or the name of a database (streams read Parquet folders only):
``src_cells``, ``rep_cells``, ``table_families``, ``peers``,
``verify_runs``, ``account_src`` and ``account_rep``.  Replica-side jobs read
peer ``'1'`` unless they say otherwise.  Jobs that write take the folder as an
argument; by default it lies under the session's ``spark.checkpoint.dir``, and
reports and stream state are found there again by the next run over the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.functions import compare as C
from mirrorcheck.operators import cells as ops
from mirrorcheck.operators import pairs as P
from mirrorcheck.operators import reports as R
from mirrorcheck.functions.keys import key_sample
from mirrorcheck.operators.counts import approx_count_rows as approx_rows
from mirrorcheck.operators.counts import count_rows, fill_groups, table_digests, verdict_count_aggs
from mirrorcheck.plans import accounts as A
from mirrorcheck.plans import breakdowns as B
from mirrorcheck.plans import copies
from mirrorcheck.plans import digests
from mirrorcheck.plans import exchange
from mirrorcheck.plans import faults
from mirrorcheck.plans import health as H
from mirrorcheck.plans import migration
from mirrorcheck.plans import reverify as RV
from mirrorcheck.plans import sketches
from mirrorcheck.plans import timeline
from mirrorcheck.plans import runs as RUNS
from mirrorcheck.plans import verify as V
from mirrorcheck.sources import accounts
from mirrorcheck.sources import cells as cellsrc
from mirrorcheck.sources.inputs import DEFAULT_PEER, Inputs
from mirrorcheck.session import checkpointed, fresh_path, stable_path
from mirrorcheck.streaming import incremental as S
from mirrorcheck.streaming.store import state_folder

ROW = list(ops.ROW)
CELL_KEY = [*ROW, "family", "qualifier"]

# Time range used by the range job: 2026-11-30 00:00 to 2026-12-01 00:00 UTC.
RANGE_START_MS = 1795996800000
RANGE_END_MS = 1796083200000
# When the source was read, and its replica: 2026-12-01 00:00 and 06:00 UTC.
SOURCE_READ_MS = 1796083200000
REPLICA_READ_MS = 1796104800000
# When peer 1 was read again: 2026-12-01 12:00 UTC.
LATER_READ_MS = 1796126400000
HOUR_MS = 3_600_000
# Families kept by the family-filter job.
FILTER_FAMILIES = ["p", "t"]


# ---------------------------------------------------------------- loading


def load_source_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid source cell versions of every table."""
    i = Inputs(spark, root)
    return cellsrc.load_source_cells(i.raw("src_cells"), i.catalog)


def load_replica_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid replica cell versions of every registered peer."""
    i = Inputs(spark, root)
    return cellsrc.load_replica_cells(i.raw("rep_cells"), i.peers, i.catalog)


def quarantine_invalid_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dump rows the store could not hold.

    They are written to ``out`` as table ``quarantined``, next to the tables
    ``source`` and ``replica`` of clean cells.
    """
    i, out = Inputs(spark, root), out or fresh_path(spark, "quarantine")
    bad = cellsrc.quarantine_invalid_cells(i.raw("src_cells"), i.raw("rep_cells"), i.catalog)
    clean = {"source": i.src(), "replica": cellsrc.replica_cells(i.raw("rep_cells"), i.catalog, None)}
    for name, cells in {**clean, "quarantined": bad}.items():
        cells.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/quarantined")


def duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Source dump rows occurring more than once, with their copy count."""
    return cellsrc.duplicate_cells(Inputs(spark, root).raw("src_cells"))


def conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Source versions carrying two or more values for one column and ts."""
    return ops.conflicting_versions(Inputs(spark, root).src())


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every column of every source row."""
    return ops.latest_cells(Inputs(spark, root).src())


def assemble_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each source row as one ordered array of its newest cells."""
    return ops.assemble_rows(ops.latest_cells(Inputs(spark, root).src()))


def filter_time_range(spark: SparkSession, root: str, start_time: int | None = RANGE_START_MS, end_time: int | None = RANGE_END_MS) -> DataFrame:
    """Newest source versions written in a half-open time range, by default 2026-11-30 (UTC)."""
    return ops.latest_cells(ops.filter_time_range(Inputs(spark, root).src(), start_time, end_time))


def filter_families(spark: SparkSession, root: str, families: Sequence[str] = FILTER_FAMILIES) -> DataFrame:
    """Newest source versions of some families."""
    return ops.latest_cells(ops.filter_families(Inputs(spark, root).src(), families))


# ---------------------------------------------------------------- verification


def _pairs(i: Inputs, how: str = "left") -> DataFrame:
    return V.verify_pairs(i.src(), i.rep(), how=how)


def classify_rows(spark: SparkSession, root: str) -> DataFrame:
    """GOOD, BAD or UPDATED for every source row against peer 1."""
    return _pairs(Inputs(spark, root)).select(*ROW, "verdict")


def verify_table(
    spark: SparkSession,
    root: str,
    *,
    peer: str = DEFAULT_PEER,
    table: str | None = None,
    start_time: int | None = None,
    end_time: int | None = None,
    families: Sequence[str] | None = None,
    scope_replica: bool = False,
) -> DataFrame:
    """Verdict, name-matched reason and possibly-deleted flag per source row.

    ``table`` picks one table, else all are verified.  The source is cut to the time
    range and families, and the replica too with ``scope_replica``.
    """
    i = Inputs(spark, root)
    src, rep = (cells if table is None else cells.where(F.col("table_name") == table) for cells in (i.src(), i.rep(peer)))
    return V.verify_table(src, rep, start_time=start_time, end_time=end_time, families=families, scope_replica=scope_replica)


def verify_table_scoped(spark: SparkSession, root: str, start_time: int = RANGE_START_MS) -> DataFrame:
    """Verify only what was written since ``start_time``, on both sides alike."""
    return verify_table(spark, root, start_time=start_time, scope_replica=True)


def row_flags(spark: SparkSession, root: str) -> DataFrame:
    """The predicates behind each verdict."""
    i = Inputs(spark, root)
    return P.row_flags(P.pairs_from_cells(ops.latest_cells(i.src()), ops.latest_cells(i.rep())))


def pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each source row beside the replica row of the same key (or NULL)."""
    i = Inputs(spark, root)
    return P.pairs_from_cells(ops.latest_cells(i.src()), ops.latest_cells(i.rep()))


def missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source rows the replica lacks entirely."""
    i = Inputs(spark, root)
    return P.missing_rows(ops.latest_cells(i.src()), i.rep())


def align_cells(spark: SparkSession, root: str) -> DataFrame:
    """Source and replica cells side by side by position."""
    i = Inputs(spark, root)
    return P.align_cells(P.pairs_from_cells(ops.latest_cells(i.src()), ops.latest_cells(i.rep())))


def render_keys(spark: SparkSession, root: str) -> DataFrame:
    """Source row keys as report text."""
    return R.render_keys(Inputs(spark, root).src())


def render_rows(spark: SparkSession, root: str) -> DataFrame:
    """Source rows as one line of report text each."""
    return R.render_rows(ops.assemble_rows(ops.latest_cells(Inputs(spark, root).src())))


def diff_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every differing cell of every source row, matched by column name."""
    i = Inputs(spark, root)
    return P.diff_cells(P.pairs_from_cells(ops.latest_cells(i.src()), ops.latest_cells(i.rep())))


def replica_only_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows only on the replica, which the lookup-based job never sees."""
    i = Inputs(spark, root)
    return P.replica_only_rows(i.src(), i.rep())


def verify_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Whole-cluster cutover check: counts per catalog table in one job."""
    i = Inputs(spark, root)
    return V.verify_all_tables(i.src(), i.rep(), i.tables())


def _classified(i: Inputs) -> DataFrame:
    return V.verify_table(i.src(), i.rep(), keep_cells=True)


def bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every BAD row with both versions as text."""
    return R.bad_rows(_classified(Inputs(spark, root)))


def updated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every UPDATED row with old and new contents, flag and reason."""
    return R.updated_rows(_classified(Inputs(spark, root)))


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source rows per table and reason; all seven reasons, zeros included.

    One aggregation counts every reason side by side, then ``unpivot`` turns
    the seven columns into seven rows, so zero counts need no extra join.
    """
    rows = verify_table(spark, root)
    wide = rows.groupBy("table_name").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in C.REASONS])
    return wide.unpivot("table_name", list(C.REASONS), "reason", "rows")


def verdict_reason_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Source rows per table, verdict and reason that occur together."""
    return verify_table(spark, root).groupBy("table_name", "verdict", "reason").agg(F.count(F.lit(1)).alias("rows"))


def hidden_stale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an older replica column that the positional verdict misses."""
    i = Inputs(spark, root)
    rows = P.with_reason(V.verify_pairs(i.src(), i.rep()))
    return rows.where((F.col("reason") == C.STALE_CELL) & (F.col("verdict") != C.BAD)).select(
        *ROW, "verdict", "stale_columns", "max_lag_ms"
    )


def diff_status_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Differing cells and rows per table, family and status."""
    return (
        diff_cells(spark, root)
        .groupBy("table_name", "family", "status")
        .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("rows"))
    )


def cutover_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog table: rows that block a cutover, and whether it is ready."""
    i = Inputs(spark, root)
    blocking = [C.MISSING_ROW, C.STALE_CELL, C.VALUE_CONFLICT, C.MISSING_CELL]
    counts = V.verify_table(i.src(), i.rep()).groupBy("table_name").agg(
        F.count_if(F.col("reason").isin(blocking)).alias("blocking_rows")
    )
    out = i.tables().join(counts, "table_name", "left").select(
        "table_name", F.coalesce("blocking_rows", F.lit(0).cast("bigint")).alias("blocking_rows")
    )
    return out.withColumn("ready", F.col("blocking_rows") == 0)


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Both directions at once: keys on one side only, equal and differing."""
    i = Inputs(spark, root)
    counts = V.reconcile_counts(i.src(), i.rep()).select(
        "table_name",
        F.col("missing_rows").alias("source_only"),
        F.col("replica_only_rows").alias("replica_only"),
        "equal",
        "differ",
    )
    cols = ["source_only", "replica_only", "equal", "differ"]
    return i.tables().join(counts, "table_name", "left").select(
        "table_name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in cols]
    )


def quick_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct rows with a valid source cell, per table."""
    return count_rows(Inputs(spark, root).src())


# ---------------------------------------------------------------- typed accounts


def _account_cells(i: Inputs) -> tuple[DataFrame, DataFrame]:
    return accounts.to_cells(i.raw("account_src")), accounts.to_cells(i.raw("account_rep"))


def melt_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The source account table as versioned cells."""
    return accounts.to_cells(Inputs(spark, root).raw("account_src"))


def quarantine_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows on either side that have no version time."""
    i = Inputs(spark, root)
    return accounts.quarantine_rows(i.raw("account_src"), i.raw("account_rep"))


def verify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the account table with its replica copy: one row of counts."""
    return A.verify_accounts(*_account_cells(Inputs(spark, root)))


def diff_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Differing columns of every source account against the replica copy."""
    return A.diff_accounts(*_account_cells(Inputs(spark, root)))


def account_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Source accounts per verdict and reason."""
    return A.account_reason_counts(*_account_cells(Inputs(spark, root)))


def latest_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every source account, column by column."""
    return accounts.current_state(accounts.to_cells(Inputs(spark, root).raw("account_src")))


# ---------------------------------------------------------------- submitted commands


def parse_verify_args(spark: SparkSession, root: str) -> DataFrame:
    """Each verification command line parsed as the tool parses it."""
    return RUNS.parse_verify_args(Inputs(spark, root).runs)


def parse_count_args(spark: SparkSession, root: str) -> DataFrame:
    """The table each row-count command line names."""
    return RUNS.parse_count_args(Inputs(spark, root).runs)


def preflight_runs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each verification command may start, and why not."""
    i = Inputs(spark, root)
    return RUNS.preflight_runs(i.runs, i.peers, i.catalog).select("run_id", "status", "peer_id", "table_name")


def verify_replication(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted verification command run: counts per run."""
    i = Inputs(spark, root)
    return RUNS.verify_runs(i.src(), i.rep_all(), i.runs, i.peers, i.catalog)


def verify_runs_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Accepted commands re-run with their filters applied to the replica too."""
    i = Inputs(spark, root)
    return RUNS.verify_runs(i.src(), i.rep_all(), i.runs, i.peers, i.catalog, scope_replica=True)


def quick_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row-count command run: exact rows of the named table."""
    i = Inputs(spark, root)
    return RUNS.quick_count_rows(i.raw("src_cells").select("table_name", "row_key", "family", "ts", "value")
                                 .transform(lambda d: cellsrc.valid_cells(d, i.catalog)), i.runs, i.catalog)


# ---------------------------------------------------------------- breakdowns

# Hourly windows of November 2026 (UTC): 720 hours from 2026-11-01 00:00.
MONTH_START_MS = 1793491200000
MONTH_HOURS = 720
# Key range of the range job, as bytes: keys from "20" up to, not including, "40".
RANGE_START_ROW = b"20"
RANGE_STOP_ROW = b"40"
# Share of source rows kept by the sampled verification.
SAMPLE_FRACTION = 0.1


def hourly_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per table and hour of November 2026, both sides cut."""
    i = Inputs(spark, root)
    return B.hourly_verdict_counts(i.src(), i.rep(), MONTH_START_MS, MONTH_HOURS)


def family_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per catalog family, both sides cut to the family."""
    i = Inputs(spark, root)
    return B.family_verdict_counts(i.src(), i.rep(), i.catalog)


def prefix_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per table and two-byte key prefix."""
    return B.prefix_verdict_counts(classify_rows(spark, root))


def peer_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts of every source table against every registered peer."""
    i = Inputs(spark, root)
    return B.peer_verdict_counts(i.src(), i.rep_all(), i.peers)


def verify_key_range(spark: SparkSession, root: str, start_row: bytes | None = RANGE_START_ROW, stop_row: bytes | None = RANGE_STOP_ROW) -> DataFrame:
    """Verdict counts per table over source keys in a half-open range, by default ["20", "40")."""
    i = Inputs(spark, root)
    return B.verify_key_range(i.src(), i.rep(), start_row, stop_row)


def prefix_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per table and key prefix on the source and the replica."""
    i = Inputs(spark, root)
    return B.prefix_row_counts(i.src(), i.rep())


def compare_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per catalog table on the source and on every peer."""
    i = Inputs(spark, root)
    return B.compare_row_counts(i.src(), i.rep_all(), i.catalog, i.peers)


# ---------------------------------------------------------------- health and statistics


def missing_rows_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows per table and UTC day of their newest source write."""
    i = Inputs(spark, root)
    return H.missing_rows_by_day(H.missing_with_newest(i.src(), i.rep()))


def approx_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct source rows per table (HyperLogLog++, 1% error)."""
    return approx_rows(Inputs(spark, root).src())


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 lag of stale columns per table."""
    i = Inputs(spark, root)
    return H.approx_lag_quantiles(i.src(), i.rep())


def stale_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """How far behind the replica is on columns where it is older."""
    i = Inputs(spark, root)
    return H.stale_lag_stats(i.src(), i.rep())


def sampled_verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts on a tenth of the source rows, scaled up."""
    i = Inputs(spark, root)
    keep = key_sample(SAMPLE_FRACTION)
    counts = V.verify_pairs(i.src().where(keep), i.rep().where(keep)).groupBy("table_name").agg(*verdict_count_aggs())
    out = B.source_tables(i.src()).join(counts, "table_name", "left")
    return out.select(
        "table_name",
        *[(F.coalesce(F.col(c), F.lit(0)) / F.lit(SAMPLE_FRACTION)).alias(f"est_{c}") for c in B.COUNTS],
    )


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest write on each side of every catalog table."""
    i = Inputs(spark, root)
    return H.table_freshness(i.src(), i.rep(), i.tables())


def replication_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the time before which every newest source value is replicated."""
    i = Inputs(spark, root)
    return H.replication_watermark(i.src(), cellsrc.distinct_cells(i.rep()))


def post_cutover_writes(spark: SparkSession, root: str) -> DataFrame:
    """Replica writes received after the source was read, per catalog table."""
    i = Inputs(spark, root)
    return H.post_cutover_writes(cellsrc.distinct_cells(i.rep()), i.tables(), SOURCE_READ_MS)


def widest_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten widest source rows per table."""
    return H.widest_rows(Inputs(spark, root).src())


def hot_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ten columns per table with the most stored versions."""
    return H.hot_columns(Inputs(spark, root).src_distinct())


def differing_key_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Key buckets whose newest contents differ between source and replica."""
    i = Inputs(spark, root)
    return H.differing_key_buckets(i.src(), i.rep())


def family_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, stored versions and newest cells per catalog family."""
    i = Inputs(spark, root)
    return H.family_row_counts(i.src_distinct(), i.catalog)


def missing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stored source versions, not just newest ones, absent from the replica."""
    i = Inputs(spark, root)
    return H.missing_versions(i.src_distinct(), cellsrc.distinct_cells(i.rep()))


def conflict_text_forms(spark: SparkSession, root: str) -> DataFrame:
    """Value conflicts caused only by Unicode form or stray white space."""
    return H.conflict_text_forms(diff_cells(spark, root))


def diff_by_digests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cells of :func:`diff_cells`, found by comparing digests of both sides first.

    Snapshots of both sides are written to the new folder ``out``; cells are then read only where digests differ.
    """
    i, out = Inputs(spark, root), out or fresh_path(spark, "snapshots")
    for side, cells in (("source", i.src()), ("replica", i.rep())):
        digests.write_snapshot(cells, f"{out}/{side}")
    return digests.diff_snapshots(spark, f"{out}/source", f"{out}/replica")


def exchange_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions that only the source or only peer 1 has, found by sketches as small as the difference."""
    i = Inputs(spark, root)
    return exchange.exchange_versions(i.src(), i.rep())


def sketch_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimated rows on each side, and on one side only, for each table and two-byte key prefix.

    Sketches of both sides are written to ``out`` as tables ``source`` and ``replica``, and only they are compared.
    So they can be kept, merged with those of new cells, and compared again without a scan.
    """
    i, out = Inputs(spark, root), out or stable_path(spark, "row-sketches", root)
    for side, cells in (("source", i.src()), ("replica", i.rep())):
        sketches.row_sketches(cells).write.mode("overwrite").parquet(f"{out}/{side}")
    return sketches.compare_sketches(spark.read.parquet(f"{out}/source"), spark.read.parquet(f"{out}/replica"))


def fault_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of key prefix, column family and hour in which peer 1 has clearly more faults than in the whole table."""
    i = Inputs(spark, root)
    return faults.fault_patterns(faults.faulty_units(i.src(), i.rep()))


def verdict_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts per table as of every full hour of November 2026."""
    i = Inputs(spark, root)
    return timeline.verdict_timeline(i.src(), i.rep(), MONTH_START_MS + HOUR_MS, MONTH_HOURS)


def replication_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When peer 1 began and ceased to lose writes in November 2026, per table."""
    i = Inputs(spark, root)
    src = cellsrc.source_cells(i.raw("src_cells"), i.catalog.where("replicated"))
    return timeline.replication_incidents(src, i.rep(), i.tables(), MONTH_START_MS, MONTH_HOURS)


# ---------------------------------------------------------------- reports and re-checks


def verify_replication_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verify every catalog table against peer 1 and write the non-good rows to ``out``, partitioned by verdict.

    A rerun replaces the report.  The counts come from the same pass.
    """
    i = Inputs(spark, root)
    counts = R.write_report(V.verify_table(i.src(), i.rep(), keep_cells=True), out or stable_path(spark, "verify-report", root))
    counts = counts.withColumn("report_rows", F.col("bad_rows") + F.col("updated_rows"))
    return fill_groups(i.tables(), counts, ["table_name"], counts.columns[1:])


def reverify_nongood(spark: SparkSession, root: str) -> DataFrame:
    """Re-check rows found bad or updated against a later dump of the replica."""
    i = Inputs(spark, root)
    return RV.reverify_nongood(i.src(), i.rep(), i.rep(dump="rep_cells_later"))


# ---------------------------------------------------------------- copies and changes


def repair_replica(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring peer 1 up to the source and return its newest cells after that.

    The cells to send are written to ``out``.  Raises if a source row would
    still be bad or missing.
    """
    i = Inputs(spark, root)
    repaired = checkpointed(copies.repair_replica(i.src(), i.rep()))
    sent = repaired.where("repaired").select(*cellsrc.CELL_COLUMNS)
    sent.write.mode("overwrite").parquet(out or stable_path(spark, "repair-cells", root))
    left = V.verify_table(i.src(), repaired.select(*cellsrc.CELL_COLUMNS)).where((F.col("verdict") == C.BAD) | (F.col("reason") == "MISSING_ROW"))
    if not left.isEmpty():
        raise RuntimeError("source rows are still bad or missing after the repair")
    return repaired


def replica_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed on peer 1 between its two dumps, deletions included."""
    i = Inputs(spark, root)
    return copies.replica_changes(i.rep(), i.rep(dump="rep_cells_later"))


def replica_catchup(spark: SparkSession, root: str) -> DataFrame:
    """How much of its backlog peer 1 worked off between its two dumps, per column family."""
    i = Inputs(spark, root)
    return copies.replica_catchup(i.src(), i.rep(), i.rep(dump="rep_cells_later"), i.catalog)


def fail_back(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Return to the old cluster after a cutover to peer 1: the cells that it holds once it is up to date.

    Deletions on the peer are followed, and writes that never reached it stay.  The columns to put and to
    delete are written to ``out``.  Raises if they don't turn the source into the cells returned.
    """
    i, out = Inputs(spark, root), out or stable_path(spark, "fail-back", root)
    cells = checkpointed(copies.fail_back(i.src(), i.rep(), i.rep(dump="rep_cells_later")))
    copies.cell_changes(cells).write.mode("overwrite").parquet(out)
    held = cells.where(F.col("new").isNotNull()).select(*CELL_KEY, "new.ts", "new.value", (~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))
    if table_digests(copies.apply_changes(i.src(), spark.read.parquet(out))) != table_digests(held.drop("changed")):
        raise RuntimeError("the written changes don't bring the source up to date")
    return held


def restore_from_peers(spark: SparkSession, root: str, database: str | None = None, now_ms: int = LATER_READ_MS) -> DataFrame:
    """Rebuild every store table in a new ``database`` from all peers together, as after the loss of the source.

    Each peer counts by its newest dump alone: peer 1 by the later one.
    """
    i, folder = Inputs(spark, root), fresh_path(spark, "restored")
    again = F.col("peer_id") == DEFAULT_PEER
    cells = i.rep_all("rep_cells_later").where(again).unionByName(i.rep_all().where(~again))
    kept = migration.peer_versions(cells, i.catalog, now_ms)
    return migration.copy_tables(spark, kept, i.catalog, database or folder.rpartition("/")[2].replace("-", "_"), folder)


def region_splits(spark: SparkSession, root: str, regions: int = 16) -> DataFrame:
    """Where to split every table of a new cluster, so that its regions hold similar numbers of cells."""
    return migration.region_splits(Inputs(spark, root).src_distinct(), regions)


def migrate_tables(spark: SparkSession, root: str, database: str | None = None, now_ms: int = SOURCE_READ_MS) -> DataFrame:
    """Copy every store table, without versions that are no longer served, to a table of the same name in a new ``database``."""
    i, folder = Inputs(spark, root), fresh_path(spark, "migrated")
    kept = migration.served_versions(i.src(), i.catalog, now_ms)
    return migration.copy_tables(spark, kept, i.catalog, database or folder.rpartition("/")[2].replace("-", "_"), folder)


# ---------------------------------------------------------------- incremental and streaming


def _validator(i: Inputs):
    return lambda batch: cellsrc.valid_cells(batch, i.catalog)


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}.parquet"
    # As a glob the path may be one file or a folder of files; a plain path must be a folder.
    return S.read_cell_stream(spark, f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema)


def _replica_stream(spark: SparkSession, root: str, peer_id: str = DEFAULT_PEER) -> DataFrame:
    return _stream(spark, root, "rep_cells").where(F.col("peer_id") == peer_id).select(*cellsrc.CELL_COLUMNS)


def _both_streams(spark: SparkSession, root: str) -> DataFrame:
    source = _stream(spark, root, "src_cells").select(*cellsrc.CELL_COLUMNS).withColumn("side", F.lit("source"))
    return source.unionByName(_replica_stream(spark, root).withColumn("side", F.lit("replica")))


def _state(spark: SparkSession, job: str, root: str, *names: str) -> str:
    return state_folder(spark, job, root, [f"{root.rstrip('/')}/{name}.parquet" for name in names])


def stream_latest_cells(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Newest source versions maintained from a stream of cell versions.

    ``state`` is the folder of the stream's checkpoint and stored tables; a
    run with the same folder goes on where the last one stopped.  By default that is the job's last run over
    this input, unless a file that it read has changed or gone: then the input is a new dump.
    """
    state = state or _state(spark, "stream-latest", root, "src_cells")
    return S.stream_latest_cells(spark, _stream(spark, root, "src_cells"), state, _validator(Inputs(spark, root)))


def stream_missing_rows(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Source rows the replica still lacks while replica cells stream in; see :func:`stream_latest_cells` for ``state``."""
    i, state = Inputs(spark, root), state or _state(spark, "stream-missing", root, "rep_cells")
    return S.stream_missing_rows(spark, ops.latest_cells(i.src()), _replica_stream(spark, root), state, _validator(i))


def stream_verify_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per-table verdict counts kept current as source cells stream in; see :func:`stream_latest_cells` for ``state``."""
    i, state = Inputs(spark, root), state or _state(spark, "stream-verify", root, "src_cells", "rep_cells")
    verdicts = S.stream_verify(spark, _stream(spark, root, "src_cells"), ops.latest_cells(i.rep()), state, _validator(i))
    return verdicts.groupBy("table_name").agg(*verdict_count_aggs())


def upsert_verdicts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """A stored verdict table merged batch by batch from both sides' cells; see :func:`stream_latest_cells` for ``state``."""
    state = state or _state(spark, "upsert-verdicts", root, "src_cells", "rep_cells")
    return S.stream_verify(spark, _both_streams(spark, root), None, state, _validator(Inputs(spark, root)))


def lost_writes(spark: SparkSession, root: str, state: str | None = None, now_ms: int = REPLICA_READ_MS, allowed_ms: int = 12 * HOUR_MS) -> DataFrame:
    """Writes to replicated families that peer 1 still lacks after the allowed time, watched as both sides stream in.

    By default the watch ends when the replica was read; see :func:`stream_latest_cells` for ``state``.
    """
    i, state = Inputs(spark, root), state or _state(spark, "lost-writes", root, "src_cells", "rep_cells")
    replicated = i.catalog.where("replicated")
    return S.lost_writes(spark, _both_streams(spark, root), state, lambda batch: cellsrc.valid_cells(batch, replicated), now_ms, allowed_ms)
