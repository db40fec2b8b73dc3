"""Laws that must hold on the real tables, whatever their contents."""

from pyspark.sql import functions as F

from mirrorcheck import jobs
from mirrorcheck.operators.cells import latest_cells
from mirrorcheck.plans.verify import verify_table
from mirrorcheck.sources.inputs import Inputs


def test_counts_sum_to_source_rows(spark, small_dir):
    rows = {r.table_name: r for r in jobs.verify_all_tables(spark, small_dir).collect()}
    for r in rows.values():
        assert r.good_rows + r.bad_rows + r.updated_rows == r.source_rows
        assert r.missing_rows <= r.updated_rows
        assert r.source_rows - r.missing_rows == r.replica_rows - r.replica_only_rows
    counted = {r.table_name: r.row_count for r in jobs.quick_row_counts(spark, small_dir).collect()}
    assert {t: r.source_rows for t, r in rows.items() if r.source_rows} == counted


def test_table_against_itself_is_good(spark, small_dir):
    src = Inputs(spark, small_dir).src()
    verdicts = {r.verdict for r in verify_table(src, src).select("verdict").distinct().collect()}
    assert verdicts == {"GOOD"}


def test_bad_implies_stale_and_laws_of_matrix(spark, small_dir):
    for r in jobs.verdict_reason_matrix(spark, small_dir).collect():
        if r.verdict == "GOOD":
            assert r.reason == "IDENTICAL"
        elif r.verdict == "BAD":
            assert r.reason == "STALE_CELL"


def test_order_and_partitioning_change_nothing(spark, small_dir):
    i = Inputs(spark, small_dir)
    a = verify_table(i.src(), i.rep())
    b = verify_table(i.src().repartition(3).orderBy(F.rand(1)), i.rep().repartition(5).orderBy(F.rand(2)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_reason_counts_sum(spark, small_dir):
    per_table = {}
    for r in jobs.reason_counts(spark, small_dir).collect():
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
    totals = {r.table_name: r.source_rows for r in jobs.verify_all_tables(spark, small_dir).collect() if r.source_rows}
    assert per_table == totals


def test_streamed_and_batch_views_agree(spark, small_dir):
    batch = sorted(latest_cells(Inputs(spark, small_dir).src()).collect())
    assert sorted(jobs.stream_latest_cells(spark, small_dir).collect()) == batch
    assert sorted(jobs.stream_missing_rows(spark, small_dir).collect()) == sorted(jobs.missing_rows(spark, small_dir).collect())


def test_sampled_estimates_are_close(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.table_name: r for r in jobs.verify_all_tables(spark, root).collect()}
    for r in jobs.sampled_verdict_counts(spark, root).collect():
        e = exact[r.table_name]
        for est, n in ((r.est_good_rows, e.good_rows), (r.est_bad_rows, e.bad_rows), (r.est_updated_rows, e.updated_rows)):
            assert abs(est - n) <= 15 * n ** 0.5 + 10


def test_approx_counts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.table_name: r.row_count for r in jobs.quick_row_counts(spark, root).collect()}
    for r in jobs.approx_count_rows(spark, root).collect():
        assert abs(r.approx_rows - exact[r.table_name]) <= 0.05 * exact[r.table_name]


def test_report_counts_match_written_rows(spark, small_dir):
    for r in jobs.verify_replication_report(spark, small_dir).collect():
        assert r.report_rows == r.bad_rows + r.updated_rows
