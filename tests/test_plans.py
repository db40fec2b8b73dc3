"""Physical plan checks: pushdown, pruning, no Python in the verify path."""

import contextlib
import io

import pytest

from mirrorcheck import jobs
from mirrorcheck.operators.cells import filter_time_range, latest_cells
from mirrorcheck.plans.migration import served_versions
from mirrorcheck.sources.inputs import Inputs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_range_and_peer_are_pushed_into_the_scans(spark, small_dir):
    i = Inputs(spark, small_dir)
    text = plan_text(latest_cells(filter_time_range(i.rep(), 5, 10)))
    assert "GreaterThanOrEqual(ts,5)" in text and "LessThan(ts,10)" in text
    assert "EqualTo(peer_id,1)" in text


def test_row_count_reads_no_qualifier(spark, small_dir):
    text = plan_text(jobs.quick_row_counts(spark, small_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "row_key" in line]
    assert schemas and all("qualifier" not in s for s in schemas)


@pytest.mark.parametrize("name", ["classify_rows", "verify_table", "diff_cells", "verify_all_tables"])
def test_verify_path_has_no_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("name", ["approx_lag_quantiles", "replication_watermark", "peer_verdict_counts", "family_row_counts"])
def test_each_side_is_scanned_once(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir)).split("== Physical Plan ==")[1]
    for side in ("src_cells", "rep_cells"):
        assert sum("Location" in line and side in line for line in text.splitlines()) == (name != "family_row_counts" or side == "src_cells")


def test_surplus_versions_go_before_the_shuffle(spark, small_dir):
    i = Inputs(spark, small_dir)
    text = plan_text(served_versions(i.src(), i.catalog, jobs.SOURCE_READ_MS))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["verify_replication", "verify_runs_scoped"])
def test_cells_are_not_shuffled_once_per_run(spark, small_dir, name):
    """Rows are put together before they are compared within each run's scope."""
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    shuffles = [line for line in text.splitlines() if "hashpartitioning(" in line and "row_key" in line]
    assert shuffles and all("scope" not in line for line in shuffles)
