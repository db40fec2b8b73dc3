"""Re-checks, repairs and changes between dumps on small made-up cells."""

import pytest

from mirrorcheck import jobs
from mirrorcheck.plans.migration import peer_versions
from mirrorcheck.plans.reverify import reverify_nongood

SCHEMA = "table_name string, row_key binary, family string, qualifier binary, ts long, value binary"


@pytest.fixture
def cells(spark):
    """Cells of table ``t``, family ``f``, from (row, column, ts, value)."""
    return lambda *rows: spark.createDataFrame([("t", r.encode(), "f", q.encode(), ts, v.encode()) for r, q, ts, v in rows], SCHEMA)


def short(df, *columns):
    return sorted((bytes(r.row_key).decode(), *(bytes(r[c]).decode() if isinstance(r[c], (bytes, bytearray)) else r[c] for c in columns)) for r in df.collect())


def test_recheck_shows_what_caught_up(cells):
    src = cells(("late", "a", 5, "x"), ("lost", "a", 5, "x"), ("same", "a", 5, "x"))
    first = cells(("late", "a", 4, "w"), ("lost", "a", 4, "w"), ("same", "a", 5, "x"))
    later = cells(("late", "a", 5, "x"), ("lost", "a", 4, "w"), ("same", "a", 5, "x"))
    got = reverify_nongood(src, first, later)
    assert short(got, "first_verdict", "verdict", "resolved") == [("late", "BAD", "GOOD", True), ("lost", "BAD", "BAD", False)]


def test_versions_held_by_peers(spark):
    catalog = spark.createDataFrame([("t", "f", 2, 1)], "table_name string, family string, max_versions int, ttl_seconds long")
    held = [("1", 9000, b"a"), ("2", 9000, b"b"), ("2", 9000, b"b"), ("3", 9000, b"b"), ("1", 8500, b"c"), ("2", 8400, b"d"), ("3", 7999, b"e")]
    cells = spark.createDataFrame([(p, "t", b"r", "f", b"q", ts, v) for p, ts, v in held], f"peer_id string, {SCHEMA}")
    assert sorted((r.ts, bytes(r.value), r.holders) for r in peer_versions(cells, catalog, 9000).collect()) == [(8500, b"c", 1), (9000, b"b", 2)]


def test_report_and_quarantine_folders(spark, small_dir, tmp_path):
    for _ in range(2):
        counts = jobs.verify_replication_report(spark, small_dir, out=str(tmp_path / "report")).collect()
    assert spark.read.parquet(str(tmp_path / "report")).count() == sum(r.report_rows for r in counts) > 0
    bad = jobs.quarantine_invalid_cells(spark, small_dir, out=str(tmp_path / "cells")).count()
    clean = sum(spark.read.parquet(str(tmp_path / "cells" / name)).count() for name in ("source", "replica"))
    raw = sum(spark.read.parquet(f"{small_dir}/{name}.parquet").count() for name in ("src_cells", "rep_cells"))
    assert bad + clean == raw


def test_unknown_peer_is_an_error(spark, small_dir):
    with pytest.raises(ValueError, match="unknown replication peer"):
        jobs.verify_table(spark, small_dir, peer="99")
