"""Every job on one small store whose rows each show one kind of difference; all data is made up.

Times are written as hours since the start of November 2026.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from mirrorcheck import jobs

HOUR = 3_600_000
START = jobs.MONTH_START_MS
CELL = "table_name string, row_key binary, family string, qualifier binary, ts long, value binary"
ACCOUNT = "account_id long, updated_at timestamp, status string, email string, display_name string, tier string, balance_cents long, credit_limit_cents long, country string, note string"

SOURCE = {
    b"20a": "f:a@5=same",
    b"20b": "f:a@9=new f:a@6=mid f:b@2=y",
    b"30c": "f:a@3=x g:z@8=w",
    b"30d": "f:a@1=x f:b@9=new",
    b"40e": "f:a@1=café",
    b"40f": "f:a@1=x",
    b"40g": "f:a@1=x f:a@0=old",
    b"\xff": "f:a@1=x",
}
REPLICA = {
    b"20a": "f:a@5=same f:a@5=same",
    b"20b": "f:a@4=old f:b@2=y",
    b"30d": "f:b@6=old",
    b"40e": "f:a@1=cafe\u0301",
    b"40f": "f:a@1=x f:b@2=y",
    b"40g": "f:a@7=z",
    b"50h": "g:q@6=v",
    b"\xff": "f:a@1=x",
}


def parsed(rows):
    for key, text in rows.items():
        for cell in text.split():
            column, _, rest = cell.partition("@")
            (family, qualifier), (hour, _, value) = column.split(":"), rest.partition("=")
            yield "t", key, family, qualifier.encode(), START + int(hour) * HOUR, value.encode()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    bad = [("t", b"60i", "f", b"a", None, b"x"), ("t", b"60i", "f", b"a", START, None), ("t", b"60i", "F", b"a", START, b"x")]
    same = [("t", b"20a", "f", b"a", START + 5 * HOUR, b"same")]
    replica = [("1", *c) for c in [*parsed(REPLICA), bad[0]]] + [("2", *same[0]), ("99", *same[0])]
    at = [datetime.datetime(2026, 11, day) for day in (1, 2, 3)]

    def account(key, version, status=None, email=None, balance=None):
        return key, at[version], status, email, None, None, balance, None, None, None

    shared = [account(1, 0, "open"), account(2, 0, email="a@x", balance=5)]
    hours = [str(START + h * HOUR) for h in (1, 2)]
    runs = [["1", "t"], ["--families=g", "1", "t"], ["9", "t"], ["1", "none"], ["--families=x", "1", "t"], [], [f"--starttime={hours[0]}", f"--endtime={hours[1]}", "1", "t"], ["2", "t"]]
    tables = {
        "src_cells": ([*parsed(SOURCE), *bad], CELL),
        "rep_cells": (replica, f"peer_id string, {CELL}"),
        "table_families": ([("t", "f", 1, None, True), ("t", "g", 1, 86400 * 30 - 6 * 3600, True), ("void", "f", 1, None, True)], "table_name string, family string, max_versions int, ttl_seconds long, replicated boolean"),
        "peers": ([("1", "a", "ENABLED", at[0]), ("2", "b", "DISABLED", at[0])], "peer_id string, cluster_key string, state string, added_at timestamp"),
        "verify_runs": ([(k, "verify", at[0], argv) for k, argv in enumerate(runs)] + [(50, "count", at[0], ["t"])], "run_id long, tool string, submitted_at timestamp, argv array<string>"),
        "account_src": ([*shared, account(2, 1, balance=7), account(3, 0, "open"), account(5, 0, email="b@x")], ACCOUNT),
        "account_rep": ([*shared, account(4, 0, "open"), account(5, 0, email="B@x")], ACCOUNT),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def short(name, value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("latin-1")
    if value is not None and name in ("ts", "src_ts", "rep_ts", "watermark_ts", "window_start"):
        return (value - START) // HOUR
    return value / HOUR if value is not None and "lag" in name else value


EXPECTED = {
    "quarantine_invalid_cells": ("side peer_id row_key problem", [("replica", "1", "60i", "NULL_TS"), ("source", None, "60i", "NULL_TS"), ("source", None, "60i", "NULL_VALUE"), ("source", None, "60i", "UNKNOWN_FAMILY")]),
    "assemble_rows": ("row_key n_cells", [("20a", 1), ("20b", 2), ("30c", 2), ("30d", 2), ("40e", 1), ("40f", 1), ("40g", 1), ("ÿ", 1)]),
    "align_cells": ("row_key pos src_qualifier rep_qualifier same_column", [("20a", 1, "a", "a", True), ("20b", 1, "a", "a", True), ("20b", 2, "b", "b", True), ("30d", 1, "a", "b", False), ("40e", 1, "a", "a", True), ("40f", 1, "a", "a", True), ("40g", 1, "a", "a", True), ("ÿ", 1, "a", "a", True)]),
    "row_flags": ("row_key replica_present rows_equal has_stale_cell possibly_deleted", [
        ("20a", True, True, False, False), ("20b", True, False, True, False), ("30c", False, False, False, False), ("30d", True, False, False, True),
        ("40e", True, False, False, False), ("40f", True, False, False, False), ("40g", True, False, False, False), ("ÿ", True, True, False, False)]),
    "render_keys": ("key_text", [("0xFF",), ("20a",), ("20b",), ("30c",), ("30d",), ("40e",), ("40f",), ("40g",)]),
    "bad_rows": ("key_text src_row rep_row", [("20b", f"f:a@{START + 9 * HOUR}=new f:b@{START + 2 * HOUR}=y", f"f:a@{START + 4 * HOUR}=old f:b@{START + 2 * HOUR}=y")]),
    "updated_rows": ("row_key possibly_deleted reason", [("30c", False, "MISSING_ROW"), ("30d", True, "STALE_CELL"), ("40e", False, "VALUE_CONFLICT"), ("40f", False, "EXTRA_CELL"), ("40g", False, "NEWER_CELL")]),
    "hidden_stale_rows": ("row_key verdict stale_columns max_lag_ms", [("30d", "UPDATED", 1, 3)]),
    "diff_cells": ("row_key family qualifier src_ts rep_ts status", [
        ("20b", "f", "a", 9, 4, "STALE_CELL"), ("30c", "f", "a", 3, None, "MISSING_CELL"), ("30c", "g", "z", 8, None, "MISSING_CELL"), ("30d", "f", "a", 1, None, "MISSING_CELL"),
        ("30d", "f", "b", 9, 6, "STALE_CELL"), ("40e", "f", "a", 1, 1, "VALUE_CONFLICT"), ("40f", "f", "b", None, 2, "EXTRA_CELL"), ("40g", "f", "a", 1, 7, "NEWER_CELL")]),
    "diff_status_by_family": ("family status cells rows", [("f", "EXTRA_CELL", 1, 1), ("f", "MISSING_CELL", 2, 2), ("f", "NEWER_CELL", 1, 1), ("f", "STALE_CELL", 2, 2), ("f", "VALUE_CONFLICT", 1, 1), ("g", "MISSING_CELL", 1, 1)]),
    "conflict_text_forms": ("row_key form_only", [("40e", True)]),
    "cutover_readiness": ("table_name blocking_rows ready", [("t", 4, False), ("void", 0, True)]),
    "reconcile_summary": ("table_name source_only replica_only equal differ", [("t", 1, 1, 2, 5), ("void", 0, 0, 0, 0)]),
    "prefix_row_counts": ("prefix source_rows replica_rows", [("20", 2, 2), ("30", 2, 1), ("40", 3, 3), ("50", 0, 1), ("ÿ", 1, 1)]),
    "prefix_verdict_counts": ("prefix good_rows bad_rows updated_rows", [("20", 1, 1, 0), ("30", 0, 0, 2), ("40", 0, 0, 3), ("ÿ", 1, 0, 0)]),
    "compare_row_counts": ("table_name peer_id source_rows replica_rows difference", [("t", "1", 8, 8, 0), ("t", "2", 8, 1, -7), ("void", "1", 0, 0, 0), ("void", "2", 0, 0, 0)]),
    "peer_verdict_counts": ("table_name peer_id good_rows bad_rows updated_rows", [("t", "1", 2, 1, 5), ("t", "2", 1, 0, 7)]),
    "family_verdict_counts": ("table_name family good_rows bad_rows updated_rows", [("t", "f", 2, 1, 5), ("t", "g", 0, 0, 1), ("void", "f", 0, 0, 0)]),
    "family_row_counts": ("table_name family rows versions latest", [("t", "f", 8, 12, 10), ("t", "g", 1, 1, 1), ("void", "f", 0, 0, 0)]),
    "verify_key_range": ("table_name good_rows bad_rows updated_rows", [("t", 1, 1, 2)]),
    "stream_verify_counts": ("table_name good_rows bad_rows updated_rows", [("t", 2, 1, 5)]),
    "missing_rows_by_day": ("day rows", [(datetime.date(2026, 11, 1), 1)]),
    "widest_rows": ("rank row_key n_cells", [(1, "20b", 2), (2, "30c", 2), (3, "30d", 2), (4, "20a", 1), (5, "40e", 1), (6, "40f", 1), (7, "40g", 1), (8, "ÿ", 1)]),
    "hot_columns": ("rank family qualifier versions rows", [(1, "f", "a", 10, 8), (2, "f", "b", 2, 2), (3, "g", "z", 1, 1)]),
    "differing_key_buckets": ("bucket src_cells rep_cells", [("20", 3, 3), ("30", 4, 1), ("40", 3, 4), ("50", 0, 1)]),
    "approx_lag_quantiles": ("table_name p50_lag_ms p90_lag_ms p99_lag_ms", [("t", 3, 5, 5)]),
    "stale_lag_stats": ("stale_cells stale_rows max_lag_ms avg_lag_ms median_lag_ms", [(2, 2, 5, 4, 3)]),
    "replication_watermark": ("table_name unreplicated_cells watermark_ts", [("t", 7, 1)]),
    "preflight_runs": ("run_id status", [(0, "OK"), (1, "OK"), (2, "NO_PEER"), (3, "NO_TABLE"), (4, "NO_FAMILY"), (5, "USAGE"), (6, "OK"), (7, "OK")]),
    "verify_replication": ("run_id good_rows bad_rows updated_rows", [(0, 2, 1, 5), (1, 0, 0, 1), (6, 1, 0, 4), (7, 1, 0, 7)]),
    "verify_runs_scoped": ("run_id good_rows bad_rows updated_rows", [(0, 2, 1, 5), (1, 0, 0, 1), (6, 2, 0, 3), (7, 1, 0, 7)]),
    "verify_accounts": ("good_rows bad_rows updated_rows missing_rows replica_only_rows", [(1, 1, 2, 1, 1)]),
    "diff_accounts": ("account_id column_name src_value rep_value status", [(2, "balance_cents", "7", "5", "STALE_CELL"), (3, "status", "open", None, "MISSING_CELL"), (5, "email", "b@x", "B@x", "VALUE_CONFLICT")]),
    "account_reason_counts": ("verdict reason rows", [("BAD", "STALE_CELL", 1), ("GOOD", "IDENTICAL", 1), ("UPDATED", "MISSING_ROW", 1), ("UPDATED", "VALUE_CONFLICT", 1)]),
    "latest_accounts": ("account_id status email balance_cents", [(1, "open", None, None), (2, None, "a@x", 7), (3, "open", None, None), (5, None, "b@x", None)]),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_values(spark, store, name):
    columns, want = EXPECTED[name]
    rows = getattr(jobs, name)(spark, store).select(*columns.split()).collect()
    assert sorted((tuple(short(c, r[c]) for c in columns.split()) for r in rows), key=repr) == sorted(want, key=repr)


def test_replica_cells_of_registered_peers(spark, store):
    cells = jobs.load_replica_cells(spark, store)
    assert sorted(map(tuple, cells.groupBy("peer_id").count().collect())) == [("1", 10), ("2", 1)]


def test_filters_come_before_the_newest_version(spark, store):
    ranged = jobs.filter_time_range(spark, store, START + 2 * HOUR, START + 9 * HOUR).collect()
    assert sorted((short("", r.row_key), short("", r.qualifier), short("ts", r.ts)) for r in ranged) == [("20a", "a", 5), ("20b", "a", 6), ("20b", "b", 2), ("30c", "a", 3), ("30c", "z", 8)]
    assert [bytes(r.row_key) for r in jobs.filter_families(spark, store, ["g"]).collect()] == [b"30c"]


def test_rows_and_pairs(spark, store):
    texts = {r.key_text: r.row_text for r in jobs.render_rows(spark, store).collect()}
    assert texts["0xFF"] == f"f:a@{START + HOUR}=x" and texts["30c"] == f"f:a@{START + 3 * HOUR}=x g:z@{START + 8 * HOUR}=w"
    pairs = {bytes(r.row_key): r for r in jobs.pair_rows(spark, store).collect()}
    assert set(pairs) == set(SOURCE) and pairs[b"30c"].rep_cells is None and len(pairs[b"40f"].rep_cells) == 2


def test_hourly_windows(spark, store):
    rows = jobs.hourly_verdict_counts(spark, store).collect()
    busy = {short("ts", r.window_start): (r.good_rows, r.bad_rows, r.updated_rows) for r in rows if r.good_rows + r.bad_rows + r.updated_rows}
    assert len(rows) == 720
    assert busy == {0: (0, 0, 1), 1: (2, 0, 3), 2: (1, 0, 0), 3: (0, 0, 1), 5: (1, 0, 0), 6: (0, 0, 1), 8: (0, 0, 1), 9: (0, 0, 2)}


def test_migration(spark, store):
    copy = jobs.migrate_tables(spark, store, database="copied").collect()
    assert sorted((short("", r.row_key), r.family, short("", r.qualifier), short("ts", r.ts)) for r in copy if r.row_key[:1] < b"4") == [("20a", "f", "a", 5), ("20b", "f", "a", 9), ("20b", "f", "b", 2), ("30c", "f", "a", 3), ("30c", "g", "z", 8), ("30d", "f", "a", 1), ("30d", "f", "b", 9)]
    assert spark.table("copied.void").isEmpty() and spark.table("copied.t").count() == len(copy) == 11
    # Three hours later the only cell of family g has expired.
    later = jobs.migrate_tables(spark, store, now_ms=jobs.SOURCE_READ_MS + 3 * HOUR)
    assert later.count() == 10 and later.where(F.col("family") == "g").isEmpty()


def test_regions(spark, store):
    regions = jobs.region_splits(spark, store, regions=4).orderBy("region").collect()
    assert [(r.region, short("", r.start_key), r.row_count, r.cell_count) for r in regions] == [(0, "20a", 2, 4), (1, "30c", 2, 4), (2, "40e", 2, 2), (3, "40g", 2, 3)]
