"""The same jobs on folders, other formats and named tables."""

import pytest
from pyspark.errors import AnalysisException

from mirrorcheck import jobs
from mirrorcheck.operators.reports import write_report
from mirrorcheck.plans.verify import verify_named_tables, verify_table
from mirrorcheck.sources.cells import scan_cells
from mirrorcheck.sources.inputs import Inputs
from mirrorcheck.sources.store import Folder, small

TABLES = ["src_cells", "rep_cells", "table_families", "peers"]


@pytest.fixture(scope="module")
def places(spark, small_dir, tmp_path_factory):
    """The input tables as ORC files and as tables of a database."""
    root = tmp_path_factory.mktemp("places")
    spark.sql(f"CREATE DATABASE dumps LOCATION '{root}/dumps'")
    for name in TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.write.orc(f"{root}/{name}.orc")
        table.write.saveAsTable(f"dumps.{name}")
    yield [Folder(str(root), "orc"), "dumps"]
    spark.sql("DROP DATABASE dumps CASCADE")


def test_jobs_run_on_other_formats_and_named_tables(spark, small_dir, places):
    for job in (jobs.verify_all_tables, jobs.compare_row_counts, jobs.verify_replication_report):
        want = sorted(job(spark, small_dir).collect())
        assert want and all(sorted(job(spark, place).collect()) == want for place in places)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        jobs.quick_count_rows(spark, "dumps").collect()  # there are no command lines


def test_tables_opened_by_name(spark, tmp_path):
    kind = "row_key binary, family string, qualifier binary, ts long, value binary"
    rows = [(b"same", "f", b"q", 2, b"x"), (b"older", "f", b"q", 2, b"x"), (b"missing", "f", b"q", 2, b"x")]
    spark.sql(f"CREATE DATABASE moved LOCATION '{tmp_path}/moved'")
    spark.createDataFrame(rows, kind).write.json(f"{tmp_path}/store/ledger")
    spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/plain/unused")
    spark.createDataFrame([rows[0], (b"older", "f", b"q", 1, b"x")], kind).write.saveAsTable("moved.ledger", format="orc")
    spark.createDataFrame([], kind).write.saveAsTable("moved.unused")
    spark.read.schema(kind).json(f"{tmp_path}/store/ledger").write.parquet(f"{tmp_path}/plain/ledger")
    counts = verify_named_tables(spark, f"{tmp_path}/plain", "moved", ["ledger", "unused"])
    assert sorted(map(tuple, counts.collect())) == [("ledger", 1, 1, 1, 1), ("unused", 0, 0, 0, 0)]
    assert {r.table_name for r in scan_cells(spark, "moved", "ledger").collect()} == {"ledger"}
    for place in ("moved", f"{tmp_path}/plain"):
        with pytest.raises(AnalysisException, match="NOT_FOUND"):
            verify_named_tables(spark, place, "moved", ["nowhere"])
    spark.sql("DROP DATABASE moved CASCADE")


def test_report_is_written_only_with_a_path(spark, small_dir, tmp_path):
    i = Inputs(spark, small_dir)
    classified = verify_table(i.src(), i.rep(), keep_cells=True)
    counts = sorted(write_report(classified).collect())
    assert counts and sorted(write_report(classified, f"{tmp_path}/report").collect()) == counts
    assert spark.read.parquet(f"{tmp_path}/report").count() == sum(r.bad_rows + r.updated_rows for r in counts)


def test_only_small_sides_are_broadcast(spark, tmp_path):
    """The check looks at rows and bytes, and again once a table has grown."""
    def marked(**bounds):
        side = small(spark.read.parquet(f"{tmp_path}/side"), **bounds)
        return "broadcast" in side._jdf.queryExecution().logical().toString()

    spark.range(10).selectExpr("id", "repeat('x', 1000) AS note").write.parquet(f"{tmp_path}/side")
    assert marked(max_rows=15) and not marked(max_rows=9) and not marked(max_bytes=9000)
    spark.range(10).selectExpr("id", "'' AS note").write.mode("append").parquet(f"{tmp_path}/side")
    assert not marked(max_rows=15) and marked(max_rows=20)
