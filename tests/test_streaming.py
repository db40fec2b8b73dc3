"""Incremental jobs over several arriving files, with a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mirrorcheck import jobs
from mirrorcheck.operators.cells import latest_cells
from mirrorcheck.plans.verify import verify_table
from mirrorcheck.sources.cells import CELL_COLUMNS, valid_cells
from mirrorcheck.sources.inputs import Inputs
from mirrorcheck.streaming import incremental as S
from mirrorcheck.streaming import store
from mirrorcheck.streaming.store import StoredTable


def write_parts(df, folder, parts, seed, which=None):
    """Write the chosen of ``parts`` random slices of ``df``, one sub-folder each."""
    sliced = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in which if which is not None else range(parts):
        sliced.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def plain_lost_writes(i, now_ms=jobs.REPLICA_READ_MS - 12 * jobs.HOUR_MS):
    column = ["table_name", "row_key", "family", "qualifier"]
    kept = valid_cells(i.raw("src_cells").select(*CELL_COLUMNS), i.catalog.where("replicated"))
    replica = i.rep().groupBy(*column).agg(F.max("ts").alias("replica_ts"))
    return kept.where(F.col("ts") <= now_ms).select(*column, "ts").distinct().join(replica, column, "left").where("replica_ts IS NULL OR replica_ts < ts")


@pytest.fixture(scope="module")
def many_files(spark, small_dir):
    """The input tables with both cell tables stored as folders of three files."""
    root = tempfile.mkdtemp(prefix="many-files-")
    for name in ("src_cells", "rep_cells"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for name in ("table_families", "peers"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("table", ["single file", "folder"])
def test_streams_equal_their_batch_jobs(spark, small_dir, many_files, table):
    root = small_dir if table == "single file" else many_files
    pairs = [
        (jobs.stream_latest_cells, jobs.latest_cells(spark, root)),
        (jobs.stream_missing_rows, jobs.missing_rows(spark, root)),
        (jobs.stream_verify_counts, jobs.verify_all_tables(spark, root).where("source_rows > 0").select("table_name", "good_rows", "bad_rows", "updated_rows")),
        (jobs.upsert_verdicts, jobs.verify_table(spark, root).drop("possibly_deleted")),
        (jobs.lost_writes, plain_lost_writes(Inputs(spark, root))),
    ]
    for stream, batch in pairs:
        want = sorted(batch.collect())
        assert want and sorted(stream(spark, root).collect()) == want
        assert sorted(stream(spark, root).collect()) == want  # a second run finds its state and nothing new


def test_latest_cells_stream_restarts(spark, small_dir):
    i = Inputs(spark, small_dir)
    raw = i.raw("src_cells")
    work = tempfile.mkdtemp(prefix="stream-latest-")
    arrive, state = os.path.join(work, "arrive"), os.path.join(work, "state")

    def validate(batch):
        return valid_cells(batch, i.catalog)

    # Two slices arrive, the stream runs and stops; then the other two arrive.
    for which in ([0, 1], [2, 3]):
        write_parts(raw, arrive, 4, seed=3, which=which)
        stream = S.read_cell_stream(spark, arrive + "/*", raw.schema, max_files=1)
        got = S.stream_latest_cells(spark, stream, state, validate)
    assert sorted(got.collect()) == sorted(latest_cells(i.src()).collect())


def test_stop_between_the_writes_of_a_batch_loses_nothing(spark, small_dir, monkeypatch):
    i = Inputs(spark, small_dir)
    both = (
        i.raw("src_cells").select(*CELL_COLUMNS).withColumn("side", F.lit("source"))
        .unionByName(i.raw("rep_cells").where("peer_id = '1'").select(*CELL_COLUMNS).withColumn("side", F.lit("replica")))
    )
    work = tempfile.mkdtemp(prefix="stream-upsert-")
    write_parts(both, os.path.join(work, "in"), 4, seed=11)
    stream = S.read_cell_stream(spark, os.path.join(work, "in") + "/*", both.schema, max_files=1)

    def run():
        return S.stream_verify(spark, stream, None, os.path.join(work, "state"), lambda b: valid_cells(b, i.catalog))

    write, writes = StoredTable.add, []

    def stopping(table, rows, batch_id):
        writes.append(table.path)
        if len(writes) == 5:
            raise OSError("stopped for the test")
        write(table, rows, batch_id)

    monkeypatch.setattr(StoredTable, "add", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    want = verify_table(i.src(), i.rep()).select("table_name", "row_key", "verdict", "reason")
    assert sorted(run().collect()) == sorted(want.collect())


CELL = "table_name string, row_key binary, family string, qualifier binary, ts bigint, value binary, side string"


def test_lost_writes_are_withdrawn_when_they_arrive(spark, tmp_path, monkeypatch):
    """Cells of one column arrive in several runs, one of them after the table was merged."""
    monkeypatch.setattr(store, "MERGE_EVERY", 2)

    def run(side, *versions, now=100):
        rows = [("t", b"r", "f", b"q", ts, b"v", side) for ts in versions]
        spark.createDataFrame(rows, CELL).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(CELL).parquet(f"{tmp_path}/in")
        found = S.lost_writes(spark, stream, f"{tmp_path}/state", lambda cells: cells.where("ts IS NOT NULL"), now, 10)
        return sorted((r.ts, r.replica_ts) for r in found.collect())

    assert run("source", 10, 20, 20, None, 95) == [(10, None), (20, None)]  # 95 is still under way
    assert run("replica", 10) == [(20, 10)]
    assert run("source", 5, 30) == [(20, 10), (30, 10)]  # 5 was overwritten before it was read
    assert run("replica", 25) == [(30, 25)]
    assert run("replica", 30, now=200) == [(95, 30)]
    assert run("replica", 99, now=200) == run("source", 1, now=200) == []


def test_a_new_dump_starts_a_new_state(spark, small_dir, tmp_path):
    for name in ("table_families", "peers"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    cells = spark.read.parquet(f"{small_dir}/src_cells.parquet")
    for share in (1.0, 0.3):  # the second dump replaces the first and holds less
        cells.sample(share, seed=1).write.mode("overwrite").parquet(f"{tmp_path}/src_cells.parquet")
        for _ in range(2):
            assert sorted(jobs.stream_latest_cells(spark, str(tmp_path)).collect()) == sorted(jobs.latest_cells(spark, str(tmp_path)).collect())


def test_a_batch_reads_only_its_own_buckets(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    table = StoredTable(spark, str(tmp_path), "key long, value long", ["key"], lambda rows: rows.groupBy("key").agg(F.max_by("value", "batch").alias("value")))
    for batch in range(18):  # the sixteenth merges the table
        table.add(rows.withColumn("value", F.col("value") + batch), batch)
    one = rows.where("key = 7").select("key")
    bucket = one.select(table._bucket()).first().bucket
    for file in tmp_path.glob("*/batch=*/bucket=*/*.parquet"):
        if f"bucket={bucket}/" not in str(file) or not {"merged", "batch=16", "batch=17"} & {*file.parts}:
            file.write_bytes(b"unreadable")
    assert [tuple(r) for r in table.read(17, one).collect()] == [(7, 14 + 17)]
