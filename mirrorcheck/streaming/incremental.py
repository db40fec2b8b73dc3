"""Incremental reconciliation over arriving cells.

Arriving cells are read with Structured Streaming and handled per
micro-batch (``foreachBatch``), reusing the batch operators:

* each batch adds its newest versions to a stored table; readers take the
  newest per column (ts, then value), so late and out-of-order arrivals are harmless;
* verdicts are recomputed only for the row keys a batch touched, from the stored buckets that
  hold them, and added to a stored verdict table, where the row of the latest batch counts;
* source writes stay stored until the replica has them or a newer version, so those left
  after the allowed time are lost;
* the stream's checkpoint records which input was processed, and a batch
  that runs again replaces its own rows, so a restart neither loses nor
  double-counts cells.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorcheck.operators.cells import ROW, latest_cells
from mirrorcheck.operators.pairs import pairs_from_cells, with_reason, with_verdict
from mirrorcheck.sources.cells import CELL_COLUMNS, CELL_SCHEMA
from mirrorcheck.streaming.store import StoredTable

WRITES = "table_name string, row_key binary, family string, qualifier binary, ts bigint, side string"
COLUMN = [*ROW, "family", "qualifier"]
VERDICTS = "table_name string, row_key binary, verdict string, reason string"


class StateDir:
    """Folders of one incremental job: checkpoint and stored tables."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def stored_cells(spark: SparkSession, path: str) -> StoredTable:
    """Newest version of every column among all batches."""
    return StoredTable(spark, path, CELL_SCHEMA, ROW, latest_cells)


def stored_verdicts(spark: SparkSession, path: str) -> StoredTable:
    """Verdict and reason that the latest batch gave each row."""
    newest = F.max_by(F.struct("verdict", "reason"), "batch").alias("v")
    return StoredTable(spark, path, VERDICTS, ROW, lambda rows: rows.groupBy(*ROW).agg(newest).select(*ROW, "v.verdict", "v.reason"))


def touched_rows(*cells: DataFrame) -> DataFrame:
    """Distinct row identities of one or more batches of cells."""
    keys = cells[0].select(*ROW)
    for c in cells[1:]:
        keys = keys.unionByName(c.select(*ROW))
    return keys.distinct()


def reverify(src_latest: DataFrame, rep_latest: DataFrame, touched: DataFrame) -> DataFrame:
    """Verdict and reason of the touched rows that have source cells."""
    s = src_latest.join(touched, list(ROW), "left_semi")
    r = rep_latest.join(touched, list(ROW), "left_semi")
    return with_reason(with_verdict(pairs_from_cells(s, r))).select(*ROW, "verdict", "reason")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_cell_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Cell versions arriving as Parquet files: ``path`` is a folder of files, a single file or a glob.

    ``max_files`` caps the files read per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_latest_cells(spark: SparkSession, cells: DataFrame, state: str,
                        validate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep the newest version of every column from a stream of versions.

    ``cells`` is a streaming DataFrame of raw cells; ``validate`` drops rows
    the store could not hold.  Returns the stored table after the stream
    has processed everything available.
    """
    d = StateDir(state)
    latest = stored_cells(spark, d.latest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest.add(latest_cells(validate(batch.select(*CELL_COLUMNS))), batch_id)

    _run(cells, handle, d.checkpoint)
    return latest.read()


def stream_missing_rows(spark: SparkSession, src_latest: DataFrame, rep_stream: DataFrame, state: str,
                        validate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Source rows the replica still lacks while replica cells stream in.

    Each batch stores the distinct row keys that arrived; the missing set is
    the source rows without an arrived key.
    """
    d = StateDir(state)
    arrived = StoredTable(spark, d.arrived, "table_name string, row_key binary", ROW, lambda rows: rows.select(*ROW).distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived.add(validate(batch.select(*CELL_COLUMNS)).select(*ROW).distinct(), batch_id)

    _run(rep_stream, handle, d.checkpoint)
    counts = src_latest.groupBy(*ROW).agg(F.count(F.lit(1)).cast("int").alias("n_src_cells"))
    return counts.join(arrived.read(), list(ROW), "left_anti")


def stream_verify(spark: SparkSession, src_stream: DataFrame, rep_latest: DataFrame | None, state: str,
                  validate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a stored verdict table current as cells stream in.

    With ``rep_latest`` given, only source cells stream and the replica is
    read as it stands.  Otherwise ``src_stream`` carries a ``side`` column
    ('source' or 'replica') and both sides' newest versions are stored.
    Returns the stored verdict table: ``table_name, row_key, verdict, reason``.
    """
    d = StateDir(state)
    stored = {"source": stored_cells(spark, d.src_latest), "replica": stored_cells(spark, d.rep_latest)}
    verdicts = stored_verdicts(spark, d.verdicts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        side = F.lit("source") if rep_latest is not None else F.col("side")
        names = ["source"] if rep_latest is not None else [*stored]
        cells = {name: validate(batch.where(side == name).select(*CELL_COLUMNS)) for name in names}
        for name in names:
            stored[name].add(latest_cells(cells[name]), batch_id)
        touched = touched_rows(*cells.values())
        rep_now = stored["replica"].read(batch_id, touched) if rep_latest is None else rep_latest
        verdicts.add(reverify(stored["source"].read(batch_id, touched), rep_now, touched), batch_id)

    _run(src_stream, handle, d.checkpoint)
    return verdicts.read()


def _open_writes(rows: DataFrame) -> DataFrame:
    """Per column the replica's newest ``ts`` and, each once, the source writes that are newer than it."""
    arrived = rows.where("side = 'replica'").groupBy(*COLUMN).agg(F.max("ts").alias("ts"))
    writes = rows.where("side = 'source'").select(*COLUMN, "ts").distinct()
    newer = writes.join(arrived.withColumnRenamed("ts", "replica_ts"), COLUMN, "left").where("replica_ts IS NULL OR ts > replica_ts")
    return newer.select(*COLUMN, "ts", F.lit("source").alias("side")).unionByName(arrived.withColumn("side", F.lit("replica")))


def lost_writes(spark: SparkSession, cells: DataFrame, state: str, validate: Callable[[DataFrame], DataFrame],
                now_ms: int, allowed_ms: int) -> DataFrame:
    """Source writes that the replica still lacks ``allowed_ms`` after they were made.

    ``cells`` is a stream of both sides' raw cells with a ``side`` column ('source' or 'replica').  A write is one
    version of a column, whatever its value.  It has arrived once the replica holds that
    version or a newer one of the column, whichever side's cells are read first.  So a
    write can be listed by one run and no longer by the next.  Writes after ``now_ms - allowed_ms`` are still under way:
    they stay stored for later runs.  ``replica_ts`` is the newest version that the replica has.

    Writes that have arrived leave the store at its next merge, so it holds little more than one row per column.
    """
    d = StateDir(state)
    watched = StoredTable(spark, d.watched, WRITES, COLUMN, _open_writes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = [validate(batch.where(F.col("side") == side).select(*CELL_COLUMNS)).withColumn("side", F.lit(side)) for side in ("source", "replica")]
        watched.add(_open_writes(valid[0].unionByName(valid[1]).select(*COLUMN, "ts", "side")), batch_id)

    _run(cells, handle, d.checkpoint)
    rows = watched.read()
    due = rows.where((F.col("side") == "source") & (F.col("ts") <= now_ms - allowed_ms)).drop("side")
    return due.join(rows.where("side = 'replica'").select(*COLUMN, F.col("ts").alias("replica_ts")), COLUMN, "left")
