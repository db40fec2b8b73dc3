"""Row reports and the report sink.

The original job explained differences only in task log lines; these turn
them into tables that can be queried, joined and written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions.compare import BAD, GOOD, UPDATED
from mirrorcheck.functions.render import render_bytes, render_row
from mirrorcheck.operators.cells import ROW
from mirrorcheck.operators.counts import verdict_counts
from mirrorcheck.session import checkpointed


def render_keys(rows: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Distinct keys with ``key_text`` (UTF-8 text, else ``0x`` + hex)."""
    return rows.select(*row).distinct().withColumn("key_text", render_bytes("row_key"))


def render_rows(rows: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Assembled rows as ``key_text`` and one line of ``row_text``."""
    return rows.select(*row, render_bytes("row_key").alias("key_text"), render_row("cells").alias("row_text"))


def bad_rows(classified: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Every BAD row with both sides rendered as text."""
    return classified.where(F.col("verdict") == BAD).select(
        *row,
        render_bytes("row_key").alias("key_text"),
        render_row("src_cells").alias("src_row"),
        render_row("rep_cells").alias("rep_row"),
    )


def updated_rows(classified: DataFrame, row: Sequence[str] = ROW) -> DataFrame:
    """Every UPDATED row: both sides (``rep_row`` NULL if missing), flag, reason."""
    return classified.where(F.col("verdict") == UPDATED).select(
        *row,
        render_bytes("row_key").alias("key_text"),
        render_row("src_cells").alias("src_row"),
        render_row("rep_cells").alias("rep_row"),
        "possibly_deleted",
        "reason",
    )


def write_report(classified: DataFrame, path: str | None = None, fmt: str = "parquet", row: Sequence[str] = ROW, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Good, bad and updated rows per group; with a ``path``, the rows that aren't good are also written there.

    For a report, rows are classified once and cut down to their verdict and, unless they are
    good, their texts; the report and the counts both come from that checkpoint.  The report is
    partitioned by verdict and replaces an earlier one at the same path.
    """
    if path is None:
        return verdict_counts(classified, by)
    bad = F.col("verdict") != GOOD
    texts = {"key_text": render_bytes("row_key"), "src_row": render_row("src_cells"), "rep_row": render_row("rep_cells")}
    slim = checkpointed(classified.select(*row, "verdict", "reason", *(F.when(bad, text).alias(name) for name, text in texts.items())))
    report = slim.where(bad).select(*row, "key_text", "verdict", "reason", "src_row", "rep_row")
    report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("verdict").format(fmt).save(path)
    return verdict_counts(slim, by)
