"""Moving store tables to a new cluster: where to split them, and what to copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorcheck.operators.cells import ROW
from mirrorcheck.operators.counts import table_digests
from mirrorcheck.operators.order import with_running_total
from mirrorcheck.sources.cells import CELL_COLUMNS
from mirrorcheck.sources.store import small


#: The ``max_versions`` of a family that keeps all versions.
KEEP_ALL = 2**31 - 1


def region_splits(versions: DataFrame, regions: int = 16) -> DataFrame:
    """Cut each table's keys into up to ``regions`` ranges that hold similar numbers of cells.

    ``versions`` are distinct cell versions.  A row is never cut, so one larger than a
    region's share leaves the region numbers that it covers unused.
    """
    rows = versions.groupBy(*ROW).agg(F.count(F.lit(1)).alias("cells"))
    placed = with_running_total(rows, "table_name", ["row_key"], "cells")
    region = F.expr(f"CAST({int(regions)} * before DIV total AS INT)").alias("region")
    return placed.groupBy("table_name", region).agg(
        F.min("row_key").alias("start_key"), F.count(F.lit(1)).alias("row_count"), F.sum("cells").alias("cell_count")
    )


def unexpired(cells: DataFrame, catalog: DataFrame, now_ms: int) -> DataFrame:
    """Cells within the time to live of their family at ``now_ms``, with the family's ``max_versions``."""
    limits = small(catalog.select("table_name", "family", "max_versions", "ttl_seconds").distinct())
    alive = F.col("ttl_seconds").isNull() | (F.col("ts") >= now_ms - 1000 * F.col("ttl_seconds"))
    return cells.join(limits, ["table_name", "family"]).where(alive).select(*cells.columns, "max_versions")


def served_versions(cells: DataFrame, catalog: DataFrame, now_ms: int) -> DataFrame:
    """The versions that the store still serves at ``now_ms``: not expired, and the newest ``max_versions`` of their column.

    Two values with one timestamp are one version with the greater value; further columns of
    ``cells`` are those of that value.  The largest
    limit of the catalog is given as a plain number too, so that Spark drops surplus
    versions of a hot column before the shuffle.  Where a family keeps all versions, each
    is ranked on its own, so a hot column fills many tasks.
    """
    most = max(1, catalog.where(F.col("max_versions") < KEEP_ALL).agg(F.max("max_versions")).first()[0] or 1)
    column = [*ROW, "family", "qualifier"]
    contents = ["value", *(c for c in cells.columns if c not in CELL_COLUMNS)]
    versions = unexpired(cells, catalog, now_ms).groupBy(*column, "ts", "max_versions").agg(F.max(F.struct(*contents)).alias("_v"))
    versions = versions.select(*column, "ts", "max_versions", "_v.*")
    versions = versions.withColumn("_alone", F.when(F.col("max_versions") == KEEP_ALL, F.col("ts")))
    newest = F.row_number().over(Window.partitionBy(*column, "_alone").orderBy(F.desc("ts")))
    kept = versions.withColumn("_n", newest).where((F.col("_n") <= most) & (F.col("_n") <= F.col("max_versions")))
    return kept.select(*cells.columns)


def peer_versions(cells: DataFrame, catalog: DataFrame, now_ms: int) -> DataFrame:
    """The versions that a store rebuilt from all peers' ``cells`` together serves at ``now_ms``.

    ``holders`` is the number of peers that hold a version with exactly this value.  A column
    deleted on one peer but held by another comes back.
    """
    held = unexpired(cells, catalog, now_ms).groupBy(*CELL_COLUMNS).agg(F.size(F.collect_set("peer_id")).cast("bigint").alias("holders"))
    return served_versions(held, catalog, now_ms)


def copy_tables(spark: SparkSession, cells: DataFrame, catalog: DataFrame, database: str, folder: str, format: str = "parquet") -> DataFrame:
    """Write one table for each table of the catalog into a new ``database``, in ``format``, and return all copies, opened by name.

    ``cells`` are computed once, into ``folder``/cells; the database lies in ``folder``/tables.
    A table without cells is created empty.  Raises if a table exists already or a copy doesn't
    hold exactly its cells.
    """
    cells.write.partitionBy("table_name").parquet(f"{folder}/cells")
    staged = spark.read.schema(cells.schema).parquet(f"{folder}/cells").select(*cells.columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}/tables'")
    copies = staged.limit(0)
    for table in sorted(r.table_name for r in catalog.select("table_name").distinct().collect()):
        name = f"`{database}`.`{table}`"
        staged.where(F.col("table_name") == table).write.saveAsTable(name, format=format)
        copies = copies.union(spark.table(name).select(*cells.columns))
    if table_digests(copies) != table_digests(staged):
        raise RuntimeError(f"the tables in {database} differ from the cells to copy")
    return copies
