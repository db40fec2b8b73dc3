"""Cell dumps: validation, repeats and quarantine.

A cell dump holds one row per stored cell version:
``table_name, row_key, family, qualifier, ts, value`` (replica dumps add
``peer_id``).  The store could only hold a cell with a timestamp, a value and
a family that its table declares, so such rows are the only valid ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorcheck.sources.store import open_table, small

CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA = "table_name string, row_key binary, family string, qualifier binary, ts bigint, value binary"
REPLICA_COLUMNS = ["peer_id"] + CELL_COLUMNS


def scan_cells(spark: SparkSession, place: str, table: str) -> DataFrame:
    """All cells of one store table, opened by its name in a database or a folder (see :func:`~mirrorcheck.sources.store.open_table`).

    The table may lack the column ``table_name``, since its own name says it.
    """
    cells = open_table(spark, place, table)
    return cells.withColumn("table_name", F.lit(table)).select(*CELL_COLUMNS)


def catalog_families(catalog: DataFrame) -> DataFrame:
    """Distinct ``(table_name, family)`` pairs of the family catalog."""
    return catalog.select("table_name", "family").distinct()


def valid_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows the store could hold: ts and value set, family declared.

    Family names match exactly (case and spaces matter).  Repeats are kept;
    use :func:`distinct_cells` where versions are counted.  The catalog is
    broadcast after a size check, so the filter runs map-side.
    """
    fams = small(catalog_families(catalog))
    return (
        cells.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
        .join(fams, ["table_name", "family"], "left_semi")
        .select(*cells.columns)
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Collapse exact repeated rows (retried exports)."""
    return cells.dropDuplicates()


def source_cells(src_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid source cells, repeats kept (they never change a latest view)."""
    return valid_cells(src_raw.select(*CELL_COLUMNS), catalog)


def replica_cells(rep_raw: DataFrame, catalog: DataFrame, peer_id: str | None = "1") -> DataFrame:
    """Valid cells of one peer (or of every peer when ``peer_id`` is None).

    With a peer id the result has the source layout; without, ``peer_id`` is
    kept as the first column.  The peer filter is pushed into the scan.
    """
    if peer_id is None:
        return valid_cells(rep_raw.select(*REPLICA_COLUMNS), catalog)
    one = rep_raw.where(F.col("peer_id") == F.lit(peer_id)).select(*CELL_COLUMNS)
    return valid_cells(one, catalog)


def check_peer(peers: DataFrame, peer_id: str) -> None:
    """Raise if ``peer_id`` is not a registered replication peer."""
    if peers.where(F.col("peer_id") == F.lit(peer_id)).limit(1).count() == 0:
        raise ValueError(f"unknown replication peer: {peer_id!r}")


def load_source_cells(src_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct valid source cell versions, the input of source-side work."""
    return distinct_cells(source_cells(src_raw, catalog))


def load_replica_cells(
    rep_raw: DataFrame, peers: DataFrame, catalog: DataFrame, peer_ids: list[str] | None = None
) -> DataFrame:
    """Distinct valid replica cell versions of the listed (or all known) peers.

    Only registered peers are read; a disabled peer is read like any other.
    Asking for an unregistered peer raises ``ValueError``.
    """
    if peer_ids is not None:
        for p in peer_ids:
            check_peer(peers, p)
        rep_raw = rep_raw.where(F.col("peer_id").isin(peer_ids))
    known = small(peers.select("peer_id").distinct())
    rep = rep_raw.select(*REPLICA_COLUMNS).join(known, "peer_id", "left_semi")
    return distinct_cells(valid_cells(rep, catalog))


def _problem(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    fams = small(catalog_families(catalog).withColumn("_known", F.lit(True)))
    tagged = cells.join(fams, ["table_name", "family"], "left")
    problem = (
        F.when(F.col("ts").isNull(), "NULL_TS")
        .when(F.col("value").isNull(), "NULL_VALUE")
        .when(F.col("_known").isNull(), "UNKNOWN_FAMILY")
    )
    return tagged.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("_known")


def quarantine_invalid_cells(src_raw: DataFrame, rep_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every dump row the store could not hold, with its first problem.

    Repeats are kept, so that this and the valid rows account for every
    input row.  Problems: ``NULL_TS``, ``NULL_VALUE``, ``UNKNOWN_FAMILY``.
    """
    out = ["side", "peer_id"] + CELL_COLUMNS + ["problem"]
    src = _problem(catalog, src_raw.select(*CELL_COLUMNS)).select(
        F.lit("source").alias("side"), F.lit(None).cast("string").alias("peer_id"), *CELL_COLUMNS, "problem"
    )
    rep = _problem(catalog, rep_raw.select(*REPLICA_COLUMNS)).select(
        F.lit("replica").alias("side"), "peer_id", *CELL_COLUMNS, "problem"
    )
    return src.unionByName(rep).select(*out)


def duplicate_cells(src_raw: DataFrame) -> DataFrame:
    """Dump rows occurring more than once (NULL equals NULL), with copies.

    Grouping on all six columns spreads even the hottest row across tasks,
    since its versions differ in ts and value; partial counts run map-side.
    """
    return (
        src_raw.select(*CELL_COLUMNS)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
