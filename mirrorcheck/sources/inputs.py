"""The standard input set of a reconciliation: dumps, catalog, peers, runs.

``Inputs(spark, root)`` reads ``<root>/<name>.parquet`` for each table and
hands out the validated views every job starts from.  Nothing is read until
a job runs an action; each view is a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mirrorcheck.sources import cells as cellsrc
from mirrorcheck.sources.store import read_table, small

DEFAULT_PEER = "1"


class Inputs:
    """Lazy views over one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def catalog(self) -> DataFrame:
        """The family catalog: table_name, family, max_versions, ttl, replicated."""
        return self.raw("table_families")

    @cached_property
    def peers(self) -> DataFrame:
        return self.raw("peers")

    @cached_property
    def runs(self) -> DataFrame:
        return self.raw("verify_runs")

    def tables(self) -> DataFrame:
        """Every table of the catalog, once."""
        return self.catalog.select("table_name").distinct()

    def src(self) -> DataFrame:
        """Valid source cells (repeats kept; they never change a latest view)."""
        return cellsrc.source_cells(self.raw("src_cells"), self.catalog)

    def src_distinct(self) -> DataFrame:
        """Distinct valid source cell versions."""
        return cellsrc.distinct_cells(self.src())

    def rep(self, peer_id: str = DEFAULT_PEER, dump: str = "rep_cells") -> DataFrame:
        """Valid cells of one peer's replica, in the source layout; an unknown peer is an error."""
        cellsrc.check_peer(self.peers, peer_id)
        return cellsrc.replica_cells(self.raw(dump), self.catalog, peer_id)

    def rep_all(self, dump: str = "rep_cells") -> DataFrame:
        """Valid replica cells of every registered peer, with ``peer_id``."""
        known = self.peers.select("peer_id").distinct()
        return cellsrc.replica_cells(self.raw(dump), self.catalog, None).join(
            small(known), "peer_id", "left_semi"
        )
