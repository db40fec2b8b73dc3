"""Stored sketches of row keys: how many rows two sides have in common, without reading either again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions.keys import key_prefix

BUCKET = ["table_name", "prefix"]


def row_sketches(cells: DataFrame, n: int = 2, log2_entries: int = 12) -> DataFrame:
    """A theta sketch ``keys`` of the row keys for each table and key prefix of ``n`` bytes.

    Up to ``2 ** log2_entries`` keys a sketch is exact; beyond that its size stays the same, and the relative
    standard error of a count is ``2 ** (-log2_entries / 2)``.  Each task sends one sketch per prefix, however many cells it reads.
    """
    keys = cells.select("table_name", key_prefix("row_key", n).alias("prefix"), "row_key")
    return keys.groupBy(*BUCKET).agg(F.theta_sketch_agg("row_key", log2_entries).alias("keys"))


def merge_sketches(stored: DataFrame, added: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Sketches of the keys in either table of sketches, for example after new cells have arrived."""
    return stored.unionByName(added).groupBy(*BUCKET).agg(F.theta_union_agg("keys", log2_entries).alias("keys"))


def compare_sketches(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Estimated rows on each side, and rows that only one side has, for each table and key prefix."""
    both = source.withColumnRenamed("keys", "src").join(replica.withColumnRenamed("keys", "rep"), BUCKET, "full")

    def rows(side: str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(side), F.lit(0).cast("bigint"))

    def only(one: str, other: str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_difference(one, other)), rows(one) * F.col(other).isNull().cast("bigint"))

    return both.select(
        *BUCKET, rows("src").alias("source_rows"), rows("rep").alias("replica_rows"),
        only("src", "rep").alias("missing_rows"), only("rep", "src").alias("replica_only_rows"),
    )
