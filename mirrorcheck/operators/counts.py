"""Counting rows and verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions.compare import BAD, GOOD, UPDATED

VERDICT_COUNT_COLUMNS = ["good_rows", "bad_rows", "updated_rows"]


def verdict_count_aggs(verdict: str = "verdict") -> list:
    """``count_if`` per verdict: partial per task, summed after the shuffle."""
    v = F.col(verdict)
    return [
        F.count_if(v == GOOD).alias("good_rows"),
        F.count_if(v == BAD).alias("bad_rows"),
        F.count_if(v == UPDATED).alias("updated_rows"),
    ]


def verdict_counts(classified: DataFrame, by: Sequence[str] = ("table_name",)) -> DataFrame:
    """Good, bad and updated rows per group (one row overall for ``by=()``).

    With no grouping there is always exactly one row, zeros included.
    """
    if by:
        return classified.groupBy(*by).agg(*verdict_count_aggs())
    return classified.agg(*verdict_count_aggs())


def count_rows(cells: DataFrame, by: Sequence[str] = ("table_name",), key: str = "row_key") -> DataFrame:
    """Exact number of distinct rows (not cells) per group: ``row_count``.

    Reads only the grouping and key columns; each task drops repeated keys
    before the shuffle, so a row with millions of versions sends one record
    per task.
    """
    keys = cells.select(*by, key).distinct()
    return keys.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def approx_count_rows(cells: DataFrame, by: Sequence[str] = ("table_name",), key: str = "row_key", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rows per group with HyperLogLog++ (``approx_rows``).

    One pass and no shuffle of keys: each task keeps a fixed-size sketch per
    group.  ``rsd`` is the relative standard deviation of the estimate.
    """
    return cells.groupBy(*by).agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_rows"))


def fill_groups(groups: DataFrame, counts: DataFrame, on: Sequence[str], zero_columns: Sequence[str]) -> DataFrame:
    """Left-join counts onto a list of groups, turning absent counts into 0.

    Both sides hold one row per group (tables of a catalog, peers), so the
    join is small; AQE turns it into a broadcast from the measured sizes.
    """
    joined = groups.join(counts, list(on), "left")
    return joined.select(
        *on,
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in zero_columns else F.col(c)
          for c in counts.columns if c not in on],
    )


def table_digests(rows: DataFrame) -> dict[str, tuple]:
    """Number of rows and a sum of row hashes for each table, whatever the order of rows."""
    hashes = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    sums = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), F.sum(hashes).alias("hashes"))
    return {r.table_name: (r.n, r.hashes) for r in sums.collect()}
