"""Sketches of row keys against plain counts."""

import pytest
from pyspark.sql import functions as F

from mirrorcheck import jobs
from mirrorcheck.plans.sketches import compare_sketches, merge_sketches, row_sketches


def keys(spark, first, last):
    return spark.range(first, last).select(F.lit("t").alias("table_name"), F.col("id").cast("string").cast("binary").alias("row_key"))


def test_small_buckets_are_counted_exactly(spark, small_dir):
    got = {(r.table_name, bytes(r.prefix)): r for r in jobs.sketch_rows(spark, small_dir).collect()}
    want = {(r.table_name, bytes(r.prefix)): (r.source_rows, r.replica_rows) for r in jobs.prefix_row_counts(spark, small_dir).collect()}
    assert {k: (r.source_rows, r.replica_rows) for k, r in got.items()} == want
    assert sum(r.missing_rows for r in got.values()) == jobs.missing_rows(spark, small_dir).count() > 0
    assert sum(r.replica_only_rows for r in got.values()) == jobs.replica_only_rows(spark, small_dir).count() > 0


def test_large_buckets_are_estimated(spark):
    """Four standard errors of 1.6 % of all keys, of which a fifth are on one side only."""
    source, replica = keys(spark, 0, 200_000), keys(spark, 40_000, 200_000)
    [row] = compare_sketches(row_sketches(source, 0), row_sketches(replica, 0)).collect()
    assert (row.source_rows, row.replica_rows, row.missing_rows) == tuple(pytest.approx(n, abs=0.064 * 200_000) for n in (200_000, 160_000, 40_000))
    assert row.replica_only_rows == 0


def test_sketches_are_merged_instead_of_made_anew(spark):
    first, more, whole = (row_sketches(keys(spark, *span)) for span in ((0, 900), (500, 2000), (0, 2000)))
    differing = compare_sketches(merge_sketches(first, more), whole).where("missing_rows + replica_only_rows > 0 OR source_rows <> replica_rows")
    assert differing.isEmpty()
    assert compare_sketches(whole.limit(0), whole).where("missing_rows > 0 OR replica_only_rows <> replica_rows").isEmpty()
