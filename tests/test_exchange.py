"""Sketches of two sides against their plain difference; all versions are made up."""

import re

import pytest
from pyspark.sql import functions as F

from mirrorcheck.plans import exchange
from mirrorcheck.session import checkpointed


def versions(spark, first, last):
    key = F.col("id").cast("string").cast("binary")
    return spark.range(first, last).select(F.lit("t").alias("table_name"), key.alias("row_key"), F.lit("f").alias("family"), F.lit(b"q").alias("qualifier"), "id", key.alias("value")).withColumnRenamed("id", "ts")


@pytest.mark.parametrize(("last", "expected"), [(5000, None), (5003, None), (9000, None), (9000, 1), (5000, 0)])
def test_only_differences_are_found(spark, last, expected):
    """Few and many differences, with an estimate and with one that is far too low."""
    src, rep = versions(spark, 0, 5000), versions(spark, 2, last)
    found = exchange.exchange_versions(src.union(src), rep, expected)
    assert sorted((r.ts, r.side) for r in found.collect()) == [(0, "source"), (1, "source")] + [(k, "replica") for k in range(5000, last)]


def test_estimates(spark):
    """Estimates follow the difference, not the size of the sides."""
    hashed = [versions(spark, a, b).select(F.xxhash64("row_key").alias("id")) for a, b in ((0, 60_000), (30, 60_000), (20_000, 60_000))]
    assert exchange.estimate_difference([hashed[0], hashed[0]]) == 0
    assert exchange.estimate_difference([hashed[0], hashed[1]]) == pytest.approx(30, abs=30)
    assert 10_000 < exchange.estimate_difference([hashed[0], hashed[2]]) < 40_000


def test_only_hashes_are_kept_and_shuffled(spark, monkeypatch):
    """Whole versions stay where they are read until the difference is known."""
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().toString())
        return checkpointed(df)

    monkeypatch.setattr(exchange, "checkpointed", keep)
    exchange.exchange_versions(versions(spark, 0, 500), versions(spark, 3, 500))
    assert any("hashpartitioning(id" in plan for plan in plans)
    assert not any(re.search(r"hashpartitioning\([^)]*row_key", plan) for plan in plans)
