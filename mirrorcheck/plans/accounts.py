"""Reconciling a typed table with its replica copy through cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions import compare as C
from mirrorcheck.operators import pairs as P
from mirrorcheck.operators.cells import latest_cells
from mirrorcheck.sources.accounts import ACCOUNT_KEY

KEY = ("row_key",)


def account_pairs(src_cells: DataFrame, rep_cells: DataFrame, how: str = "left") -> DataFrame:
    """Paired account rows with verdict, reason and flags."""
    pairs = P.pairs_from_cells(latest_cells(src_cells, KEY), latest_cells(rep_cells, KEY), KEY, how)
    return P.with_reason(P.with_verdict(pairs))


def verify_accounts(src_cells: DataFrame, rep_cells: DataFrame) -> DataFrame:
    """One row: verdict counts, missing and replica-only accounts."""
    pairs = P.with_verdict(
        P.pairs_from_cells(latest_cells(src_cells, KEY), latest_cells(rep_cells, KEY), KEY, "full")
    )
    s, r, v = F.col("src_cells").isNotNull(), F.col("rep_cells").isNotNull(), F.col("verdict")
    return pairs.agg(
        F.count_if(s & (v == C.GOOD)).alias("good_rows"),
        F.count_if(s & (v == C.BAD)).alias("bad_rows"),
        F.count_if(s & (v == C.UPDATED)).alias("updated_rows"),
        F.count_if(s & ~r).alias("missing_rows"),
        F.count_if(~s & r).alias("replica_only_rows"),
    )


def diff_accounts(src_cells: DataFrame, rep_cells: DataFrame) -> DataFrame:
    """Differing columns of every source account, matched by column name."""
    pairs = P.pairs_from_cells(latest_cells(src_cells, KEY), latest_cells(rep_cells, KEY), KEY)
    return P.diff_cells(pairs, KEY).select(
        F.col("row_key").alias(ACCOUNT_KEY),
        F.col("qualifier").alias("column_name"),
        "src_ts",
        "rep_ts",
        "src_value",
        "rep_value",
        "status",
    )


def account_reason_counts(src_cells: DataFrame, rep_cells: DataFrame) -> DataFrame:
    """Source accounts per (verdict, reason) that occurs."""
    return account_pairs(src_cells, rep_cells).groupBy("verdict", "reason").agg(F.count(F.lit(1)).alias("rows"))
