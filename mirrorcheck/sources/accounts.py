"""Typed tables as versioned cells.

An ordinary table with one row per version of an entity (here accounts: an
id, a version time and value columns) becomes cells so that it can be
reconciled exactly like a store table: row key = the id, one family, one
qualifier per column, ts = the version time in epoch milliseconds, value =
the column's value as text.  NULL means "no value" and gives no cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCOUNT_KEY = "account_id"
ACCOUNT_TIME = "updated_at"
# Value columns of the account table and their types, in table order.
ACCOUNT_COLUMNS = {
    "status": "string",
    "email": "string",
    "display_name": "string",
    "tier": "string",
    "balance_cents": "bigint",
    "credit_limit_cents": "bigint",
    "country": "string",
    "note": "string",
}
ACCOUNT_FAMILY = "a"


def epoch_millis(ts: str) -> Column:
    """Timestamp column to epoch milliseconds, rounded down (integer maths)."""
    return F.expr(f"(unix_micros(`{ts}`) - pmod(unix_micros(`{ts}`), 1000)) div 1000")


def to_cells(
    df: DataFrame,
    key: str = ACCOUNT_KEY,
    time: str = ACCOUNT_TIME,
    columns: Sequence[str] = tuple(ACCOUNT_COLUMNS),
    family: str = ACCOUNT_FAMILY,
) -> DataFrame:
    """Melt a typed table into ``row_key, family, qualifier, ts, value``.

    Values are cast to text first (``unpivot`` needs one type; integers
    print in plain decimal) and NULLs dropped after.  Rows without a version
    time cannot become cells and are left out (see :func:`quarantine_rows`).
    Exact repeats collapse.
    """
    typed = df.where(F.col(time).isNotNull()).select(
        F.col(key).alias("row_key"),
        epoch_millis(time).alias("ts"),
        *[F.col(c).cast("string").alias(c) for c in columns],
    )
    cells = typed.unpivot(["row_key", "ts"], list(columns), "qualifier", "value").where(F.col("value").isNotNull())
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "ts", "value").distinct()


def quarantine_rows(src: DataFrame, rep: DataFrame, key: str = ACCOUNT_KEY, time: str = ACCOUNT_TIME) -> DataFrame:
    """Typed rows with no version time, from both sides, repeats kept."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(time).isNull()).select(
            F.lit(name).alias("side"), F.col(key), F.col("balance_cents"), F.lit("NULL_UPDATED_AT").alias("problem")
        )

    return side(src, "source").unionByName(side(rep, "replica"))


def current_state(cells: DataFrame, columns: dict = ACCOUNT_COLUMNS, key: str = ACCOUNT_KEY) -> DataFrame:
    """Rebuild the current typed row of every entity from its cells.

    Each column takes the value of its newest cell (greatest ts, ties to the
    greater text), converted back to its type; a later version with NULL
    never clears a value.  One aggregation with one partial state per column.
    """
    picks = [
        F.max(F.when(F.col("qualifier") == c, F.struct("ts", "value"))).alias(f"_{c}") for c in columns
    ]
    agg = cells.groupBy("row_key").agg(*picks, F.max("ts").alias("updated_ms"))
    return agg.select(
        F.col("row_key").alias(key),
        *[F.col(f"_{c}.value").cast(t).alias(c) for c, t in columns.items()],
        "updated_ms",
    )
