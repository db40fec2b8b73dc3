"""Helpers building cell DataFrames from compact text: ``a:x@10=p a:y@10=q``."""

from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

CELL_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_key", BinaryType()),
    StructField("family", StringType()),
    StructField("qualifier", BinaryType()),
    StructField("ts", LongType()),
    StructField("value", BinaryType()),
])


def parse_row(text: str):
    """``fam:qual@ts=value`` cells separated by spaces; ``-`` means none."""
    if text.strip() == "-":
        return []
    out = []
    for cell in text.split():
        col, rest = cell.split("@")
        fam, qual = col.split(":")
        ts, value = rest.split("=")
        out.append((fam, qual.encode(), int(ts), value.encode()))
    return out


def cells_df(spark, rows: dict, table: str = "t"):
    """``{row_key: cell text}`` as a cell DataFrame."""
    data = [(table, key.encode() if isinstance(key, str) else key, f, q, ts, v)
            for key, text in rows.items() for (f, q, ts, v) in (parse_row(text) if isinstance(text, str) else text)]
    return spark.createDataFrame(data, CELL_SCHEMA)
