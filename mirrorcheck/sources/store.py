"""Reading input tables and guarding small-side broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog-like tables (families, peers, command lines) are broadcast to every
# task.  They are metadata, but they are still measured before broadcasting;
# past this many rows or bytes the join falls back to a shuffle join.
SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 64_000_000


class Folder(str):
    """The path of a folder of tables in ``format``, each stored as ``<name>.<format>``."""

    kind: str

    def __new__(cls, path: str, format: str) -> Folder:
        folder = super().__new__(cls, path)
        folder.kind = format
        return folder


def open_table(spark: SparkSession, place: str, name: str, suffix: str = "") -> DataFrame:
    """Table ``name`` of a database, or of a folder given as a path (or a :class:`Folder`, for formats other than Parquet).

    A place without a slash is a database, also one in another catalog (``catalog.database``).
    A table that doesn't exist is an error.
    """
    if "/" not in place and not isinstance(place, Folder):
        return spark.table(".".join(f"`{part}`" for part in (*place.split("."), name)))
    return spark.read.format(getattr(place, "kind", "parquet")).load(f"{place.rstrip('/')}/{name}{suffix}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name``: ``<root>/<name>.parquet``, or as :func:`open_table` finds it."""
    return open_table(spark, root, name, f".{getattr(root, 'kind', 'parquet')}")


# Outcome of earlier size checks, per application, plan and files: the same catalog
# is checked once, not once per job that joins it, and again when files are added.
_checked: dict[tuple, bool] = {}


def small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    The check reads at most ``max_rows + 1`` rows of the small side.  A side
    that turns out larger is returned unmarked, so Spark plans a shuffle join instead.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), frozenset(df.inputFiles()), max_rows, max_bytes)
    if key not in _checked:
        length = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), length).first()
        _checked[key] = rows <= max_rows and (size or 0) <= max_bytes
    return F.broadcast(df) if _checked[key] else df
