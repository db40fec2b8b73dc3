"""Replica reconciliation on Spark.

Compare a versioned cell table (row key, column family, qualifier, timestamp,
value) with its replica and say, per source row, whether the replica is
current (GOOD), behind (BAD) or different in any other way (UPDATED); count
rows; and report missing rows and differing cells as ordinary DataFrames.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst pushes filters into the scans, prunes
columns and plans the shuffles.

Layout:

* ``sources``   - reading cell dumps, the family catalog, peers and typed tables
* ``functions`` - column expressions (verdict predicates, rendering, argv parsing)
* ``operators`` - cell and row operators (latest versions, pairing, diffs, counts)
* ``plans``     - end-to-end jobs built from the operators
* ``streaming`` - incremental versions of the jobs over arriving cells
* ``jobs``      - one function per job taking ``(spark, root)``, where ``root``
  is a folder holding the input tables as ``<name>.parquet``
"""

from mirrorcheck.operators.cells import (
    assemble_rows,
    filter_families,
    filter_time_range,
    latest_cells,
)
from mirrorcheck.operators.pairs import classify_rows, pair_rows
from mirrorcheck.plans.verify import verify_table

__all__ = [
    "assemble_rows",
    "classify_rows",
    "filter_families",
    "filter_time_range",
    "latest_cells",
    "pair_rows",
    "verify_table",
]
