"""Re-checking rows that were not good, after the replica had time to catch up.

The original job tolerated writes that reached the replica after the source
was read by calling such rows "updated" rather than "bad".  Re-verifying just
the non-good rows later tells in-flight writes (now good) from real faults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions.compare import GOOD
from mirrorcheck.operators.cells import ROW, assemble_rows, latest_cells
from mirrorcheck.operators.pairs import pairs_from_cells, with_reason, with_verdict


def reverify_nongood(src: DataFrame, rep_first: DataFrame, rep_later: DataFrame) -> DataFrame:
    """First verdict and reason of each non-good row beside its re-check.

    Each side is read once: the non-good rows of the first pass keep their source
    cells and meet the later replica's.  ``resolved`` is true when the later verdict is GOOD.
    """
    first = with_reason(with_verdict(pairs_from_cells(latest_cells(src), latest_cells(rep_first)))).where(F.col("verdict") != GOOD)
    first = first.select(*ROW, "src_cells", F.col("verdict").alias("first_verdict"), F.col("reason").alias("first_reason"))
    later = assemble_rows(latest_cells(rep_later)).select(*ROW, F.col("cells").alias("rep_cells"))
    again = with_reason(with_verdict(first.join(later, list(ROW), "left")))
    return again.select(*ROW, "first_verdict", "first_reason", "verdict", "reason", (F.col("verdict") == GOOD).alias("resolved"))
