"""Rendering keys and rows as report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_bytes(c: Column | str) -> Column:
    """Bytes as text: UTF-8 when valid (unchanged), else ``0x`` + upper hex.

    Lossless: two different byte strings render alike only when one is valid
    text spelling out the other's hex form.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_validate_utf8(c.cast("string")), F.concat(F.lit("0x"), F.hex(c)))


def render_cell(c: Column) -> Column:
    """``family:qualifier@ts=value`` for one cell struct."""
    return F.concat(
        c["family"].cast("string"),
        F.lit(":"),
        render_bytes(c["qualifier"]),
        F.lit("@"),
        c["ts"].cast("string"),
        F.lit("="),
        render_bytes(c["value"]),
    )


def render_row(cells: Column | str) -> Column:
    """A whole row (array of cells) as one line; NULL for a missing row."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.array_join(F.transform(cells, render_cell), " ")
