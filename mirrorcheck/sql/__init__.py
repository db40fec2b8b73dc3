"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the input tables as views named after them
(``src_cells``, ``rep_cells``, ``table_families``, ...) and returns the same
rows as the job of that name.  The SQL is written independently of the
Spark plans (window functions instead of arrays), so agreement between the
two is evidence for both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job with reference SQL."""
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
