"""Where replication faults concentrate."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorcheck.functions.keys import key_prefix
from mirrorcheck.operators.cells import ROW, latest_cells
from mirrorcheck.session import checkpointed

ATTRIBUTES = ["family", "prefix", "hour"]


def faulty_units(src: DataFrame, rep: DataFrame) -> DataFrame:
    """Each source row's cells of one family as a unit: its attributes, and whether the replica lacks one, holds it older or with another value."""
    column = [*ROW, "family", "qualifier"]
    found = latest_cells(rep).select(*column, F.col("ts").alias("rep_ts"), F.col("value").alias("rep_value"))
    fault = F.col("rep_ts").isNull() | (F.col("rep_ts") < F.col("ts")) | ((F.col("rep_ts") == F.col("ts")) & (F.col("rep_value") != F.col("value")))
    units = latest_cells(src).join(found, column, "left").groupBy(*ROW, "family").agg(F.max("ts").alias("ts"), F.bool_or(fault).alias("faulty"))
    return units.select("table_name", "family", key_prefix().alias("prefix"), F.expr("ts - pmod(ts, 3600000)").alias("hour"), "faulty")


def fault_patterns(units: DataFrame, least_units: int = 10, least_faulty: int = 5, times: int = 2) -> DataFrame:
    """Combinations of family, key prefix and hour with a raised share of faulty units; attributes that a pattern leaves open are null.

    A pattern's share is at least ``times`` its table's and greater than that of every pattern that
    fixes only some of its attributes, so each attribute named adds to the risk.  Shares are compared as whole
    numbers.  Patterns with few units or faults drop out before any are compared.
    """
    single = units.groupBy("table_name", *ATTRIBUTES).agg(F.count("*").alias("units"), F.count_if("faulty").alias("faulty"))
    fixed = [chosen for size in range(4) for chosen in combinations(ATTRIBUTES, size)]
    sets = [[F.col("table_name"), *map(F.col, chosen)] for chosen in fixed]
    all_patterns = single.groupingSets(sets, "table_name", *ATTRIBUTES).agg(F.grouping_id().alias("open"), F.sum("units").alias("units"), F.sum("faulty").alias("faulty"))
    all_patterns = checkpointed(all_patterns.where((F.col("faulty") >= least_faulty) | (F.col("open") == 7)))

    table = all_patterns.where("open = 7").select("table_name", F.col("units").alias("all_units"), F.col("faulty").alias("all_faulty"))
    raised = (F.col("units") >= least_units) & (F.col("faulty") >= least_faulty) & (F.col("faulty") * F.col("all_units") >= times * F.col("all_faulty") * F.col("units"))
    candidates = all_patterns.where("open < 7").join(table, "table_name").where(raised)

    # Patterns with fewer attributes have at least the faults of the candidate, so none was dropped above.
    wider = F.filter(F.sequence(F.lit(0), F.lit(6)), lambda other: (other != F.col("open")) & (other.bitwiseAND(F.col("open")) == F.col("open")))
    wider = candidates.select("table_name", *ATTRIBUTES, "units", "faulty", F.explode(wider).alias("wider"))
    names = [F.when(F.col("wider").bitwiseAND(F.lit(4 >> k)) == 0, F.col(name)).alias(f"w_{name}") for k, name in enumerate(ATTRIBUTES)]
    held = all_patterns.select(F.col("table_name").alias("w_table"), F.col("open").alias("w_open"), *(F.col(c).alias(f"h_{c}") for c in (*ATTRIBUTES, "units", "faulty")))
    same = (F.col("table_name") == F.col("w_table")) & (F.col("wider") == F.col("w_open"))
    for name in ATTRIBUTES:
        same &= F.col(f"w_{name}").eqNullSafe(F.col(f"h_{name}"))
    no_better = wider.select("*", *names).join(held, same).where("faulty * h_units <= h_faulty * units").select("table_name", *ATTRIBUTES).distinct()
    beaten = F.lit(True)
    for name in ("table_name", *ATTRIBUTES):
        beaten &= candidates[name].eqNullSafe(no_better[name])
    excess = F.col("faulty") - F.col("units") * (F.col("all_faulty") / F.col("all_units"))
    return candidates.join(no_better, beaten, "left_anti").select("table_name", *ATTRIBUTES, "units", "faulty", excess.alias("excess"))
