"""Timelines, fault patterns and digests against plainer ways to the same result."""

import random
from math import log

import pytest
from pyspark.sql import functions as F

from mirrorcheck import jobs
from mirrorcheck.operators.counts import verdict_counts
from mirrorcheck.plans import digests
from mirrorcheck.plans.faults import fault_patterns
from mirrorcheck.plans.verify import verify_table
from mirrorcheck.sources.inputs import Inputs

SCHEMA = "table_name string, row_key binary, family string, qualifier binary, ts long, value binary"


def test_timeline_equals_a_check_at_each_time(spark, small_dir):
    i = Inputs(spark, small_dir)
    timeline = jobs.verdict_timeline(spark, small_dir).cache()
    assert timeline.groupBy("table_name").count().where("count != 720").isEmpty()
    for hour in (1, 2, 333, 719, 720):
        as_of = jobs.MONTH_START_MS + hour * jobs.HOUR_MS
        want = verdict_counts(verify_table(i.src(), i.rep(), end_time=as_of, scope_replica=True))
        got = timeline.where(F.col("as_of") == as_of).drop("as_of").where("good_rows + bad_rows + updated_rows > 0")
        assert sorted(got.collect()) == sorted(want.collect())


def cost(values, cuts):
    charge = 3 * log(len(values)) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (len(values) - 1) / 2
    parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + charge for p in parts)


def test_planted_causes_are_found(spark):
    """One family of one prefix fails in one hour; everything else fails now and then."""
    rows = []
    for k in range(4000):
        family, prefix, hour = "ab"[k % 2], b"%02d" % (k // 2 % 10), k // 20 % 5
        rows.append(("t", family, prefix, hour, (family, prefix, hour) == ("a", b"03", 2) or k % 97 == 0))
    units = spark.createDataFrame(rows, "table_name string, family string, prefix binary, hour long, faulty boolean")
    found = fault_patterns(units).orderBy(F.desc("excess")).collect()
    assert (found[0].units, found[0].faulty) == (40, 40) and (found[0].family, bytes(found[0].prefix), found[0].hour) == ("a", b"03", 2)
    assert fault_patterns(units.withColumn("faulty", F.lit(False))).isEmpty()


def test_digests_find_all_differences(spark, small_dir):
    want = sorted(jobs.diff_cells(spark, small_dir).collect(), key=repr)
    assert want and sorted(jobs.diff_by_digests(spark, small_dir).collect(), key=repr) == want


@pytest.mark.parametrize("depth", [1, 3])
def test_equal_leaves_are_not_read(spark, tmp_path, depth):
    cells = spark.range(60).select(F.lit("t").alias("table_name"), F.col("id").cast("string").cast("binary").alias("row_key"), F.lit("f").alias("family"), F.lit(b"q").alias("qualifier"), F.lit(5).cast("long").alias("ts"), F.lit(b"x").alias("value"))
    changed = cells.where("id != 7").withColumn("ts", F.when(F.col("row_key") == b"9", 4).otherwise(5).cast("long"))
    changed = changed.union(cells.limit(1).withColumn("row_key", F.lit(b"only on the replica")))
    for side, some in (("one", cells), ("other", changed)):
        digests.write_snapshot(some, f"{tmp_path}/{side}", depth)
    leaves = digests.differing_leaves(spark, f"{tmp_path}/one", f"{tmp_path}/other", depth)
    assert 1 <= len(leaves) <= 3
    for file in tmp_path.glob("*/cells/leaf=*/*.parquet"):
        if int(file.parent.name[5:]) not in leaves:
            file.write_bytes(b"unreadable")
    found = digests.diff_snapshots(spark, f"{tmp_path}/one", f"{tmp_path}/other", depth)
    assert sorted((bytes(r.row_key), r.status) for r in found.collect()) == [(b"7", "MISSING_CELL"), (b"9", "STALE_CELL")]
    assert digests.differing_leaves(spark, f"{tmp_path}/one", f"{tmp_path}/one", depth) == []
