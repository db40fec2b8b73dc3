"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal
import math

import duckdb
import pytest

from mirrorcheck import jobs
from mirrorcheck.sql import reference_sql

TABLES = ["src_cells", "rep_cells", "rep_cells_later", "table_families", "peers", "verify_runs", "account_src", "account_rep"]
SQL = reference_sql()


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    want = duck.execute(SQL[name]).fetchall()
    got = df.collect()
    assert rows_key(got) == rows_key(want)
