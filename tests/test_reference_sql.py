import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from spokewise import jobs
from spokewise.plans.sql import reference_sql

SQL = reference_sql()
JOBS = {name: getattr(jobs, name) for name in SQL}


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.execute(SQL[name]).fetchall()
    df = JOBS[name](spark, sf001)
    got = df.collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
