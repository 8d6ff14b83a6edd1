"""Every job that has reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from jobintel import jobs
from jobintel.oracles import oracle_queries

TABLES = ["sources", "run_manifest", "captures", "snapshot_rows", "export_rows"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    con = _duck(folder)
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(oracle_queries()[name]).fetchall())
    df = getattr(jobs, name)(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == want, (list((want - got).elements())[:3], list((got - want).elements())[:3])
    assert [d[0] for d in con.execute(oracle_queries()[name]).description] == df.columns
