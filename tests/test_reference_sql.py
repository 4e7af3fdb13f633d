"""Each job that has reference SQL returns the same multiset of rows as DuckDB running
that SQL over the same tables, both at a regular size and on the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import same_rows
from weft.plans import eval_jobs, graph_jobs, ml_jobs, text_jobs
from weft.plans.reference import reference_queries

QUERIES = reference_queries()
MODULES = (text_jobs, ml_jobs, graph_jobs, eval_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = job(name)(spark, folder).collect()
    want = duck(folder).sql(QUERIES[name]).fetchall()
    ok, mismatch = same_rows(got, want)
    assert ok, (name, mismatch)
