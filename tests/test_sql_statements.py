"""Every job that has a SQL statement returns the same bag of rows as DuckDB running
that statement over the same tables, on the small scale and on the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from basketflow.plans import jobs, sql_statements, upkeep
from tests.helpers import assert_same_bag

FOLDERS = ["sf0.001", "odd"]


def _duck(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def duck(data_dir):
    return {name: _duck(os.path.join(data_dir, name)) for name in FOLDERS
            if os.path.isdir(os.path.join(data_dir, name))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_statements.names())
def test_job_matches_sql(spark, data_dir, duck, folder, name):
    if folder not in duck:
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, name, None) or getattr(upkeep, name)
    actual = job(spark, os.path.join(data_dir, folder)).collect()
    expected = duck[folder].execute(sql_statements.statement(name)).fetchall()
    assert_same_bag(actual, expected)
