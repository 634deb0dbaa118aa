"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from pitwall import jobs
from pitwall.plans.oracle import ORACLE_SQL
from pitwall.sources.tables import TABLES
from tests.conftest import assert_same_rows, data_root, rows_of, spark_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _folders() -> list[str]:
    root = data_root()
    return [f for f in FOLDERS if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    actual = spark_rows(getattr(jobs, name)(spark, base))
    con = _duck(base)
    expected = rows_of(con.execute(ORACLE_SQL[name]).fetchall())
    assert_same_rows(actual, expected)
