from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pitwall.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app_name="pitwall-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pitwall-tests-"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="pitwall-test-")


def _norm(v):
    if v is None:
        return (0, "")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        if v.tzinfo is not None:
            v = v.tz_convert(None) if hasattr(v, "tz_convert") else v.replace(tzinfo=None)
        return (3, str(v)[:26])
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    return (4, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
