"""Shared fixtures: a local Spark session, the test table folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ("ticket_versions", "metric_set_versions", "user_versions", "export_pages", "report_periods", "events", "nation")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="supportlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("supportlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="supportlens-run-")


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines' results compare equal in."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sorted_rows(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows):
    a, b = sorted_rows(spark_rows), sorted_rows(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\nspark  {x}\nduckdb {y}"
