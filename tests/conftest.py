"""Shared fixtures: one local Spark session and DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

RAW_TABLES = [
    "fact_sales",
    "dim_products",
    "dim_customers",
    "epidemic_daily",
    "housing_sales",
    "intraday_attendance",
    "attendance_log",
    "report_settings",
]


def scale_dir(name: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd``, ...)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-ckpt-"))
    yield session


@pytest.fixture()
def store(spark):
    """A fresh storage folder for one test's tables and stream state."""
    return tempfile.mkdtemp(prefix="tallyframe-store-")


def duck_connect(source_dir: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(sql: str, source_dir: str) -> list[tuple]:
    return duck_connect(source_dir).execute(sql).fetchall()


def duck_columns(sql: str, source_dir: str) -> list[str]:
    cur = duck_connect(source_dir).execute(sql)
    return [d[0] for d in cur.description]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a = normalize([tuple(r) for r in actual], ordered)
    e = normalize([tuple(r) for r in expected], ordered)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
