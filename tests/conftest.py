"""Shared fixtures: one local Spark session for the whole run, the folder of
test tables (from TEST_DATA_DIR) and a DuckDB comparison helper."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duckdb(folder: str, sql: str, tables=("order_lines", "order_feed", "patient_records")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duckdb(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
