"""Shared fixtures: one Spark session, data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["telemetry_msgs", "shopping_lines", "monitoring_msgs", "station_reports", "counter_msgs",
          "vin_brands", "record_changes", "brand_change_msgs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[8]").appName("tidewater-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-tests-")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = normalized(spark_df.collect())
    cur = con.execute(sql)
    want = normalized(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
