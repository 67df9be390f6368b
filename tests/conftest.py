"""Shared fixtures: one local Spark session, DuckDB over the same Parquet tables,
and an order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from kpiloom.session import build_session

TABLES = (
    "public_entities",
    "performance_indicators",
    "performance_measurements",
    "beneficiary_satisfaction",
    "training_programs",
    "feed_lines",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        "kpiloom-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{round(v, 9):.9g}") + 0.0
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return norm_rows(con.execute(sql).fetchall())


def assert_same_rows(actual: list, expected: list):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if actual != expected:
        diff_a = [r for r in actual if r not in set(expected)][:5]
        diff_e = [r for r in expected if r not in set(actual)][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_a}; only in SQL: {diff_e}")
