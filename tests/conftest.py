"""Shared fixtures: one local Spark session, the test table folders, and DuckDB views.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("bar_lines", "etf_lines", "trade_prints", "instruments")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="candlewick-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("candlewick-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, key: list[str], rel: float = 1e-9) -> int:
    """Compare a Spark result with DuckDB SQL row by row on ``key``; returns the row count."""
    got = [r.asDict() for r in spark_df.collect()]
    cols = list(spark_df.columns)
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, row)) for row in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def kf(r):
        return tuple(str(_norm(r[k])) for k in key)

    gmap = {kf(r): r for r in got}
    assert len(gmap) == len(got), "key is not unique in the Spark result"
    for w in want:
        g = gmap.get(kf(w))
        assert g is not None, f"missing key {kf(w)}"
        for c in cols:
            assert _close(g[c], w[c], rel), f"{c} at {kf(w)}: spark={g[c]!r} sql={w[c]!r}"
    return len(got)
