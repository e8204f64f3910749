"""Shared fixtures: one local Spark session, the test-data folder, a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = ("po_lines", "scan_events", "sku_master", "holidays", "model_registry")


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from ordercast.session import build_session
    scratch = tempfile.mkdtemp(prefix="ordercast-tests-")
    session = build_session("local[4]", "ordercast-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """Small tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")


def duck_rows(sql: str, root: str):
    """Run reference SQL in DuckDB with each table of ``root`` as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_df, sql: str, root: str, digits: int = 6):
    """The Spark result equals the DuckDB result as a multiset (floats rounded)."""
    cols, expected = duck_rows(sql, root)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y, tol=1e-6):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return x == y
