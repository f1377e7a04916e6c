"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from cohortlab.session import build_session

TABLES = ["exams", "sites", "patient_registry", "tree_nodes", "exam_csv_lines", "predictions"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd`` below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="cohortlab-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_rows(sql: str, root: str):
    """Run ``sql`` in DuckDB with each table below ``root`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime
    import decimal

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(type(x).__name__), x if not isinstance(x, tuple) else repr(x))
                 for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _round_floats(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def assert_same_rows(df, sql: str, root: str):
    """Spark result equals the SQL result as a multiset (floats within 1e-9), columns by name."""
    cols, expected = duck_rows(sql, root)
    assert list(df.columns) == cols or sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=lambda r: _key(_round_floats(r)))
    exp_sorted = sorted(expected, key=lambda r: _key(_round_floats(r)))
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), (g, e)
