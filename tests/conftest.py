"""Shared fixtures: one local Spark session, the test-table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from staymart.session import build_session
    session = build_session("staymart-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


def normalize(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected) -> None:
    """Compare two row lists as multisets, values normalized."""
    a, e = normalized_rows(actual), normalized_rows(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert ra == re_, f"first differing row: {ra} != {re_}"


def duckdb_over(folder: str):
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    import duckdb
    con = duckdb.connect()
    for name in ("listings", "calendar", "amenities_changelog", "calendar_delta"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
