"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cinerank.session import build_session

TABLES = ["user_ratings", "title_lines", "catalog_entries", "listing_feed", "accounts",
          "rating_forms", "personal_ratings", "rec_results", "status_changes", "catalog_edits",
          "signups", "login_attempts"]


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, driver_memory="4g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, sql: str, base: str, rel: float = 1e-9):
    """The Spark result equals the SQL result as a multiset of rows, floats within ``rel``."""
    got_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    exp_cols, exp = duckdb_rows(sql, base)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in exp), key=_key)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, tuple) and x and x[0] == "f" and isinstance(y, tuple) and y[0] == "f":
                assert math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
