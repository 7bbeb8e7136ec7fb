"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from salescope.session import SESSION_DEFAULTS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("salescope-tests") \
        .config("spark.sql.shuffle.partitions", "8")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="salescope-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="salescope-test-")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB with one view per Parquet table of the folder."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                assert x == y, f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"


def assert_matches_sql(df, sql: str, tables_dir: str, rel: float = 1e-9):
    cols, expected = duck_rows(sql, tables_dir)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert_rows_equal([tuple(r) for r in df.collect()], expected, rel)
