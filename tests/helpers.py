"""Comparison helpers: run expected-result SQL in DuckDB and compare bags of rows with Spark's result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import Row

TABLES = (
    "registrations", "buyers", "prospects", "car_catalogue", "emission_ratings", "documents",
)


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return Path(root)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def assert_same_bag(spark_df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = normalise(got), normalise(expected)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from the expected-result SQL"
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, mismatches[:5]
