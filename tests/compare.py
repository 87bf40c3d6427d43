"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["station", "parking_info", "parking_daily", "prescriptions", "claims", "claims_revision"]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, folder: str, sql: str, limit_report: int = 5) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(expected)
    if got != want:
        missing = list((want - got).items())[:limit_report]
        extra = list((got - want).items())[:limit_report]
        raise AssertionError(
            f"rows differ: {sum((want - got).values())} missing, {sum((got - want).values())} extra;"
            f" missing e.g. {missing}; extra e.g. {extra}"
        )


def nulls_first(rows) -> list[tuple]:
    """Sort tuples with NULL (None) before any value in each position."""
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
