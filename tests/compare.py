"""Comparison of a Spark result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "lead", "deal", "deal_task", "deal_comment", "area", "area_deal", "mall", "group", "user", "user_access", "area_deal_change",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW crm_{t} AS SELECT * FROM read_parquet('{source_dir}/crm_{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(records: Sequence[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 5) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: Sequence[str], tol: float = 1e-7):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert (va is None) == (ve is None), f"row {i} column {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"
                if va is not None:
                    assert abs(va - ve) <= tol * max(1.0, abs(ve)), f"row {i} column {c}: {va!r} vs {ve!r}"
            else:
                assert va == ve, f"row {i} column {c}: {va!r} vs {ve!r}\n{ra}\n{re_}"


def assert_matches_sql(df, sql: str, source_dir: str, tol: float = 1e-7):
    """Assert that Spark DataFrame ``df`` holds the same multiset of rows as ``sql`` on DuckDB."""
    columns = df.columns
    actual = rows_of(df.collect())
    con = duck(source_dir)
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    expected = rows_of(res)
    assert_same_rows(actual, expected, columns, tol)
