"""Comparing a Spark result with an expected pandas frame as a bag of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every table of ``folder`` as a view."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
    return df


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in r) for r in _plain(df).itertuples(index=False, name=None)]

    def key(t):
        rounded = tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t)
        exact = tuple((x is None, x if isinstance(x, float) else 0.0) for x in t)
        return rounded, exact

    return sorted(rows, key=key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal column names and equal bags of rows (floats to 1e-6 relative)."""
    assert list(actual.columns) == list(expected.columns)
    a, b = _rows(actual), _rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {x} != expected {y}"
