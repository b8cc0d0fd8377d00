"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "price_quotes", "order_feed_lines", "quote_feed_lines"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).date()) if not hasattr(v, "hour") or pd.Timestamp(v).time() == pd.Timestamp(0).time() else str(pd.Timestamp(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, str) and pd.isna(v)) else v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ordered: bool = False) -> None:
    """Both frames hold the same multiset of rows (floats compared with a tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), (len(a), len(e))
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, re_)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
