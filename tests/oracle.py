"""Compare a Spark result with an independent DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from playerlens.sources.tables import ENTITY_TABLES, LANDING_CORRECTIONS, LANDING_LINES


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*ENTITY_TABLES, LANDING_LINES, LANDING_CORRECTIONS):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(raw) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in raw]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same(spark_df, folder: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the DuckDB result (columns in order, rows as a multiset)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    want_cols, want = duckdb_result(folder, sql)
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for rg, rw in zip(g, w):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(rg, rw)), f"{rg} != {rw}"
    return len(g)
