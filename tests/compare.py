"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def _same(a, b, rel=1e-6, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if not hasattr(a, "hour") else a == b
    return a == b


def _round_row(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    """Same multiset of rows, floats compared with a relative tolerance."""
    got = spark_df.toPandas()
    columns = list(columns or spark_df.columns)
    assert list(expected.columns)[: len(columns)] == columns or set(columns) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {columns}"
    )
    g = sorted((_round_row(r) for r in rows(got, columns)), key=_key)
    e = sorted((_round_row(r) for r in rows(expected, columns)), key=_key)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    gs = sorted(rows(got, columns), key=lambda r: _key(_round_row(r)))
    es = sorted(rows(expected, columns), key=lambda r: _key(_round_row(r)))
    for a, b in zip(gs, es):
        assert all(_same(x, y) for x, y in zip(a, b)), f"row differs:\n spark     {a}\n reference {b}"
