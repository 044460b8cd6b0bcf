"""Comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["bets", "contracts", "comments", "bet_lines", "contract_lines", "comment_lines",
          "dump_pieces"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, keys=None, tol=1e-9) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns),
                                                               list(duck_df.columns))
    a = [tuple(_norm(v) for v in r) for r in spark_df.itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False)]
    assert len(a) == len(b), (len(a), len(b))
    key = (lambda r: tuple("" if x is None else str(x) for x in r))
    a.sort(key=key)
    b.sort(key=key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
