"""Compare a Spark job's rows with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["candle_responses", "funding_responses", "market_responses", "account_responses", "bar_pages",
          "daily_bars", "open_positions", "trade_history", "strategy_signals", "pattern_snapshots",
          "macro_observations", "account_settings"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, tol: float = 1e-9):
    """Rows of ``df`` equal the SQL's rows as multisets, columns by position, floats within ``tol``."""
    spark_cols = df.columns
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cols, want = duck_rows(folder, sql)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(cols) == len(spark_cols), (cols, spark_cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    bad = []
    for g, w in zip(got, want):
        ok = all(_close(a, b, tol) for a, b in zip(g, w))
        if not ok:
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
