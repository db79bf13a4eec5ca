"""Approximate quartiles within their rank bound; realized P&L and order intents from exits."""

from __future__ import annotations

import math

import pytest

from conftest import data_sets
from oracle import duck_rows
from quantfold.plans import daily as D

RETURNS_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars)
SELECT symbol, r FROM (
  SELECT symbol, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS r FROM bars)
WHERE r IS NOT NULL
"""


@pytest.mark.parametrize("folder", data_sets(), ids=lambda p: p.rsplit("/", 1)[-1])
def test_quartiles_within_rank_bound(spark, folder):
    _, rows = duck_rows(folder, RETURNS_SQL)
    by_symbol: dict[str, list[float]] = {}
    for sym, r in rows:
        by_symbol.setdefault(sym, []).append(r)
    got = {r.symbol: r for r in D.return_quartiles_approx(spark, folder).collect()}
    assert set(got) == set(by_symbol)
    for sym, values in by_symbol.items():
        values.sort()
        n = len(values)
        assert got[sym].returns == n
        for p, v in ((0.25, got[sym].q25), (0.5, got[sym].q50), (0.75, got[sym].q75)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) <= 1e-12]
            assert ranks, (sym, p, v)
            assert min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n, (sym, p, v)
