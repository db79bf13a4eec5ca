"""Response decoders, candle and funding tables, and funding reports against SQL."""

from __future__ import annotations

import pytest

from conftest import data_sets
from oracle import assert_same_rows
from quantfold.plans import market as M
from quantfold.plans import streams as ST

CASES = [
    ("response_rejects", M.response_rejects, M.RESPONSE_REJECTS_SQL),
    ("decode_candles", M.decode_candles, M.DECODE_CANDLES_SQL),
    ("candles", M.candles, M.CANDLE_TABLE_SQL),
    ("candles_between", M.candles_between, M.CANDLES_BETWEEN_SQL),
    ("latest_candles", M.latest_candles, M.LATEST_CANDLES_SQL),
    ("candle_rollups", M.candle_rollups, M.CANDLE_ROLLUPS_SQL),
    ("decode_funding", M.decode_funding, M.DECODE_FUNDING_SQL),
    ("funding", M.funding, M.FUNDING_TABLE_SQL),
    ("funding_window", M.funding_window, M.FUNDING_WINDOW_SQL),
    ("funding_trend", M.funding_trend, M.FUNDING_TREND_SQL),
    ("latest_funding", M.latest_funding, M.LATEST_FUNDING_SQL),
    ("funding_cost", M.funding_cost, M.FUNDING_COST_SQL),
    ("funding_gate", M.funding_gate, M.FUNDING_GATE_SQL),
    ("decode_tickers", M.decode_tickers, M.DECODE_TICKERS_SQL),
    ("decode_positions", M.decode_positions, M.DECODE_POSITIONS_SQL),
    ("decode_open_orders", M.decode_open_orders, M.DECODE_OPEN_ORDERS_SQL),
    ("decode_balances", M.decode_balances, M.DECODE_BALANCES_SQL),
    ("cash_balance", M.cash_balance, M.CASH_BALANCE_SQL),
    ("market_trade_prints", M.market_trade_prints, M.MARKET_TRADE_PRINTS_SQL),
    ("spot_universe", M.spot_universe, M.SPOT_UNIVERSE_SQL),
    ("listed_swaps", M.listed_swaps, M.LISTED_SWAPS_SQL),
    ("backfill_bars", M.backfill_bars, M.BACKFILL_BARS_SQL),
    ("hourly_bar_features", M.hourly_bar_features, M.HOURLY_BAR_FEATURES_SQL),
    ("backfill_load_audit", M.backfill_load_audit, M.BACKFILL_LOAD_AUDIT_SQL),
    ("backfill_page_plan", M.backfill_page_plan, M.BACKFILL_PAGE_PLAN_SQL),
    ("daily_history_load", M.daily_history_load, M.DAILY_HISTORY_LOAD_SQL),
    ("candle_upsert_stream", ST.candle_upsert_stream, M.CANDLE_TABLE_SQL),
    ("funding_upsert_stream", ST.funding_upsert_stream, M.FUNDING_TABLE_SQL),
    ("funding_trend_stream", ST.funding_trend_stream, M.FUNDING_DAILY_SQL),
    ("tick_stream", ST.tick_stream, M.DECODE_TICKERS_SQL),
]


@pytest.mark.parametrize("folder", data_sets(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), folder, sql, tol=1e-9)
