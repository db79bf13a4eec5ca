"""Declared schemas for every stored table and payload item (never inferred)."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               LongType, StringType, StructField, StructType, TimestampType)

S, L, D, TS, DT, B = StringType(), LongType(), DoubleType(), TimestampType(), DateType(), BooleanType()
PRICE = DecimalType(20, 8)
PCT = DecimalType(8, 4)


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _strings(*names) -> StructType:
    return _struct(*[(n, S) for n in names])


# Landed responses, as the ingestion jobs receive them.
CANDLE_RESPONSES = _struct(("arrival", L), ("symbol", S), ("bar", S), ("received_at", TS), ("body", S))
FUNDING_RESPONSES = _struct(("arrival", L), ("symbol", S), ("received_at", TS), ("body", S))
MARKET_RESPONSES = _struct(("arrival", L), ("endpoint", S), ("symbol", S), ("received_at", TS), ("body", S))
ACCOUNT_RESPONSES = _struct(("arrival", L), ("account", S), ("endpoint", S), ("received_at", TS), ("body", S))
BAR_PAGES = _struct(("arrival", L), ("symbol", S), ("interval", S), ("page_start", TS), ("page_end", TS),
                    ("received_at", TS), ("body", S))

# Stored history and state.
DAILY_BARS = _struct(("symbol", S), ("trade_date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
                     ("adj_close", D), ("volume", D))
OPEN_POSITIONS = _struct(("account", S), ("symbol", S), ("direction", S), ("entry_price", PRICE), ("size", PRICE),
                         ("stop_loss", PRICE), ("take_profit", PRICE), ("entry_time", TS), ("pattern", S),
                         ("day_of_week", S), ("updated_at", TS))
TRADE_HISTORY = _struct(("account", S), ("symbol", S), ("entry_time", TS), ("exit_time", TS), ("entry_price", D),
                        ("exit_price", D), ("profit_pct", D), ("profit_amount", D), ("day_of_week", S),
                        ("pattern_type", S), ("exit_reason", S))
STRATEGY_SIGNALS = _struct(("signal_id", L), ("strategy_name", S), ("symbol", S), ("signal_time", TS),
                           ("trade_executed", B), ("trade_result", S), ("profit_pct", D), ("confidence_score", D))
PATTERN_SNAPSHOTS = _struct(("symbol", S), ("week_period", S), ("pattern", S), ("cases", L),
                            ("avg_next_return", PCT), ("next_day_win_rate", PCT), ("avg_current_return", PCT),
                            ("avg_movement", PCT), ("updated_at", TS))
MACRO_OBSERVATIONS = _struct(("series_id", S), ("obs_date", DT), ("value", D))

ACCOUNT_SETTINGS = _struct(("account", S), ("changed_at", TS), ("risk_level", S), ("position_mode", S), ("margin_mode", S),
                           ("order_type", S))

TABLES: dict[str, StructType] = {
    "candle_responses": CANDLE_RESPONSES,
    "funding_responses": FUNDING_RESPONSES,
    "market_responses": MARKET_RESPONSES,
    "account_responses": ACCOUNT_RESPONSES,
    "bar_pages": BAR_PAGES,
    "daily_bars": DAILY_BARS,
    "open_positions": OPEN_POSITIONS,
    "trade_history": TRADE_HISTORY,
    "strategy_signals": STRATEGY_SIGNALS,
    "pattern_snapshots": PATTERN_SNAPSHOTS,
    "macro_observations": MACRO_OBSERVATIONS,
    "account_settings": ACCOUNT_SETTINGS,
}

# Payload items.  Every leaf is read as text and cast afterwards.
CANDLE_ITEM = ArrayType(S)          # [ts, o, h, l, c, vol, volCcy, volCcyQuote, confirm]
ARRAY_BAR_ITEM = ArrayType(S)       # [open_time, o, h, l, c, volume, close_time, ...]
FUNDING_ITEM = _strings("instId", "fundingRate", "realizedRate", "fundingTime", "method")
TICKER_ITEM = _strings("instType", "instId", "last", "lastSz", "askPx", "bidPx", "ts")
TRADE_ITEM = _strings("instId", "tradeId", "px", "sz", "side", "ts")
INSTRUMENT_ITEM = _strings("instType", "instId", "baseCcy", "quoteCcy", "minSz", "ctVal", "state")
POSITION_ITEM = _strings("instId", "pos", "avgPx", "markPx", "liqPx", "upl", "uplRatio", "margin", "lever",
                         "mgnRatio")
ORDER_ITEM = _strings("instId", "ordId", "sz", "side", "px", "ordType", "state")
BALANCE_DETAIL = _strings("ccy", "cashBal", "availBal", "upl")
BALANCE_ITEM = StructType([StructField("totalEq", S), StructField("isoEq", S),
                           StructField("details", ArrayType(BALANCE_DETAIL))])


def envelope(item) -> StructType:
    """``{code, msg, data: [item, ...]}``, the wrapper of every exchange response."""
    return StructType([StructField("code", S), StructField("msg", S), StructField("data", ArrayType(item))])


# Tables written by the jobs.
CANDLES = _struct(("symbol", S), ("ts", TS), ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
                  ("volume", PRICE), ("volume_currency", PRICE), ("volume_quote", PRICE), ("is_confirmed", B),
                  ("arrival", L))
FUNDING_RATES = _struct(("symbol", S), ("funding_time", TS), ("funding_rate", D), ("realized_rate", D),
                        ("method", S), ("arrival", L))
TICKS = _struct(("arrival", L), ("symbol", S), ("ts", TS), ("price", D), ("received_at", TS))
