"""Account jobs against SQL, and the backtest against a plain loop over bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import data_sets
from oracle import assert_same_rows
from quantfold.operators import accounts as A
from quantfold.operators import backtest as BT
from quantfold.operators import positions as PS
from quantfold.operators import signals as SG
from quantfold.plans import accounts

CASES = [
    ("risk_limit_checks", accounts.risk_limit_checks, accounts.RISK_LIMIT_CHECKS_SQL),
    ("net_trade_returns", accounts.net_trade_returns, accounts.NET_TRADE_RETURNS_SQL),
    ("model_drift", accounts.model_drift, accounts.MODEL_DRIFT_SQL),
    ("portfolio_risk", accounts.portfolio_risk, accounts.PORTFOLIO_RISK_SQL),
    ("equity_reconciliation", accounts.equity_reconciliation, accounts.EQUITY_RECONCILIATION_SQL),
    ("next_actions", accounts.next_actions, accounts.NEXT_ACTIONS_SQL),
    ("walk_forward_patterns", accounts.walk_forward_patterns, accounts.WALK_FORWARD_PATTERNS_SQL),
]


@pytest.mark.parametrize("folder", data_sets(), ids=lambda p: p.rsplit("/", 1)[-1])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def plain_backtest(bars: list[tuple[dt.datetime, float]], sizes: dict[dt.date, float]) -> list[tuple]:
    out, capital, held = [], 100.0, None
    for time, price in bars:
        if held is None:
            if sizes.get(time.date(), 0) > 0:
                held = dict(time=time, price=price, size=sizes[time.date()], best=0.0)
            continue
        gain = held["best"]
        stop = held["price"] * max(0.964, *(level if gain > step else 0 for step, level in ((0.01, 1.0), (0.02, 1.005), (0.03, 1.01))))
        reason = ("stop_loss" if price <= stop else "take_profit" if price >= held["price"] * 1.054
                  else "time_limit" if time - held["time"] > dt.timedelta(hours=24) else None)
        if reason:
            profit = capital * held["size"] * (price / held["price"] - 1)
            capital += profit
            out.append((held["time"], time, reason, round(profit, 9), round(capital, 9)))
            held = None
        else:
            held["best"] = max(held["best"], price / held["price"] - 1)
    return out + ([(held["time"], None, None, None, round(capital, 9))] if held else [])


def test_backtest_equals_plain_loop(spark):
    rng, price, start = random.Random(4), 100.0, dt.datetime(2023, 1, 1)
    bars = []
    for hour in range(24 * 250):  # a made-up price walk with a gap
        price *= 1 + rng.gauss(0.0004, 0.008)
        if hour % 97:
            bars.append((start + dt.timedelta(hours=hour), price))
    frame = spark.createDataFrame([("X", t, p) for t, p in bars], "symbol string, open_time timestamp, close double")
    closes = {t.date(): p for t, p in bars}
    days = spark.createDataFrame([("X", d, p) for d, p in closes.items()], "symbol string, trade_date date, close double")
    sizes = {}
    for r in BT.walk_forward_patterns(days).filter("should_trade").collect():
        p, gain = r["win_rate"], r["avg_next_return"]
        sizes[r["trade_date"] + dt.timedelta(days=1)] = min(max(0, p - (1 - p) / (gain / 0.01)) * 0.1, 0.5) if gain > 0 else 0
    rows = sorted(BT.strategy_backtest(frame).collect(), key=lambda r: r["entry_time"])
    got = [(r["entry_time"], r["exit_time"], r["exit_reason"], None if r["profit"] is None else round(r["profit"], 9), round(r["capital"], 9))
           for r in rows]
    want = plain_backtest(bars, sizes)
    assert got == want and len(want) > 20
    report = BT.backtest_report(BT.strategy_backtest(frame), frame).first()
    values = [100.0] + [w[4] for w in want if w[1]]
    assert report["trades"] == len(values) - 1
    assert report["final_capital"] == pytest.approx(values[-1])
    assert report["max_drawdown"] == pytest.approx(max((max(values[:i + 1]) - v) / max(values[:i + 1]) for i, v in enumerate(values)))


def test_money_in_contracts_and_in_spot(spark):
    at = dt.datetime(2024, 3, 1, 5)
    closed = spark.createDataFrame([("a", "X-USDT-SWAP", at, 10.0, 0.1, 3.0), ("a", "X-USDT", at, 10.0, 0.1, 3.0),
                                    ("a", "Y-USDT-SWAP", at + dt.timedelta(days=2), -4.0, -0.1, 3.0)],
                                   "account string, symbol string, exit_time timestamp, profit_amount double, profit_pct double, size double")
    contracts = spark.createDataFrame([("X-USDT-SWAP", 0.01)], "symbol string, contract_value double")
    rows = [tuple(r)[1:] for r in A.daily_account_pnl(closed, contracts).orderBy("pnl_date").collect()]
    assert rows == [(at.date(), 2, 2, pytest.approx(0.4), pytest.approx(0.4)),
                    (dt.date(2024, 3, 3), 1, 0, -4.0, pytest.approx(-3.6))]


def test_one_price_acts_on_held_positions(spark):
    # Made-up positions and one price each: stop, target, time limit, a moved stop, one already tighter, no entry time, no price.
    at, old = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 29)
    new = dt.datetime(2024, 3, 30, 12)
    rows = [("stop", "long", 100.0, 99.0, 120.0, new, 98.0), ("target", "short", 100.0, 0.0, 90.0, new, 89.0),
            ("late", "long", 100.0, 90.0, 0.0, old, 100.5), ("moved", "short", 100.0, 105.0, 0.0, new, 97.5),
            ("tight", "long", 100.0, 101.0, 0.0, new, 102.5), ("timeless", "long", 100.0, 0.0, 0.0, None, 100.0)]
    held = spark.createDataFrame([("a", *r[:6]) for r in rows] + [("a", "unpriced", "long", 1.0, 0.0, 0.0, new)],
                                 "account string, symbol string, direction string, entry_price double, stop_loss double, "
                                 "take_profit double, entry_time timestamp")
    prices = spark.createDataFrame([(r[0], r[6]) for r in rows], "symbol string, price double")
    got = {r["symbol"]: (r["action"], r["reason"], r["stop_loss"]) for r in PS.act_on_price(held, prices, at).collect()}
    assert got == {"stop": ("close_position", "stop_loss", None), "target": ("close_position", "take_profit", None),
                   "late": ("close_position", "time_limit", None), "moved": ("update_stops", None, pytest.approx(99.5)),
                   "tight": ("hold_position", None, None), "timeless": ("hold_position", None, None)}


def test_first_reason_against_an_entry(spark):
    # Made-up instruments: one that can open, and one for each reason that stops an entry.
    day = dt.date(2024, 3, 31)
    flat = spark.createDataFrame([("a", "X-USDT", 10.0), ("a", "Y-USDT", 10.0), ("b", "X-USDT", 10.0), ("a", "X-USDT-SWAP", 10.0),
                                  ("b", "X-USDC", None)], "account string, symbol string, price double")
    decisions = spark.createDataFrame([("X-USD", day, True, 0.1), ("Y-USD", day, True, 0.0), ("Y-USD", dt.date(2024, 3, 30), True, 0.1)],
                                      "symbol string, decision_date date, should_trade boolean, size double")
    cash = spark.createDataFrame([("a", 500.0)], "account string, cash_balance double")
    costly = spark.createDataFrame([("X-USDT-SWAP",)], "symbol string")
    volatility = spark.createDataFrame([("X-USD", "Sunday", 0.03)], "symbol string, week_period string, volatility double")
    rows = SG.entry_actions(flat, decisions, cash, costly, volatility, day).collect()
    assert {(r["account"], r["symbol"]): r["reason"] for r in rows} == {
        ("a", "X-USDT"): None, ("a", "Y-USDT"): "unfavorable_conditions", ("b", "X-USDT"): "signal_generation_error",
        ("a", "X-USDT-SWAP"): "high_funding_cost", ("b", "X-USDC"): "no_price"}
    opened = next(r for r in rows if r["action"] == "open_position")
    assert tuple(opened)[5:] == pytest.approx((9.55, 10.675, 50.0))
