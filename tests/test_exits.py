"""Exits and trailing stops against a plain loop written for the test.

The loop replays each position tick by tick; the jobs express the same rule
with windows.  Inputs are the stored tables and a small made-up book with
edge cases: unset stops, shorts, ties in time, ticks exactly at the limit
and a gap of days after the holding limit.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from quantfold.operators import positions as PS
from quantfold.sources import schemas as SC

LIMIT = dt.timedelta(hours=24)


def replay(position, ticks):
    """(exit_time, exit_price, exit_reason, stop_at_exit, final_stop, raises) of one position."""
    entry = float(position["entry_price"])
    long = position["direction"] == "long"
    tp = float(position["take_profit"] or 0)
    stop = float(position["stop_loss"]) if position["stop_loss"] not in (None, 0) else None
    raises = 0
    mine = sorted((t for t in ticks if t["symbol"] == position["symbol"] and t["ts"] > position["entry_time"]),
                  key=lambda t: (t["ts"], t["arrival"]))
    for t in mine:
        price = t["price"]
        if long:
            hit_stop = stop is not None and price <= stop
            hit_target = tp > 0 and price >= tp
        else:
            hit_stop = stop is not None and price >= stop
            hit_target = tp > 0 and price <= tp
        reason = ("stop_loss" if hit_stop else "take_profit" if hit_target
                  else "time_limit" if t["ts"] - position["entry_time"] > LIMIT else None)
        if reason:
            return t["ts"], price, reason, stop, stop, raises
        gain = price / entry - 1 if long else 1 - price / entry
        steps = [(0.03, 1.01), (0.02, 1.005), (0.01, 1.0)] if long else [(0.03, 0.99), (0.02, 0.995), (0.01, 1.0)]
        level = next((entry * m for g, m in steps if gain > g), None)
        if level is not None:
            new = level if stop is None else (max(stop, level) if long else min(stop, level))
            if new != stop:
                raises += 1
                stop = new
    return None, None, None, None, stop, raises


def check(spark, positions, ticks):
    pos_rows = [r.asDict() for r in positions.collect()]
    tick_rows = [r.asDict() for r in ticks.select("arrival", "symbol", "ts", "price").collect()]
    exits = {(r.account, r.symbol, r.entry_time): r for r in PS.first_exits(positions, ticks).collect()}
    stops = {(r.account, r.symbol, r.entry_time): r for r in PS.trailing_stops(positions, ticks).collect()}
    assert len(exits) == len(pos_rows) == len(stops)
    for p in pos_rows:
        key = (p["account"], p["symbol"], p["entry_time"])
        want = replay(p, tick_rows)
        e, s = exits[key], stops[key]
        got = (e.exit_time, e.exit_price, e.exit_reason, e.stop_at_exit, s.final_stop, s.raises)
        for a, b in zip(got, want):
            if isinstance(b, float) and a is not None:
                assert abs(a - b) < 1e-9 * max(1, abs(b)), (key, got, want)
            else:
                assert a == b, (key, got, want)


def _t(h, m=0, day=1):
    return dt.datetime(2024, 3, day, h, m)


def test_made_up_book(spark):
    # Made-up positions and prices for the test.
    def pos(acct, sym, direction, entry, stop, tp, t):
        d = lambda x: None if x is None else Decimal(str(x))
        return (acct, sym, direction, d(entry), Decimal("1"), d(stop), d(tp), t, "continuous_rise", "Friday", t)
    positions = spark.createDataFrame([
        pos("a", "X-USDT-SWAP", "long", 100, 0, 0, _t(0)),          # unset stop, trails, then times out
        pos("a", "Y-USDT-SWAP", "short", 100, 105, 90, _t(0)),      # short trails down, hits its stop
        pos("b", "X-USDT-SWAP", "long", 100, None, 104, _t(1)),     # target hit
        pos("b", "Z-USDT-SWAP", "long", 100, 95, 0, _t(0)),         # no tick until days after the limit
        pos("c", "W-USDT-SWAP", "long", 100, 95, 0, _t(0)),         # no ticks at all
    ], SC.OPEN_POSITIONS)
    ticks = spark.createDataFrame([
        (1, "X-USDT-SWAP", _t(2), 101.5), (2, "X-USDT-SWAP", _t(3), 102.5), (3, "X-USDT-SWAP", _t(3), 103.5),
        (4, "X-USDT-SWAP", _t(5), 101.2), (5, "X-USDT-SWAP", _t(0, 0, 2), 101.1),   # exactly 24 h: not late
        (6, "X-USDT-SWAP", _t(0, 1, 2), 101.1), (7, "X-USDT-SWAP", _t(2, 0, 2), 104.5),
        (8, "Y-USDT-SWAP", _t(1), 96.5), (9, "Y-USDT-SWAP", _t(2), 101.0),
        (10, "Z-USDT-SWAP", _t(5, 0, 4), 99.0), (11, "Z-USDT-SWAP", _t(6, 0, 4), 90.0),
    ], "arrival bigint, symbol string, ts timestamp, price double")
    check(spark, positions, ticks)


def test_random_books(spark):
    # Made-up prices that drift through stops, targets and trailing steps, with quiet hours and gaps.
    rng = random.Random(8)
    ticks, positions = [], []
    for s in range(12):
        price, at = 100.0, _t(0)
        for i in range(400):
            at += dt.timedelta(seconds=rng.choice([20, 200, 900, 1800]))
            price *= 1 + rng.gauss(0, 0.004)
            ticks.append((len(ticks), f"S{s}", at, price))
            if rng.random() < 0.08:
                side, d = rng.choice(["long", "short"]), Decimal(str(round(price, 8)))
                sign = 1 if side == "long" else -1
                stop = rng.choice([None, Decimal(0), d * (100 - sign * rng.randint(1, 4)) / 100])
                goal = rng.choice([Decimal(0), d * (100 + sign * rng.randint(1, 6)) / 100])
                entered = at + dt.timedelta(seconds=rng.choice([-30, 0, 10]))
                positions.append((f"a{i}", f"S{s}", side, d, Decimal(1), stop, goal, entered, None, None, at))
    check(spark, spark.createDataFrame(positions, SC.OPEN_POSITIONS),
          spark.createDataFrame(ticks, "arrival bigint, symbol string, ts timestamp, price double"))
