"""Out-of-sample tests of the weekday-pattern rule: day by day, and as a trading loop over hourly bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.numeric import ratio
from quantfold.operators.bars import close_return_patterns
from quantfold.operators.patterns import kelly_size
from quantfold.operators.positions import LONG_STEPS, MAX_HOLD_SECONDS
from quantfold.operators.signals import LOW_RISK_MULTIPLIER, MIN_WIN_RATE

STOP, TARGET = 0.964, 1.054
START_CAPITAL = 100.0
TRADE_SCHEMA = ("symbol string, entry_time timestamp, entry_price double, size double, amount double, exit_time timestamp,"
                " exit_price double, exit_reason string, profit double, capital double")


def walk_forward_patterns(bars: DataFrame, min_win_rate: float = MIN_WIN_RATE) -> DataFrame:
    """Each bar's model cell from strictly earlier bars, the decision it gives, and what followed.

    ``bars`` are unique on (symbol, trade_date).
    """
    earlier = (Window.partitionBy("symbol", "week_period", "pattern").orderBy("trade_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    won = (F.col("next_return") > 0).cast("double")
    x = close_return_patterns(bars).select(
        "symbol", "trade_date", "week_period", "pattern", F.count("next_return").over(earlier).alias("cases"),
        F.avg(won).over(earlier).alias("win_rate"), F.avg("next_return").over(earlier).alias("avg_next_return"), "next_return")
    trade = F.coalesce(F.col("win_rate") > min_win_rate, F.lit(False))
    return x.select("symbol", "trade_date", "week_period", "pattern", "cases", "win_rate", "avg_next_return",
                    trade.alias("should_trade"), "next_return", F.when(trade, F.col("next_return") > 0).alias("hit"))


def strategy_backtest(bars: DataFrame) -> DataFrame:
    """Positions of the trading loop over hourly bars, one after the other, with compounded capital.

    ``bars`` are unique on (symbol, open_time) with a positive ``close``.  The
    decision for a day uses the days before it only.  Whether a bar can open a
    position depends on the exit before it, which no window expresses, so the
    loop runs in Python, one symbol's hours (some thousand a year) at a time.
    """
    day = F.to_date("open_time")
    days = bars.groupBy("symbol", day.alias("trade_date")).agg(F.max_by("close", "open_time").alias("close"))
    size = kelly_size(F.col("win_rate"), F.col("avg_next_return"), LOW_RISK_MULTIPLIER)
    accepted = (walk_forward_patterns(days).filter("should_trade").select("symbol", F.date_add("trade_date", 1).alias("day"), size.alias("size"))
                .filter("size > 0"))
    hours = (bars.select("symbol", "open_time", "close", day.alias("day")).join(accepted, ["symbol", "day"], "left")
             .select("symbol", "open_time", "close", F.coalesce("size", F.lit(0.0)).alias("size")))
    return hours.groupBy("symbol").applyInPandas(_trade, TRADE_SCHEMA)


def _trade(hours: pd.DataFrame) -> pd.DataFrame:
    """Walk through one symbol's bars: open when flat on an accepted day, else test the exits and trail the stop."""
    hours = hours.sort_values("open_time", ignore_index=True)
    times, prices, sizes = hours["open_time"], hours["close"].to_numpy(), hours["size"].to_numpy()
    micros = times.astype("datetime64[us]").astype("int64").to_numpy()
    openings = np.flatnonzero(sizes > 0)
    rows, capital, at = [], START_CAPITAL, 0
    while (k := np.searchsorted(openings, at)) < len(openings):
        start = int(openings[k])
        entry, size = float(prices[start]), float(sizes[start])
        stop, target, amount, reason, i = entry * STOP, entry * TARGET, capital * size, None, start
        while reason is None and (i := i + 1) < len(prices):
            price = prices[i]
            if price <= stop:
                reason = "stop_loss"
            elif price >= target:
                reason = "take_profit"
            elif micros[i] - micros[start] > MAX_HOLD_SECONDS * 1_000_000:
                reason = "time_limit"
            else:
                stop = max(stop, next((entry * level for gain, level in LONG_STEPS if price / entry - 1 > gain), stop))
        profit = amount * (float(prices[i]) / entry - 1) if reason else None
        capital += profit or 0.0
        rows.append((hours["symbol"][0], times[start], entry, size, amount, times[i] if reason else None,
                     float(prices[i]) if reason else None, reason, profit, capital))
        at = i + 1
    return pd.DataFrame(rows, columns=[c.split()[0] for c in TRADE_SCHEMA.split(", ")])


def backtest_report(positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol of ``bars`` how its backtest did, against holding the asset; open positions count nowhere."""
    closed = positions.filter(F.col("exit_time").isNotNull())
    so_far = Window.partitionBy("symbol").orderBy("exit_time").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.lit(START_CAPITAL), F.max("capital").over(so_far))
    profit = F.col("profit")
    lost = F.sum(F.when(profit < 0, -profit))
    done = closed.withColumn("drawdown", (peak - F.col("capital")) / peak).groupBy("symbol").agg(
        F.count("*").alias("trades"), F.count_if(profit > 0).alias("wins"),
        ratio(F.coalesce(F.sum(F.when(profit > 0, profit)), F.lit(0.0)), lost).alias("profit_factor"),
        F.avg((F.unix_micros("exit_time") - F.unix_micros("entry_time")) / 3.6e9).alias("avg_hold_hours"),
        F.max_by("capital", "exit_time").alias("final_capital"), F.max("drawdown").alias("max_drawdown"))
    held = bars.groupBy("symbol").agg((F.max_by("close", "open_time") / F.min_by("close", "open_time") - 1).alias("buy_hold_return"))
    none = lambda c, value: F.coalesce(c, F.lit(value)).alias(c)
    return held.join(done, "symbol", "left").select(
        "symbol", none("trades", 0).cast("bigint").alias("trades"), none("wins", 0).cast("bigint").alias("wins"),
        ratio(F.col("wins"), F.col("trades")).alias("win_rate"), "profit_factor", "avg_hold_hours",
        none("final_capital", START_CAPITAL), none("max_drawdown", 0.0), "buy_hold_return")
