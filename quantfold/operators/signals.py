"""Entry rules, sizing, stops, full trade signals and risk tables.

Every rule is a join of a fact table (bars, positions, ticks) with the
weekday-pattern model, a dimension table of at most 28 cells per symbol.
No join is hinted: the model grows with the symbol universe, so Spark's
adaptive execution broadcasts it only while it measures small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.functions import labels as L
from quantfold.functions.timeutil import date_lit
from quantfold.operators.patterns import CELL, DEFAULT_VOLATILITY, kelly_size, model_symbol

MIN_WIN_RATE = 0.55
LOW_RISK_MULTIPLIER = 0.1
DEFAULT_VOLATILITY_LEVEL = 0.02
NO_MODEL_STOP = 0.02
REWARD_RATIO = 1.5

# Cells the older same-day rule never trades: (weekday, pattern).
DENIED_CELLS = [("Saturday", "continuous_rise"), ("Sunday", "fall_then_rise")]

# Stop-and-target scenarios: (scenario, contracts, stop percent, target percent).
RISK_SCENARIOS = [(1, 1, 2.0, 4.0), (2, 5, 5.0, 10.0), (3, 3, 1.0, 2.0)]

# Account risk profiles: level -> (max leverage, max position share, stop-loss share, margin buffer).
RISK_PROFILES = {
    "conservative": (2, 0.2, 0.04, 0.2),
    "medium": (5, 0.5, 0.08, 0.15),
    "aggressive": (10, 0.8, 0.12, 0.1),
}
DEFAULT_RISK_LEVEL = "conservative"


def _decide(cells: DataFrame, model: DataFrame, min_win_rate: float) -> DataFrame:
    """Left-join decision cells to the model and apply the long-only Kelly rule."""
    m = model.select(*CELL, "win_rate", "return_rate")
    j = cells.join(m, CELL, "left")
    ok = F.coalesce(F.col("win_rate") > min_win_rate, F.lit(False))
    size = kelly_size(F.col("win_rate"), F.col("return_rate"), LOW_RISK_MULTIPLIER)
    return j.select("symbol", "decision_date", "week_period", F.col("pattern").alias("shape"),
                    ok.alias("should_trade"), F.when(ok, "long").otherwise("none").alias("direction"),
                    F.when(ok, size).otherwise(F.lit(0.0)).alias("size"))


def entry_decisions(shapes: DataFrame, model: DataFrame, min_win_rate: float = MIN_WIN_RATE) -> DataFrame:
    """Decision for the day after each bar from that bar's weekday and two-close shape."""
    cells = shapes.select("symbol", F.date_add("trade_date", 1).alias("decision_date"),
                          L.weekday_name("trade_date").alias("week_period"), F.col("shape_2").alias("pattern"))
    return _decide(cells, model, min_win_rate)


def same_day_entry_decisions(shapes: DataFrame, model: DataFrame, min_win_rate: float = MIN_WIN_RATE,
                             denied: list[tuple[str, str]] = DENIED_CELLS) -> DataFrame:
    """Older rule: the decision day's own weekday, the four-close shape, and denied cells."""
    nxt = F.date_add("trade_date", 1)
    cells = shapes.select("symbol", nxt.alias("decision_date"), L.weekday_name(nxt).alias("week_period"),
                          F.col("shape_4").alias("pattern"))
    deny = F.lit(False)
    for day, pattern in denied:
        deny = deny | ((F.col("week_period") == day) & (F.col("pattern") == pattern))
    allowed = model.filter(~deny)
    return _decide(cells, allowed, min_win_rate)


def volatility_table(fresh_volatility: DataFrame, known_symbols: DataFrame) -> DataFrame:
    """Weekday volatility per model symbol: fresh values, or the default set for known symbols
    without a fresh model.  ``known_symbols`` is one column ``symbol``."""
    fresh = fresh_volatility.select("symbol", "week_period", "volatility")
    missing = known_symbols.distinct().join(fresh.select("symbol").distinct(), "symbol", "left_anti")
    defaults = F.array(*[F.struct(F.lit(d).alias("week_period"), F.lit(v).alias("volatility"))
                         for d, v in DEFAULT_VOLATILITY.items()])
    dflt = missing.select("symbol", F.explode(defaults).alias("d")).select("symbol", "d.week_period", "d.volatility")
    return fresh.unionByName(dflt)


def attach_volatility(df: DataFrame, volatility: DataFrame, symbol_col: Column, weekday_col: Column) -> DataFrame:
    """Adds ``volatility`` for (model symbol, weekday) and ``has_model`` (the symbol has any volatility).

    A symbol with volatilities but not for that weekday gets the default level.
    """
    x = df.withColumn("_msym", symbol_col).withColumn("_wd", weekday_col)
    v = volatility.select(F.col("symbol").alias("_msym"), F.col("week_period").alias("_wd"),
                          F.col("volatility").alias("_v"))
    known = volatility.select(F.col("symbol").alias("_msym")).distinct().withColumn("has_model", F.lit(True))
    x = x.join(v, ["_msym", "_wd"], "left").join(known, "_msym", "left")
    has = F.coalesce(F.col("has_model"), F.lit(False))
    vol = F.when(has, F.coalesce(F.col("_v"), F.lit(DEFAULT_VOLATILITY_LEVEL)))
    return x.withColumn("volatility", vol).withColumn("has_model", has).drop("_msym", "_wd", "_v")


def stop_multiplier(v: Column) -> Column:
    """Volatility multiplier of the initial stop: wider multiples for calmer weekdays."""
    return F.when(v > 0.025, 1.5).when(v < 0.02, 2.0).otherwise(1.8)


def stop_price(price: Column, v: Column, is_long: Column) -> Column:
    """Initial stop; without any volatility for the symbol, a flat 2% from the price."""
    move = v * stop_multiplier(v)
    with_v = F.when(is_long, price * (1 - move)).otherwise(price * (1 + move))
    flat = F.when(is_long, price * (1 - NO_MODEL_STOP)).otherwise(price * (1 + NO_MODEL_STOP))
    return F.when(v.isNotNull(), with_v).otherwise(flat)


def stop_levels(positions: DataFrame, volatility: DataFrame) -> DataFrame:
    """Initial stop of each stored position from its entry weekday's volatility."""
    p = positions.select("account", "symbol", "entry_time", "direction",
                         F.col("entry_price").cast("double").alias("price"))
    x = attach_volatility(p, volatility, model_symbol(F.col("symbol")), L.weekday_name("entry_time"))
    return x.select("account", "symbol", "entry_time", "direction", "volatility",
                    stop_price(F.col("price"), F.col("volatility"), F.col("direction") == "long").alias("stop_level"))


def trade_signals(decisions: DataFrame, bars: DataFrame, volatility: DataFrame, balance: float = 10000.0,
                  reward_ratio: float = REWARD_RATIO) -> DataFrame:
    """Full daily signal: entry decision, stop, target, amount and quantity at the bar's close."""
    d = decisions.join(bars.select("symbol", F.date_add("trade_date", 1).alias("decision_date"),
                                   F.col("close").alias("price")), ["symbol", "decision_date"])
    d = d.withColumn("accepted", F.col("should_trade") & (F.col("size") > 0))
    x = attach_volatility(d, volatility, model_symbol(F.col("symbol")), L.weekday_name("decision_date"))
    price, acc = F.col("price"), F.col("accepted")
    stop = stop_price(price, F.col("volatility"), F.lit(True))
    amount = F.lit(balance) * F.col("size")
    return x.select(
        "symbol", "decision_date", "accepted",
        F.when(acc, F.lit(None).cast("string")).otherwise(F.lit("unfavorable_conditions")).alias("reason"),
        "price", F.when(acc, stop).alias("stop_loss"),
        F.when(acc, price * (1 + (price - stop) / price * reward_ratio)).alias("take_profit"),
        F.when(acc, amount).alias("trade_amount"), F.when(acc, amount / price).alias("quantity"))


def risk_reward(latest_prices: DataFrame, scenarios: list[tuple[int, int, float, float]] = RISK_SCENARIOS) -> DataFrame:
    """Loss, profit and reward-to-risk rating of each scenario at each instrument's price."""
    sc = F.array(*[F.struct(F.lit(i).alias("scenario"), F.lit(float(c)).alias("contracts"),
                            F.lit(s).alias("stop_pct"), F.lit(t).alias("target_pct")) for i, c, s, t in scenarios])
    x = latest_prices.select("symbol", "price", F.explode(sc).alias("s"))
    price = F.col("price")
    stop = price * (1 - F.col("s.stop_pct") / 100)
    target = price * (1 + F.col("s.target_pct") / 100)
    y = x.select("symbol", F.col("s.scenario").alias("scenario"), "price", stop.alias("stop"), target.alias("target"),
                 ((price - stop) * F.col("s.contracts")).alias("max_loss"),
                 ((target - price) * F.col("s.contracts")).alias("max_profit"))
    ratio = F.round(F.try_divide(F.col("max_profit"), F.col("max_loss")), 2)
    y = y.withColumn("ratio", ratio)
    return y.withColumn("rating", F.when(F.col("ratio") >= 2, "low").when(F.col("ratio") >= 1.5, "medium")
                        .otherwise("high"))


def attach_risk_profile(accounts: DataFrame, level_col: str = "risk_level") -> DataFrame:
    """Leverage, position share, stop and margin buffer from each account's risk level.

    Unknown or missing levels use the conservative profile.
    """
    table = F.create_map(*[x for name, vals in RISK_PROFILES.items()
                           for x in (F.lit(name), F.struct(*[F.lit(v) for v in vals]))])
    lvl = F.col(level_col)
    known = F.coalesce(F.try_element_at(table, lvl), table[F.lit(DEFAULT_RISK_LEVEL)])
    eff = F.when(F.try_element_at(table, lvl).isNotNull(), lvl).otherwise(F.lit(DEFAULT_RISK_LEVEL))
    return accounts.select("*", eff.alias("effective_level"), known.alias("_p")).select(
        *accounts.columns, "effective_level",
        F.col("_p.col1").cast("int").alias("max_leverage"), F.col("_p.col2").alias("max_position_share"),
        F.col("_p.col3").alias("stop_loss_share"), F.col("_p.col4").alias("margin_buffer"))


def entry_actions(flat: DataFrame, decisions: DataFrame, cash: DataFrame, costly: DataFrame, volatility: DataFrame,
                  day: date, reward_ratio: float = REWARD_RATIO) -> DataFrame:
    """Whether to open each (``account``, ``symbol``) of ``flat`` at its ``price`` on ``day``, or the first reason not to.

    ``decisions`` are daily entry decisions, ``cash`` has one ``cash_balance``
    per account, ``costly`` the symbols whose funding costs too much.
    """
    entry = (decisions.filter((F.col("decision_date") == date_lit(day)) & F.col("should_trade") & (F.col("size") > 0))
             .select(F.col("symbol").alias("model"), "size"))
    x = (flat.withColumn("model", model_symbol(F.col("symbol"))).join(entry, "model", "left").join(cash, "account", "left")
         .join(costly.select("symbol").distinct().withColumn("costly", F.lit(True)), "symbol", "left"))
    x = attach_volatility(x, volatility, F.col("model"), L.weekday_name(date_lit(day)))
    price = F.col("price")
    reason = (F.when(price.isNull(), "no_price").when(F.col("size").isNull(), "unfavorable_conditions")
              .when(F.col("cash_balance").isNull(), "signal_generation_error").when(F.col("costly"), "high_funding_cost"))
    stop, opens = stop_price(price, F.col("volatility"), F.lit(True)), F.col("reason").isNull()
    return x.withColumn("reason", reason).select(
        "account", "symbol", "price", F.when(opens, "open_position").otherwise("no_trade").alias("action"), "reason",
        F.when(opens, stop).alias("stop_loss"), F.when(opens, price * (1 + (price - stop) / price * reward_ratio)).alias("take_profit"),
        F.when(opens, F.col("size") * F.col("cash_balance")).alias("trade_amount"))
