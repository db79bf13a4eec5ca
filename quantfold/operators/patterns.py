"""Weekday price-pattern model: statistics, stored snapshots, lookups and screens.

The model is a small dimension table (at most 28 cells per symbol) keyed by
(symbol, week_period, pattern).  Statistics are percents; the trading model
holds fractions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions import labels as L
from quantfold.functions.numeric import ratio
from quantfold.functions.timeutil import minus, ts_lit
from quantfold.operators.bars import by_symbol, close_return_patterns

CELL = ["symbol", "week_period", "pattern"]
STAT_COLUMNS = ["cases", "avg_next_return", "next_day_win_rate", "avg_current_return", "avg_movement"]

# Default model of a symbol with no fresh statistics: (weekday, pattern, win rate, return rate).
DEFAULT_MODEL = [
    ("Sunday", "rise_then_fall", 0.6125, 0.0064),
    ("Sunday", "continuous_fall", 0.6036, 0.0097),
    ("Sunday", "fall_then_rise", 0.4338, -0.0050),
    ("Friday", "continuous_rise", 0.5669, 0.0083),
    ("Friday", "rise_then_fall", 0.5868, 0.0030),
    ("Saturday", "continuous_rise", 0.4424, -0.0060),
]
# Default weekday volatility that goes with the default model.
DEFAULT_VOLATILITY = {"Monday": 0.0299, "Wednesday": 0.0295, "Saturday": 0.0152}


def pattern_stats(bars: DataFrame, digits: int = 2) -> DataFrame:
    """Next-day return statistics per symbol, weekday and two-day pattern (percents).

    ``bars`` must be unique on (symbol, trade_date).  One grouped aggregate with
    partial aggregation; the group key is at most 28 cells per symbol.
    """
    r = close_return_patterns(bars).filter(F.col("next_return").isNotNull())
    return (r.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("cases"),
        F.round(F.avg("next_return") * 100, digits).alias("avg_next_return"),
        F.round(F.avg((F.col("next_return") > 0).cast("double")) * 100, digits).alias("next_day_win_rate"),
        F.round(F.avg("close_return") * 100, digits).alias("avg_current_return"),
        F.round(F.avg(F.abs("close_return")) * 100, digits).alias("avg_movement")))


#: What a cell's statistics are computed from; sums of parts add up to those of the whole.
CELL_SUMS = ["cases", "next_sum", "wins", "return_sum", "movement_sum"]


def _cell_sums(patterns: DataFrame, *keys: str) -> DataFrame:
    return patterns.filter(F.col("next_return").isNotNull()).groupBy(*keys, "week_period", "pattern").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("next_return").alias("next_sum"),
        F.sum((F.col("next_return") > 0).cast("bigint")).alias("wins"),
        F.sum("close_return").alias("return_sum"), F.sum(F.abs("close_return")).alias("movement_sum"))


def year_summaries(bars: DataFrame) -> DataFrame:
    """Mergeable statistics of each symbol's years: one row per (symbol, year).

    ``bars`` has symbol, year, trade_date and close, and all bars of each year
    it holds.  ``cells`` sums the bars whose two predecessors and successor lie
    in the same year.  ``edges`` are the year's first and last three closes,
    from which :func:`stats_from_years` finds what happened across years.
    """
    key = F.struct("symbol", "year").alias("symbol")
    inner = _cell_sums(close_return_patterns(bars.select(key, "trade_date", "close")), "symbol")
    cells = inner.groupBy("symbol").agg(F.collect_list(F.struct("week_period", "pattern", *CELL_SUMS)).alias("cells"))
    days = F.array_sort(F.collect_list(F.struct("trade_date", "close")))
    edges = (bars.groupBy(key).agg(days.alias("d"))
             .select("symbol", F.expr("filter(d, (x, i) -> i < 3 or i >= size(d) - 3)").alias("edges")))
    return edges.join(cells, "symbol", "left").select("symbol.symbol", "symbol.year", "edges", "cells")


def stats_from_years(years: DataFrame, digits: int = 2) -> DataFrame:
    """:func:`pattern_stats` of whole histories, from the summaries of all their years."""
    w = by_symbol()
    edges = years.select("symbol", F.inline("edges")).withColumn(
        "across", F.year(F.lag("trade_date", 2).over(w)) != F.year(F.lead("trade_date").over(w)))
    across = _cell_sums(close_return_patterns(edges, "across").filter("across"), "symbol")
    parts = years.select("symbol", F.inline("cells")).unionByName(across)
    total = parts.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in CELL_SUMS])
    return total.select(*CELL, "cases", *[F.round(F.col(part) / F.col("cases") * 100, digits).alias(name)
                                          for part, name in zip(CELL_SUMS[1:], STAT_COLUMNS[1:])])


def pattern_stats_from_trades(trades: DataFrame, as_of: datetime, days: int = 90,
                              digits: int = 4) -> DataFrame:
    """The same statistics rebuilt from closed trades of the last ``days`` days.

    Every trade row counts as it stands; labels are recoded to English.
    """
    end = ts_lit(as_of)
    start = minus(end, f"{days} days")
    move = ratio(F.abs(F.col("exit_price") - F.col("entry_price")), F.col("entry_price"))
    t = (trades.filter((F.col("exit_time") > start) & (F.col("exit_time") <= end)
                       & F.col("pattern_type").isNotNull())
         .select("symbol", L.english_weekday("day_of_week").alias("week_period"),
                 L.english_pattern("pattern_type").alias("pattern"), "profit_pct", move.alias("move")))
    return t.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("cases"),
        F.round(F.avg("profit_pct") * 100, digits).alias("avg_next_return"),
        F.round(F.avg((F.col("profit_pct") > 0).cast("double")) * 100, digits).alias("next_day_win_rate"),
        F.round(F.avg("move") * 100, digits).alias("avg_current_return"),
        F.round(F.avg("move") * 100, digits).alias("avg_movement"))


def fresh_pattern_stats(snapshots: DataFrame, as_of: datetime, max_age: str = "1 day") -> DataFrame:
    """Stored statistics written within ``max_age`` before ``as_of`` (inclusive)."""
    end = ts_lit(as_of)
    return snapshots.filter((F.col("updated_at") >= minus(end, max_age)) & (F.col("updated_at") <= end))


def newest_cells(snapshots: DataFrame) -> DataFrame:
    """Labels in English, then the newest row per cell (ties: most cases)."""
    s = snapshots.withColumn("week_period", L.english_weekday("week_period")) \
                 .withColumn("pattern", L.english_pattern("pattern"))
    vals = [c for c in s.columns if c not in CELL]
    best = F.max_by(F.struct(*vals), F.struct("updated_at", "cases"))
    return s.groupBy(*CELL).agg(best.alias("v")).select(*CELL, *[F.col(f"v.{c}").alias(c) for c in vals])


def model_lookup(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Trading model: newest fresh cell, rates as fractions."""
    cells = newest_cells(fresh_pattern_stats(snapshots, as_of))
    return cells.select(*CELL,
                        (F.col("next_day_win_rate").cast("double") / 100).alias("win_rate"),
                        (F.col("avg_next_return").cast("double") / 100).alias("return_rate"),
                        (F.col("avg_movement").cast("double") / 100).alias("movement"),
                        "cases")


def weekday_volatility(model: DataFrame) -> DataFrame:
    """Largest mean absolute move among each weekday's cells."""
    return model.groupBy("symbol", "week_period").agg(F.max("movement").alias("volatility"))


def model_coverage(model: DataFrame) -> DataFrame:
    """Number of cells, sorted weekdays and readiness of each symbol's model."""
    return (model.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.array_sort(F.collect_set("week_period")).alias("weekdays"))
            .withColumn("ready", F.col("cells") > 0))


def pattern_effectiveness(model: DataFrame, min_win_pct: float = 55.0) -> DataFrame:
    """Cells above ``min_win_pct`` and their share of all cells, per symbol."""
    return (model.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("total_cells"),
                 F.count_if(F.col("win_rate") * 100 > min_win_pct).alias("effective_cells"))
            .withColumn("effective_share", F.col("effective_cells") / F.col("total_cells")))


def kelly_screen(model: DataFrame, cap: float = 0.25, min_win_pct: float = 55.0,
                 min_kelly: float = 0.01) -> DataFrame:
    """Kelly fraction of each cell by the screening formula, and whether it is tradeable.

    The loss is half the mean absolute move; a cell with a non-positive mean
    return is given even odds.
    """
    W, R, M = (F.col("win_rate") * 100), (F.col("return_rate") * 100), (F.col("movement") * 100)
    p = W / 100
    loss = M / 2
    win = F.when(R > 0, R).otherwise(loss)
    b = F.abs(ratio(win, loss))
    raw = ratio(b * p - (1 - p), b)
    kelly = F.when(loss == 0, 0.0).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(cap)))
    k = model.select(*CELL, kelly.alias("kelly"), W.alias("_w"))
    return k.select(*CELL, "kelly", ((F.col("_w") > min_win_pct) & (F.col("kelly") > min_kelly)).alias("tradeable"))


def expected_profit(screen: DataFrame, model: DataFrame, balance: float = 10000.0) -> DataFrame:
    """Stake and expected profit of each tradeable cell for one balance."""
    j = screen.filter("tradeable").join(model.select(*CELL, "return_rate"), CELL)
    stake = F.lit(balance) * F.col("kelly")
    profit = F.when(F.col("return_rate") > 0, stake * F.col("return_rate"))
    return j.select(*CELL, stake.alias("stake"), profit.alias("expected_profit"),
                    (profit / F.lit(balance) * 100).alias("profit_pct_of_balance"))


def _default_cells() -> F.Column:
    return F.array(*[F.struct(F.lit(d).alias("week_period"), F.lit(p).alias("pattern"),
                              F.lit(w).alias("win_rate"), F.lit(r).alias("return_rate"))
                     for d, p, w, r in DEFAULT_MODEL])


def model_with_defaults(symbols: DataFrame, model: DataFrame) -> DataFrame:
    """Fresh cells for symbols that have them; the whole default model for the rest.

    ``symbols`` is one column ``symbol``.  Cells are never mixed; symbols only in
    ``model`` are left out.
    """
    syms = symbols.select("symbol").distinct()
    fresh = (model.join(syms, "symbol", "left_semi")
             .select(*CELL, "win_rate", "return_rate", F.lit("fresh").alias("source")))
    missing = syms.join(model.select("symbol").distinct(), "symbol", "left_anti")
    default = (missing.select("symbol", F.explode(_default_cells()).alias("c"))
               .select("symbol", "c.week_period", "c.pattern", "c.win_rate", "c.return_rate",
                       F.lit("default").alias("source")))
    return fresh.unionByName(default)


def kelly_size(p: F.Column, r: F.Column, multiplier: F.Column | float, max_size: float = 0.5) -> F.Column:
    """Live sizing rule: ``min(k*m, max)`` with ``k = max(0, p - (1-p)/(r/0.01))`` when r > 0, else 0."""
    m = multiplier if isinstance(multiplier, F.Column) else F.lit(multiplier)
    k = F.when(r > 0, F.greatest(F.lit(0.0), p - (1 - p) / (r / 0.01))).otherwise(F.lit(0.0))
    return F.least(k * m, F.lit(max_size))


# Size multiplier per risk level.
RISK_MULTIPLIERS = [("low", 0.1), ("medium", 0.25), ("high", 0.5)]


def kelly_sizes(model: DataFrame) -> DataFrame:
    """Position size of every cell at each risk level."""
    levels = F.array(*[F.struct(F.lit(n).alias("risk_level"), F.lit(m).alias("m")) for n, m in RISK_MULTIPLIERS])
    x = model.select(*CELL, "win_rate", "return_rate", F.explode(levels).alias("lv"))
    return x.select(*CELL, "lv.risk_level",
                    kelly_size(F.col("win_rate"), F.col("return_rate"), F.col("lv.m")).alias("size"))


def stamp_cells(computed: DataFrame, as_of: datetime, kind: str = "decimal(8,4)") -> DataFrame:
    """Computed statistics in the stored model's type ``kind``, stamped with the refresh time.

    A statistic too large for its type, as after a price jump of many times, is NULL."""
    return computed.select(*CELL, F.col("cases").cast("bigint").alias("cases"),
                           *[F.col(c).try_cast(kind).alias(c) for c in STAT_COLUMNS[1:]],
                           ts_lit(as_of).alias("updated_at"))


def refresh_model(stored: DataFrame, computed: DataFrame, as_of: datetime) -> DataFrame:
    """Merge freshly computed statistics into the stored model.

    Stored cells are first reduced to the newest row per cell with English
    labels; computed cells replace or add, stamped ``as_of``; stored cells the
    batch lacks keep their values and time.
    """
    current = newest_cells(stored)
    batch = stamp_cells(computed, as_of)
    kept = current.join(batch.select(*CELL), CELL, "left_anti")
    return kept.select(*batch.columns).unionByName(batch)


def model_symbol(instrument: F.Column) -> F.Column:
    """Daily-bar symbol of an instrument: the text before the first "-" followed by "-USD"."""
    return F.concat(F.substring_index(instrument, "-", 1), F.lit("-USD"))


def due_cells(stored: DataFrame, bars: DataFrame, trades: DataFrame, as_of: datetime, every: str = "8 hours") -> DataFrame:
    """New cells of the symbols whose newest stored cell is older than ``every``, or that have none.

    A symbol takes its statistics from its daily bars (``source`` bars); one
    whose bars give none takes them from its closed trades (``source`` trades).
    Statistics are doubles, so none is too large to be kept.
    """
    trades = trades.withColumn("symbol", model_symbol(F.col("symbol")))
    symbols = bars.select("symbol").union(trades.select("symbol")).union(stored.select("symbol")).distinct()
    current = (stored.groupBy("symbol").agg(F.max("updated_at").alias("last"))
               .filter(F.col("last") >= minus(ts_lit(as_of), every)))
    due = symbols.join(current, "symbol", "left_anti")
    from_bars = stamp_cells(pattern_stats(bars.join(due, "symbol", "left_semi")), as_of, "double")
    without = due.join(from_bars.select("symbol"), "symbol", "left_anti")
    from_trades = stamp_cells(pattern_stats_from_trades(trades.join(without, "symbol", "left_semi"), as_of), as_of, "double")
    return (from_bars.withColumn("source", F.lit("bars"))
            .unionByName(from_trades.withColumn("source", F.lit("trades"))))


def cells_known_at(bars: DataFrame, moments: DataFrame) -> DataFrame:
    """The statistics of each symbol in ``moments`` (``symbol``, ``at``) from the bars dated before that day, stamped ``at``."""
    known = bars.join(moments, "symbol").filter(F.col("trade_date") < F.to_date("at")).drop("at")
    return pattern_stats(known).join(moments, "symbol").withColumnRenamed("at", "updated_at").select(*MODEL_COLUMNS)


MODEL_COLUMNS = [*CELL, *STAT_COLUMNS, "updated_at"]


def symbols_due(snapshots: DataFrame, symbols: DataFrame, as_of: datetime, every: str = "8 hours",
                max_age: str = "1 day") -> DataFrame:
    """Per symbol: time of its last model write and whether a refresh is due.

    Due when the last write is older than ``every`` or no cell is fresh
    (written within ``max_age``); a symbol never written is due.
    """
    end = ts_lit(as_of)
    last = snapshots.filter(F.col("updated_at") <= end).groupBy("symbol").agg(F.max("updated_at").alias("last_refresh"))
    j = symbols.select("symbol").distinct().join(last, "symbol", "left")
    lr = F.col("last_refresh")
    due = lr.isNull() | (lr < minus(end, every)) | (lr < minus(end, max_age))
    return j.select("symbol", "last_refresh", due.alias("due"))
