"""Daily-bar features: returns, calendar parts, moving averages, streaks, shapes.

Every window is partitioned by ``symbol`` and ordered by ``trade_date`` with
one shared specification, so Spark plans a single exchange and sort for all
per-bar features.  Frames count rows, not days: gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import labels as L
from quantfold.functions.numeric import ratio



def by_symbol() -> Window:
    """Each symbol's bars in date order: the one window specification all per-bar features share."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def whole_symbol() -> Window:
    """All of a symbol's bars, unordered (for per-symbol totals such as the last date)."""
    return Window.partitionBy("symbol")


VOLUME_EDGES = (-0.2, -0.1, 0.0, 0.1, 0.2)


def distinct_bars(daily_bars: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date); rows alike on that key are copies.

    A hash aggregate with a map-side partial step, so repeated blocks are
    removed before the shuffle.
    """
    cols = ["open", "high", "low", "close", "adj_close", "volume"]
    return (daily_bars.groupBy("symbol", "trade_date")
            .agg(*[F.first(c).alias(c) for c in cols]))


def volume_bucket(change: Column, edges=VOLUME_EDGES) -> Column:
    """First k (1-based) with change <= edges[k-1]; anything else, NULL included, is len(edges)+1."""
    out = None
    for k, edge in enumerate(edges, start=1):
        cond = change <= F.lit(edge)
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out.otherwise(F.lit(len(edges) + 1))


def bar_features(bars: DataFrame, short: int = 5, long: int = 20, lookback: int = 3) -> DataFrame:
    """Per-bar feature table of the factor model.

    ``bars`` must be unique on (symbol, trade_date) (see :func:`distinct_bars`).
    Adds ``last_date`` and ``is_latest`` so later reports can pick each symbol's last bar without
    another pass.
    """
    w = by_symbol()
    is_up = F.coalesce((F.col("close") > F.col("open")).cast("int"), F.lit(0))
    prev_volume = F.lag("volume").over(w)
    f = bars.select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume",
        (ratio(F.col("close") - F.col("open"), F.col("open")) * 100).alias("daily_return"),
        is_up.alias("is_up"),
        (ratio(F.col("high") - F.col("low"), F.col("open")) * 100).alias("daily_range"),
        F.month("trade_date").alias("month"),
        F.dayofmonth("trade_date").alias("day"),
        L.day_of_week("trade_date").alias("day_of_week"),
        (ratio(F.col("volume"), prev_volume) - 1).alias("volume_change"),
        F.avg("close").over(w.rowsBetween(-short, 0)).alias("ma5"),
        F.avg("close").over(w.rowsBetween(-long, 0)).alias("ma20"),
        F.avg("volume").over(w.rowsBetween(-short, 0)).alias("vol_ma5"),
        F.sum(is_up).over(w.rowsBetween(-lookback, -1)).cast("int").alias("up_streak"),
        F.max("trade_date").over(whole_symbol()).alias("last_date"),
    )
    close, ma5, ma20 = F.col("close"), F.col("ma5"), F.col("ma20")
    return f.select(
        "*",
        volume_bucket(F.col("volume_change")).alias("volume_bucket"),
        F.when((close > ma5) & (ma5 > ma20), 1.0).when((close < ma5) & (ma5 < ma20), 0.0)
        .otherwise(0.5).alias("ma_signal"),
        F.coalesce((F.col("volume") > F.col("vol_ma5")).cast("int"), F.lit(0)).alias("vol_trend"),
        (F.col("trade_date") == F.col("last_date")).alias("is_latest"),
    )


FEATURE_COLUMNS = ["symbol", "trade_date", "daily_return", "is_up", "daily_range", "month", "day", "day_of_week",
                   "volume_change", "ma5", "ma20", "vol_ma5", "up_streak", "volume_bucket", "ma_signal",
                   "vol_trend"]


def hourly_bar_features(bars: DataFrame) -> DataFrame:
    """The same features over hourly bars, unique on (symbol, open_time); windows count hours, not days."""
    f = bar_features(bars.withColumnRenamed("open_time", "trade_date"))
    names = {"trade_date": "open_time", "daily_return": "hourly_return", "daily_range": "hourly_range"}
    columns = [F.col(c).alias(names.get(c, c)) for c in FEATURE_COLUMNS]
    columns.insert(FEATURE_COLUMNS.index("day_of_week") + 1, F.hour("trade_date").alias("hour"))
    return f.select(*columns)


def calendar_labels(bars: DataFrame) -> DataFrame:
    """Month boundary flags, date period, weekday name and previous weekday per bar."""
    d = F.col("trade_date")
    month_end = d == F.last_day(d)
    return bars.select(
        "symbol", "trade_date",
        month_end.cast("int").alias("is_month_end"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (month_end & F.month(d).isin(3, 6, 9, 12)).cast("int").alias("is_quarter_end"),
        L.date_period(d).alias("date_period"),
        L.weekday_name(d).alias("week_period"),
        L.weekday_name(F.date_sub(d, 1)).alias("previous_weekday"),
    )


def up_rate_by(features: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """Count of bars and share of up days per symbol and key."""
    src = features if where is None else features.filter(where)
    return (src.groupBy("symbol", *keys)
            .agg(F.count(F.lit(1)).alias("bars"), F.avg("is_up").cast("double").alias("up_rate")))


def calendar_probability(features: DataFrame) -> DataFrame:
    """Bars and share of up days per symbol and calendar key."""
    return up_rate_by(features, ["month", "day", "day_of_week"])


def streak_probability(features: DataFrame) -> DataFrame:
    """Bars and share of up days per symbol and non-NULL up-day count."""
    return up_rate_by(features, ["up_streak"], F.col("up_streak").isNotNull())


def volume_probability(features: DataFrame) -> DataFrame:
    """Bars and share of up days per volume bucket, bars without a volume change left out."""
    return up_rate_by(features, ["volume_bucket"], F.col("volume_change").isNotNull())


def volatility_quintiles(features: DataFrame, n: int = 5) -> DataFrame:
    """Equal-count quantile group of ``daily_range`` within each symbol's history."""
    w = Window.partitionBy("symbol").orderBy(F.col("daily_range").asc_nulls_last(), F.col("trade_date"))
    return features.select("symbol", "trade_date", "daily_range", F.ntile(n).over(w).alias("quintile"))


def close_returns(bars: DataFrame, *keep: str) -> DataFrame:
    """Close-to-close return (a fraction) with the previous and next bar's return, and the columns to ``keep``."""
    w = by_symbol()
    r = bars.select("symbol", "trade_date", "close", *keep,
                    (ratio(F.col("close"), F.lag("close").over(w)) - 1).alias("close_return"))
    return r.select("*", F.lag("close_return").over(w).alias("prev_return"),
                    F.lead("close_return").over(w).alias("next_return"))


def return_pattern(prev: Column, cur: Column) -> Column:
    """Two-day pattern; a zero return on either day falls to ``rise_then_fall``."""
    return (F.when((prev > 0) & (cur > 0), L.RISE)
            .when((prev < 0) & (cur < 0), L.FALL)
            .when((prev < 0) & (cur > 0), L.FALL_RISE)
            .otherwise(L.RISE_FALL))


def close_return_patterns(bars: DataFrame, *keep: str) -> DataFrame:
    """Bars labelled with their two-day return pattern and next-day return, and the columns to ``keep``."""
    r = close_returns(bars, *keep).filter(F.col("prev_return").isNotNull() & F.col("close_return").isNotNull())
    return r.select("symbol", "trade_date", L.weekday_name("trade_date").alias("week_period"),
                    "close_return", "prev_return", "next_return",
                    return_pattern(F.col("prev_return"), F.col("close_return")).alias("pattern"), *keep)


def price_shapes(bars: DataFrame) -> DataFrame:
    """Shape of the last two, three and four closes at every bar; ties count as falls."""
    w = by_symbol()
    p3 = F.col("close")
    p2, p1, p0 = (F.lag("close", k).over(w) for k in (1, 2, 3))
    s = bars.select("symbol", "trade_date", p0.alias("c0"), p1.alias("c1"), p2.alias("c2"), p3.alias("c3"))
    c0, c1, c2, c3 = (F.col(f"c{i}") for i in range(4))
    shape2 = F.when(c2.isNull(), L.INSUFFICIENT).when(c3 > c2, L.RISE).otherwise(L.FALL)
    shape3 = F.when(c1.isNull(), L.INSUFFICIENT).otherwise(L.two_step_shape(c2 > c1, c3 > c2))
    shape4 = F.when(c0.isNull(), L.INSUFFICIENT).otherwise(L.two_step_shape(c1 > c0, c3 > c2))
    return s.select("symbol", "trade_date", shape2.alias("shape_2"), shape3.alias("shape_3"),
                    shape4.alias("shape_4"))


def recent_closes(raw: DataFrame, n: int = 2) -> DataFrame:
    """The closes of each symbol's ``n`` latest dates in ascending date order, and the last date.

    Works on the table as loaded (rows alike on symbol and date are copies):
    a dense rank over dates, filtered to ``n``, lets Spark keep each task's
    top dates before the exchange, and only those rows are deduplicated and
    gathered, so no symbol's history is shuffled or sorted in full.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    top = (raw.select("symbol", "trade_date", "close", F.dense_rank().over(w).alias("_r"))
           .filter(F.col("_r") <= n).dropDuplicates(["symbol", "trade_date"]))
    g = top.groupBy("symbol").agg(F.max("trade_date").alias("last_date"),
                                  F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("_c"))
    return g.select("symbol", "last_date", F.transform("_c", lambda x: x["close"]).alias("closes"))
