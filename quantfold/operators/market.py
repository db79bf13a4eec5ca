"""Candle, funding and tick tables: latest versions, rollups, windows and costs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions.timeutil import minus, ts_lit
from quantfold.operators.asof import latest_known
from quantfold.sources.responses import CANDLE_VALUES
from quantfold.sources.store import newest_per_key

CANDLE_COLUMNS = ["symbol", "ts", *CANDLE_VALUES, "is_confirmed", "arrival"]
FUNDING_COLUMNS = ["symbol", "funding_time", "funding_rate", "realized_rate", "method", "arrival"]


def candle_table(candle_versions: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the version from the response of greatest arrival.

    Copies and overlapping polls collapse in a partial aggregate; the key
    includes the minute, so a hot instrument spreads over many tasks.
    """
    v = candle_versions.filter(F.col("ts").isNotNull()).select(*CANDLE_COLUMNS)
    return newest_per_key(v, ["symbol", "ts"], "arrival").select(*CANDLE_COLUMNS)


def funding_table(funding_versions: DataFrame) -> DataFrame:
    """One row per (symbol, funding_time); a later final rate replaces a preliminary one."""
    v = funding_versions.filter(F.col("funding_time").isNotNull()).select(*FUNDING_COLUMNS)
    return newest_per_key(v, ["symbol", "funding_time"], "arrival").select(*FUNDING_COLUMNS)


def latest_row(df: DataFrame, key: str, order: str | list[str]) -> DataFrame:
    """The row of greatest ``order`` per ``key`` (max_by in a partial aggregate, no sort)."""
    order = [order] if isinstance(order, str) else order
    vals = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*vals), F.struct(*order)).alias("_v"))
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in vals]))


def candles_between(candles: DataFrame, symbol: str | None = None, start: datetime | str | None = None,
                    end: datetime | str | None = None) -> DataFrame:
    """Optional symbol and inclusive time bounds, ascending time (filters reach the scan).

    A table stored by ``day`` is read only for the days asked for.
    """
    c = candles
    if symbol is not None:
        c = c.filter(F.col("symbol") == symbol)
    if start is not None:
        c = c.filter(F.col("ts") >= ts_lit(start))
        c = c.filter(F.col("day") >= F.to_date(ts_lit(start))) if "day" in c.columns else c
    if end is not None:
        c = c.filter(F.col("ts") <= ts_lit(end))
        c = c.filter(F.col("day") <= F.to_date(ts_lit(end))) if "day" in c.columns else c
    return c.orderBy("symbol", "ts")


def candle_rollups(candles: DataFrame) -> DataFrame:
    """Hourly bars from minute candles, then daily bars from the hourly ones.

    The daily level reads the (60x smaller) hourly result: the earliest
    hour's open is the earliest candle's open, and so on.  Volumes are summed as
    decimals, so the order of the candles makes no difference.
    """
    c = candles.select("symbol", "ts", *[F.col(x).cast("double").alias(x) for x in ("open", "high", "low", "close")],
                       "volume", "is_confirmed")
    hourly = (c.groupBy("symbol", F.date_trunc("hour", "ts").alias("bucket_start"))
              .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                   F.max_by("close", "ts").alias("close"), F.sum("volume").alias("volume"),
                   F.count(F.lit(1)).alias("candles"), F.bool_and("is_confirmed").alias("all_confirmed")))
    daily = (hourly.groupBy("symbol", F.date_trunc("day", "bucket_start").alias("bucket_start"))
             .agg(F.min_by("open", "bucket_start").alias("open"), F.max("high").alias("high"),
                  F.min("low").alias("low"), F.max_by("close", "bucket_start").alias("close"),
                  F.sum("volume").alias("volume"), F.sum("candles").alias("candles"),
                  F.bool_and("all_confirmed").alias("all_confirmed")))
    cols = ["symbol", "interval", "bucket_start", "open", "high", "low", "close", "volume", "candles",
            "all_confirmed"]
    return (hourly.withColumn("interval", F.lit("1h")).select(*cols)
            .unionByName(daily.withColumn("interval", F.lit("1d")).select(*cols))
            .withColumn("volume", F.col("volume").cast("double")))


def funding_window(funding: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Funding rows within ``hours`` before ``as_of`` (inclusive), newest first per symbol."""
    end = ts_lit(as_of)
    return (funding.filter((F.col("funding_time") >= minus(end, f"{hours} hours")) & (F.col("funding_time") <= end))
            .orderBy("symbol", F.col("funding_time").desc()))


def daily_funding_stats(funding: DataFrame) -> DataFrame:
    """Mean, minimum and maximum rate and row count per symbol and UTC day."""
    return (funding.groupBy("symbol", F.to_date("funding_time").alias("day"))
            .agg(F.avg("funding_rate").alias("avg_rate"), F.min("funding_rate").alias("min_rate"),
                 F.max("funding_rate").alias("max_rate"), F.count(F.lit(1)).alias("periods")))


def funding_trend(funding: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Daily funding statistics over the ``days`` before ``as_of``, newest day first."""
    end = ts_lit(as_of)
    recent = funding.filter((F.col("funding_time") >= minus(end, f"{days} days")) & (F.col("funding_time") <= end))
    return daily_funding_stats(recent).orderBy("symbol", F.col("day").desc())


def funding_cost(positions: DataFrame, funding: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Funding paid over the last ``hours`` by each position (direction ignored).

    ``positions`` has account, symbol and size.  The rate window is filtered
    before the join, so only ``hours`` of funding rows per swap take part.
    """
    end = ts_lit(as_of)
    rates = (funding.filter((F.col("funding_time") >= minus(end, f"{hours} hours")) & (F.col("funding_time") <= end)
                            & F.col("funding_rate").isNotNull())
             .select("symbol", "funding_time", "funding_rate"))
    p = positions.select("account", "symbol", F.col("size").cast("double").alias("s"))
    j = p.join(rates, "symbol", "left")
    rate = F.col("funding_rate")
    g = j.groupBy("account", "symbol", "s").agg(
        F.sum(F.col("s") * rate).alias("total"), F.avg(rate).alias("avg"), F.count(rate).alias("periods"),
        F.max_by(rate, "funding_time").alias("latest_rate"), F.max("funding_time").alias("latest_time"))
    s, total, avg = F.col("s"), F.coalesce(F.col("total"), F.lit(0.0)), F.coalesce(F.col("avg"), F.lit(0.0))
    return g.select(
        "account", "symbol", F.round(total, 6).alias("total_cost"), F.round(avg, 8).alias("average_rate"),
        "periods", F.round(avg * s * 3, 6).alias("estimated_daily_cost"),
        F.when(s > 0, F.round(total / s * 100, 4)).otherwise(F.lit(0.0)).alias("cost_percentage"),
        "latest_rate", "latest_time")


def funding_gate(signals: DataFrame, funding: DataFrame, hours: int = 24, max_cost_pct: float = 0.5) -> DataFrame:
    """Funding cost over the ``hours`` before each signal; reject above ``max_cost_pct``.

    An interval join: each signal is expanded to the day buckets its window
    touches and equi-joined on (symbol, day), then the exact range is applied,
    so no symbol-wide pairing happens.
    """
    start = minus(F.col("signal_time"), f"{hours} hours")
    s = signals.select("signal_id", "symbol", "signal_time",
                       F.explode(F.sequence(F.to_date(start), F.to_date("signal_time"))).alias("day"))
    f = (funding.filter(F.col("funding_rate").isNotNull())
         .select("symbol", "funding_time", "funding_rate", F.to_date("funding_time").alias("day")))
    paid = (s.join(f, ["symbol", "day"]).filter((F.col("funding_time") >= start) & (F.col("funding_time") <= F.col("signal_time")))
            .groupBy("signal_id").agg(F.count("funding_time").alias("periods"), F.sum(F.col("funding_rate") * 100).alias("cost")))
    g = (signals.select("signal_id", "symbol").join(paid, "signal_id", "left")
         .withColumn("periods", F.coalesce("periods", F.lit(0)).cast("bigint")))
    cost = F.round(F.coalesce(F.col("cost"), F.lit(0.0)), 4)
    out = g.select("signal_id", "symbol", "periods", cost.alias("cost_percentage"))
    return out.select("*", (F.col("cost_percentage") > max_cost_pct).alias("rejected")).select(
        "*", F.when(F.col("rejected"), F.lit("high_funding_cost")).alias("reason"))


def latest_tick(ticks: DataFrame) -> DataFrame:
    """Each symbol's latest tick (greatest ts, then arrival)."""
    return latest_row(ticks.select("symbol", "ts", "arrival", "price"), "symbol", ["ts", "arrival"])


def ticks_with_latest_funding(ticks: DataFrame, versions: DataFrame, bucket: str = "hour") -> DataFrame:
    """Point-in-time funding for every tick: among funding versions received by the tick's time, the
    greatest funding time and, for it, the latest arrival."""
    known = versions.filter(F.col("funding_time").isNotNull()).select(
        "symbol", "received_at", "funding_time", F.col("arrival").alias("version_arrival"), "funding_rate")
    j = latest_known(ticks.select("arrival", "symbol", "ts", "price"), known, ["symbol"], "ts", "received_at",
                     ["funding_time", "version_arrival"], ["funding_rate"], bucket)
    return j.select("arrival", "symbol", "ts", "price", "funding_time", "funding_rate")
