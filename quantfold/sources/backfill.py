"""Backfill pages of vendor array bars, and the daily-history load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.functions.numeric import epoch_millis, to_double
from quantfold.functions.timeutil import ts_lit
from quantfold.sources import schemas as SC
from quantfold.sources import store

BAR_COLUMNS = ["symbol", "interval", "open_time", "open", "high", "low", "close", "adj_close", "volume"]


def decode_pages(pages: DataFrame) -> DataFrame:
    """Every bar of every page: element 0 is the open time in ms, 1-5 are OHLCV.

    Every page counts, including pages after an empty one; an empty page adds
    nothing.  ``page_arrival`` orders refetches of the same range.
    """
    arr = F.from_json("body", SC.ArrayType(SC.ARRAY_BAR_ITEM))
    x = pages.select("symbol", "interval", F.col("arrival").alias("page_arrival"), F.explode(arr).alias("b"))
    el = lambda i: F.try_element_at("b", F.lit(i + 1))  # 0-based element of the bar array
    close = to_double(el(4))
    return x.select("symbol", "interval", epoch_millis(el(0)).alias("open_time"),
                    to_double(el(1)).alias("open"), to_double(el(2)).alias("high"), to_double(el(3)).alias("low"),
                    close.alias("close"), close.alias("adj_close"), to_double(el(5)).alias("volume"),
                    "page_arrival").filter(F.col("open_time").isNotNull())


def load_bars(bars: DataFrame, target: str) -> DataFrame:
    """Keyed merge into the bar table; the bar from the newest page wins per (symbol, interval, open_time).

    The table is partitioned by interval and then by year of the open time,
    so a load rewrites only the years its pages cover.
    """
    rows = bars.withColumn("year", F.year("open_time"))
    return store.keyed_merge(rows, target, ["symbol", "interval", "open_time"], version="page_arrival",
                             partition_by=["interval", "year"])


def load_audit(raw: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per symbol: bars kept, repeated input rows, first and last date."""
    inp = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    out = loaded.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"),
                                       F.max("trade_date").alias("last_date"))
    return out.join(inp, "symbol").select("symbol", "bars", (F.col("rows") - F.col("bars")).alias("repeated_rows"),
                                          "first_date", "last_date")


# Days covered by one backfill page of each bar interval (the vendor's page limits).
PAGE_DAYS = {"1d": 1000, "1h": 40}


def page_plan(pages: DataFrame, until, page_days: dict[str, int] = PAGE_DAYS) -> DataFrame:
    """The pages a complete backfill needs, and what the archive holds of each.

    For every (symbol, interval) the plan starts at its first archived page
    and steps by the interval's page size until the page that contains
    ``until``; pages are half-open and independent, so a page after an empty
    one is still planned.  Each planned page carries how often it was
    fetched and how many bars its newest copy holds; a page never fetched
    is the next one to fetch.
    """
    size = F.element_at(F.create_map(*[x for k, v in page_days.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("interval"))
    first = pages.groupBy("symbol", "interval").agg(F.min("page_start").alias("first_start"))
    step = F.make_dt_interval(days=size)
    planned = (first.filter(size.isNotNull() & (F.col("first_start") <= ts_lit(until)))
               .select("symbol", "interval", step.alias("step"),
                       F.explode(F.sequence("first_start", ts_lit(until), step)).alias("page_start"))
               .select("symbol", "interval", "page_start", (F.col("page_start") + F.col("step")).alias("page_end")))
    bars = F.size(F.from_json("body", SC.ArrayType(SC.ARRAY_BAR_ITEM)))
    archived = (pages.select("symbol", "interval", "page_start", "page_end", "arrival", bars.alias("bars"))
                .groupBy("symbol", "interval", "page_start", "page_end")
                .agg(F.count(F.lit(1)).alias("fetches"), F.max_by("bars", "arrival").alias("bars")))
    return (planned.join(archived, ["symbol", "interval", "page_start", "page_end"], "left")
            .select("symbol", "interval", "page_start", "page_end",
                    F.col("fetches").isNotNull().alias("archived"),
                    F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"), "bars"))
