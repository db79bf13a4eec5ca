"""Macro series and the yen carry trade.

The macro table is long: one row per (series_id, obs_date).  Alignment
pivots the four series onto one row per date with a fixed column list, so
Spark needs no extra pass to discover the pivot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.numeric import ratio

# Source series and their column names in the aligned table.
SERIES = {"us_10y": "yield_10y", "us_2y": "yield_2y", "usd_jpy": "fx_rate", "jp_policy": "yen_rate"}
TRADING_DAYS = 252


def align_series(observations: DataFrame, series: dict[str, str] = SERIES) -> DataFrame:
    """One row per date on which every series has a value; values as given."""
    ids = list(series)
    wide = (observations.filter(F.col("series_id").isin(ids) & F.col("value").isNotNull())
            .groupBy("obs_date").pivot("series_id", ids).agg(F.first("value")))
    cols = [F.col(f"`{sid}`").alias(name) for sid, name in series.items()]
    return wide.select("obs_date", *cols).dropna()


def carry_returns(aligned: DataFrame, periods: int = TRADING_DAYS, rate_scale: float = 1.0) -> DataFrame:
    """Daily return of borrowing yen to hold dollars, and its compounded growth.

    ``fx_return`` compares each aligned row with the previous aligned row,
    however far apart.  ``rate_diff`` adds the 2-year yield spread over the yen
    rate, per trading day; with the default ``rate_scale`` the spread stays in
    percent while the FX return is a fraction.

    The series is ordered in yearly pieces: lags and running products run
    inside each year, and what a year needs from earlier ones (the last FX
    rate, the growth so far) comes from a one-row-per-year summary, so no
    task ever holds the whole series.
    """
    year = F.year("obs_date").alias("year")
    a = aligned.select("obs_date", year, "fx_rate", "yield_2y", "yen_rate")
    in_year = Window.partitionBy("year").orderBy("obs_date")
    by_year = Window.orderBy("year")
    last_fx = (a.groupBy("year").agg(F.max_by("fx_rate", "obs_date").alias("last_fx"))
               .select("year", F.lag("last_fx").over(by_year).alias("carry_fx")))
    r = a.join(last_fx, "year").select(
        "obs_date", "year",
        (ratio(F.col("fx_rate"), F.coalesce(F.lag("fx_rate").over(in_year), F.col("carry_fx"))) - 1)
        .alias("fx_return"),
        ((F.col("yield_2y") - F.col("yen_rate")) * rate_scale / periods).alias("rate_diff"))
    r = r.withColumn("carry_return", F.col("fx_return") + F.col("rate_diff"))
    # Running product within the year; a NULL return is skipped by the product and masked below.
    r = r.withColumn("growth_in_year",
                     F.product(1 + F.col("carry_return")).over(in_year.rowsBetween(Window.unboundedPreceding, 0)))
    totals = (r.groupBy("year").agg(F.product(1 + F.col("carry_return")).alias("year_growth"))
              .select("year", F.coalesce(F.product("year_growth").over(
                  by_year.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("growth_before")))
    return r.join(totals, "year").select(
        "obs_date", "fx_return", "rate_diff", "carry_return",
        F.when(F.col("carry_return").isNotNull(), F.col("growth_in_year") * F.col("growth_before"))
        .alias("cumulative"))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Spark's exact ``percentile`` merges each column's value counts in one
    task; this suits summaries of bounded tables such as the macro series
    (one row per business day).  For unbounded inputs use
    ``percentile_approx``, as :func:`quantfold.operators.reports.return_quartiles_approx` does.
    """
    long = df.unpivot([], columns, "column_name", "value").filter(F.col("value").isNotNull())
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("q"), F.max("value").alias("max"))
    return g.select("column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
