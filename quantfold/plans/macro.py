"""Jobs over the daily macro series: alignment, carry returns and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import macro as MC
from quantfold.plans.common import table

CARRY_COLUMNS = ["fx_return", "rate_diff", "carry_return", "cumulative"]


def align_macro_series(spark: SparkSession, location: str) -> DataFrame:
    """The four macro series side by side on the dates where all of them have a value."""
    return MC.align_series(table(spark, location, "macro_observations"))


def carry_returns(spark: SparkSession, location: str) -> DataFrame:
    """Daily yen carry-trade return (FX move plus yield spread per trading day) and its compounded growth."""
    return MC.carry_returns(align_macro_series(spark, location))


def describe_macro_series(spark: SparkSession, location: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the aligned series and carry returns."""
    aligned = align_macro_series(spark, location)
    series = MC.describe_columns(aligned, list(MC.SERIES.values()))
    carry = MC.describe_columns(MC.carry_returns(aligned), CARRY_COLUMNS)
    return series.unionByName(carry)


# DuckDB SQL stating what the macro jobs return, over a view ``macro_observations``.
_ALIGNED_SQL = """
WITH aligned AS (
  SELECT obs_date, max(value) FILTER (WHERE series_id = 'us_10y') AS yield_10y,
         max(value) FILTER (WHERE series_id = 'us_2y') AS yield_2y,
         max(value) FILTER (WHERE series_id = 'usd_jpy') AS fx_rate,
         max(value) FILTER (WHERE series_id = 'jp_policy') AS yen_rate
  FROM macro_observations WHERE value IS NOT NULL GROUP BY obs_date
  HAVING count(DISTINCT series_id) FILTER (WHERE series_id IN ('us_10y', 'us_2y', 'usd_jpy', 'jp_policy')) = 4
), carry AS (
  SELECT obs_date, fx_rate / lag(fx_rate) OVER (ORDER BY obs_date) - 1 AS fx_return,
         (yield_2y - yen_rate) / 252 AS rate_diff
  FROM aligned
), carry2 AS (SELECT *, fx_return + rate_diff AS carry_return FROM carry),
growth AS (
  SELECT *, CASE WHEN carry_return IS NOT NULL THEN exp(sum(ln(1 + carry_return)) OVER
           (ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS cumulative
  FROM carry2
)
"""

ALIGN_MACRO_SERIES_SQL = _ALIGNED_SQL + "SELECT * FROM aligned"

CARRY_RETURNS_SQL = _ALIGNED_SQL + "SELECT * FROM growth"

DESCRIBE_MACRO_SERIES_SQL = _ALIGNED_SQL + """
, long AS (
  UNPIVOT (SELECT * FROM aligned) ON yield_10y, yield_2y, fx_rate, yen_rate INTO NAME column_name VALUE value
  UNION ALL
  UNPIVOT (SELECT * FROM growth) ON fx_return, rate_diff, carry_return, cumulative INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY column_name
"""
