"""Jobs over daily price history: features, calendar labels, conditional rates,
return patterns, the weekday-pattern statistics and the factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import bars as B
from quantfold.operators import factors as FM
from quantfold.operators import patterns as P
from quantfold.operators import reports as RP
from quantfold.plans.common import AS_OF_DATE, table
from quantfold.session import work_path
from quantfold.sources import store


def daily(spark: SparkSession, location: str) -> DataFrame:
    """Distinct daily bars of the stored history."""
    return B.distinct_bars(table(spark, location, "daily_bars"))


def features(spark: SparkSession, location: str) -> DataFrame:
    """Per-bar feature table of the distinct daily bars (with each symbol's last date)."""
    return B.bar_features(daily(spark, location))


def bar_features(spark: SparkSession, location: str) -> DataFrame:
    """Per-bar features of the factor model: returns, calendar parts, volume change, moving averages,
    up-day count, volume bucket and trend signals."""
    return features(spark, location).select(*B.FEATURE_COLUMNS)


def calendar_labels(spark: SparkSession, location: str) -> DataFrame:
    """Month boundary flags, date period, weekday name and previous weekday of every daily bar."""
    return B.calendar_labels(daily(spark, location))


def calendar_probability(spark: SparkSession, location: str) -> DataFrame:
    """Share of up days per symbol and calendar key (month, day of month, weekday)."""
    return B.calendar_probability(features(spark, location))


def streak_probability(spark: SparkSession, location: str) -> DataFrame:
    """Share of up days per symbol and number of up days among the three previous bars."""
    return B.streak_probability(features(spark, location))


def volume_probability(spark: SparkSession, location: str) -> DataFrame:
    """Share of up days per symbol and volume-change bucket; bars without a volume change are left out."""
    return B.volume_probability(features(spark, location))


def volatility_quintiles(spark: SparkSession, location: str) -> DataFrame:
    """Equal-count quintile of each bar's daily range within its symbol's whole history."""
    return B.volatility_quintiles(features(spark, location))


def close_return_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Each daily bar's two-day close-to-close pattern with the previous and next day's return."""
    return B.close_return_patterns(daily(spark, location))


def pattern_stats(spark: SparkSession, location: str) -> DataFrame:
    """For each symbol, weekday and two-day pattern: how often the price rises the next day."""
    return P.pattern_stats(daily(spark, location))


def price_shapes(spark: SparkSession, location: str) -> DataFrame:
    """Shape of the last two, three and four closes at every daily bar."""
    return B.price_shapes(daily(spark, location))


def recent_daily_closes(spark: SparkSession, location: str) -> DataFrame:
    """Each symbol's two latest daily closes in date order: the price history of the live entry rule."""
    return B.recent_closes(table(spark, location, "daily_bars"), 2)


PREDICTION_COLUMNS = ["symbol", "trade_date", *FM.FACTORS, "probability", "band", "is_up", "is_correct"]


def _in_sample(spark, location):
    return FM.in_sample_predictions(features(spark, location))


def in_sample_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Every bar scored by factor rates trained on the symbol's whole history, that bar included."""
    return _in_sample(spark, location).select(*PREDICTION_COLUMNS)


def accuracy_by_band(spark: SparkSession, location: str) -> DataFrame:
    """In-sample hit rate and up rate per symbol and signal band."""
    return FM.accuracy_by_band(_in_sample(spark, location))


def latest_prediction(spark: SparkSession, location: str) -> DataFrame:
    """The in-sample prediction of each symbol's latest bar, in percent."""
    return FM.latest_prediction(_in_sample(spark, location))


def _walk_forward(spark, location):
    return FM.walk_forward_factors(features(spark, location), 60)


def walk_forward_factors(spark: SparkSession, location: str) -> DataFrame:
    """Bars of the last 60 days scored with strictly earlier history only."""
    return _walk_forward(spark, location).select(*PREDICTION_COLUMNS)


def weekly_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Walk-forward accuracy per symbol and Monday-start week over the last 60 days."""
    return FM.weekly_accuracy(_walk_forward(spark, location))


def next_day_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast for the day after each symbol's latest bar, with fixed factor weights."""
    return FM.next_day_forecast(FM.next_day_factors(features(spark, location)))


def _scores(spark, location):
    return FM.factor_scores(_walk_forward(spark, location))


def factor_scores(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Walk-forward score of each factor per bar, merged into the factor performance table."""
    out = store.keyed_merge(_scores(spark, location), target or work_path(spark, "factor_performance"),
                            ["symbol", "trade_date", "factor_name"], partition_by=["trade_date"])
    return out.select("symbol", "trade_date", "factor_name", "prediction", "actual_result", "is_correct")


def _weights(spark, location):
    return FM.factor_weights(_scores(spark, location), AS_OF_DATE, 30)


def factor_weights(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Learned factor weights per symbol, merged into the factor weights table."""
    out = store.keyed_merge(_weights(spark, location), target or work_path(spark, "factor_weights"),
                            ["symbol", "calculation_date", "factor_name"], partition_by=["calculation_date"])
    return out.select("symbol", "calculation_date", "factor_name", "win_rate", "weight")


def factor_quality(spark: SparkSession, location: str) -> DataFrame:
    """Count, accuracy, confidence and correlation of each factor over the last 30 days."""
    return FM.factor_quality(_scores(spark, location), 30)


def factor_report(spark: SparkSession, location: str) -> DataFrame:
    """Factor quality with the learned weights, heaviest weight first."""
    return FM.factor_report(_scores(spark, location), 30)


def adaptive_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Next-day forecast with the learned factor weights; the feature table is built once for both."""
    f = features(spark, location)
    weights = FM.factor_weights(FM.factor_scores(FM.walk_forward_factors(f, 60)), AS_OF_DATE, 30)
    return FM.adaptive_forecast(FM.next_day_factors(f), weights)


def daily_bar_quality(spark: SparkSession, location: str) -> DataFrame:
    """Load validation per symbol: repeated rows, calendar gaps, zero or missing volume, flat days, bad ranges."""
    raw = table(spark, location, "daily_bars")
    return RP.daily_bar_quality(raw, B.distinct_bars(raw))


def edge_samples(spark: SparkSession, location: str) -> DataFrame:
    """The five earliest and five latest daily bars per symbol, prices and volume at two decimals."""
    return RP.edge_samples(table(spark, location, "daily_bars"), 5)


def return_quartiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quartiles of each symbol's daily close-to-close returns, for screening many symbols."""
    return RP.return_quartiles_approx(daily(spark, location))


# DuckDB SQL stating what the daily-bar jobs return, over a view ``daily_bars``.
# Shared start: distinct bars and the per-bar feature table.
FEATURES_SQL = """
WITH bars AS (SELECT DISTINCT * FROM daily_bars),
feat AS (
  SELECT symbol, trade_date, open, high, low, close, volume,
         (close - open) / NULLIF(open, 0) * 100 AS daily_return,
         CASE WHEN close > open THEN 1 ELSE 0 END AS is_up,
         (high - low) / NULLIF(open, 0) * 100 AS daily_range,
         month(trade_date) AS month, day(trade_date) AS day, dayofweek(trade_date) AS day_of_week,
         volume / NULLIF(lag(volume) OVER w, 0) - 1 AS volume_change,
         avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma5,
         avg(close) OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS ma20,
         avg(volume) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS vol_ma5,
         CAST(sum(CASE WHEN close > open THEN 1 ELSE 0 END)
              OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS INTEGER) AS up_streak
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
features AS (
  SELECT *,
         CASE WHEN volume_change <= -0.2 THEN 1 WHEN volume_change <= -0.1 THEN 2 WHEN volume_change <= 0 THEN 3
              WHEN volume_change <= 0.1 THEN 4 WHEN volume_change <= 0.2 THEN 5 ELSE 6 END AS volume_bucket,
         CASE WHEN close > ma5 AND ma5 > ma20 THEN 1.0 WHEN close < ma5 AND ma5 < ma20 THEN 0.0 ELSE 0.5 END
           AS ma_signal,
         CASE WHEN volume > vol_ma5 THEN 1 ELSE 0 END AS vol_trend
  FROM feat
)
"""

BAR_FEATURES_SQL = FEATURES_SQL + """
SELECT symbol, trade_date, daily_return, is_up, daily_range, month, day, day_of_week, volume_change, ma5, ma20,
       vol_ma5, up_streak, volume_bucket, ma_signal, vol_trend FROM features
"""

CALENDAR_LABELS_SQL = """
SELECT DISTINCT symbol, trade_date,
  CASE WHEN trade_date = last_day(trade_date) THEN 1 ELSE 0 END AS is_month_end,
  CASE WHEN day(trade_date) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN trade_date = last_day(trade_date) AND month(trade_date) IN (3, 6, 9, 12) THEN 1 ELSE 0 END
    AS is_quarter_end,
  CASE WHEN month(trade_date) = 1 AND day(trade_date) <= 3 THEN 'year_start'
       WHEN month(trade_date) = 12 AND day(trade_date) >= 28 THEN 'year_end'
       WHEN month(trade_date) IN (1, 4, 7, 10) AND day(trade_date) <= 3 THEN 'quarter_start'
       WHEN month(trade_date) IN (3, 6, 9, 12) AND day(trade_date) >= 28 THEN 'quarter_end'
       WHEN day(trade_date) <= 3 THEN 'month_start'
       WHEN day(trade_date) >= 28 THEN 'month_end' ELSE 'other' END AS date_period,
  dayname(trade_date) AS week_period, dayname(trade_date - INTERVAL 1 DAY) AS previous_weekday
FROM daily_bars
"""

CALENDAR_PROBABILITY_SQL = FEATURES_SQL + """
SELECT symbol, month, day, day_of_week, count(*) AS bars, avg(is_up) AS up_rate
FROM features GROUP BY ALL
"""

STREAK_PROBABILITY_SQL = FEATURES_SQL + """
SELECT symbol, up_streak, count(*) AS bars, avg(is_up) AS up_rate
FROM features WHERE up_streak IS NOT NULL GROUP BY ALL
"""

VOLUME_PROBABILITY_SQL = FEATURES_SQL + """
SELECT symbol, volume_bucket, count(*) AS bars, avg(is_up) AS up_rate
FROM features WHERE volume_change IS NOT NULL GROUP BY ALL
"""

VOLATILITY_QUINTILES_SQL = FEATURES_SQL + """
SELECT symbol, trade_date, daily_range,
       ntile(5) OVER (PARTITION BY symbol ORDER BY daily_range ASC NULLS LAST, trade_date) AS quintile
FROM features
"""

# Scores with whole-history rates (including the bar itself), as correlated subqueries.
IN_SAMPLE_SQL = FEATURES_SQL + """
, scored AS (
  SELECT f.symbol, f.trade_date, f.is_up,
    (SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol AND g.month = f.month AND g.day = f.day
       AND g.day_of_week = f.day_of_week) AS calendar,
    CASE WHEN f.up_streak IS NOT NULL THEN
      (SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol AND g.up_streak = f.up_streak) END AS streak,
    (SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol AND g.volume_bucket = f.volume_bucket
       AND g.volume_change IS NOT NULL) AS volume,
    f.ma_signal AS technical
  FROM features f
), prob AS (
  SELECT *, 0.2 * coalesce(calendar, 0.5) + 0.3 * coalesce(streak, 0.5) + 0.2 * coalesce(volume, 0.5)
            + 0.3 * coalesce(technical, 0.5) AS probability
  FROM scored
), predictions AS (
  SELECT symbol, trade_date, calendar, streak, volume, technical, probability,
    CASE WHEN round(probability, 10) >= 0.7 THEN 'strong_buy' WHEN round(probability, 10) >= 0.6 THEN 'buy'
         WHEN round(probability, 10) >= 0.5 THEN 'weak_buy' WHEN round(probability, 10) >= 0.4 THEN 'weak_sell'
         WHEN round(probability, 10) >= 0.3 THEN 'sell' ELSE 'strong_sell' END AS band,
    is_up,
    CASE WHEN (round(probability, 10) >= 0.5 AND is_up = 1) OR (round(probability, 10) < 0.5 AND is_up = 0)
         THEN 1 ELSE 0 END AS is_correct
  FROM prob
)
"""

IN_SAMPLE_PREDICTIONS_SQL = IN_SAMPLE_SQL + "SELECT * FROM predictions"

ACCURACY_BY_BAND_SQL = IN_SAMPLE_SQL + """
SELECT symbol, band, count(*) AS sample_count, round(avg(is_up) * 100, 2) AS actual_up_rate,
       round(avg(is_correct) * 100, 2) AS accuracy_rate
FROM predictions GROUP BY ALL
"""

LATEST_PREDICTION_SQL = IN_SAMPLE_SQL + """
SELECT symbol, trade_date, round(probability * 100, 2) AS probability_pct, band,
       round(calendar * 100, 2) AS calendar_pct, round(streak * 100, 2) AS streak_pct,
       round(volume * 100, 2) AS volume_pct, round(technical * 100, 2) AS technical_pct
FROM predictions p WHERE trade_date = (SELECT max(trade_date) FROM predictions q WHERE q.symbol = p.symbol)
"""

# Walk-forward scores: strictly earlier bars of the same key, as correlated subqueries.
WALK_FORWARD_SQL = FEATURES_SQL + """
, recent AS (
  SELECT f.* FROM features f
  WHERE f.trade_date >= (SELECT max(g.trade_date) FROM features g WHERE g.symbol = f.symbol) - INTERVAL 60 DAY
), scored AS (
  SELECT f.symbol, f.trade_date, f.is_up,
    coalesce((SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol AND g.month = f.month
       AND g.day = f.day AND g.day_of_week = f.day_of_week AND g.trade_date < f.trade_date), 0.5) AS calendar,
    CASE WHEN f.up_streak IS NULL THEN 0.5 ELSE
      coalesce((SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol AND g.up_streak = f.up_streak
         AND g.trade_date < f.trade_date), 0.5) END AS streak,
    coalesce((SELECT avg(g.is_up) FROM features g WHERE g.symbol = f.symbol
       AND g.volume_bucket = f.volume_bucket AND g.trade_date < f.trade_date), 0.5) AS volume,
    f.ma_signal AS technical
  FROM recent f
), prob AS (
  SELECT *, 0.2 * calendar + 0.3 * streak + 0.2 * volume + 0.3 * technical AS probability FROM scored
), walk AS (
  SELECT symbol, trade_date, calendar, streak, volume, technical, probability,
    CASE WHEN round(probability, 10) >= 0.7 THEN 'strong_buy' WHEN round(probability, 10) >= 0.6 THEN 'buy'
         WHEN round(probability, 10) >= 0.5 THEN 'weak_buy' WHEN round(probability, 10) >= 0.4 THEN 'weak_sell'
         WHEN round(probability, 10) >= 0.3 THEN 'sell' ELSE 'strong_sell' END AS band,
    is_up,
    CASE WHEN (round(probability, 10) >= 0.5 AND is_up = 1) OR (round(probability, 10) < 0.5 AND is_up = 0)
         THEN 1 ELSE 0 END AS is_correct
  FROM prob
), scores AS (
  SELECT symbol, trade_date, factor_name, prediction, is_up AS actual_result,
    CASE WHEN (round(prediction, 10) >= 0.5 AND is_up = 1) OR (round(prediction, 10) < 0.5 AND is_up = 0)
         THEN 1 ELSE 0 END AS is_correct
  FROM walk UNPIVOT (prediction FOR factor_name IN (calendar, streak, volume, technical))
), recent_scores AS (
  SELECT s.* FROM scores s
  WHERE s.trade_date >= (SELECT max(t.trade_date) FROM scores t WHERE t.symbol = s.symbol) - INTERVAL 30 DAY
), weights AS (
  SELECT symbol, DATE '2024-03-31' AS calculation_date, factor_name, win_rate,
         raw / sum(raw) OVER (PARTITION BY symbol) AS weight
  FROM (SELECT symbol, factor_name, avg(is_correct) AS win_rate,
               1 / (1 + exp(-10 * (avg(is_correct) - 0.5))) AS raw
        FROM recent_scores GROUP BY ALL)
), quality AS (
  SELECT symbol, factor_name, count(*) AS predictions, round(avg(is_correct) * 100, 2) AS accuracy_pct,
         round(avg(abs(prediction - 0.5)) * 100, 2) AS confidence_pct,
         round(covar_samp(prediction, actual_result)
               / NULLIF(stddev_samp(prediction) * stddev_samp(actual_result), 0), 4) AS correlation
  FROM recent_scores GROUP BY ALL
)
"""

WALK_FORWARD_FACTORS_SQL = WALK_FORWARD_SQL + "SELECT * FROM walk"

WEEKLY_ACCURACY_SQL = WALK_FORWARD_SQL + """
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, count(*) AS predictions,
       round(avg(is_correct) * 100, 2) AS accuracy_pct, round(avg(probability) * 100, 2) AS avg_probability_pct,
       round(avg(is_up) * 100, 2) AS up_rate_pct
FROM walk GROUP BY ALL
"""

FACTOR_SCORES_SQL = WALK_FORWARD_SQL + "SELECT * FROM scores"

FACTOR_WEIGHTS_SQL = WALK_FORWARD_SQL + "SELECT * FROM weights"

FACTOR_QUALITY_SQL = WALK_FORWARD_SQL + "SELECT * FROM quality"

FACTOR_REPORT_SQL = WALK_FORWARD_SQL + """
SELECT q.*, w.weight, round(w.win_rate * 100, 2) AS weight_win_rate_pct
FROM quality q JOIN weights w USING (symbol, factor_name)
"""

# Forecast for the day after the latest bar: tomorrow's calendar key, today's streak, bucket and trend.
_NEXT_DAY_CTES = """
, latest AS (
  SELECT f.* FROM features f WHERE f.trade_date = (SELECT max(g.trade_date) FROM features g WHERE g.symbol = f.symbol)
), factors AS (
  SELECT l.symbol, CAST(l.trade_date + INTERVAL 1 DAY AS DATE) AS prediction_date,
    (SELECT avg(g.is_up) FROM features g WHERE g.symbol = l.symbol
       AND g.month = month(l.trade_date + INTERVAL 1 DAY) AND g.day = day(l.trade_date + INTERVAL 1 DAY)
       AND g.day_of_week = dayofweek(l.trade_date + INTERVAL 1 DAY)) AS calendar,
    CASE WHEN l.up_streak IS NOT NULL THEN
      (SELECT avg(g.is_up) FROM features g WHERE g.symbol = l.symbol AND g.up_streak = l.up_streak) END AS streak,
    (SELECT avg(g.is_up) FROM features g WHERE g.symbol = l.symbol AND g.volume_bucket = l.volume_bucket) AS volume,
    l.ma_signal AS technical
  FROM latest l
)
"""

NEXT_DAY_SQL = FEATURES_SQL + _NEXT_DAY_CTES

NEXT_DAY_FORECAST_SQL = NEXT_DAY_SQL + """
SELECT * EXCLUDE (p), round(p * 100, 2) AS probability_pct,
  CASE WHEN p >= 0.7 THEN 'strong_buy' WHEN p >= 0.6 THEN 'buy' WHEN p >= 0.5 THEN 'weak_buy'
       WHEN p >= 0.4 THEN 'weak_sell' WHEN p >= 0.3 THEN 'sell' ELSE 'strong_sell' END AS band
FROM (SELECT *, 0.2 * coalesce(calendar, 0.5) + 0.3 * coalesce(streak, 0.5) + 0.2 * coalesce(volume, 0.5)
                + 0.3 * coalesce(technical, 0.5) AS p FROM factors)
"""

CLOSE_RETURNS_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars),
r AS (
  SELECT symbol, trade_date, close / NULLIF(lag(close) OVER w, 0) - 1 AS close_return
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
around AS (
  SELECT symbol, trade_date, close_return, lag(close_return) OVER w AS prev_return,
         lead(close_return) OVER w AS next_return
  FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
patterns AS (
  SELECT symbol, trade_date, dayname(trade_date) AS week_period, close_return, prev_return, next_return,
    CASE WHEN prev_return > 0 AND close_return > 0 THEN 'continuous_rise'
         WHEN prev_return < 0 AND close_return < 0 THEN 'continuous_fall'
         WHEN prev_return < 0 AND close_return > 0 THEN 'fall_then_rise'
         ELSE 'rise_then_fall' END AS pattern
  FROM around WHERE prev_return IS NOT NULL AND close_return IS NOT NULL
)
"""

CLOSE_RETURN_PATTERNS_SQL = CLOSE_RETURNS_SQL + "SELECT * FROM patterns"

PATTERN_STATS_SQL = CLOSE_RETURNS_SQL + """
SELECT symbol, week_period, pattern, count(*) AS cases,
       round(avg(next_return) * 100, 2) AS avg_next_return,
       round(avg(CASE WHEN next_return > 0 THEN 1.0 ELSE 0.0 END) * 100, 2) AS next_day_win_rate,
       round(avg(close_return) * 100, 2) AS avg_current_return,
       round(avg(abs(close_return)) * 100, 2) AS avg_movement
FROM patterns WHERE next_return IS NOT NULL GROUP BY ALL
"""

RECENT_DAILY_CLOSES_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM bars)
SELECT symbol, max(trade_date) AS last_date, list(close ORDER BY trade_date) AS closes
FROM ranked WHERE rn <= 2 GROUP BY symbol
"""

PRICE_SHAPES_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars),
c AS (
  SELECT symbol, trade_date, lag(close, 3) OVER w AS p0, lag(close, 2) OVER w AS p1, lag(close, 1) OVER w AS p2,
         close AS p3
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
  CASE WHEN p2 IS NULL THEN 'insufficient_data' WHEN p3 > p2 THEN 'continuous_rise' ELSE 'continuous_fall' END
    AS shape_2,
  CASE WHEN p1 IS NULL THEN 'insufficient_data'
       WHEN p2 > p1 AND p3 > p2 THEN 'continuous_rise' WHEN NOT p2 > p1 AND NOT p3 > p2 THEN 'continuous_fall'
       WHEN p2 > p1 THEN 'rise_then_fall' ELSE 'fall_then_rise' END AS shape_3,
  CASE WHEN p0 IS NULL THEN 'insufficient_data'
       WHEN p1 > p0 AND p3 > p2 THEN 'continuous_rise' WHEN NOT p1 > p0 AND NOT p3 > p2 THEN 'continuous_fall'
       WHEN p1 > p0 THEN 'rise_then_fall' ELSE 'fall_then_rise' END AS shape_4
FROM c
"""

DAILY_BAR_QUALITY_SQL = """
WITH raw AS (SELECT symbol, count(*) AS n FROM daily_bars GROUP BY symbol),
bars AS (SELECT DISTINCT * FROM daily_bars)
SELECT symbol, count(*) AS bars, any_value(n) - count(*) AS repeated_rows,
       CAST(max(trade_date) - min(trade_date) + 1 - count(*) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE volume = 0) AS zero_volume, count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) FILTER (WHERE open = close) AS flat_days,
       count(*) FILTER (WHERE high < greatest(open, close) OR low > least(open, close) OR low <= 0) AS bad_range
FROM bars JOIN raw USING (symbol) GROUP BY symbol
"""

EDGE_SAMPLES_SQL = """
WITH bars AS (SELECT DISTINCT symbol, trade_date, open, close, volume FROM daily_bars),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS a,
            row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS d FROM bars
)
SELECT symbol, 'first' AS edge, trade_date, round(open, 2) AS open, round(close, 2) AS close,
       round(volume, 2) AS volume FROM ranked WHERE a <= 5
UNION ALL
SELECT symbol, 'last', trade_date, round(open, 2), round(close, 2), round(volume, 2) FROM ranked WHERE d <= 5
"""

ADAPTIVE_FORECAST_SQL = WALK_FORWARD_SQL + _NEXT_DAY_CTES + """
, wide AS (
  SELECT symbol, max(weight) FILTER (WHERE factor_name = 'calendar') AS w_calendar,
         max(weight) FILTER (WHERE factor_name = 'streak') AS w_streak,
         max(weight) FILTER (WHERE factor_name = 'volume') AS w_volume,
         max(weight) FILTER (WHERE factor_name = 'technical') AS w_technical
  FROM weights GROUP BY symbol
), p AS (
  SELECT f.symbol, f.prediction_date,
    round(w.w_calendar * coalesce(f.calendar, 0.5) + w.w_streak * coalesce(f.streak, 0.5)
          + w.w_volume * coalesce(f.volume, 0.5) + w.w_technical * coalesce(f.technical, 0.5), 4) AS probability
  FROM factors f LEFT JOIN wide w USING (symbol)
)
SELECT *, CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.7 THEN 'strong_buy'
  WHEN probability >= 0.6 THEN 'buy' WHEN probability >= 0.5 THEN 'weak_buy' WHEN probability >= 0.4 THEN 'weak_sell'
  WHEN probability >= 0.3 THEN 'sell' ELSE 'strong_sell' END AS band
FROM p
"""
