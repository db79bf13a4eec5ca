"""Factor model: conditional up-day rates, in-sample and walk-forward scores,
learned weights and forecasts.

Four factors score each bar: the up-day rate of its calendar key
(month, day, weekday), of its up-day streak, of its volume-change bucket, and
a moving-average trend signal.  Rates are per symbol.  Conditional rates over
a whole history are windows partitioned by (symbol, key); walk-forward rates
use the same windows with a frame that ends one row before the bar, which is
the expanding-window form of "strictly earlier bars with the same key".
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.labels import signal_band
from quantfold.functions.timeutil import date_lit
from quantfold.operators.bars import up_rate_by

FACTORS = ["calendar", "streak", "volume", "technical"]
FIXED_WEIGHTS = {"calendar": 0.2, "streak": 0.3, "volume": 0.2, "technical": 0.3}
CALENDAR_KEY = ["month", "day", "day_of_week"]
PRIOR = 0.5


def combine(weights: dict[str, float] | dict[str, Column] = FIXED_WEIGHTS, prior: float = PRIOR) -> Column:
    """Weighted sum of the four factors; a NULL factor counts as ``prior``."""
    total = None
    for name in FACTORS:
        w = weights[name]
        w = w if isinstance(w, Column) else F.lit(w)
        term = w * F.coalesce(F.col(name), F.lit(prior))
        total = term if total is None else total + term
    return total


def is_correct(p: Column, is_up: Column) -> Column:
    """1 when a probability of at least 0.5 meets an up day or a lower one meets any other day."""
    return F.when(((p >= 0.5) & (is_up == 1)) | ((p < 0.5) & (is_up == 0)), 1).otherwise(0)


def _scored(df: DataFrame) -> DataFrame:
    p = F.round(combine(), 10)
    return df.select("*", combine().alias("probability")).select(
        "*", signal_band(p).alias("band"), is_correct(p, F.col("is_up")).alias("is_correct"))


def in_sample_predictions(features: DataFrame) -> DataFrame:
    """Score every bar with rates trained on the symbol's whole history, that bar included.

    The volume rate is trained only on bars with a volume change, so a bucket
    holding only bars without one gives NULL.
    """
    def whole(*keys):
        return Window.partitionBy("symbol", *keys)
    f = features.drop("volume").select(
        "*",
        F.avg("is_up").over(whole(*CALENDAR_KEY)).alias("calendar"),
        F.when(F.col("up_streak").isNotNull(), F.avg("is_up").over(whole("up_streak"))).alias("streak"),
        F.avg(F.when(F.col("volume_change").isNotNull(), F.col("is_up")))
        .over(whole("volume_bucket")).cast("double").alias("volume"),
        F.col("ma_signal").alias("technical"))
    return _scored(f)


def accuracy_by_band(predictions: DataFrame) -> DataFrame:
    """Sample count, up rate and hit rate (percent) per symbol and signal band."""
    return (predictions.groupBy("symbol", "band")
            .agg(F.count(F.lit(1)).alias("sample_count"),
                 F.round(F.avg("is_up") * 100, 2).alias("actual_up_rate"),
                 F.round(F.avg("is_correct") * 100, 2).alias("accuracy_rate")))


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Each symbol's latest in-sample prediction in percent (``predictions`` keeps ``is_latest``)."""
    return predictions.filter("is_latest").select(
        "symbol", "trade_date", F.round(F.col("probability") * 100, 2).alias("probability_pct"), "band",
        *[F.round(F.col(f) * 100, 2).alias(f"{f}_pct") for f in FACTORS])


def trailing_slice(df: DataFrame, days: int, date_col: str = "trade_date") -> DataFrame:
    """Rows within ``days`` days of each symbol's latest date, inclusive (anchored on the data)."""
    last = F.max(date_col).over(Window.partitionBy("symbol"))
    return (df.withColumn("_last", last).filter(F.col(date_col) >= F.date_sub("_last", days))
            .drop("_last"))


def walk_forward_factors(features: DataFrame, days: int = 60) -> DataFrame:
    """Score bars of the last ``days`` days with strictly earlier history only.

    Windows run over the whole history first; the trailing slice is applied
    afterwards, so early bars still feed later ones.  A NULL streak key scores
    the prior rather than grouping NULL streaks together.
    """
    def earlier(*keys):
        return (Window.partitionBy("symbol", *keys).orderBy("trade_date")
                .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.lit(PRIOR)
    f = features.drop("volume").select(
        "*",
        F.coalesce(F.avg("is_up").over(earlier(*CALENDAR_KEY)), prior).alias("calendar"),
        F.when(F.col("up_streak").isNull(), prior)
        .otherwise(F.coalesce(F.avg("is_up").over(earlier("up_streak")), prior)).alias("streak"),
        F.coalesce(F.avg("is_up").over(earlier("volume_bucket")), prior).alias("volume"),
        F.col("ma_signal").alias("technical"))
    recent = f.filter(F.col("trade_date") >= F.date_sub("last_date", days))
    return _scored(recent)


def weekly_accuracy(walk_forward: DataFrame) -> DataFrame:
    """Walk-forward accuracy, mean probability and up rate per Monday-start week."""
    week = F.to_date(F.date_trunc("week", "trade_date"))
    return (walk_forward.groupBy("symbol", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.round(F.avg("is_correct") * 100, 2).alias("accuracy_pct"),
                 F.round(F.avg("probability") * 100, 2).alias("avg_probability_pct"),
                 F.round(F.avg("is_up") * 100, 2).alias("up_rate_pct")))


def next_day_factors(features: DataFrame) -> DataFrame:
    """Factors for the day after each symbol's latest bar, from its whole history.

    Tomorrow's calendar key with today's streak, bucket and trend.  The
    conditional rates are grouped aggregates (partial aggregation, tiny
    output) joined to one row per symbol.
    """
    latest = features.filter("is_latest").select(
        "symbol", F.date_add("trade_date", 1).alias("prediction_date"), "up_streak", "volume_bucket",
        F.col("ma_signal").alias("technical"))
    nxt = F.col("prediction_date")
    latest = latest.select("*", F.month(nxt).alias("month"), F.dayofmonth(nxt).alias("day"),
                           (F.dayofweek(nxt) - 1).alias("day_of_week"))
    cal = up_rate_by(features, CALENDAR_KEY).select("symbol", *CALENDAR_KEY, F.col("up_rate").alias("calendar"))
    streak = up_rate_by(features, ["up_streak"], F.col("up_streak").isNotNull()) \
        .select("symbol", "up_streak", F.col("up_rate").alias("streak"))
    vol = up_rate_by(features, ["volume_bucket"]).select("symbol", "volume_bucket", F.col("up_rate").alias("volume"))
    return (latest.join(cal, ["symbol", *CALENDAR_KEY], "left")
            .join(streak, ["symbol", "up_streak"], "left")
            .join(vol, ["symbol", "volume_bucket"], "left")
            .select("symbol", "prediction_date", "calendar", "streak", "volume", "technical"))


def next_day_forecast(factors: DataFrame) -> DataFrame:
    """Fixed-weight forecast (percent) and band of the next-day factors."""
    p = combine()
    return factors.select("symbol", "prediction_date", *FACTORS, F.round(p * 100, 2).alias("probability_pct"),
                          signal_band(p).alias("band"))


def factor_scores(walk_forward: DataFrame) -> DataFrame:
    """One row per bar and factor, scored against the day's outcome."""
    long = walk_forward.select("symbol", "trade_date", "is_up", *FACTORS).unpivot(
        ["symbol", "trade_date", "is_up"], FACTORS, "factor_name", "prediction")
    return long.select("symbol", "trade_date", "factor_name", F.col("prediction").cast("double").alias("prediction"),
                       F.col("is_up").alias("actual_result"),
                       is_correct(F.round("prediction", 10), F.col("is_up")).alias("is_correct"))


def factor_summary(scores: DataFrame, days: int = 30) -> DataFrame:
    """Per symbol and factor over the trailing slice: count, hit rate, confidence and correlation.

    One grouped aggregate feeds both the learned weights and the quality
    report, so a report that needs both reads the scores once.  The
    correlation is NULL when either side is constant or there is one row.
    """
    p, a = F.col("prediction"), F.col("actual_result").cast("double")
    corr = F.try_divide(F.covar_samp(p, a), F.stddev_samp(p) * F.stddev_samp(a))
    return (trailing_slice(scores, days).groupBy("symbol", "factor_name")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.avg("is_correct").cast("double").alias("win_rate"),
                 F.avg(F.abs(p - 0.5)).alias("confidence"),
                 corr.alias("correlation")))


def _normalised_weight(steepness: float) -> Column:
    """Logistic squash of ``win_rate``, divided by its sum over the symbol's factors."""
    raw = 1 / (1 + F.exp(-steepness * (F.col("win_rate") - 0.5)))
    return raw / F.sum(raw).over(Window.partitionBy("symbol"))


def weights_from_summary(summary: DataFrame, as_of: date, steepness: float = 10.0) -> DataFrame:
    """Learned weights from a per-factor summary, stamped with the calculation date."""
    return summary.select("symbol", date_lit(as_of).alias("calculation_date"), "factor_name", "win_rate",
                          _normalised_weight(steepness).alias("weight"))


def _quality_columns() -> list[Column]:
    return [F.col("predictions"), F.round(F.col("win_rate") * 100, 2).alias("accuracy_pct"),
            F.round(F.col("confidence") * 100, 2).alias("confidence_pct"),
            F.round("correlation", 4).alias("correlation")]


def factor_weights(scores: DataFrame, as_of: date, days: int = 30, steepness: float = 10.0) -> DataFrame:
    """Per-symbol factor weights: a logistic squash of recent hit rates, normalised to sum to one."""
    return weights_from_summary(factor_summary(scores, days), as_of, steepness)


def factor_quality(scores: DataFrame, days: int = 30) -> DataFrame:
    """Count, accuracy, confidence and Pearson correlation per factor over the trailing slice."""
    return factor_summary(scores, days).select("symbol", "factor_name", *_quality_columns())


def factor_report(scores: DataFrame, days: int = 30, steepness: float = 10.0) -> DataFrame:
    """Quality of each factor with its learned weight, heaviest weight first.

    Quality and weight come from the same per-factor aggregate, so each
    factor's row carries both without a join.
    """
    summary = factor_summary(scores, days)
    x = summary.select("symbol", "factor_name", *_quality_columns(), _normalised_weight(steepness).alias("weight"),
                       F.round(F.col("win_rate") * 100, 2).alias("weight_win_rate_pct"))
    return x.orderBy("symbol", F.col("weight").desc())


def adaptive_forecast(factors: DataFrame, weights: DataFrame) -> DataFrame:
    """Next-day forecast with the learned weights; a missing weight gives NULL."""
    wide = weights.groupBy("symbol").agg(
        *[F.max(F.when(F.col("factor_name") == f, F.col("weight"))).alias(f"w_{f}") for f in FACTORS])
    p = F.round(combine({f: F.col(f"w_{f}") for f in FACTORS}), 4)
    j = factors.join(wide, "symbol", "left")
    return j.select("symbol", "prediction_date", p.alias("probability")).select(
        "*", signal_band(F.col("probability")).alias("band"))
