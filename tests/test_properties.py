"""Properties: results per symbol do not depend on other symbols or on partitioning, weights sum
to one, and later bars never change earlier walk-forward scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quantfold.operators import bars as B
from quantfold.operators import factors as FM
from quantfold.operators import patterns as P
from quantfold.plans import daily
from quantfold.plans.common import table


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_symbols_are_independent_and_partitioning_does_not_matter(spark, sf001):
    raw = table(spark, sf001, "daily_bars")
    symbol = raw.select("symbol").first().symbol
    alone = raw.filter(F.col("symbol") == symbol)
    shuffled = raw.repartition(7, "trade_date")
    for job in (lambda r: P.pattern_stats(B.distinct_bars(r)),
                lambda r: FM.walk_forward_factors(B.bar_features(B.distinct_bars(r)), 60)
                .select("symbol", "trade_date", "probability", "band")):
        full = job(raw).filter(F.col("symbol") == symbol)
        key = [c for c in ("symbol", "week_period", "pattern", "trade_date") if c in full.columns]
        assert rows(job(alone), key) == rows(full, key)
        assert rows(job(shuffled).filter(F.col("symbol") == symbol), key) == rows(full, key)


def test_weights_sum_to_one(spark, sf001):
    w = daily.factor_weights(spark, sf001)
    for r in w.groupBy("symbol").agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("n")).collect():
        assert abs(r.s - 1) < 1e-12 and r.n == 4


def test_later_bars_never_change_earlier_walk_forward_scores(spark, sf001):
    bars = B.distinct_bars(table(spark, sf001, "daily_bars"))
    cut = dt.date(2023, 6, 30)
    cols = ["symbol", "trade_date", "calendar", "streak", "volume", "technical", "probability"]

    def scores(b):
        # A window longer than any history scores every bar.
        return FM.walk_forward_factors(B.bar_features(b), 100000).select(*cols)
    early = rows(scores(bars.filter(F.col("trade_date") <= F.lit(cut))), ["symbol", "trade_date"])
    full = rows(scores(bars).filter(F.col("trade_date") <= F.lit(cut)), ["symbol", "trade_date"])
    assert early == full and len(early) > 100
