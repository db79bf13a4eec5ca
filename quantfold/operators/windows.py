"""Ordered computations that stay spread out when one key holds most rows.

A window partitioned only by an entity key (account, symbol) puts all of
that entity's rows in one task.  These helpers split the ordering into time
buckets: each bucket is a partition of its own, and what a bucket needs
from earlier ones is carried in as a small summary (running totals) or as a
halo of the preceding rows (trailing ranges).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                 bucket: Column) -> DataFrame:
    """Running sums of ``values`` per ``keys`` ordered by ``order`` (ties summed together).

    Rows sharing (keys, order) are combined first (a partial aggregate).  The
    prefix is then a sum within the row's bucket plus the totals of all
    earlier buckets; the bucket table is far smaller than the input, so its
    own running window is cheap.  ``bucket`` must be a non-decreasing
    function of ``order``, e.g. the day.
    """
    keys = list(keys)
    g = (df.groupBy(*keys, order).agg(*[F.sum(v).alias(v) for v in values])
         .withColumn("_bucket", bucket))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(*keys, order, "_bucket", *[F.sum(v).over(inner).alias(v) for v in values])
    # A bucket's total is its running sum at its last row.
    totals = g.groupBy(*keys, "_bucket").agg(*[F.max_by(v, order).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bucket",
                          *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_carry_{v}") for v in values])
    return (g.join(carry, [*keys, "_bucket"])
            .select(*keys, order, *[(F.col(v) + F.col(f"_carry_{v}")).alias(v) for v in values]))


def trailing_counts(df: DataFrame, keys: Sequence[str], ts: str, seconds: int,
                    bucket_seconds: int = 86400, weight: Column | None = None) -> DataFrame:
    """For each distinct (keys, ts): rows of the same keys with time in [ts - seconds, ts].

    Rows are counted per (keys, ts) first; with ``weight``, each stands for that many.  Each bucket of ``bucket_seconds``
    also receives, as a halo, the rows of the preceding ``seconds`` that fall
    in earlier buckets; a range window inside the bucket then sees everything
    it needs.  Requires ``seconds <= bucket_seconds``.
    """
    if seconds > bucket_seconds:
        raise ValueError("the trailing span must fit in one bucket")
    keys = list(keys)
    t, second = F.unix_micros(F.col(ts)), 1_000_000
    c = (df.groupBy(*keys, ts).agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("_n"))
         .withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * second))))
    own = c.withColumn("_halo", F.lit(False))
    # Rows within ``seconds`` of the next bucket's start are copied into it as halo rows.
    halo = (c.filter(F.col("_t") >= ((F.col("_b") + 1) * bucket_seconds - seconds) * second)
            .withColumn("_b", F.col("_b") + 1).withColumn("_halo", F.lit(True)))
    w = Window.partitionBy(*keys, "_b").orderBy("_t").rangeBetween(-seconds * second, 0)
    both = own.unionByName(halo)
    return (both.select(*keys, ts, "_halo", F.sum("_n").over(w).alias("count"))
            .filter(~F.col("_halo")).drop("_halo"))
