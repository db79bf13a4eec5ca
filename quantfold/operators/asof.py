"""Point-in-time lookups: attach to each event the best record known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(events: DataFrame, records: DataFrame, keys: Sequence[str], event_time: str, known_time: str,
                 rank: Sequence[str], values: Sequence[str], bucket: str = "hour") -> DataFrame:
    """Events with the record of greatest ``rank`` among those of the same ``keys`` known by the
    event's time (``known_time <= event_time``; equal counts as known).

    The record's ``rank`` and ``values`` columns are added to every event
    (NULL when nothing is known yet).  With ``rank = [known_time]`` this is
    the usual backward as-of join; a rank on another column finds, for
    instance, the newest funding period among the versions received so far.

    Two levels keep a hot key spread out: inside each (keys, time bucket) a
    running maximum runs over records and events interleaved by time; what
    earlier buckets knew comes from a one-row-per-bucket summary, whose own
    running maximum is small.  No event is paired with a key's whole history.
    """
    keys, rank, values = list(keys), list(rank), list(values)
    best_cols = rank + [v for v in values if v not in rank]
    ev_cols = events.columns
    rec = records.select(*keys, F.col(known_time).alias("_t"), F.struct(*best_cols).alias("_best"))
    best_type = rec.schema["_best"].dataType
    rec = rec.withColumn("_bucket", F.date_trunc(bucket, "_t"))
    ev = events.select(*keys, F.col(event_time).alias("_t"), F.struct(*ev_cols).alias("_ev"))
    ev = ev.withColumn("_bucket", F.date_trunc(bucket, "_t"))
    ev_type = ev.schema["_ev"].dataType
    rows = (ev.select(*keys, "_bucket", "_t", F.lit(1).alias("_kind"), "_ev",
                      F.lit(None).cast(best_type).alias("_best"))
            .unionByName(rec.select(*keys, "_bucket", "_t", F.lit(0).alias("_kind"),
                                    F.lit(None).cast(ev_type).alias("_ev"), "_best")))
    within = (Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    inner = (rows.select(*keys, "_bucket", "_ev", "_kind", F.max("_best").over(within).alias("_seen"))
             .filter("_kind = 1"))
    summary = (rec.groupBy(*keys, "_bucket").agg(F.max("_best").alias("_bucket_best"))
               .unionByName(ev.select(*keys, "_bucket").distinct()
                            .withColumn("_bucket_best", F.lit(None).cast(best_type))))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary.groupBy(*keys, "_bucket").agg(F.max("_bucket_best").alias("_bucket_best"))
             .select(*keys, "_bucket", F.max("_bucket_best").over(earlier).alias("_carry")))
    j = inner.join(carry, [*keys, "_bucket"], "left")
    best = F.greatest(F.col("_seen"), F.col("_carry"))
    return j.select(*[F.col("_ev")[c].alias(c) for c in ev_cols],
                    *[best[c].alias(c) for c in best_cols if c not in ev_cols])
