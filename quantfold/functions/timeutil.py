"""Time literals and buckets.  All times are UTC instants."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def date_lit(value: date | str) -> Column:
    """A date literal."""
    return F.lit(str(value)).cast("date")


def minus(ts: Column, interval: str) -> Column:
    """``ts - INTERVAL <interval>``, e.g. ``minus(col, '24 hours')``."""
    return ts - F.expr(f"INTERVAL {interval}")
