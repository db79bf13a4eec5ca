"""Number parsing and arithmetic helpers that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as exchanges write it: optional sign, digits, fraction, exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_double(text: Column | str) -> Column:
    """Text to double; empty, non-numeric, NaN or infinite text gives NULL."""
    t = _c(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_price(text: Column | str) -> Column:
    """Text to decimal(20,8); empty, non-numeric or out-of-range text gives NULL."""
    t = _c(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(20,8)"))


def epoch_millis(text: Column | str) -> Column:
    """Epoch milliseconds (text or number) to a UTC timestamp."""
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), F.timestamp_millis(t.try_cast("bigint")))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL where den is 0 or NULL."""
    return F.try_divide(num, den)
