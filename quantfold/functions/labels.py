"""Weekday, pattern, date-period and signal-band labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (Spark's dayofweek: Sunday = 1).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Chinese weekday labels found in stored rows and their English names, Monday first.
WEEKDAY_LABELS = {
    "周一": "Monday", "周二": "Tuesday", "周三": "Wednesday", "周四": "Thursday",
    "周五": "Friday", "周六": "Saturday", "周日": "Sunday",
}

# Chinese two-day pattern labels and their English names.
PATTERN_LABELS = {
    "连续上涨": "continuous_rise", "连续下跌": "continuous_fall",
    "先涨后跌": "rise_then_fall", "先跌后涨": "fall_then_rise",
}

RISE, FALL, RISE_FALL, FALL_RISE = "continuous_rise", "continuous_fall", "rise_then_fall", "fall_then_rise"
INSUFFICIENT = "insufficient_data"

# Signal bands, lower bound of the probability first match wins.
BANDS = [(0.7, "strong_buy"), (0.6, "buy"), (0.5, "weak_buy"), (0.4, "weak_sell"), (0.3, "sell")]
LOWEST_BAND = "strong_sell"


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def to_english(col: Column | str, mapping: dict[str, str]) -> Column:
    """Recode by exact match; values not in ``mapping`` pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(_lookup(mapping), c), c)


def english_weekday(col: Column | str) -> Column:
    """Weekday label recoded to its English name; other values pass unchanged."""
    return to_english(col, WEEKDAY_LABELS)


def english_pattern(col: Column | str) -> Column:
    """Two-day pattern label recoded to its English name; other values pass unchanged."""
    return to_english(col, PATTERN_LABELS)


def weekday_name(date_col: Column | str) -> Column:
    """English weekday name of a date or timestamp (independent of JVM locale)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(c))


def day_of_week(date_col: Column | str) -> Column:
    """Weekday number with Sunday = 0."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.dayofweek(c) - 1


def signal_band(p: Column) -> Column:
    """Band of a probability; NULL stays NULL."""
    out = F.when(p.isNull(), F.lit(None).cast("string"))
    for bound, name in BANDS:
        out = out.when(p >= bound, F.lit(name))
    return out.otherwise(F.lit(LOWEST_BAND))


def date_period(d: Column) -> Column:
    """First match of year start/end, quarter start/end, month start/end, else other."""
    m, day = F.month(d), F.dayofmonth(d)
    return (F.when((m == 1) & (day <= 3), "year_start")
            .when((m == 12) & (day >= 28), "year_end")
            .when(m.isin(1, 4, 7, 10) & (day <= 3), "quarter_start")
            .when(m.isin(3, 6, 9, 12) & (day >= 28), "quarter_end")
            .when(day <= 3, "month_start")
            .when(day >= 28, "month_end")
            .otherwise("other"))


def two_step_shape(first_up: Column, second_up: Column) -> Column:
    """Shape of two steps: up/up rise, down/down fall, up/down and down/up turns."""
    return (F.when(first_up & second_up, RISE)
            .when(~first_up & ~second_up, FALL)
            .when(first_up, RISE_FALL)
            .otherwise(FALL_RISE))
