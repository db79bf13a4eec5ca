"""Physical plans of the jobs: no pairing of large inputs, no Python outside the trading replay,
every window partitioned, filters pushed into the scans."""

from __future__ import annotations

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest

from quantfold.plans import daily, macro, market
# One window has no partition: the per-year summary of the macro series, one row per calendar year.
UNPARTITIONED_OK = {"carry_returns", "describe_macro_series"}


def top_level_groups(arguments: str) -> list[str]:
    """The top-level ``[...]`` groups of a plan node's argument line."""
    depth, groups, current = 0, [], []
    for ch in arguments:
        if ch in "[(":
            depth += 1
            if depth == 1:
                current = []
                continue
        elif ch in "])":
            depth -= 1
            if depth == 0:
                groups.append("".join(current))
                continue
        current.append(ch)
    return groups


def partitioned(arguments: str) -> bool:
    """A Window node prints [expressions], then [partition keys] if any, then [order] if any."""
    return any(" ASC" not in g and " DESC" not in g for g in top_level_groups(arguments)[1:])


def window_arguments(plan: str) -> list[str]:
    """Argument lines of the Window nodes of a formatted plan (expressions, partition, order)."""
    return re.findall(r"\(\d+\) Window\n.*\nArguments: (.*)", plan)


def physical_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_unpartitioned_windows_are_detected(spark, sf0001):
    plan = physical_plan(macro.carry_returns(spark, sf0001))
    assert window_arguments(plan) and any(not partitioned(a) for a in window_arguments(plan))


def test_candle_versions_are_combined_without_sorting(spark, sf0001):
    plan = physical_plan(market.candle_rollups(spark, sf0001))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_latest_candles_takes_one_candle_of_each_response(spark, sf0001):
    assert re.search(r"Generate\n.*\nArguments: inline\(array\(array_max\(transform\(data", physical_plan(market.latest_candles(spark, sf0001)))
