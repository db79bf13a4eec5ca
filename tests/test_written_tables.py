"""Jobs that write tables: reruns add nothing, quarantines are written, views and schema changes."""

from __future__ import annotations

import os
import tempfile

from quantfold.plans import market as M


def test_backfill_rerun_adds_nothing(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="bars-"), "bars")
    first = M.backfill_bars(spark, sf001, target).count()
    second = M.backfill_bars(spark, sf001, target)
    assert second.count() == first
    assert second.select("symbol", "interval", "open_time").distinct().count() == first
    assert any(name.startswith("interval=") for name in os.listdir(target))   # partitioned by interval


def test_daily_history_load_writes_unique_table(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="daily-"), "daily")
    audit = {r.symbol: r for r in M.daily_history_load(spark, sf001, target).collect()}
    loaded = spark.read.parquet(target)
    assert loaded.count() == loaded.select("symbol", "trade_date").distinct().count()
    assert sum(r.bars for r in audit.values()) == loaded.count()


def test_quarantine_and_rejects_are_written(spark, sf001):
    work = tempfile.mkdtemp(prefix="rejects-")
    q = os.path.join(work, "quarantine")
    bad = M.response_rejects(spark, sf001, q)
    assert spark.read.parquet(q).count() == bad.count() > 0
    rejects = os.path.join(work, "cash_rejects")
    ok = M.cash_balance(spark, sf001, rejects)
    written = spark.read.parquet(rejects)
    assert written.count() > 0 and set(written.columns) >= {"account", "arrival", "reason"}
    assert not {r.arrival for r in ok.collect()} & {r.arrival for r in written.collect()}
