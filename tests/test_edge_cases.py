"""Small hand-worked cases: unusable bodies, funding windows, close times, merges, zero prices and due models."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest

from quantfold.operators import market as M
from quantfold.operators import patterns as P
from quantfold.operators import positions as PS
from quantfold.plans import market, model, streams
from quantfold.sources import responses as R
from quantfold.sources import store
from quantfold.sources.schemas import MARKET_RESPONSES

DAY = dt.datetime(2024, 3, 2)


def test_only_whole_json_objects_are_usable(spark):
    # Bodies corrupted on purpose.
    bodies = ['{"code":"0","data":[]}', "{'code':'0'}", '{"code":"0"} x', '{"code":"0"} {"code":"0"}', '{"code":"0"}}', "[1]", "", None,
              ' {"code":"0"}\n', '{"code":"7","msg":"no"}', '{"msg":"x"}',
              '{"code":"0","data":[]},"x":1', '{"code":"0"},"x":{}', '{"code":"0"},"body":{"code":"0"}']
    landed = spark.createDataFrame([(i, DAY, b) for i, b in enumerate(bodies)], "arrival long, received_at timestamp, body string")
    rejects = {r["arrival"]: (r["code"], r["msg"]) for r in R.response_rejects({"x": landed}).collect()}
    assert rejects == {i: (None, None) for i in (1, 2, 3, 4, 5, 6, 7, 11, 12, 13)} | {9: ("7", "no"), 10: (None, "x")}


def test_a_trade_print_polled_with_and_without_its_time_is_one(spark, tmp_path):
    # Made-up polls: print 1 first lacks its time, print 2 loses it later.
    ms = str(int(DAY.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    target = str(tmp_path / "prints")
    for poll, times in enumerate([("", ms), (ms, ""), ("", ms)], 1):
        items = ",".join(f'{{"instId":"X","tradeId":"{i}","px":"{poll}","sz":"1","side":"buy","ts":"{t}"}}' for i, t in enumerate(times, 1))
        folder = tmp_path / f"poll-{poll}"
        spark.createDataFrame([(poll, "trades", "X", DAY, f'{{"code":"0","msg":"","data":[{items}]}}')], MARKET_RESPONSES).write.parquet(
            str(folder / "market_responses.parquet"))
        rows = market.market_trade_prints(spark, str(folder), target).collect()
        assert sorted((r["trade_id"], r["price"]) for r in rows) == [("1", poll), ("2", poll)]


def test_every_signal_gets_a_funding_verdict(spark):
    signals = spark.createDataFrame([(1, "A", DAY + dt.timedelta(hours=12)), (2, "A", DAY + dt.timedelta(hours=14)), (3, "B", DAY)],
                                    "signal_id long, symbol string, signal_time timestamp")
    # Both days of the first signal have a rate, but none lies in its 24 hours.
    funding = spark.createDataFrame([("A", DAY - dt.timedelta(hours=13), 0.004), ("A", DAY + dt.timedelta(hours=13), 0.006)],
                                    "symbol string, funding_time timestamp, funding_rate double")
    got = {r["signal_id"]: tuple(r)[2:] for r in M.funding_gate(signals, funding).collect()}
    assert got == {1: (0, 0.0, False, None), 2: (1, 0.6, True, "high_funding_cost"), 3: (0, 0.0, False, None)}


def test_kelly_worked_examples(spark):
    cells = spark.createDataFrame([(0.65, 0.02), (0.55, 0.011), (0.5, -0.01), (0.9, 0.05)], "p double, r double")
    sizes = [r[0] for r in cells.select(P.kelly_size(cells.p, cells.r, 0.25)).collect()]
    assert sizes == pytest.approx([0.25 * (0.65 - 0.35 / 2), 0.25 * (0.55 - 0.45 / 1.1), 0, 0.25 * (0.9 - 0.1 / 5)], abs=1e-12)


def test_merge_reads_touched_partitions_only(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    schema = "k string, day date, v double"
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    store.keyed_merge(spark.createDataFrame([("a", d, 1.0) for d in days] + [("n", None, 1.0)], schema), path, ["k", "day"], partition_by=["day"])
    batch = spark.createDataFrame([("b", days[0], 2.0), ("m", None, 3.0)], schema)
    read = store.touched_partitions(spark.read.schema(schema).parquet(path), batch, ["day"])
    scan = read._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[\(+day#\d+ = 2024-03-01\) OR isnull\(day#\d+\)\)\]", scan), scan
    merged = store.keyed_merge(batch, path, ["k", "day"], partition_by=["day"])
    assert sorted((r["k"], r["v"]) for r in merged.collect()) == [("a", 1.0)] * 3 + [("b", 2.0), ("m", 3.0), ("n", 1.0)]


def test_only_a_missing_table_counts_as_none(spark):
    folder = tempfile.mkdtemp(prefix="none-")
    assert store.read_if_exists(spark, os.path.join(folder, "missing")) is None
    with open(os.path.join(folder, "part-0.parquet"), "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        store.read_if_exists(spark, folder)


def test_decoding_starts_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("decoding", "frames only")
    market.decode_candles(spark, sf0001)
    market.decode_funding(spark, sf0001)
    assert not tracker.getJobIdsForGroup("decoding")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_zero_entry_price_gives_no_profit_share(spark):
    entry = DAY
    positions = spark.createDataFrame([("a", "S", entry, 0.0, 1.0, None, None)],
                                      "account string, symbol string, entry_time timestamp, entry_price double, size double,"
                                      " pattern string, day_of_week string")
    exits = spark.createDataFrame([("a", "S", entry, "long", entry, 5.0, "time_limit")],
                                  "account string, symbol string, entry_time timestamp, direction string, exit_time timestamp,"
                                  " exit_price double, exit_reason string")
    row = PS.realized_pnl(exits, positions).first()
    assert (row["profit_pct"], row["profit_amount"]) == (None, 5.0)


@pytest.mark.parametrize("name", ["candle_upsert_stream", "funding_upsert_stream", "funding_trend_stream", "tick_stream", "model_refresh_stream"])
def test_streams_read_tables_of_several_files(spark, sf0001, name):
    folder = tempfile.mkdtemp(prefix="parts-")
    for table in ("candle_responses", "funding_responses", "market_responses", "daily_bars", "pattern_snapshots"):
        spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    job = getattr(streams, name)
    one, several = (sorted(map(str, job(spark, place).collect())) for place in (sf0001, folder))
    assert one == several and one


def test_refresh_takes_due_symbols_only_and_falls_back_to_trades(spark):
    as_of = dt.datetime(2024, 3, 31)
    cell = lambda s, hours: (s, "Monday", "continuous_rise", 1, 1.0, 1.0, 1.0, 1.0, as_of - dt.timedelta(hours=hours))
    stored = spark.createDataFrame([cell("NEW-USD", 8), cell("OLD-USD", 9)],
                                   "symbol string, week_period string, pattern string, cases long, avg_next_return double,"
                                   " next_day_win_rate double, avg_current_return double, avg_movement double, updated_at timestamp")
    prices = [1.0, 2.0, 4.0, 2000.0]  # made-up closes: three rises in a row, the last of 49,900 percent
    bars = spark.createDataFrame([(s, dt.date(2024, 3, 4 + i), p) for s in ("NEW-USD", "OLD-USD") for i, p in enumerate(prices)],
                                 "symbol string, trade_date date, close double")
    trades = spark.createDataFrame([(s, as_of - dt.timedelta(days=1), 10.0, 11.0, 0.1, "Friday", "continuous_fall")
                                    for s in ("OLD-USDT", "TRD-USDT-SWAP", "NEW-USDT")],
                                   "symbol string, exit_time timestamp, entry_price double, exit_price double, profit_pct double,"
                                   " day_of_week string, pattern_type string")
    got = {(r["symbol"], r["week_period"], r["pattern"]): (r["source"], float(r["avg_next_return"]))
           for r in P.due_cells(stored, bars, trades, as_of).collect()}
    assert got == {("OLD-USD", "Wednesday", "continuous_rise"): ("bars", 49_900.0), ("TRD-USD", "Friday", "continuous_fall"): ("trades", 10.0)}


def test_scheduled_refresh_is_idempotent(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    first = {tuple(r)[:-1] for r in model.scheduled_model_refresh(spark, sf0001, target).collect()}
    second = model.scheduled_model_refresh(spark, sf0001, target).collect()
    assert {tuple(r)[:-1] for r in second} == first
    assert {r["source"] for r in second} == {"stored"}


def test_stored_candles_are_read_for_the_days_asked(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="candles-"), "table")
    streams.candle_upsert_stream(spark, sf0001, target)
    stored, decoded = market.candles_between(spark, sf0001, target), market.candles_between(spark, sf0001)
    assert stored.collect() == decoded.collect()
    scan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*day#\d+ >= 2024-03-30.*day#\d+ <= 2024-03-30", scan), scan
