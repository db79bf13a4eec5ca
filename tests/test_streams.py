"""Streaming upserts: any split into micro-batches, a restart from the checkpoint
and a replayed batch all give the batch job's table."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from quantfold.plans import market as M
from quantfold.plans import streams as ST
from quantfold.sources import responses as R
from quantfold.sources import store
from quantfold.streaming import upserts as U


def _land(folder: str, source: str, name: str, parts: int, upto: int, order: str = "arrival") -> None:
    """Write the first ``upto`` of ``parts`` ordered slices of ``source``'s table into ``folder``."""
    t = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by(order)
    step = (t.num_rows + parts - 1) // parts
    for i in range(upto):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(i * step, step), path)


def test_candle_stream_restart_and_replay(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, target, ck = (os.path.join(work, x) for x in ("landing", "candles", "ck"))
    os.makedirs(landing)
    _land(landing, sf001, "candle_responses", 4, 2)
    ST.candle_upsert_stream(spark, landing, target, ck, glob="*.parquet")
    _land(landing, sf001, "candle_responses", 4, 4)          # more files land; the restart resumes
    out = ST.candle_upsert_stream(spark, landing, target, ck, glob="*.parquet")
    assert_same_rows(out, sf001, M.CANDLE_TABLE_SQL)
    # Replaying an already merged batch changes nothing.
    batch = spark.read.parquet(os.path.join(landing, "candle_responses-000.parquet"))
    U.candle_handler(target)(batch, 0)
    assert_same_rows(spark.read.parquet(target).select(*out.columns), sf001, M.CANDLE_TABLE_SQL)


def test_funding_streams_in_small_batches(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(landing, sf001, "funding_responses", 5, 5)
    table = os.path.join(work, "funding")
    stream = U.read_landed(spark, landing, "funding_responses", "*.parquet", files_per_batch=1)
    U.run_available(stream, U.funding_handler(table, None, table + "_daily"), os.path.join(work, "ck"))
    cols = ["symbol", "funding_time", "funding_rate", "realized_rate", "method", "arrival"]
    assert_same_rows(spark.read.parquet(table).select(*cols), sf001, M.FUNDING_TABLE_SQL)
    daily = spark.read.parquet(table + "_daily").select("symbol", "day", "avg_rate", "min_rate", "max_rate", "periods")
    assert_same_rows(daily, sf001, M.FUNDING_DAILY_SQL)


def test_tick_stream_counts_repeats_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(landing, sf001, "market_responses", 3, 3)
    # The same rows landing again in a later file are still one tick each.
    t = pq.read_table(os.path.join(sf001, "market_responses.parquet"))
    pq.write_table(t.slice(0, 200), os.path.join(landing, "market_responses-repeat.parquet"))
    out = ST.tick_stream(spark, landing, os.path.join(work, "ticks"), os.path.join(work, "ck"), glob="*.parquet")
    assert_same_rows(out, sf001, M.DECODE_TICKERS_SQL)



def test_model_refresh_stream_equals_batch_refresh(spark, sf001):
    from quantfold.plans.model import PATTERN_MODEL_REFRESH_SQL
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(landing, sf001, "daily_bars", 3, 3, order="trade_date")   # later batches revisit every symbol
    pq.write_table(pq.read_table(os.path.join(sf001, "pattern_snapshots.parquet")),
                   os.path.join(landing, "pattern_snapshots.parquet"))
    out = ST.model_refresh_stream(spark, landing, os.path.join(work, "model"), os.path.join(work, "ck"),
                                  glob="daily_bars-*.parquet", files_per_batch=1)
    assert_same_rows(out, sf001, PATTERN_MODEL_REFRESH_SQL)


def test_revised_bars_refresh_the_model_like_a_full_run(spark):
    """Bars made up for the test: gaps of years, years of one to six bars, a revised close and a late old bar."""
    from datetime import date, datetime, timedelta
    from quantfold.operators import patterns as P
    from quantfold.operators.bars import distinct_bars
    from quantfold.sources.schemas import TABLES
    days = [date(2019, 12, 27) + timedelta(k) for k in range(9)] + [date(2021, 6, 1)] + [date(2022, 12, 30) + timedelta(k) for k in range(8)]
    bars = {("A-USD", d): 100.0 + (k * 37) % 11 for k, d in enumerate(days)}
    bars |= {("B-USD", d): 50.0 + (k * 17) % 7 for k, d in enumerate(days[3:])}
    late = ("A-USD", date(2021, 6, 2))
    batches = [dict(list(bars.items())[::2]), dict(list(bars.items())[1::2]), {("A-USD", date(2020, 1, 1)): 140.0, late: 90.0}]

    def frame(rows):
        schema = TABLES["daily_bars"]
        made = spark.createDataFrame([(s, d, c) for (s, d), c in rows.items()], "symbol string, trade_date date, close double")
        return made.select(*[made[f.name].cast(f.dataType) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema.fields])

    target = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    as_of = datetime(2024, 1, 1)
    empty = P.stamp_cells(P.pattern_stats(distinct_bars(frame(bars))), as_of).limit(0)
    empty.write.parquet(f"{target}_start")
    handler = U.model_refresh_handler(target, as_of)
    landed = {}
    for epoch, rows in enumerate([*batches, batches[1] | batches[2]]):   # the last repeats bars
        handler(frame(rows), epoch)
        landed |= rows
        full = P.stamp_cells(P.pattern_stats(distinct_bars(frame(landed))), as_of)
        assert sorted(map(tuple, spark.read.parquet(target).select(full.columns).collect())) == sorted(map(tuple, full.collect()))
    assert landed[late] == 90.0 and full.count() > 5


def test_trade_triggered_refresh(spark, sf001):
    import duckdb
    from quantfold.plans.model import TRADE_TRIGGERED_REFRESH_SQL
    assert_same_rows(ST.trade_triggered_refresh(spark, sf001), sf001, TRADE_TRIGGERED_REFRESH_SQL)
    # Made up for the test: the stored trades again, those of one instrument moved into a few busy hours around midnight, one recorded twice.
    folder = tempfile.mkdtemp(prefix="trades-")
    for name in ("pattern_snapshots", "daily_bars"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    busy = f"""SELECT * REPLACE (CASE WHEN symbol LIKE 'QBT%' THEN TIMESTAMPTZ '2024-03-28 21:00:00+00' + INTERVAL 11 MINUTE * n
                                 + INTERVAL 1 DAY * (n // 40) ELSE exit_time END AS exit_time)
               FROM (SELECT *, row_number() OVER (ORDER BY exit_time, symbol) % 120 AS n FROM '{sf001}/trade_history.parquet')"""
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT * EXCLUDE (n) FROM ({busy})")
    con.execute("INSERT INTO t SELECT * FROM t LIMIT 1")
    con.execute(f"COPY t TO '{folder}/trade_history.parquet'")
    want = (folder, TRADE_TRIGGERED_REFRESH_SQL)
    whole = ST.trade_triggered_refresh(spark, folder)
    assert whole.filter("source = 'trades'").count() > 20 and whole.filter("source = 'stored'").count() > 0
    assert_same_rows(whole, *want)
    # In parts that each hold trades of all hours, with a restart between them.
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    for name in ("pattern_snapshots", "daily_bars"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    for upto in (2, 3):
        _land(landing, folder, "trade_history", 3, upto, order="account")
        parts = ST.trade_triggered_refresh(spark, landing, f"{state}/model", f"{state}/ck", "trade_history-*.parquet", 1)
    assert_same_rows(parts, *want)
    # The last batch once more, as after a failure before its checkpoint.
    again = spark.read.parquet(os.path.join(landing, "trade_history-002.parquet"))
    U.trade_refresh_handler(f"{state}/model", ST.daily(spark, folder))(again, 2)
    assert_same_rows(spark.read.parquet(f"{state}/model").select(*parts.columns), *want)


@pytest.mark.parametrize("name,handler", [("candle_responses", U.candle_handler), ("funding_responses", U.funding_handler)])
def test_upserts_keep_no_parsed_bodies(spark, sf001, monkeypatch, name, handler):
    target = os.path.join(tempfile.mkdtemp(prefix="stream-"), "table")
    landed = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    plans, merge = [], store.keyed_merge

    def watched(batch, *args, **kwargs):
        plans.append(batch._jdf.queryExecution().withCachedData().toString())
        return merge(batch, *args, **kwargs)

    monkeypatch.setattr(store, "keyed_merge", watched)
    handler(target, f"{target}_rejects")(landed, 0)
    assert len(plans) == 2 and not [p for p in plans if re.search(r"InMemoryRelation \[[^\]]*\bdata#", p)]
    columns = ["source", "arrival", "received_at", "code", "msg"]
    kept, all_of_them = spark.read.parquet(f"{target}_rejects").select(*columns), R.response_rejects({name: landed})
    assert sorted(map(str, kept.collect())) == sorted(map(str, all_of_them.select(*columns).collect())) != []
