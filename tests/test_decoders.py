"""Decoders on hand-made responses, including unusable bodies and awkward numbers."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quantfold.sources import responses as R
from quantfold.sources.schemas import ACCOUNT_RESPONSES, CANDLE_RESPONSES, MARKET_RESPONSES

T0 = dt.datetime(2024, 3, 1, 12, 0)
MS = int(dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _env(data, code="0"):
    return json.dumps({"code": code, "msg": "", "data": data})


def test_candles_keep_rows_with_bad_numbers(spark):
    # Made-up candle responses: a copy landed twice, an error, a non-object body and broken JSON.
    good = _env([[str(MS), "1.5", "", "abc", "1e30", "10", "11", "12", "1"],
                 [str(MS - 60000), "1", "2", "0.5", "1.25", "3", "4", "5"]])
    rows = [(1, "X-USDT-SWAP", "1m", T0, good), (1, "X-USDT-SWAP", "1m", T0, good),
            (2, "X-USDT-SWAP", "1m", T0, _env([], code="50011")),
            (3, "X-USDT-SWAP", "1m", T0, "[1, 2]"), (4, "X-USDT-SWAP", "1m", T0, "{not json")]
    df = spark.createDataFrame(rows, CANDLE_RESPONSES)
    out = sorted(R.decode_candles(df).collect(), key=lambda r: r.position)
    assert [(r.arrival, r.position) for r in out] == [(1, 0), (1, 1)]
    first, second = out
    assert first.open == Decimal("1.5") and first.high is None and first.low is None and first.close is None
    assert first.is_confirmed is True and second.is_confirmed is False   # missing confirm flag
    assert second.ts == dt.datetime(2024, 3, 1, 11, 59)
    rejects = {r.arrival: (r.code, r.msg) for r in R.response_rejects({"candle_responses": df}).collect()}
    assert rejects == {2: ("50011", ""), 3: (None, None), 4: (None, None)}


def test_distinct_responses_keep_neighbouring_arrivals_together(spark):
    # Made-up responses, each landed twice; one of them has no arrival.
    landed = spark.range(4000).selectExpr("if(id % 2000 = 7, null, id % 2000) AS arrival", "'X' AS symbol", "'{}' AS body")
    kept = R.distinct_responses(landed).withColumn("task", F.spark_partition_id())
    assert kept.count() == 2000 and kept.where("arrival is null").count() == 1
    spans = sorted(tuple(r) for r in kept.where("arrival is not null").groupBy("task").agg(F.min("arrival"), F.max("arrival")).collect())
    assert len(spans) > 1 and all(before[2] < after[1] for before, after in zip(spans, spans[1:]))
    assert R.distinct_responses(landed.limit(0)).count() == 0


def test_tickers_need_a_numeric_first_price(spark):
    # Made-up ticker responses.
    rows = [(1, "ticker", "X", T0, _env([{"instId": "X", "last": "101.5", "ts": str(MS)}, {"last": "1"}])),
            (2, "ticker", "X", T0, _env([])),
            (3, "ticker", "X", T0, _env([{"instId": "X", "last": "", "ts": str(MS)}])),
            (4, "trades", "X", T0, _env([{"instId": "X", "px": "1", "ts": str(MS)}]))]
    out = R.decode_tickers(spark.createDataFrame(rows, MARKET_RESPONSES)).collect()
    assert [(r.arrival, r.price, r.ts) for r in out] == [(1, 101.5, T0)]


def test_balances_and_usdt_cash(spark):
    # Made-up balance snapshots: USDT second, lower-case ccy, no details, and no data at all.
    def bal(details):
        return _env([{"totalEq": "100", "isoEq": "", "details": details}])
    rows = [(1, "a", "balance", T0, bal([{"ccy": "USDC", "cashBal": "5", "availBal": "4", "upl": "0"},
                                         {"ccy": "USDT", "cashBal": "7.5", "availBal": "7", "upl": "1"}])),
            (2, "a", "balance", T0, bal([{"ccy": "usdt", "cashBal": "9", "availBal": "9", "upl": "0"}])),
            (3, "a", "balance", T0, bal([])),
            (4, "a", "balance", T0, _env([]))]
    df = spark.createDataFrame(rows, ACCOUNT_RESPONSES)
    bals = {r.arrival: r for r in R.decode_balances(df).collect()}
    assert set(bals) == {1, 2, 3}
    assert bals[1].first_ccy == "USDC" and bals[1].avail_bal == 4.0 and bals[1].iso_eq is None
    assert bals[3].first_ccy is None and bals[3].total_eq == 100.0
    ok, rejects = R.cash_balances(df)
    assert [(r.arrival, r.cash_balance) for r in ok.collect()] == [(1, 7.5)]
    assert {r.arrival: r.reason for r in rejects.collect()} == {2: "no_usdt_entry", 3: "no_usdt_entry",
                                                                  4: "no_data"}


def test_positions_side_from_sign(spark):
    # Made-up position snapshot.
    data = [{"instId": "X-USDT-SWAP", "pos": "-2", "avgPx": "10", "liqPx": ""},
            {"instId": "Y-USDT-SWAP", "pos": "0", "avgPx": "5"},
            {"instId": "Z-USDT-SWAP", "pos": "3", "avgPx": "1"}]
    df = spark.createDataFrame([(1, "a", "positions", T0, _env(data))], ACCOUNT_RESPONSES)
    out = sorted(R.decode_positions(df).collect(), key=lambda r: r.position_index)
    assert [(r.inst_id, r.pos, r.side) for r in out] == [("X-USDT-SWAP", -2.0, "sell"), ("Y-USDT-SWAP", 0.0, "sell"),
                                                         ("Z-USDT-SWAP", 3.0, "buy")]
    assert out[0].liq_px is None


def test_newest_candle_of_each_response(spark):
    # Made-up candle responses: times out of order, one without a usable time, none at all, and an error.
    bar = lambda minute, close: [str(MS + 60000 * minute), "1", "1", "1", close, "1", "1", "1", "1"]
    bodies = [_env([bar(1, "2.5"), bar(3, "x"), bar(2, "3.5")]), _env([["soon", "1"], bar(0, "4.5")]), _env([["", "1"]]), _env([]),
              _env([bar(9, "5.5")], code="1")]
    df = spark.createDataFrame([(i, "X-USDT-SWAP", "1m", T0, b) for i, b in enumerate(bodies)], CANDLE_RESPONSES)
    got = {r.arrival: (r.ts, r.close) for r in R.newest_candles(df).collect()}
    assert got == {0: (T0 + dt.timedelta(minutes=3), None), 1: (T0, Decimal("4.5")), 2: (None, None)}
