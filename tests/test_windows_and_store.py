"""Day-split running sums and trailing counts against direct sums; keyed merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantfold.operators.windows import running_sums, trailing_counts
from quantfold.sources import store

BASE = dt.datetime(2024, 3, 1)
# Made-up close times: minutes from a base instant, clustered so that ties and day edges occur.
times = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3 * 1440).map(lambda m: m - m % 7),
                           st.integers(-50, 50)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows=times)
def test_running_sums_match_direct_sums(spark, rows):
    data = [(k, BASE + dt.timedelta(minutes=m), float(v), 1) for k, m, v in rows]
    df = spark.createDataFrame(data, "k string, t timestamp, v double, n bigint")
    got = {(r.k, r.t): (r.v, r.n) for r in
           running_sums(df, ["k"], "t", ["v", "n"], F.to_date("t")).collect()}
    for k, t, _, _ in data:
        want_v = sum(v for k2, t2, v, _ in data if k2 == k and t2 <= t)
        want_n = sum(1 for k2, t2, _, _ in data if k2 == k and t2 <= t)
        assert abs(got[(k, t)][0] - want_v) < 1e-9 and got[(k, t)][1] == want_n
    assert len(got) == len({(k, t) for k, t, _, _ in data})


@settings(max_examples=12, deadline=None)
@given(rows=times)
def test_trailing_counts_match_direct_counts(spark, rows):
    data = [(k, BASE + dt.timedelta(minutes=m)) for k, m, _ in rows]
    df = spark.createDataFrame(data, "k string, t timestamp")
    got = {(r.k, r.t): r["count"] for r in trailing_counts(df, ["k"], "t", 3600).collect()}
    for k, t in set(data):
        want = sum(1 for k2, t2 in data if k2 == k and t - dt.timedelta(hours=1) <= t2 <= t)
        assert got[(k, t)] == want


def test_keyed_merge_is_idempotent_and_keeps_newest(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    schema = "k string, day date, v double, arrival bigint"
    d = dt.date(2024, 3, 1)
    first = spark.createDataFrame([("x", d, 1.0, 1), ("y", d, 2.0, 1)], schema)
    newer = spark.createDataFrame([("x", d, 5.0, 3), ("y", d, 9.0, 0)], schema)   # y's version is older
    store.keyed_merge(first, path, ["k", "day"], version="arrival", partition_by=["day"])
    store.keyed_merge(newer, path, ["k", "day"], version="arrival", partition_by=["day"])
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "arrival").collect())
    store.keyed_merge(newer, path, ["k", "day"], version="arrival", partition_by=["day"])   # replay
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "arrival").collect())
    assert once == twice == [("x", 5.0, 3), ("y", 2.0, 1)]


# Made-up events and records: minutes from a base instant, so ties and hour edges occur.
events_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 300)), min_size=1, max_size=25)
records_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300), st.integers(0, 5),
                                st.integers(-9, 9)), max_size=25)


@settings(max_examples=12, deadline=None)
@given(events=events_st, records=records_st)
def test_latest_known_matches_direct_search(spark, events, records):
    from quantfold.operators.asof import latest_known
    ev = [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(events)]
    rec = [(k, BASE + dt.timedelta(minutes=m), r, v) for k, m, r, v in records]
    e_df = spark.createDataFrame(ev, "id int, k string, t timestamp")
    r_df = spark.createDataFrame(rec, "k string, known timestamp, rank int, v int")
    got = {r.id: (r["rank"], r.v) for r in latest_known(e_df, r_df, ["k"], "t", "known", ["rank", "v"], []).collect()}
    for i, k, t in ev:
        known = [(r, v) for k2, kt, r, v in rec if k2 == k and kt <= t]
        assert got[i] == (max(known) if known else (None, None))
