"""The stateful trading replay against a plain loop, with the ticks split over
several micro-batches in different ways, some of them landing late."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from quantfold.streaming import trading as T

INPUT_SCHEMA = ("symbol string, ts timestamp, arrival bigint, price double, accepted boolean, "
                "signal_size double, stop_frac double, cost_pct double")


def plain_loop(rows: list[dict]) -> list[tuple]:
    """The rule written out directly: one action per tick, long only."""
    events = []
    for symbol, grp in pd.DataFrame(rows).groupby("symbol"):
        holding = False
        for r in grp.sort_values(["ts", "arrival"]).itertuples(index=False):
            if not holding:
                if r.accepted and r.signal_size > 0 and r.cost_pct <= 0.5 and r.stop_frac == r.stop_frac:
                    entry, entry_ts = r.price, r.ts
                    stop = r.price * (1 - r.stop_frac)
                    target = r.price * (1 + (r.price - stop) / r.price * 1.5)
                    holding = True
                    events.append((symbol, r.arrival, "open", None))
                continue
            if r.price <= stop:
                reason = "stop_loss"
            elif r.price >= target:
                reason = "take_profit"
            elif r.ts - entry_ts > dt.timedelta(hours=24):
                reason = "time_limit"
            else:
                reason = None
            if reason:
                holding = False
                events.append((symbol, r.arrival, "close", reason))
                continue
            gain = r.price / entry - 1
            level = entry * 1.01 if gain > 0.03 else entry * 1.005 if gain > 0.02 else entry if gain > 0.01 else None
            if level is not None and level > stop:
                stop = level
                events.append((symbol, r.arrival, "stop_moved", None))
    return sorted(events, key=lambda e: e[:2])


def made_up_ticks() -> list[dict]:
    # Made-up prices and signals for the test: a rally that trails then stops out, a target hit,
    # a time-limit exit, a day whose signal is not accepted and one blocked by funding cost.
    rows, arrival = [], 0
    start = dt.datetime(2024, 3, 1)

    def tick(sym, minutes, price, accepted=True, cost=0.0, stop_frac=0.02):
        nonlocal arrival
        arrival += 1
        rows.append(dict(symbol=sym, ts=start + dt.timedelta(minutes=minutes), arrival=arrival, price=price,
                         accepted=accepted, signal_size=0.05, stop_frac=stop_frac, cost_pct=cost))
    for m, p in enumerate([100, 101.5, 102.5, 103.5, 102.0, 101.9, 101.0, 100.5, 100, 105, 99]):
        tick("X-USDT-SWAP", m, p)
    for m, p in enumerate([50, 50.5, 51.6, 50.2]):
        tick("Y-USDT-SWAP", m, p, cost=0.7 if m < 2 else 0.1)
    tick("Z-USDT-SWAP", 0, 10.0, accepted=False)
    tick("Z-USDT-SWAP", 10, 10.0)
    tick("Z-USDT-SWAP", 20, 10.05)
    tick("Z-USDT-SWAP", 60 * 25, 10.01)     # past the holding limit
    tick("Z-USDT-SWAP", 60 * 25 + 1, 10.0)  # reopens on the next tick
    tick("W-USDT-SWAP", 60 * 48, 1.0, accepted=False)  # much later, so that all before is settled
    return rows


def landed(spark, parts: list[pd.DataFrame], files_per_batch: int | None):
    """A stream over the parts as files, landed in this order, and a folder for its results."""
    work = tempfile.mkdtemp(prefix="events-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i, part in enumerate(parts):
        path = os.path.join(landing, f"part-{i}.parquet")
        part.assign(ts=part["ts"].astype("datetime64[us]").dt.tz_localize("UTC")).to_parquet(path, index=False)
        os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))
    stream = spark.readStream.schema(INPUT_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing), work


def replayed(spark, events, work: str) -> list[tuple]:
    (events.writeStream.format("parquet").option("path", os.path.join(work, "events"))
     .option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start().awaitTermination())
    rows = spark.read.parquet(os.path.join(work, "events")).collect()
    return sorted(((r.symbol, r.arrival, r.event, r.reason) for r in rows), key=lambda e: e[:2])


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_newest_ticks_count_as_things_stand(spark, files_per_batch):
    rows = [r for r in made_up_ticks() if r["symbol"] != "W-USDT-SWAP"]  # nothing newer settles the last ticks
    pdf = pd.DataFrame(rows)
    stream, work = landed(spark, [pdf[i::5] for i in range(5)], files_per_batch)
    settled = replayed(spark, T.position_events(stream), work)
    recent = T.unsettled_events(spark, os.path.join(work, "ck")).collect()
    events = settled + [(r.symbol, r.arrival, r.event, r.reason) for r in recent]
    assert recent and sorted(events, key=lambda e: e[:2]) == plain_loop(rows)


@pytest.mark.parametrize("files_per_batch", [None, 64])
def test_many_files_out_of_time_order(spark, files_per_batch):
    # Made-up prices: 70 files, the newest ticks in the first; the ticks lie up to 11 hours out of order.
    start = dt.datetime(2024, 3, 1)
    rows = [dict(symbol="X-USDT-SWAP", ts=start + dt.timedelta(minutes=9 * i), arrival=i, price=100.0 + i * 7 % 11, accepted=True,
                 signal_size=0.05, stop_frac=0.02, cost_pct=0.0) for i in range(70)]
    end = dict(rows[0], symbol="W-USDT-SWAP", ts=start + dt.timedelta(days=3), arrival=99, accepted=False)
    pdf = pd.DataFrame(rows)
    stream, work = landed(spark, [*(pdf[i:i + 1] for i in reversed(range(70))), pd.DataFrame([end])], files_per_batch)
    assert replayed(spark, T.position_events(stream), work) == plain_loop(rows)


def test_backlog_larger_than_a_tasks_buffer(spark):
    # Made-up prices of one busy instrument; no task may hold them all at once.
    start, n = dt.datetime(2024, 3, 1), T.BUFFERED + 40_000
    rows = [dict(symbol="X-USDT-SWAP", ts=start + dt.timedelta(milliseconds=600 * i), arrival=i, price=100.0 + i // 500 * 7 % 11,
                 accepted=i % 3 == 0, signal_size=0.05, stop_frac=0.02, cost_pct=0.0) for i in range(n)]
    stream, work = landed(spark, [pd.DataFrame(rows).sample(frac=1, random_state=1)], None)
    events = replayed(spark, T.position_events(stream), work)
    recent = T.unsettled_events(spark, os.path.join(work, "ck")).collect()
    events += [(r.symbol, r.arrival, r.event, r.reason) for r in recent]
    want = plain_loop(rows)
    assert sorted(events, key=lambda e: e[:2]) == want and len(want) > 500


def test_ticks_behind_the_replay_are_told(spark):
    # Made-up prices: the fourth file's first tick lands days late, its second is new.
    start = dt.datetime(2024, 3, 1)
    tick = dict(symbol="X-USDT-SWAP", price=100.0, accepted=True, signal_size=0.05, stop_frac=0.02, cost_pct=0.0)
    days = [[(1, 0.5)], [(2, 3)], [(3, 3.05)], [(4, 0.2), (5, 3.1)], [(6, 9)]]
    parts = [pd.DataFrame([dict(tick, arrival=a, ts=start + dt.timedelta(days=d)) for a, d in part]) for part in days]
    stream, work = landed(spark, parts, 1)
    assert replayed(spark, T.position_events(stream), work) == [
        ("X-USDT-SWAP", 1, "open", None), ("X-USDT-SWAP", 2, "close", "time_limit"),
        ("X-USDT-SWAP", 3, "open", None), ("X-USDT-SWAP", 4, "late", "newer ticks were replayed")]


@pytest.mark.parametrize("split", ["in order", "one by one", "late"])
def test_stream_matches_plain_loop(spark, split):
    rows = made_up_ticks()
    work = tempfile.mkdtemp(prefix="events-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    pdf = pd.DataFrame(rows).sort_values("ts", kind="stable")
    early = pdf[pdf["ts"] < dt.datetime(2024, 3, 1, 0, 9)]
    rest = pdf[pdf["ts"] >= dt.datetime(2024, 3, 1, 0, 9)]
    parts = {"in order": [early, rest], "one by one": [pdf[i:i + 4] for i in range(0, len(pdf), 4)],
             "late": [early[1::2], early[::2], rest]}[split]
    for i, part in enumerate(parts):
        path = os.path.join(landing, f"part-{i}")
        spark.createDataFrame(part, INPUT_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i * 100, 1_000_000 + i * 100))
    stream = (spark.readStream.schema(INPUT_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    out = os.path.join(work, "events")
    q = (T.position_events(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(((r.symbol, r.arrival, r.event, r.reason) for r in spark.read.parquet(out).collect()), key=lambda e: e[:2])
    assert got == plain_loop(rows)
    assert {e[2] for e in got} == {"open", "stop_moved", "close"}
    assert {e[3] for e in got if e[3]} == {"stop_loss", "take_profit", "time_limit"}
