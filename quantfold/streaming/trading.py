"""The trading loop as a stateful stream: open, trail and close positions tick by tick.

Per instrument and tick, in time order: when flat, an accepted daily signal
whose funding gate passes opens a long position at the tick's price; when
holding, the tick first tests the exit rules (stop, then target, then the
24-hour limit) and otherwise may move the trailing stop.  One action per
tick, so a closing tick never reopens.  Nothing in this depends on the
account, so an instrument is replayed once and its few events are then given
to every account that trades it.

Whether a tick can open depends on the previous exit, a recurrence no
window expresses.  Everything else (signals, stops, funding costs) is
computed with DataFrame operations and joined onto the ticks; only the
recurrence runs in Python, in ``transformWithStateInPandas``.

Ticks can land late.  They wait in the instrument's state, hour by hour, until
the stream's watermark, ``LATENESS`` behind the newest tick, has passed their
hour, and are then replayed in order.  So the events don't depend on how ticks
are split into files, as long as none lands later than that.  A tick that lands
after newer ones of its instrument were replayed comes out as a ``late`` row
instead.  The hours of the last ``LATENESS`` are settled when newer ticks land;
until then :func:`unsettled_events` tells what they give as things stand.

A task never holds more of an instrument than ``BUFFERED`` new ticks and one
waiting hour, however many ticks a backlog has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from quantfold.functions.timeutil import minus
from quantfold.operators.signals import model_symbol

MAX_HOLD_MICROS = 24 * 3600 * 1_000_000
REWARD_RATIO = 1.5
MAX_FUNDING_COST_PCT = 0.5
LONG_STEPS = [(0.03, 1.01), (0.02, 1.005), (0.01, 1.0)]

EVENT_SCHEMA = ("symbol string, ts timestamp, arrival bigint, event string, price double, "
                "stop double, target double, size double, reason string")
EVENT_COLUMNS = ["symbol", "ts", "arrival", "event", "price", "stop", "target", "size", "reason"]
POSITION_SCHEMA = ("holding boolean, entry_micros bigint, entry_price double, stop double, target double, "
                   "size double, last_micros bigint, last_arrival bigint, parts bigint")
FLAT = dict(holding=False, entry_micros=0, entry_price=0.0, stop=0.0, target=0.0, size=0.0,
            last_micros=-2**63, last_arrival=-2**63, parts=0)
HOUR_MICROS = 3600 * 1_000_000
#: So many new ticks of an instrument are sorted into hours at a time.
BUFFERED = 200_000
#: The state store that keeps lists and maps per key.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How long a tick may land behind the newest one; responses can land hours late.
LATENESS = "12 hours"
#: The event name of ticks that landed too late to be replayed.
LATE = "late"
#: A waiting tick as it lies in the state; a missing ``stop_frac`` is NaN.
TICK = np.dtype([("ts", "i8"), ("arrival", "i8"), ("price", "f8"), ("accepted", "?"), ("signal_size", "f8"),
                 ("stop_frac", "f8"), ("cost_pct", "f8")])


def funding_cost_steps(funding: DataFrame, hours: int = 24) -> DataFrame:
    """Piecewise-constant funding cost per swap: ``cost_pct`` holds on [start, end).

    The cost over the ``hours`` before an instant (sum of rates in percent,
    rounded to 4 dp) only changes when a rate enters or leaves the window,
    so it is stored once per change instead of per tick.
    """
    f = funding.filter(F.col("funding_rate").isNotNull()).select("symbol", "funding_time", "funding_rate")
    enters = f.select("symbol", F.col("funding_time").alias("at"))
    leaves = f.select("symbol", (F.col("funding_time") + F.expr(f"INTERVAL {hours} HOURS")
                                 + F.expr("INTERVAL 1 MICROSECOND")).alias("at"))
    marks = enters.unionByName(leaves).distinct()
    nxt = F.lead("at").over(Window.partitionBy("symbol").orderBy("at"))
    spans = marks.select("symbol", F.col("at").alias("start"), nxt.alias("end"))
    # Each change point sees the rates of its window; days bucket the join (a window spans at most 2 days).
    probe = spans.select("symbol", "start", "end",
                         F.explode(F.sequence(F.to_date(minus(F.col("start"), f"{hours} hours")),
                                              F.to_date("start"))).alias("day"))
    rates = f.withColumn("day", F.to_date("funding_time"))
    j = probe.join(rates, ["symbol", "day"]).filter(
        (F.col("funding_time") >= minus(F.col("start"), f"{hours} hours")) & (F.col("funding_time") <= F.col("start")))
    cost = j.groupBy("symbol", "start", "end").agg(F.round(F.sum(F.col("funding_rate") * 100), 4).alias("cost_pct"))
    return spans.join(cost, ["symbol", "start", "end"], "left").select(
        "symbol", "start", "end", F.coalesce("cost_pct", F.lit(0.0)).alias("cost_pct"))


def tick_inputs(ticks: DataFrame, signals: DataFrame, cost_steps: DataFrame, balance: float = 10000.0) -> DataFrame:
    """Ticks with the day's signal and the funding cost.

    ``signals`` are daily trade signals keyed by (daily symbol, decision_date),
    sized for ``balance``; a tick's signal is the one for its UTC day and the
    position size is the signal's share of the balance.  Works on batch and
    streaming ticks alike (the other inputs are static).
    """
    s = signals.select(F.col("symbol").alias("msym"), F.col("decision_date").alias("day"),
                       F.col("accepted"), (F.col("trade_amount") / F.lit(balance)).alias("signal_size"),
                       (1 - F.col("stop_loss") / F.col("price")).alias("stop_frac"))
    steps = cost_steps.select(F.col("symbol").alias("fsym"), "start", "end", "cost_pct",
                              F.explode(F.sequence(F.to_date("start"),
                                                   F.to_date(F.coalesce("end", "start")))).alias("fday"))
    t = ticks.select("symbol", "ts", "arrival", "price", F.to_date("ts").alias("day"),
                     model_symbol(F.col("symbol")).alias("msym"))
    t = t.join(s, ["msym", "day"], "left")
    t = t.join(steps, (t.symbol == steps.fsym) & (t.day == steps.fday) & (t.ts >= steps.start)
               & (steps.end.isNull() | (t.ts < steps.end)), "left")
    return t.select("symbol", "ts", "arrival", "price",
                 F.coalesce("accepted", F.lit(False)).alias("accepted"),
                 F.coalesce("signal_size", F.lit(0.0)).alias("signal_size"), "stop_frac",
                 F.coalesce("cost_pct", F.lit(0.0)).alias("cost_pct"))


def _step(state: dict, ts: int, price: float, accepted: bool, size: float, stop_frac: float,
          cost_pct: float) -> tuple[str, float, float, float, str | None] | None:
    """Advance one tick; returns (event, stop, target, size, reason) or None."""
    if not state["holding"]:
        if accepted and size > 0 and cost_pct <= MAX_FUNDING_COST_PCT and not np.isnan(stop_frac):
            stop = price * (1 - stop_frac)
            target = price * (1 + (price - stop) / price * REWARD_RATIO)
            state.update(holding=True, entry_micros=ts, entry_price=price, stop=stop, target=target, size=size)
            return "open", stop, target, size, None
        return None
    stop, target, entry = state["stop"], state["target"], state["entry_price"]
    reason = ("stop_loss" if price <= stop else "take_profit" if target > 0 and price >= target
              else "time_limit" if ts - state["entry_micros"] > MAX_HOLD_MICROS else None)
    if reason:
        state.update(holding=False)
        return "close", stop, target, state["size"], reason
    gain = price / entry - 1
    level = next((entry * m for g, m in LONG_STEPS if gain > g), None)
    if level is not None and level > stop:
        state["stop"] = level
        return "stop_moved", level, target, state["size"], None
    return None


def _packed(batch: pd.DataFrame) -> np.ndarray:
    ticks = np.empty(len(batch), TICK)
    ticks["ts"] = batch["ts"].astype("datetime64[us]").astype("int64")
    for name in TICK.names[1:]:
        ticks[name] = batch[name]
    return ticks


def _in_order(parts: list[bytes]) -> np.ndarray:
    """The ticks of an hour's parts by time, then arrival; a repeated tick counts once."""
    ticks = np.concatenate([np.frombuffer(part, TICK) for part in parts])
    ticks = ticks[np.unique(ticks["arrival"], return_index=True)[1]]
    return ticks[np.lexsort((ticks["arrival"], ticks["ts"]))]


def _replay(symbol: str, state: dict, ticks: np.ndarray) -> list[tuple]:
    """Events of ticks in time order; ``state`` moves on with them."""
    out = []
    for at, arrival, price, *signal in ticks.tolist():
        event = _step(state, at, price, *signal)
        if event:
            name, stop, target, size, reason = event
            out.append((symbol, at, arrival, name, price, stop, target, size, reason))
    return out


def _events(rows: list[tuple]) -> pd.DataFrame:
    events = pd.DataFrame(rows, columns=EVENT_COLUMNS)
    return events.assign(ts=events["ts"].astype("int64").astype("datetime64[us]"))


class TradingLoop(StatefulProcessor):
    """One instrument's trading loop: its open position, and the ticks that still wait, by hour."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.position = handle.getValueState("position", POSITION_SCHEMA)
        self.waiting = handle.getMapState("waiting", "hour bigint, part bigint", "ticks binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = self._state()
        new, size = [], 0
        for batch in rows:
            new.append(_packed(batch))
            size += len(batch)
            if size >= BUFFERED:
                yield self._keep(key[0], state, np.concatenate(new))
                new, size = [], 0
        if new:
            yield self._keep(key[0], state, np.concatenate(new))
        yield from self._settle(key[0], state, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._settle(key[0], self._state(), timerValues.getCurrentWatermarkInMs() * 1000)

    def _state(self) -> dict:
        return dict(zip(FLAT, self.position.get())) if self.position.exists() else dict(FLAT)

    def _keep(self, symbol: str, state: dict, ticks: np.ndarray) -> pd.DataFrame:
        """Put ticks to their hours; those behind the replay come back as late rows."""
        last, arrival = state["last_micros"], state["last_arrival"]
        behind = (ticks["ts"] < last) | ((ticks["ts"] == last) & (ticks["arrival"] <= arrival))
        late = [(symbol, t["ts"], t["arrival"], LATE, t["price"], None, None, None, "newer ticks were replayed")
                for t in ticks[behind] if t["arrival"] != arrival]
        ticks = ticks[~behind]
        hours = ticks["ts"] // HOUR_MICROS
        order = np.argsort(hours, kind="stable")
        found, starts = np.unique(hours[order], return_index=True)
        for hour, part in zip(found.tolist(), np.split(ticks[order], starts[1:])):
            state["parts"] += 1
            self.waiting.updateValue((hour, state["parts"]), (part.tobytes(),))
        return _events(late)

    def _settle(self, symbol: str, state: dict, watermark: int) -> Iterator[pd.DataFrame]:
        """Replay the hours that the watermark has passed, one after the other."""
        hours: dict[int, list[int]] = {}
        for hour, part in self.waiting.keys():
            hours.setdefault(hour, []).append(part)
        for hour in sorted(hours):
            end = (hour + 1) * HOUR_MICROS
            if end > watermark:
                self.handle.registerTimer(end // 1000)
                break
            ticks = _in_order([self.waiting.getValue((hour, part))[0] for part in hours[hour]])
            yield _events(_replay(symbol, state, ticks))
            state.update(last_micros=int(ticks["ts"][-1]), last_arrival=int(ticks["arrival"][-1]))
            for part in hours[hour]:
                self.waiting.removeKey((hour, part))
        self.position.update(tuple(state.values()))


def position_events(inputs: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Open, stop-moved and close events per instrument from the per-tick inputs of :func:`tick_inputs`.

    Ticks may land ``lateness`` behind the newest one; those that come too late to be replayed are ``late`` rows.
    The session must use ``STATE_STORE`` when the stream starts.
    """
    # A column of its own sets the watermark and is then dropped, so that Spark passes on late ticks too.
    marked = inputs.withColumn("at", F.col("ts")).withWatermark("at", lateness).select(*inputs.columns)
    return marked.groupBy("symbol").transformWithStateInPandas(
        TradingLoop(), EVENT_SCHEMA, outputMode="Append", timeMode="EventTime")


def unsettled_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Events of the ticks that still wait in the state of a stopped :func:`position_events` stream.

    They are provisional: the stream gives them itself once newer ticks have
    landed, or others if ticks land in between.  The state stays as it is.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        state = rows.iloc[0][list(FLAT)].to_dict()
        return _events(_replay(key[0], state, _in_order(list(rows["ticks"]))))

    def kept(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    waiting = kept("waiting").select("key.symbol", "user_map_value.ticks")
    return (waiting.join(kept("position").select("key.symbol", "value.*"), "symbol")
            .groupBy("symbol").applyInPandas(run, EVENT_SCHEMA))
