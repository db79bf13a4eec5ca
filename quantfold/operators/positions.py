"""Positions: the stored store, live snapshots, exits along ticks, stops and P&L.

A stored position is keyed by (account, symbol, entry_time).  Exits are
found along the price ticks that follow each position.  The price range of
each quarter of an hour tells where something can happen, and only the ticks
there are replayed.  The trailing-stop rule needs the best price level
reached before a tick, which is a running max (long) or min (short) over the
position's earlier ticks: a window partitioned by position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions import labels as L
from quantfold.functions.numeric import ratio, to_double
from quantfold.functions.timeutil import ts_lit
from quantfold.operators.market import latest_row
from quantfold.sources import schemas as SC
from quantfold.sources.responses import endpoint, parse

POSITION_KEY = ["account", "symbol", "entry_time"]
STORED_COLUMNS = ["account", "symbol", "direction", "entry_price", "size", "stop_loss", "take_profit", "entry_time",
                  "pattern", "day_of_week", "updated_at"]
MAX_HOLD_SECONDS = 24 * 3600

# Trailing-stop steps: (gain above which the stop moves, stop as a multiple of the entry price).
LONG_STEPS = [(0.03, 1.01), (0.02, 1.005), (0.01, 1.0)]
SHORT_STEPS = [(0.03, 0.99), (0.02, 0.995), (0.01, 1.0)]


def distinct_positions(stored: DataFrame) -> DataFrame:
    """One row per (account, symbol, entry_time); rows alike on that key are copies."""
    return stored.dropDuplicates(POSITION_KEY)


def latest_stored_positions(stored: DataFrame) -> DataFrame:
    """Newest stored row per (account, symbol) by entry_time."""
    vals = [c for c in STORED_COLUMNS if c not in ("account", "symbol")]
    return (stored.groupBy("account", "symbol")
            .agg(F.max_by(F.struct(*vals), F.col("entry_time")).alias("_v"))
            .select("account", "symbol", *[F.col(f"_v.{c}").alias(c) for c in vals])
            .select(*STORED_COLUMNS))


def latest_position_snapshots(account_responses: DataFrame) -> DataFrame:
    """Each account's positions response of greatest arrival, parsed (``code`` NULL if unparsable)."""
    # Copies of a response are exact, so the newest per account needs no separate deduplication.
    r = endpoint(account_responses, "positions")
    newest = latest_row(r.select("account", "arrival", "body"), "account", "arrival")
    return parse(newest, SC.POSITION_ITEM, "account", "arrival")


def latest_usable_snapshots(account_responses: DataFrame) -> DataFrame:
    """Each account's usable (code "0") positions response of greatest arrival, parsed."""
    r = parse(endpoint(account_responses, "positions"), SC.POSITION_ITEM, "account", "arrival")
    r = r.filter(F.col("code") == "0")
    return latest_row(r.select("account", "arrival", "data"), "account", "arrival")


def _held(snapshots: DataFrame) -> DataFrame:
    """Elements of snapshots with a non-zero numeric position."""
    x = snapshots.select("account", F.explode("data").alias("e"))
    pos = to_double("e.pos")
    return (x.select("account", F.col("e.instId").alias("symbol"), pos.alias("pos"),
                     to_double("e.avgPx").alias("avg_px"))
            .filter(pos.isNotNull() & (pos != 0)))


def active_positions(account_responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Current positions per account.

    The account's newest positions snapshot decides.  A successful snapshot
    lists what is held (an empty one means flat), enriched with the newest
    stored metadata of the same instrument; a failed or unreadable one falls
    back to the account's stored positions.
    """
    snap = latest_position_snapshots(account_responses)
    latest = latest_stored_positions(stored)
    ok = snap.filter(F.col("code") == "0")
    failed = snap.filter(F.col("code").isNull() | (F.col("code") != "0")).select("account")
    meta = latest.select("account", "symbol", "stop_loss", "take_profit", "entry_time", "pattern", "day_of_week")
    live = _held(ok).join(meta, ["account", "symbol"], "left").select(
        "account", "symbol", F.when(F.col("pos") > 0, "long").otherwise("short").alias("direction"),
        F.abs("pos").alias("size"), F.col("avg_px").alias("entry_price"),
        F.coalesce(F.col("stop_loss").cast("double"), F.lit(0.0)).alias("stop_loss"),
        F.coalesce(F.col("take_profit").cast("double"), F.lit(0.0)).alias("take_profit"),
        "entry_time", F.coalesce("pattern", F.lit("unknown")).alias("pattern"),
        F.coalesce("day_of_week", F.lit("unknown")).alias("day_of_week"), F.lit("live").alias("source"))
    fallback = latest.join(failed, "account", "left_semi").select(
        "account", "symbol", "direction", F.col("size").cast("double").alias("size"),
        F.col("entry_price").cast("double").alias("entry_price"),
        F.col("stop_loss").cast("double").alias("stop_loss"), F.col("take_profit").cast("double").alias("take_profit"),
        "entry_time", "pattern", "day_of_week", F.lit("stored").alias("source"))
    return live.unionByName(fallback)


def reconcile_store(stored: DataFrame, account_responses: DataFrame) -> DataFrame:
    """One position per (account, symbol), without those the newest usable snapshot no longer holds.

    Accounts without a usable snapshot keep all their rows.
    """
    latest = latest_stored_positions(stored)
    snap = latest_usable_snapshots(account_responses)
    held = _held(snap).select("account", "symbol").distinct()
    decided = snap.select("account")
    undecided = latest.join(decided, "account", "left_anti")
    kept = latest.join(held, ["account", "symbol"], "left_semi")
    return kept.unionByName(undecided)


def _level(direction: Column, gain: Column, entry: Column) -> Column:
    """Stop level the current tick asks for, NULL when the gain is below every step."""
    lv_long, lv_short = None, None
    for (g, m_long), (_, m_short) in zip(LONG_STEPS, SHORT_STEPS):
        lv_long = F.when(gain > g, entry * m_long) if lv_long is None else lv_long.when(gain > g, entry * m_long)
        lv_short = F.when(gain > g, entry * m_short) if lv_short is None else lv_short.when(gain > g, entry * m_short)
    return F.when(direction == "long", lv_long).otherwise(lv_short)


def _gain(is_long: Column, price: Column, entry: Column) -> Column:
    return F.when(is_long, ratio(price, entry) - 1).otherwise(1 - ratio(price, entry))


def price_ranges(ticks: DataFrame) -> DataFrame:
    """The lowest, highest and first price of each quarter of an hour in which an instrument has ticks."""
    return (ticks.groupBy("symbol", F.to_date("ts").alias("day"), _quarter("ts").alias("quarter"))
            .agg(F.min("price").alias("low"), F.max("price").alias("high"), F.min(F.struct("ts", "arrival", "price")).alias("tick")))


def _quarter(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / (900 * 1_000_000))


def eventful_quarters(held: DataFrame, ranges: DataFrame) -> DataFrame:
    """The quarters of an hour in which a position's stop can move or it can exit, up to its exit.

    ``held`` has the position's key, ``direction``, ``entry``, ``init_stop``,
    ``target`` and ``deadline``.  Price ranges alone decide, so a position meets
    some hundred ranges instead of all ticks of its day, and then the ticks of
    a few quarters.  The ranges of the first quarter also cover ticks before the
    entry; its effect on the stop is therefore taken as possible, not as certain.
    """
    days = ranges.groupBy("symbol", "day").agg(F.collect_list(F.struct("quarter", "low", "high")).alias("ranges"))
    spans = held.select("*", F.explode(F.sequence(F.to_date("entry_time"), F.to_date("deadline"))).alias("day"))
    x = (spans.join(days, ["symbol", "day"]).select(*held.columns, F.inline("ranges"))
         .withColumns({"first": _quarter("entry_time"), "last": _quarter("deadline")}).where("quarter BETWEEN first AND last"))
    is_long, target, init = F.col("direction") == "long", F.col("target"), F.col("init_stop")
    best, worst = F.when(is_long, F.col("high")).otherwise(F.col("low")), F.when(is_long, F.col("low")).otherwise(F.col("high"))
    x = x.withColumn("level", _level(F.col("direction"), _gain(is_long, best, F.col("entry")), F.col("entry")))
    earlier = Window.partitionBy(*POSITION_KEY).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)

    def stop_after(level: Column) -> Column:
        return F.when(is_long, F.greatest(init, F.max(level).over(earlier))).otherwise(F.least(init, F.min(level).over(earlier)))

    x = x.select("*", stop_after(F.when(F.col("quarter") > F.col("first"), F.col("level"))).alias("sure"),
                 stop_after(F.col("level")).alias("possible"))
    tighter = F.when(is_long, F.col("level") > F.col("sure")).otherwise(F.col("level") < F.col("sure"))
    moves = F.col("level").isNotNull() & (F.col("sure").isNull() | tighter)
    hits = lambda stop: F.coalesce(F.when(is_long, worst <= stop).otherwise(worst >= stop), F.lit(False))
    reached = F.coalesce((target > 0) & F.when(is_long, best >= target).otherwise(best <= target), F.lit(False))
    edge = F.col("quarter").isin(F.col("first"), F.col("last"))
    x = x.select("*", (~edge & (hits(F.col("sure")) | reached)).alias("exits"),
                 (edge | moves | reached | hits(F.col("possible"))).alias("eventful"))
    over = F.coalesce(F.max("exits").over(earlier), F.lit(False))
    return x.withColumn("over", over).where("eventful AND NOT over").select(*POSITION_KEY, "quarter")


def candidate_ticks(held: DataFrame, ticks: DataFrame) -> DataFrame:
    """Ticks that can matter to each position: those of its eventful quarters, and one past its deadline.

    Every position exits by the first tick past the deadline.  That tick lies
    in the deadline's own quarter, or else is the first of the next quarter that
    has ticks, which is looked up once per (symbol, quarter), however many
    positions end there.  Ticks behind the exit do no harm.
    """
    ranges = price_ranges(ticks)
    t = ticks.select("symbol", "ts", "arrival", "price", _quarter("ts").alias("quarter"))
    near = (eventful_quarters(held, ranges).join(t, ["symbol", "quarter"]).filter(F.col("ts") > F.col("entry_time"))
            .select(*POSITION_KEY, "ts", "arrival", "price"))
    ends = held.select(*POSITION_KEY, _quarter("deadline").alias("quarter"))
    asked = ends.select("symbol", "quarter").distinct().withColumn("asked", F.lit(True))
    ahead = Window.partitionBy("symbol").orderBy("quarter").rangeBetween(1, Window.unboundedFollowing)
    found = (asked.unionByName(ranges.select("symbol", "quarter", "tick"), allowMissingColumns=True)
             .select("symbol", "quarter", "asked", F.first("tick", ignorenulls=True).over(ahead).alias("next"))
             .filter("asked AND next IS NOT NULL"))
    later = ends.join(found, ["symbol", "quarter"]).select(*POSITION_KEY, "next.ts", "next.arrival", "next.price")
    return near.unionByName(later)


def replay_exits(positions: DataFrame, ticks: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS) -> DataFrame:
    """Every tick at which a position's stop can move or it can exit, with the stop before and after it and its exit reason.

    ``positions`` is distinct on (account, symbol, entry_time).  The stop
    before a tick is the stored stop (0 or NULL means unset) tightened by the
    best level of all earlier ticks; stop, then target, then the time limit
    are tested against it.  Shorts mirror longs.
    """
    pos = positions.select(*POSITION_KEY, "direction", F.col("entry_price").cast("double").alias("entry"),
                           F.col("size").cast("double").alias("size"),
                           F.when(F.col("stop_loss") != 0, F.col("stop_loss").cast("double")).alias("init_stop"),
                           F.col("take_profit").cast("double").alias("target"),
                           (F.col("entry_time") + F.make_dt_interval(secs=F.lit(max_hold_seconds))).alias("deadline"))
    x = candidate_ticks(pos, ticks).join(pos, POSITION_KEY)
    is_long = F.col("direction") == "long"
    price, entry = F.col("price"), F.col("entry")
    x = x.withColumn("level", _level(F.col("direction"), _gain(is_long, price, entry), entry))
    w = Window.partitionBy(*POSITION_KEY).orderBy("ts", "arrival")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    init = F.col("init_stop")
    x = x.select("*",
                 F.when(is_long, F.greatest(init, F.max("level").over(before)))
                 .otherwise(F.least(init, F.min("level").over(before))).alias("stop_before"),
                 F.when(is_long, F.greatest(init, F.max("level").over(upto)))
                 .otherwise(F.least(init, F.min("level").over(upto))).alias("stop_after"))
    stop, target = F.col("stop_before"), F.col("target")
    return x.withColumn("exit_reason", _exit_reason(is_long, price, stop, target, F.col("ts"), max_hold_seconds))


def _exit_reason(is_long: Column, price: Column, stop: Column, target: Column, at: Column, max_hold_seconds: int) -> Column:
    """Why a position of ``entry_time`` exits at ``price``, NULL if it does not: its stop, its target, its time limit."""
    hit_stop = F.when(is_long, price <= stop).otherwise(price >= stop)
    hit_target = (target > 0) & F.when(is_long, price >= target).otherwise(price <= target)
    late = (F.unix_micros(at) - F.unix_micros(F.col("entry_time"))) > F.lit(max_hold_seconds * 1_000_000)
    return (F.when(F.coalesce(hit_stop, F.lit(False)), "stop_loss")
            .when(F.coalesce(hit_target, F.lit(False)), "take_profit")
            .when(late, "time_limit"))


def act_on_price(held: DataFrame, prices: DataFrame, at: datetime, max_hold_seconds: int = MAX_HOLD_SECONDS) -> DataFrame:
    """What each held position should do at its instrument's latest price: close, move its stop, or hold.

    The price acts as one more tick at ``at``.  A position without an entry
    time has no time limit; one whose instrument has no price is left out.
    """
    x = held.join(prices.select("symbol", "price"), "symbol")
    is_long, price, entry = F.col("direction") == "long", F.col("price"), F.col("entry_price")
    stop = F.when(F.col("stop_loss") != 0, F.col("stop_loss"))
    level = _level(F.col("direction"), _gain(is_long, price, entry), entry)
    x = x.select("account", "symbol", "price", stop.alias("stop"),
                 F.when(is_long, F.greatest(stop, level)).otherwise(F.least(stop, level)).alias("new_stop"),
                 _exit_reason(is_long, price, stop, F.col("take_profit"), ts_lit(at), max_hold_seconds).alias("reason"))
    moved = F.col("reason").isNull() & ~F.col("new_stop").eqNullSafe(F.col("stop"))
    action = F.when(F.col("reason").isNotNull(), "close_position").when(moved, "update_stops").otherwise("hold_position")
    return x.select("account", "symbol", "price", action.alias("action"), "reason", F.when(moved, F.col("new_stop")).alias("stop_loss"))


def first_exits(positions: DataFrame, ticks: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS) -> DataFrame:
    """First exit of each position: time, price, reason and the stop in force before that tick."""
    r = replay_exits(positions, ticks, max_hold_seconds).filter(F.col("exit_reason").isNotNull())
    first = (r.groupBy(*POSITION_KEY)
             .agg(F.min(F.struct("ts", "arrival", "price", "exit_reason", "stop_before")).alias("x")))
    base = positions.select(*POSITION_KEY, "direction")
    return base.join(first, POSITION_KEY, "left").select(
        *POSITION_KEY, "direction", F.col("x.ts").alias("exit_time"), F.col("x.price").alias("exit_price"),
        F.col("x.exit_reason").alias("exit_reason"), F.col("x.stop_before").alias("stop_at_exit"))


def trailing_stops(positions: DataFrame, ticks: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS) -> DataFrame:
    """Final stop of each position after the ticks before its exit, and how many ticks moved it."""
    r = replay_exits(positions, ticks, max_hold_seconds)
    w = Window.partitionBy(*POSITION_KEY).orderBy("ts", "arrival").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_exited", F.count("exit_reason").over(w))
    # Rows up to and including the exit tick; the exit tick itself does not move the stop.
    r = r.withColumn("_first_exit", (F.col("_exited") == 1) & F.col("exit_reason").isNotNull())
    r = r.filter((F.col("_exited") == 0) | F.col("_first_exit"))
    last = F.when(F.col("_first_exit"), F.col("stop_before")).otherwise(F.col("stop_after"))
    moved = (~F.col("_first_exit")) & ~F.col("stop_after").eqNullSafe(F.col("stop_before"))
    g = r.groupBy(*POSITION_KEY).agg(F.max_by(last, F.struct("ts", "arrival")).alias("final_stop"),
                                     F.count_if(moved).alias("raises"))
    base = positions.select(*POSITION_KEY, F.when(F.col("stop_loss") != 0, F.col("stop_loss").cast("double"))
                            .alias("init_stop"))
    return base.join(g, POSITION_KEY, "left").select(
        *POSITION_KEY, F.when(F.col("raises").isNull(), F.col("init_stop")).otherwise(F.col("final_stop"))
        .alias("final_stop"), F.coalesce("raises", F.lit(0)).cast("bigint").alias("raises"))


def apply_stop_updates(stored: DataFrame, stops: DataFrame, as_of: datetime) -> DataFrame:
    """Stored rows with the new stop and ``updated_at`` where (account, symbol, entry_time) match and
    the stop moved; no row is ever inserted."""
    s = stops.filter(F.col("raises") > 0).select(*POSITION_KEY, "final_stop")
    j = stored.join(s, POSITION_KEY, "left")
    moved = F.col("final_stop").isNotNull()
    cols = []
    for c in STORED_COLUMNS:
        if c == "stop_loss":
            cols.append(F.when(moved, F.col("final_stop").cast(SC.PRICE)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(moved, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def realized_pnl(exits: DataFrame, positions: DataFrame) -> DataFrame:
    """Closed-trade rows for positions that exit; labels recoded to English, no fees."""
    p = positions.select(*POSITION_KEY, F.col("entry_price").cast("double").alias("entry_price"),
                         F.col("size").cast("double").alias("size"), "pattern", "day_of_week")
    j = exits.filter(F.col("exit_time").isNotNull()).join(p, POSITION_KEY)
    d = F.col("exit_price") - F.col("entry_price")
    d = F.when(F.col("direction") == "short", -d).otherwise(d)
    return j.select(*POSITION_KEY, "exit_time", "entry_price", "exit_price",
                    ratio(d, F.col("entry_price")).alias("profit_pct"), (d * F.col("size")).alias("profit_amount"),
                    L.english_weekday("day_of_week").alias("day_of_week"),
                    L.english_pattern("pattern").alias("pattern_type"), "exit_reason")


def unrealized_pnl(latest_positions: DataFrame, latest_ticks: DataFrame) -> DataFrame:
    """Mark-to-market P&L of each position at its instrument's latest tick (positions without ticks drop)."""
    j = latest_positions.join(latest_ticks.select("symbol", "price"), "symbol")
    entry, size = F.col("entry_price").cast("double"), F.col("size").cast("double")
    pnl = ratio((F.col("price") - entry) * size, entry)
    pnl = F.round(F.when(F.col("direction") == "short", -pnl).otherwise(pnl), 6)
    return j.select("account", "symbol", "price", pnl.alias("pnl"), size.alias("_size")).select(
        "account", "symbol", "price", "pnl",
        F.when(F.col("_size") != 0, F.round(F.col("pnl") / F.col("_size") * 100, 4)).alias("pnl_pct"))


def order_intents(positions: DataFrame, exits: DataFrame, ord_type: str = "market",
                  td_mode: str = "cross") -> DataFrame:
    """Intended open and close orders; nothing is sent.

    Instruments whose id contains SWAP or FUTURES are derivatives sized in
    contracts with a position side; spot closes sell ``size / entry_price``
    units.
    """
    p = positions.filter(F.col("size") > 0).select(
        *POSITION_KEY, "direction", F.col("size").cast("double").alias("size"),
        F.col("entry_price").cast("double").alias("entry_price"))
    derivative = F.col("symbol").contains("SWAP") | F.col("symbol").contains("FUTURES")
    is_long = F.col("direction") == "long"
    closing = p.join(exits.filter(F.col("exit_time").isNotNull()).select(*POSITION_KEY), POSITION_KEY, "left_semi")
    opens = p.select(*POSITION_KEY, F.lit("open").alias("action"),
                     F.when(is_long, "buy").otherwise("sell").alias("side"),
                     F.when(derivative, F.col("direction")).alias("pos_side"), F.col("size").alias("size"))
    closes = closing.select(*POSITION_KEY, F.lit("close").alias("action"),
                            F.when(is_long, "sell").otherwise("buy").alias("side"),
                            F.when(derivative, F.col("direction")).alias("pos_side"),
                            F.when(derivative, F.col("size")).otherwise(ratio(F.col("size"), F.col("entry_price")))
                            .alias("size"))
    return opens.unionByName(closes).select(
        "*", F.lit(ord_type).alias("ord_type"), F.lit(td_mode).alias("td_mode"),
        F.lit(None).cast("double").alias("price"))
