"""Account settings as they stood at a moment, and what depends on them or on an account's trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.numeric import ratio, to_double
from quantfold.operators.asof import latest_known
from quantfold.operators.positions import POSITION_KEY
from quantfold.operators.signals import DEFAULT_RISK_LEVEL, RISK_PROFILES, model_symbol
from quantfold.sources.responses import endpoint, usable
from quantfold.sources.schemas import INSTRUMENT_ITEM

SETTINGS = ["risk_level", "position_mode", "margin_mode", "order_type"]
TRADE_COST = 4 * 0.0005  # taker fee and slippage, each at entry and exit


def is_derivative(symbol: str = "symbol") -> Column:
    """Instruments whose id contains SWAP or FUTURES are sized in contracts."""
    return F.col(symbol).contains("SWAP") | F.col(symbol).contains("FUTURES")


def with_settings(events: DataFrame, settings: DataFrame, at: str) -> DataFrame:
    """Events with the settings their account had at time ``at``; NULL before the first change."""
    return latest_known(events, settings, ["account"], at, "changed_at", ["changed_at"], SETTINGS, "month").drop("changed_at")


def order_requests(intents: DataFrame, positions: DataFrame, exits: DataFrame, settings: DataFrame) -> DataFrame:
    """Order intents in the modes their account had set when each order was due; nothing is sent."""
    known = positions.select(*POSITION_KEY, "direction", F.col("entry_price").cast("double").alias("entry_price"))
    orders = (intents.select(*POSITION_KEY, "action", "side", "size").join(known, POSITION_KEY)
              .join(exits.select(*POSITION_KEY, "exit_time", "exit_price"), POSITION_KEY, "left"))
    opening = F.col("action") == "open"
    orders = orders.select(*POSITION_KEY, "action", "side", "size", "direction",
                           F.when(opening, F.col("entry_time")).otherwise(F.col("exit_time")).alias("request_time"),
                           F.when(opening, F.col("entry_price")).otherwise(F.col("exit_price")).alias("due_price"))
    x = with_settings(orders, settings, "request_time")
    net = F.coalesce(F.col("position_mode") == "net", F.lit(False))
    order_type = F.coalesce("order_type", F.lit("market"))
    return x.select(*POSITION_KEY, "action", "request_time", "side", "size", order_type.alias("ord_type"),
                    F.when(is_derivative(), F.coalesce("margin_mode", F.lit("cross"))).otherwise("cross").alias("td_mode"),
                    F.when(is_derivative() & ~net, F.col("direction")).alias("pos_side"),
                    F.when(order_type == "limit", F.col("due_price")).alias("price"))


def risk_limit_checks(positions: DataFrame, balances: DataFrame, settings: DataFrame) -> DataFrame:
    """Live positions against the leverage and position-share limits of their account's risk level."""
    held = positions.filter(F.col("pos") != 0).select("account", "arrival", "position_index", "received_at", "inst_id", "lever", "margin")
    held = with_settings(held, settings, "received_at").drop("position_mode", "margin_mode", "order_type")
    # Responses are ordered by arrival number, taken as microseconds; a balance is known to the responses after it.
    held = held.withColumn("at", F.timestamp_micros("arrival"))
    equity = balances.select("account", F.timestamp_micros(F.col("arrival") + 1).alias("known"), "total_eq")
    held = latest_known(held, equity, ["account"], "at", "known", ["known"], ["total_eq"], "second")
    level = F.when(F.col("risk_level").isin(*RISK_PROFILES), F.col("risk_level")).otherwise(DEFAULT_RISK_LEVEL)
    limits = F.create_map(*[x for name, v in RISK_PROFILES.items()
                            for x in (F.lit(name), F.struct(F.lit(float(v[0])).alias("leverage"), F.lit(v[1]).alias("share")))])
    share = F.when(F.col("total_eq") > 0, F.col("margin") / F.col("total_eq"))
    x = held.withColumn("risk_level", level).withColumn("limit", limits[F.col("risk_level")]).withColumn("position_pct", share)
    return x.select("account", "arrival", "position_index", "received_at", "inst_id", "risk_level", "lever",
                    F.col("limit.leverage").alias("max_leverage"), "position_pct", F.col("limit.share").alias("max_position_pct"),
                    F.coalesce(F.col("lever") > F.col("limit.leverage"), F.lit(False)).alias("over_leverage"),
                    F.coalesce(F.col("position_pct") > F.col("limit.share"), F.lit(False)).alias("over_position"))


def contract_values(market_responses: DataFrame) -> DataFrame:
    """The newest positive contract value listed for each instrument."""
    listed = usable(endpoint(market_responses, "instruments"), INSTRUMENT_ITEM, "arrival")
    value = (listed.select("arrival", F.explode("data").alias("e"))
             .select(F.col("e.instId").alias("symbol"), "arrival", to_double("e.ctVal").alias("contract_value")))
    return (value.filter(F.col("contract_value") > 0).groupBy("symbol")
            .agg(F.max_by("contract_value", "arrival").alias("contract_value")))


def daily_account_pnl(closed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Money earned per account and exit day, and the running total.

    ``closed`` are realized positions.  Derivatives are sized in contracts of
    ``contract_value`` (1 where none is listed), spot positions in money.
    """
    money = F.when(is_derivative(), F.col("profit_amount") * F.coalesce("contract_value", F.lit(1.0))).otherwise(
        F.col("size") * F.col("profit_pct"))
    x = closed.join(contracts, "symbol", "left").select("account", F.to_date("exit_time").alias("pnl_date"), money.alias("money"))
    days = x.groupBy("account", "pnl_date").agg(F.count("*").alias("trades"), F.count_if(F.col("money") > 0).alias("wins"),
                                                F.sum("money").alias("profit"))
    return days.withColumn("total_profit", F.sum("profit").over(Window.partitionBy("account").orderBy("pnl_date")))


def net_trade_returns(trades: DataFrame, funding: DataFrame, cost: float = TRADE_COST) -> DataFrame:
    """Each closed trade's return after fees, slippage and funding; repeated rows are kept.

    The funding of a holding time is summed once per (symbol, entry, exit),
    joined by day, so no trade meets its symbol's whole funding history.
    """
    key = ["symbol", "entry_time", "exit_time"]
    spans = trades.select(*key).distinct().withColumn("day", F.explode(F.sequence(F.to_date("entry_time"), F.to_date("exit_time"))))
    rates = (funding.filter(F.col("funding_rate").isNotNull())
             .select("symbol", "funding_time", "funding_rate", F.to_date("funding_time").alias("day")))
    paid = (spans.join(rates, ["symbol", "day"])
            .filter((F.col("funding_time") > F.col("entry_time")) & (F.col("funding_time") <= F.col("exit_time")))
            .groupBy(*key).agg(F.count("*").alias("periods"), F.sum("funding_rate").alias("rate")))
    side = F.signum("profit_pct") * F.signum(F.col("exit_price") - F.col("entry_price"))
    funding_cost = (F.when(F.col("periods").isNull(), F.lit(0.0)).when(side > 0, F.col("rate")).when(side < 0, -F.col("rate")))
    x = trades.join(paid, key, "left").withColumn("funding", funding_cost)
    return x.select("account", *key, F.col("profit_pct").alias("gross_return"), F.lit(cost).alias("fees"),
                    F.coalesce("periods", F.lit(0)).cast("bigint").alias("funding_periods"), "funding",
                    (F.col("profit_pct") - cost - F.col("funding")).alias("net_return"))


def model_drift(model: DataFrame, trades: DataFrame) -> DataFrame:
    """Each model cell's promised win rate against that of the real trades it led to.

    ``trades`` have a model ``symbol`` and English labels; a cell's trades are
    those of the day after its weekday.
    """
    from_cell = (trades.groupBy("symbol", "week_period", "pattern")
                 .agg(F.count("*").alias("n"), F.avg((F.col("profit_pct") > 0).cast("double")).alias("realized_win_rate")))
    p = F.col("win_rate")
    x = model.join(from_cell, ["symbol", "week_period", "pattern"], "left").withColumn("drift", F.col("realized_win_rate") - p)
    return x.select("symbol", "week_period", "pattern", p.alias("model_win_rate"), F.coalesce("n", F.lit(0)).cast("bigint").alias("trades"),
                    "realized_win_rate", "drift", ratio(F.col("drift"), F.sqrt(p * (1 - p) / F.col("n"))).alias("z_score"))


def money_value(contracts: DataFrame, positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Positions with ``value``, their signed worth in money at the latest price (the entry price without one)."""
    x = positions.join(contracts, "symbol", "left").join(prices.select("symbol", "price"), "symbol", "left")
    worth = F.when(is_derivative(), F.col("size") * F.coalesce("contract_value", F.lit(1.0)) * F.coalesce("price", "entry_price")).otherwise(F.col("size"))
    return x.select("account", "symbol", F.when(F.col("direction") == "short", -worth).otherwise(worth).alias("value"))


def portfolio_risk(values: DataFrame, returns: DataFrame, tail: int = 20) -> DataFrame:
    """Value at risk and expected shortfall of each account's positions over past daily returns.

    ``values`` are :func:`money_value` positions, ``returns`` daily returns of
    their model symbols over the past year.  The worst one in ``tail`` days counts
    as the tail.  Positions in one asset are netted before they meet its
    returns, so what is joined is small, and an account has one number a day.
    """
    returns = returns.filter(F.col("close_return").isNotNull()).select(F.col("symbol").alias("model"), "trade_date", "close_return")
    x = values.withColumn("model", model_symbol(F.col("symbol"))).join(
        returns.select("model").distinct().withColumn("covered", F.lit(True)), "model", "left")
    book = x.groupBy("account").agg(F.count("*").alias("positions"), F.sum(F.abs("value")).alias("gross_value"),
                                    F.count_if(F.col("covered").isNull()).alias("uncovered"))
    profit = (x.groupBy("account", "model").agg(F.sum("value").alias("value")).join(returns, "model")
              .groupBy("account", "trade_date").agg(F.coalesce(F.sum(F.col("value") * F.col("close_return")), F.lit(0.0)).alias("profit")))
    worst = profit.groupBy("account").agg(F.count("*").alias("days"), F.array_sort(F.collect_list("profit")).alias("profits"))
    k = F.ceil(F.col("days") / tail).cast("int")
    worst = worst.select("account", "days", F.slice("profits", 1, k).alias("tail"))
    total = F.aggregate("tail", F.lit(0.0), lambda a, b: a + b)
    return book.join(worst, "account", "left").select(
        "account", "positions", "gross_value", "uncovered", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        (-F.element_at("tail", -1)).alias("value_at_risk"), (-total / F.size("tail")).alias("expected_shortfall"))


def equity_reconciliation(balances: DataFrame, trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each account's change in equity from day to day, what its closed trades explain of it, and what is left.

    A day's last balance snapshot stands for it.  Trades and the spans between
    snapshots meet by (account, day), so no account's whole history is paired.
    """
    key = ["account", "equity_date"]
    days = (balances.filter(F.col("total_eq").isNotNull()).groupBy("account", F.to_date("received_at").alias("equity_date"))
            .agg(F.max_by(F.struct("received_at", "total_eq"), "arrival").alias("last"))
            .select(*key, F.col("last.received_at").alias("snapshot_at"), F.col("last.total_eq").alias("equity")))
    before = Window.partitionBy("account").orderBy("equity_date")
    days = days.select("*", F.lag("snapshot_at").over(before).alias("since"), (F.col("equity") - F.lag("equity").over(before)).alias("change"))
    money = F.when(is_derivative(), F.col("profit_amount") * F.coalesce("contract_value", F.lit(1.0))).otherwise(
        F.coalesce(ratio(F.col("profit_amount"), F.col("entry_price")), F.lit(0.0)))
    closed = (trades.distinct().join(contracts, "symbol", "left")
              .select("account", "exit_time", F.to_date("exit_time").alias("day"), money.alias("money")))
    spans = days.filter(F.col("since").isNotNull()).select(
        *key, "since", "snapshot_at", F.explode(F.sequence(F.to_date("since"), "equity_date")).alias("day"))
    booked = (spans.join(closed, ["account", "day"]).filter((F.col("exit_time") > F.col("since")) & (F.col("exit_time") <= F.col("snapshot_at")))
              .groupBy(*key).agg(F.count("*").alias("trades"), F.sum("money").alias("realized")))
    x = days.join(booked, key, "left")
    later = F.col("since").isNotNull()
    x = x.withColumns({"trades": F.when(later, F.coalesce("trades", F.lit(0)).cast("bigint")),
                       "realized": F.when(later, F.coalesce("realized", F.lit(0.0)))})
    return x.select(*key, "snapshot_at", "equity", "change", "trades", "realized", (F.col("change") - F.col("realized")).alias("unexplained"))
