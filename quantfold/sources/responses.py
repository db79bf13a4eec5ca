"""Decoders for landed exchange responses.

A landed response is one row with a raw JSON ``body`` of the form
``{code, msg, data: [...]}``.  Rows with equal ``arrival`` are copies of one
response.  A body is usable when it parses as a JSON object with ``code``
exactly ``"0"``; everything else is a reject.  Each decoder parses the body
once with a declared schema (``from_json``) and explodes ``data`` with its
position, all inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.functions.numeric import epoch_millis, to_double, to_price
from quantfold.sources import schemas as SC

CANDLE_VALUES = ["open", "high", "low", "close", "volume", "volume_currency", "volume_quote"]


def distinct_responses(landed: DataFrame) -> DataFrame:
    """One row per arrival; repeats of a landed row are exact copies.

    Candle and funding responses are deduplicated this way before parsing:
    their decoded rows are larger than the JSON they come from, and copies
    are not parsed twice.  Decoders whose output is much smaller than the
    body (ticks, balances, positions, orders) decode first and drop copies
    on the decoded key instead.

    Tasks take ranges of arrivals: polls that follow each other repeat most of
    their records, so they compress far better side by side than scattered.
    """
    tasks = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return landed.repartitionByRange(tasks, "arrival").dropDuplicates(["arrival"])


def spread(landed: DataFrame) -> DataFrame:
    """Landed rows over at least as many tasks as the session has cores, as parsing costs far more than reading.

    A table of many files already is; its bodies are parsed where they are read and never shuffled.
    """
    cores = landed.sparkSession.sparkContext.defaultParallelism
    return landed if landed.rdd.getNumPartitions() >= cores else landed.repartition(cores)


def json_object(body: str, schema: str) -> Column:
    """A body that is one JSON object and nothing more, as an array of one struct; the struct is NULL otherwise.

    The parser alone would take single quotes and ignore text after the closing
    brace.  So the body is read as one of two fields of an object: the other is
    only reached when the body ends properly, and text that continues the object
    behind the body makes a third.  The array is meant for ``inline``: unlike a
    projection, it is never merged with the steps that read the fields, each of
    which would parse the body again.
    """
    framed = F.concat(F.lit('{"body":'), F.col(body), F.lit(',"end":{}}'))
    parsed = F.from_json(framed, f"map<string,{schema}>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 2, F.try_element_at(p, F.lit("body"))))


def parse(landed: DataFrame, item, *keep: str) -> DataFrame:
    """Landed rows with the body parsed once into ``code``, ``msg`` and ``data``, all NULL where it is no JSON object."""
    return landed.select(*keep, F.inline(json_object("body", SC.envelope(item).simpleString())))


def usable(landed: DataFrame, item, *keep: str) -> DataFrame:
    """Parsed responses whose code is exactly "0"."""
    return parse(landed, item, *keep).filter(F.col("code") == "0")


def _explode(df: DataFrame, *keep: str, pos_name: str = "position") -> DataFrame:
    return df.select(*keep, F.posexplode("data").alias(pos_name, "item"))


def _el(i: int) -> Column:
    """Element ``i`` (0-based) of the array ``item``; NULL past the end."""
    return F.try_element_at(F.col("item"), F.lit(i + 1))


def parsed_candles(candle_responses: DataFrame) -> DataFrame:
    """Candle responses with their bodies parsed, unusable ones too."""
    return parse(candle_responses, SC.CANDLE_ITEM, "arrival", "symbol", "received_at")


def candle_versions(candle_responses: DataFrame) -> DataFrame:
    """Every candle in every usable candle response (copies not removed)."""
    return candle_rows(parsed_candles(candle_responses))


def candle_rows(parsed: DataFrame) -> DataFrame:
    """Every candle of the usable ones among parsed candle responses."""
    return _typed_candles(_explode(parsed.filter(F.col("code") == "0"), "arrival", "symbol", "received_at"))


def _typed_candles(items: DataFrame) -> DataFrame:
    return items.select(
        "arrival", F.col("position").cast("int").alias("position"), "symbol",
        epoch_millis(_el(0)).alias("ts"),
        *[to_price(_el(i + 1)).alias(name) for i, name in enumerate(CANDLE_VALUES)],
        F.coalesce(_el(8) == "1", F.lit(False)).alias("is_confirmed"),
        "received_at")


def newest_candles(candle_responses: DataFrame) -> DataFrame:
    """The candle of greatest time in every usable candle response; only that one's values are converted."""
    timed = F.transform("data", lambda item, i: F.struct(
        epoch_millis(F.try_element_at(item, F.lit(1))).alias("ts"), i.alias("position"), item.alias("item")))
    usable_ones = parsed_candles(candle_responses).filter(F.col("code") == "0")
    x = usable_ones.select("arrival", "symbol", "received_at", F.inline(F.array(F.array_max(timed))))
    return _typed_candles(x.filter(F.col("position").isNotNull()))


def decode_candles(candle_responses: DataFrame) -> DataFrame:
    """Typed candle rows, one per data element of each distinct usable response."""
    return candle_versions(distinct_responses(candle_responses))


def parsed_funding(funding_responses: DataFrame) -> DataFrame:
    """Funding responses with their bodies parsed, unusable ones too."""
    return parse(funding_responses, SC.FUNDING_ITEM, "arrival", "symbol", "received_at")


def funding_versions(funding_responses: DataFrame) -> DataFrame:
    """Every funding record in every usable funding response (copies not removed)."""
    return funding_rows(parsed_funding(funding_responses))


def funding_rows(parsed: DataFrame) -> DataFrame:
    """Every funding record of the usable ones among parsed funding responses."""
    x = _explode(parsed.filter(F.col("code") == "0"), "arrival", "symbol", "received_at")
    return x.select("arrival", F.col("position").cast("int").alias("position"), "symbol",
                    epoch_millis("item.fundingTime").alias("funding_time"),
                    to_double("item.fundingRate").alias("funding_rate"),
                    to_double("item.realizedRate").alias("realized_rate"),
                    F.col("item.method").alias("method"), "received_at")


def decode_funding(funding_responses: DataFrame) -> DataFrame:
    """Typed funding records, one per data element of each distinct usable response."""
    return funding_versions(distinct_responses(funding_responses))


def endpoint(landed: DataFrame, name: str) -> DataFrame:
    """Landed rows of one endpoint."""
    return landed.filter(F.col("endpoint") == name)


def ticker_versions(market_responses: DataFrame) -> DataFrame:
    """Price ticks from ticker responses: ``data[0].last`` must be a number."""
    r = usable(endpoint(market_responses, "ticker"), SC.TICKER_ITEM, "arrival", "symbol", "received_at")
    first = F.try_element_at("data", F.lit(1))
    t = r.select("arrival", "symbol", epoch_millis(first["ts"]).alias("ts"),
                 to_double(first["last"]).alias("price"), "received_at")
    return t.filter(F.col("price").isNotNull())


def decode_tickers(market_responses: DataFrame) -> DataFrame:
    """Price ticks, one per distinct usable ticker response with a numeric first price."""
    return ticker_versions(endpoint(market_responses, "ticker")).dropDuplicates(["arrival"])


def trade_print_versions(market_responses: DataFrame) -> DataFrame:
    """Every trade print in every usable trades response (overlaps not removed)."""
    r = usable(endpoint(market_responses, "trades"), SC.TRADE_ITEM, "arrival", "symbol")
    x = _explode(r, "arrival", "symbol")
    return x.select("arrival", "symbol", F.col("item.tradeId").alias("trade_id"),
                    epoch_millis("item.ts").alias("ts"), to_double("item.px").alias("price"),
                    to_double("item.sz").alias("size"), F.col("item.side").alias("side"))


def decode_positions(account_responses: DataFrame) -> DataFrame:
    """Typed position snapshot rows with the side from the sign of the position."""
    keep = ("account", "arrival", "received_at")
    r = usable(endpoint(account_responses, "positions"), SC.POSITION_ITEM, *keep)
    x = _explode(r, *keep, pos_name="position_index")
    pos = to_double("item.pos")
    nums = [("avgPx", "avg_px"), ("markPx", "mark_px"), ("liqPx", "liq_px"), ("upl", "upl"),
            ("uplRatio", "upl_ratio"), ("margin", "margin"), ("lever", "lever"), ("mgnRatio", "mgn_ratio")]
    return x.select("account", "arrival", F.col("position_index").cast("int").alias("position_index"),
                    "received_at", F.col("item.instId").alias("inst_id"), pos.alias("pos"),
                    F.when(pos > 0, "buy").otherwise("sell").alias("side"),
                    *[to_double(f"item.{src}").alias(dst) for src, dst in nums]
                    ).dropDuplicates(["arrival", "position_index"])


def decode_open_orders(account_responses: DataFrame) -> DataFrame:
    """Typed open-order snapshot rows."""
    keep = ("account", "arrival", "received_at")
    r = usable(endpoint(account_responses, "orders"), SC.ORDER_ITEM, *keep)
    x = _explode(r, *keep, pos_name="position_index")
    return x.select("account", "arrival", F.col("position_index").cast("int").alias("position_index"),
                    "received_at", F.col("item.instId").alias("inst_id"), F.col("item.ordId").alias("ord_id"),
                    to_double("item.sz").alias("size"), F.col("item.side").alias("side"),
                    to_double("item.px").alias("price")).dropDuplicates(["arrival", "position_index"])


def _balances(account_responses: DataFrame) -> DataFrame:
    keep = ("account", "arrival", "received_at")
    r = usable(endpoint(account_responses, "balance"), SC.BALANCE_ITEM, *keep)
    return r.select(*keep, F.try_element_at("data", F.lit(1)).alias("first"))


def decode_balances(account_responses: DataFrame) -> DataFrame:
    """Equity totals and the first currency entry of each balance snapshot."""
    b = _balances(account_responses).filter(F.col("first").isNotNull())
    d = F.try_element_at("first.details", F.lit(1))
    return b.select("account", "arrival", "received_at",
                    to_double("first.totalEq").alias("total_eq"), to_double("first.isoEq").alias("iso_eq"),
                    d["ccy"].alias("first_ccy"), to_double(d["availBal"]).alias("avail_bal"),
                    to_double(d["upl"]).alias("upl")).dropDuplicates(["arrival"])


def cash_balances(account_responses: DataFrame, currency: str = "USDT") -> tuple[DataFrame, DataFrame]:
    """(balances, rejects): cash balance of the first entry whose ``ccy`` matches exactly.

    Snapshots with no data, no details, no matching entry or an empty amount
    go to ``rejects`` with a reason.
    """
    b = _balances(account_responses)
    hit = F.try_element_at(F.filter("first.details", lambda d: d["ccy"] == F.lit(currency)), F.lit(1))
    c = b.select("account", "arrival", "received_at", to_double(hit["cashBal"]).alias("cash_balance"),
                 F.when(F.col("first").isNull(), "no_data")
                 .when(hit.isNull(), F.lit(f"no_{currency.lower()}_entry"))
                 .when(to_double(hit["cashBal"]).isNull(), "empty_cash_balance").alias("reason")
                 ).dropDuplicates(["arrival"])
    ok = c.filter(F.col("reason").isNull()).drop("reason")
    rejects = c.filter(F.col("reason").isNotNull()).drop("cash_balance")
    return ok, rejects


def latest_instruments(market_responses: DataFrame, inst_type: str) -> DataFrame:
    """Elements of the usable instruments response of greatest arrival listing ``inst_type``."""
    r = usable(endpoint(market_responses, "instruments"), SC.INSTRUMENT_ITEM, "arrival")
    r = r.filter(F.exists("data", lambda e: e["instType"] == F.lit(inst_type)))
    newest = r.agg(F.max("arrival").alias("arrival"))
    return (r.join(newest, "arrival", "left_semi").dropDuplicates(["arrival"])
            .select(F.explode("data").alias("e")).select("e.*"))


def spot_universe(market_responses: DataFrame, quote: str = "USDT") -> DataFrame:
    """USDT-quoted spot instruments with a positive minimum size from the newest list."""
    e = latest_instruments(market_responses, "SPOT")
    size = to_double("minSz")
    return (e.filter((F.col("quoteCcy") == quote) & (size > 0))
            .select(F.col("instId").alias("inst_id"), F.col("baseCcy").alias("base_ccy"),
                    F.col("quoteCcy").alias("quote_ccy"), size.alias("min_size"), size.alias("min_amount")))


def listed_swaps(market_responses: DataFrame, state: str | None = "live") -> DataFrame:
    """Swap identifiers of the newest swap list, live ones only unless ``state`` is None."""
    e = latest_instruments(market_responses, "SWAP")
    if state is not None:
        e = e.filter(F.col("state") == state)
    return e.select(F.col("instId").alias("inst_id")).distinct()


def response_rejects(sources: dict[str, DataFrame]) -> DataFrame:
    """Landed responses that cannot be used: not a JSON object, or code missing or not "0"."""
    head = json_object("body", "struct<code:string,msg:string>")
    parts = [rejected(landed.select("arrival", "received_at", F.inline(head)), name) for name, landed in sources.items()]
    return reduce(DataFrame.unionByName, parts)


def rejected(parsed: DataFrame, source: str) -> DataFrame:
    """The unusable ones among parsed responses, one row per arrival."""
    bad = parsed.filter(F.col("code").isNull() | (F.col("code") != "0")).dropDuplicates(["arrival"])
    return bad.select(F.lit(source).alias("source"), "arrival", "received_at", "code", "msg")
