"""Jobs over landed exchange responses: decoders, rejects, candle and funding
tables, trade prints, instrument lists and bar backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import bars as B
from quantfold.operators import market as M
from quantfold.operators.bars import distinct_bars
from quantfold.operators.positions import latest_stored_positions
from quantfold.plans.common import AS_OF, table
from quantfold.session import work_path
from quantfold.sources import backfill as BF
from quantfold.sources import responses as R
from quantfold.sources import store

RESPONSE_TABLES = ["candle_responses", "funding_responses", "market_responses", "account_responses"]


def decode_candles(spark: SparkSession, location: str) -> DataFrame:
    """Every candle version of every usable candle response, typed, all revisions kept."""
    return R.decode_candles(table(spark, location, "candle_responses"))


def decode_funding(spark: SparkSession, location: str) -> DataFrame:
    """Every funding record of every usable funding response, typed, all revisions kept."""
    return R.decode_funding(table(spark, location, "funding_responses")).drop("received_at")


def decode_tickers(spark: SparkSession, location: str) -> DataFrame:
    """Price ticks: one per usable ticker response whose first element has a numeric price."""
    return R.decode_tickers(table(spark, location, "market_responses"))


def decode_positions(spark: SparkSession, location: str) -> DataFrame:
    """Live position snapshots per account, typed, with the side from the sign of the position."""
    return R.decode_positions(table(spark, location, "account_responses"))


def decode_open_orders(spark: SparkSession, location: str) -> DataFrame:
    """Open-order snapshots per account, typed."""
    return R.decode_open_orders(table(spark, location, "account_responses"))


def decode_balances(spark: SparkSession, location: str) -> DataFrame:
    """Total and isolated equity and the first currency entry of each balance snapshot."""
    return R.decode_balances(table(spark, location, "account_responses"))


def cash_balance(spark: SparkSession, location: str, rejects_path: str | None = None) -> DataFrame:
    """USDT cash per balance snapshot; snapshots without one are written to a rejects table."""
    ok, rejects = R.cash_balances(table(spark, location, "account_responses"))
    store.overwrite_table(rejects, rejects_path or work_path(spark, "cash_balance_rejects"))
    return ok


def response_rejects(spark: SparkSession, location: str, quarantine_path: str | None = None) -> DataFrame:
    """Unusable landed responses of all four feeds, written to a quarantine table."""
    bad = R.response_rejects({n: table(spark, location, n) for n in RESPONSE_TABLES})
    return store.overwrite_table(bad, quarantine_path or work_path(spark, "response_rejects"))


def market_trade_prints(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """One row per trade print from overlapping polls; the newest poll's values win."""
    v = R.trade_print_versions(table(spark, location, "market_responses"))
    v = v.filter(F.col("trade_id").isNotNull())
    cols = ["symbol", "trade_id", "ts", "price", "size", "side"]
    # A print's time never changes, so its day can partition the table: a run rewrites only the days
    # its polls cover.  A poll may lack the time: the print then stays on the day it is stored under, and a
    # print first stored without a day stays there when a later poll has its time.
    key = ["symbol", "trade_id"]
    rows = store.newest_per_key(v.select(*cols, "arrival"), key, "arrival").withColumn("day", F.to_date("ts"))
    target = target or work_path(spark, "market_trades")
    stored = store.read_if_exists(spark, target, rows.schema)
    if stored is not None:
        known = stored.filter(F.col("day").isNotNull()).select(*key, F.col("day").alias("stored_day"))
        undated = (rows.filter(F.col("day").isNull()).join(known, key, "left")
                   .withColumn("day", F.col("stored_day")).drop("stored_day"))
        without = stored.filter(F.col("day").isNull()).select(*key, F.lit(True).alias("without_day"))
        dated = (rows.filter(F.col("day").isNotNull()).join(without, key, "left")
                 .withColumn("day", F.when(F.col("without_day").isNull(), F.col("day"))).drop("without_day"))
        rows = dated.unionByName(undated)
    return store.keyed_merge(rows, target, key,
                             version="arrival", partition_by=["day"]).select(*cols)


def spot_universe(spark: SparkSession, location: str) -> DataFrame:
    """USDT-quoted spot instruments with a positive minimum size, from the newest instrument list."""
    return R.spot_universe(table(spark, location, "market_responses"))


def listed_swaps(spark: SparkSession, location: str) -> DataFrame:
    """Live perpetual swaps of the newest swap instrument list."""
    return R.listed_swaps(table(spark, location, "market_responses"))


def candles(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """The final one-minute candle table: the one the candle stream keeps at ``stored``, where there is
    one, else decoded from the landed responses."""
    kept = store.read_if_exists(spark, stored) if stored else None
    return M.candle_table(R.candle_versions(R.spread(table(spark, location, "candle_responses")))) if kept is None else kept


def funding(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """The final funding table: the one the funding stream keeps at ``stored``, where there is one, else
    decoded from the landed responses."""
    kept = store.read_if_exists(spark, stored) if stored else None
    return M.funding_table(R.funding_versions(table(spark, location, "funding_responses"))) if kept is None else kept


def ticks(spark: SparkSession, location: str) -> DataFrame:
    """The price-tick table decoded from ticker responses."""
    return R.decode_tickers(table(spark, location, "market_responses"))


def candles_between(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Stored candles of one instrument within an inclusive time range, ascending by time."""
    return M.candles_between(candles(spark, location, stored), "QBT-USDT-SWAP", "2024-03-30T00:00:00Z",
                             "2024-03-30T23:59:00Z").select(*M.CANDLE_COLUMNS)


def latest_candles(spark: SparkSession, location: str) -> DataFrame:
    """Newest candle per instrument.  The final table's newest row is the version of greatest
    (ts, arrival), so one aggregate over each response's newest candle finds it without building the table."""
    versions = R.newest_candles(R.spread(table(spark, location, "candle_responses"))).filter(F.col("ts").isNotNull())
    return M.latest_row(versions.select(*M.CANDLE_COLUMNS), "symbol", ["ts", "arrival"]).select(*M.CANDLE_COLUMNS)


def candle_rollups(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Hourly and daily bars rolled up from the one-minute candle table."""
    return M.candle_rollups(candles(spark, location, stored))


def latest_funding(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Newest funding record per swap."""
    return M.latest_row(funding(spark, location, stored), "symbol", "funding_time").select(*M.FUNDING_COLUMNS)


def funding_window(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Funding records of the last 24 hours per swap, newest first."""
    return M.funding_window(funding(spark, location, stored), AS_OF, 24)


def funding_trend(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Daily mean, minimum, maximum and count of funding rates per swap over the last seven days."""
    return M.funding_trend(funding(spark, location, stored), AS_OF, 7)


def funding_gate(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Each strategy signal's funding cost over the 24 hours before it, rejected above 0.5 percent."""
    return M.funding_gate(table(spark, location, "strategy_signals"), funding(spark, location, stored), 24, 0.5)


def ticks_with_latest_funding(spark: SparkSession, location: str) -> DataFrame:
    """Every price tick with the funding rate known at its time (point in time)."""
    return M.ticks_with_latest_funding(ticks(spark, location),
                                       R.decode_funding(table(spark, location, "funding_responses")))


def backfill_bars(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Decode archived backfill pages into a bar table partitioned by interval (reruns add nothing)."""
    bars = BF.decode_pages(table(spark, location, "bar_pages"))
    out = BF.load_bars(bars, target or work_path(spark, "backfill_bars"))
    return out.select(*BF.BAR_COLUMNS)


def hourly_bars(spark: SparkSession, location: str) -> DataFrame:
    """The hourly bars of the backfill pages, the newest page's bar per hour."""
    hourly = BF.decode_pages(table(spark, location, "bar_pages").filter(F.col("interval") == "1h"))
    return store.newest_per_key(hourly, ["symbol", "open_time"], "page_arrival")


def hourly_bar_features(spark: SparkSession, location: str) -> DataFrame:
    """Feature table over the hourly bars of the backfill pages."""
    return B.hourly_bar_features(hourly_bars(spark, location))


def backfill_load_audit(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the backfill pages (as ``backfill_bars``) and report bars, first and last open time per
    symbol and interval of the loaded table."""
    loaded = backfill_bars(spark, location, target)
    return loaded.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("bars"), F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"))


def backfill_page_plan(spark: SparkSession, location: str) -> DataFrame:
    """Pages a complete backfill of each archived symbol and interval needs up to the as-of time,
    with how often each was fetched and how many bars its newest copy holds; unfetched pages are the
    ones to fetch next."""
    return BF.page_plan(table(spark, location, "bar_pages"), AS_OF)


def daily_history_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Reload the daily bar table (one bar per symbol and date) and return the load audit."""
    raw = table(spark, location, "daily_bars")
    loaded = store.overwrite_table(distinct_bars(raw), target or work_path(spark, "daily_bars"))
    return BF.load_audit(raw, loaded)


def funding_cost(spark: SparkSession, location: str) -> DataFrame:
    """Funding paid over the last 24 hours by each newest stored position."""
    positions = latest_stored_positions(table(spark, location, "open_positions"))
    return M.funding_cost(positions, funding(spark, location), AS_OF, 24)


# DuckDB SQL stating what the response jobs return, over views named after the landed tables.
def _num(x: str) -> str:
    """SQL for a payload text that must be a plain number, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _price(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST(TRY_CAST({x} AS DOUBLE) AS DECIMAL(20,8)) END")


def _millis(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?\\d+') THEN epoch_ms(CAST({x} AS BIGINT)) END"


def _usable(table: str, item: str, keep: str, where: str = "TRUE") -> str:
    """Distinct landed rows of ``table`` parsed with the envelope of ``item``; code must be "0"."""
    return f"""
    SELECT {keep}, j.data AS data FROM (
      SELECT {keep}, from_json(body, '{{"code":"VARCHAR","msg":"VARCHAR","data":[{item}]}}') AS j
      FROM (SELECT DISTINCT * FROM {table} WHERE {where})
      WHERE json_valid(body) AND json_type(body) = 'OBJECT')
    WHERE j.code = '0'"""


_CANDLE_ITEM = '["VARCHAR"]'
_FUNDING_ITEM = ('{"instId":"VARCHAR","fundingRate":"VARCHAR","realizedRate":"VARCHAR","fundingTime":"VARCHAR",'
                 '"method":"VARCHAR"}')
_TICKER_ITEM = '{"instId":"VARCHAR","last":"VARCHAR","ts":"VARCHAR"}'
_POSITION_ITEM = ('{"instId":"VARCHAR","pos":"VARCHAR","avgPx":"VARCHAR","markPx":"VARCHAR","liqPx":"VARCHAR",'
                  '"upl":"VARCHAR","uplRatio":"VARCHAR","margin":"VARCHAR","lever":"VARCHAR","mgnRatio":"VARCHAR"}')
_ORDER_ITEM = '{"instId":"VARCHAR","ordId":"VARCHAR","sz":"VARCHAR","side":"VARCHAR","px":"VARCHAR"}'
_BALANCE_ITEM = ('{"totalEq":"VARCHAR","isoEq":"VARCHAR","details":[{"ccy":"VARCHAR","cashBal":"VARCHAR",'
                 '"availBal":"VARCHAR","upl":"VARCHAR"}]}')
_TRADE_ITEM = '{"instId":"VARCHAR","tradeId":"VARCHAR","px":"VARCHAR","sz":"VARCHAR","side":"VARCHAR","ts":"VARCHAR"}'
_INSTRUMENT_ITEM = ('{"instType":"VARCHAR","instId":"VARCHAR","baseCcy":"VARCHAR","quoteCcy":"VARCHAR",'
                    '"minSz":"VARCHAR","ctVal":"VARCHAR","state":"VARCHAR"}')

RESPONSE_REJECTS_SQL = """
WITH landed AS (
  SELECT 'candle_responses' AS source, arrival, received_at, body FROM candle_responses
  UNION ALL SELECT 'funding_responses', arrival, received_at, body FROM funding_responses
  UNION ALL SELECT 'market_responses', arrival, received_at, body FROM market_responses
  UNION ALL SELECT 'account_responses', arrival, received_at, body FROM account_responses
), parsed AS (
  SELECT DISTINCT source, arrival, received_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
      from_json(body, '{"code":"VARCHAR","msg":"VARCHAR"}') END AS j
  FROM landed
)
SELECT source, arrival, received_at, j.code AS code, j.msg AS msg FROM parsed
WHERE j IS NULL OR j.code IS NULL OR j.code <> '0'
"""

_CANDLE_VERSIONS_SQL = f"""
WITH ok AS ({_usable("candle_responses", _CANDLE_ITEM, "arrival, symbol, received_at")}),
items AS (SELECT arrival, symbol, received_at, generate_subscripts(data, 1) - 1 AS position, unnest(data) AS c
          FROM ok),
versions AS (
  SELECT arrival, CAST(position AS INTEGER) AS position, symbol, {_millis("c[1]")} AS ts,
    {_price("c[2]")} AS open, {_price("c[3]")} AS high, {_price("c[4]")} AS low, {_price("c[5]")} AS close,
    {_price("c[6]")} AS volume, {_price("c[7]")} AS volume_currency, {_price("c[8]")} AS volume_quote,
    coalesce(c[9] = '1', false) AS is_confirmed, received_at
  FROM items
),
candles AS (
  SELECT symbol, ts, open, high, low, close, volume, volume_currency, volume_quote, is_confirmed, arrival
  FROM versions WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival DESC) = 1
)
"""

DECODE_CANDLES_SQL = _CANDLE_VERSIONS_SQL + "SELECT * FROM versions"

CANDLE_TABLE_SQL = _CANDLE_VERSIONS_SQL + "SELECT * FROM candles"

CANDLES_BETWEEN_SQL = _CANDLE_VERSIONS_SQL + """
SELECT * FROM candles WHERE symbol = 'QBT-USDT-SWAP'
  AND ts BETWEEN TIMESTAMP '2024-03-30 00:00:00' AND TIMESTAMP '2024-03-30 23:59:00'
"""

LATEST_CANDLES_SQL = _CANDLE_VERSIONS_SQL + """
SELECT * FROM candles c WHERE ts = (SELECT max(ts) FROM candles d WHERE d.symbol = c.symbol)
"""

CANDLE_ROLLUPS_SQL = _CANDLE_VERSIONS_SQL + """
, typed AS (
  SELECT symbol, ts, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume, is_confirmed FROM candles
), buckets AS (
  SELECT symbol, '1h' AS interval, date_trunc('hour', ts) AS bucket_start, * EXCLUDE (symbol) FROM typed
  UNION ALL
  SELECT symbol, '1d', date_trunc('day', ts), * EXCLUDE (symbol) FROM typed
)
SELECT symbol, interval, bucket_start, arg_min({'v': open}, ts).v AS open, max(high) AS high, min(low) AS low,
       arg_max({'v': close}, ts).v AS close, sum(volume) AS volume, count(*) AS candles,
       bool_and(is_confirmed) AS all_confirmed
FROM buckets GROUP BY ALL
"""

_FUNDING_VERSIONS_SQL = f"""
WITH ok AS ({_usable("funding_responses", _FUNDING_ITEM, "arrival, symbol, received_at")}),
items AS (SELECT arrival, symbol, received_at, generate_subscripts(data, 1) - 1 AS position, unnest(data) AS f
          FROM ok),
versions AS (
  SELECT arrival, CAST(position AS INTEGER) AS position, symbol, {_millis("f.fundingTime")} AS funding_time,
    {_num("f.fundingRate")} AS funding_rate, {_num("f.realizedRate")} AS realized_rate, f.method AS method,
    received_at
  FROM items
),
funding AS (
  SELECT symbol, funding_time, funding_rate, realized_rate, method, arrival
  FROM versions WHERE funding_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, funding_time ORDER BY arrival DESC) = 1
)
"""

DECODE_FUNDING_SQL = _FUNDING_VERSIONS_SQL + "SELECT * EXCLUDE (received_at) FROM versions"

FUNDING_TABLE_SQL = _FUNDING_VERSIONS_SQL + "SELECT * FROM funding"

FUNDING_WINDOW_SQL = _FUNDING_VERSIONS_SQL + """
SELECT * FROM funding
WHERE funding_time BETWEEN TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2024-03-31 00:00:00'
"""

FUNDING_DAILY_SQL = _FUNDING_VERSIONS_SQL + """
SELECT symbol, CAST(funding_time AS DATE) AS day, avg(funding_rate) AS avg_rate, min(funding_rate) AS min_rate,
       max(funding_rate) AS max_rate, count(*) AS periods
FROM funding GROUP BY ALL
"""

FUNDING_TREND_SQL = _FUNDING_VERSIONS_SQL + """
SELECT symbol, CAST(funding_time AS DATE) AS day, avg(funding_rate) AS avg_rate, min(funding_rate) AS min_rate,
       max(funding_rate) AS max_rate, count(*) AS periods
FROM funding
WHERE funding_time BETWEEN TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2024-03-31 00:00:00'
GROUP BY ALL
"""

LATEST_FUNDING_SQL = _FUNDING_VERSIONS_SQL + """
SELECT * FROM funding f WHERE funding_time = (SELECT max(funding_time) FROM funding g WHERE g.symbol = f.symbol)
"""

FUNDING_COST_SQL = _FUNDING_VERSIONS_SQL + """
, positions AS (
  SELECT account, symbol, arg_max(CAST(size AS DOUBLE), entry_time) AS s FROM open_positions GROUP BY ALL
), rates AS (
  SELECT * FROM funding WHERE funding_rate IS NOT NULL
    AND funding_time BETWEEN TIMESTAMP '2024-03-31 00:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2024-03-31 00:00:00'
), g AS (
  SELECT p.account, p.symbol, any_value(p.s) AS s, sum(p.s * r.funding_rate) AS total, avg(r.funding_rate) AS avg_rate,
         count(r.funding_rate) AS periods, arg_max(r.funding_rate, r.funding_time) AS latest_rate,
         max(r.funding_time) AS latest_time
  FROM positions p LEFT JOIN rates r ON r.symbol = p.symbol GROUP BY p.account, p.symbol
)
SELECT account, symbol, round(coalesce(total, 0), 6) AS total_cost, round(coalesce(avg_rate, 0), 8) AS average_rate,
       periods, round(coalesce(avg_rate, 0) * s * 3, 6) AS estimated_daily_cost,
       CASE WHEN s > 0 THEN round(coalesce(total, 0) / s * 100, 4) ELSE 0.0 END AS cost_percentage,
       latest_rate, latest_time
FROM g
"""

FUNDING_GATE_SQL = _FUNDING_VERSIONS_SQL + """
, g AS (
  SELECT s.signal_id, s.symbol, count(f.funding_rate) AS periods,
         round(coalesce(sum(f.funding_rate * 100), 0), 4) AS cost_percentage
  FROM strategy_signals s LEFT JOIN funding f ON f.symbol = s.symbol AND f.funding_rate IS NOT NULL
    AND f.funding_time BETWEEN s.signal_time - INTERVAL 24 HOUR AND s.signal_time
  GROUP BY s.signal_id, s.symbol
)
SELECT *, cost_percentage > 0.5 AS rejected, CASE WHEN cost_percentage > 0.5 THEN 'high_funding_cost' END AS reason
FROM g
"""

DECODE_TICKERS_SQL = f"""
WITH ok AS ({_usable("market_responses", _TICKER_ITEM, "arrival, symbol, received_at", "endpoint = 'ticker'")})
SELECT arrival, symbol, {_millis("data[1].ts")} AS ts, {_num("data[1].last")} AS price, received_at
FROM ok WHERE {_num("data[1].last")} IS NOT NULL
"""

DECODE_POSITIONS_SQL = f"""
WITH ok AS ({_usable("account_responses", _POSITION_ITEM, "account, arrival, received_at",
                     "endpoint = 'positions'")}),
items AS (SELECT account, arrival, received_at, generate_subscripts(data, 1) - 1 AS i, unnest(data) AS e FROM ok)
SELECT account, arrival, CAST(i AS INTEGER) AS position_index, received_at, e.instId AS inst_id,
  {_num("e.pos")} AS pos, CASE WHEN {_num("e.pos")} > 0 THEN 'buy' ELSE 'sell' END AS side,
  {_num("e.avgPx")} AS avg_px, {_num("e.markPx")} AS mark_px, {_num("e.liqPx")} AS liq_px, {_num("e.upl")} AS upl,
  {_num("e.uplRatio")} AS upl_ratio, {_num("e.margin")} AS margin, {_num("e.lever")} AS lever,
  {_num("e.mgnRatio")} AS mgn_ratio
FROM items
"""

DECODE_OPEN_ORDERS_SQL = f"""
WITH ok AS ({_usable("account_responses", _ORDER_ITEM, "account, arrival, received_at", "endpoint = 'orders'")}),
items AS (SELECT account, arrival, received_at, generate_subscripts(data, 1) - 1 AS i, unnest(data) AS e FROM ok)
SELECT account, arrival, CAST(i AS INTEGER) AS position_index, received_at, e.instId AS inst_id, e.ordId AS ord_id,
  {_num("e.sz")} AS size, e.side AS side, {_num("e.px")} AS price
FROM items
"""

DECODE_BALANCES_SQL = f"""
WITH ok AS ({_usable("account_responses", _BALANCE_ITEM, "account, arrival, received_at", "endpoint = 'balance'")})
SELECT account, arrival, received_at, {_num("data[1].totalEq")} AS total_eq, {_num("data[1].isoEq")} AS iso_eq,
  data[1].details[1].ccy AS first_ccy, {_num("data[1].details[1].availBal")} AS avail_bal,
  {_num("data[1].details[1].upl")} AS upl
FROM ok WHERE len(data) > 0
"""

CASH_BALANCE_SQL = f"""
WITH ok AS ({_usable("account_responses", _BALANCE_ITEM, "account, arrival, received_at", "endpoint = 'balance'")}),
hit AS (SELECT account, arrival, received_at,
               list_filter(data[1].details, lambda d: d.ccy = 'USDT')[1].cashBal AS cash FROM ok WHERE len(data) > 0)
SELECT account, arrival, received_at, {_num("cash")} AS cash_balance FROM hit WHERE {_num("cash")} IS NOT NULL
"""

MARKET_TRADE_PRINTS_SQL = f"""
WITH ok AS ({_usable("market_responses", _TRADE_ITEM, "arrival, symbol", "endpoint = 'trades'")}),
items AS (SELECT arrival, symbol, unnest(data) AS e FROM ok)
SELECT symbol, e.tradeId AS trade_id, {_millis("e.ts")} AS ts, {_num("e.px")} AS price, {_num("e.sz")} AS size,
       e.side AS side
FROM items WHERE e.tradeId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, e.tradeId ORDER BY arrival DESC) = 1
"""

_INSTRUMENTS_SQL = f"""
WITH ok AS ({_usable("market_responses", _INSTRUMENT_ITEM, "arrival", "endpoint = 'instruments'")})
"""

SPOT_UNIVERSE_SQL = _INSTRUMENTS_SQL + f"""
, newest AS (SELECT * FROM ok WHERE list_bool_or(list_transform(data, lambda e: e.instType = 'SPOT'))
             ORDER BY arrival DESC LIMIT 1),
items AS (SELECT unnest(data) AS e FROM newest)
SELECT e.instId AS inst_id, e.baseCcy AS base_ccy, e.quoteCcy AS quote_ccy, {_num("e.minSz")} AS min_size,
       {_num("e.minSz")} AS min_amount
FROM items WHERE e.quoteCcy = 'USDT' AND {_num("e.minSz")} > 0
"""

LISTED_SWAPS_SQL = _INSTRUMENTS_SQL + """
, newest AS (SELECT * FROM ok WHERE list_bool_or(list_transform(data, lambda e: e.instType = 'SWAP'))
             ORDER BY arrival DESC LIMIT 1),
items AS (SELECT unnest(data) AS e FROM newest)
SELECT DISTINCT e.instId AS inst_id FROM items WHERE e.state = 'live'
"""

BACKFILL_BARS_SQL = f"""
WITH pages AS (SELECT arrival, symbol, interval, from_json(body, '[["VARCHAR"]]') AS bars FROM bar_pages),
items AS (SELECT arrival, symbol, interval, unnest(bars) AS b FROM pages),
typed AS (
  SELECT arrival, symbol, interval, {_millis("b[1]")} AS open_time, {_num("b[2]")} AS open, {_num("b[3]")} AS high,
         {_num("b[4]")} AS low, {_num("b[5]")} AS close, {_num("b[6]")} AS volume FROM items
)
SELECT symbol, interval, open_time, open, high, low, close, close AS adj_close, volume
FROM typed WHERE open_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY arrival DESC) = 1
"""

HOURLY_BAR_FEATURES_SQL = f"""
WITH bars AS ({BACKFILL_BARS_SQL}),
f AS (
  SELECT *, volume / NULLIF(lag(volume) OVER w, 0) - 1 AS volume_change,
    CASE WHEN close > open THEN 1 ELSE 0 END AS is_up,
    avg(close) OVER (w ROWS 5 PRECEDING) AS ma5, avg(close) OVER (w ROWS 20 PRECEDING) AS ma20,
    avg(volume) OVER (w ROWS 5 PRECEDING) AS vol_ma5,
    sum(CASE WHEN close > open THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS up_streak
  FROM bars WHERE interval = '1h' WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT symbol, open_time, (close - open) / NULLIF(open, 0) * 100 AS hourly_return, is_up,
  (high - low) / NULLIF(open, 0) * 100 AS hourly_range, month(open_time) AS month, day(open_time) AS day,
  dayofweek(open_time) AS day_of_week, hour(open_time) AS hour, volume_change, ma5, ma20, vol_ma5, up_streak,
  CASE WHEN volume_change <= -0.2 THEN 1 WHEN volume_change <= -0.1 THEN 2 WHEN volume_change <= 0 THEN 3
       WHEN volume_change <= 0.1 THEN 4 WHEN volume_change <= 0.2 THEN 5 ELSE 6 END AS volume_bucket,
  CASE WHEN close > ma5 AND ma5 > ma20 THEN 1.0 WHEN close < ma5 AND ma5 < ma20 THEN 0.0 ELSE 0.5 END AS ma_signal,
  CASE WHEN volume > vol_ma5 THEN 1 ELSE 0 END AS vol_trend
FROM f
"""

BACKFILL_LOAD_AUDIT_SQL = f"""
WITH bars AS ({BACKFILL_BARS_SQL})
SELECT symbol, interval, count(*) AS bars, min(open_time) AS first_open_time, max(open_time) AS last_open_time
FROM bars GROUP BY ALL
"""

BACKFILL_PAGE_PLAN_SQL = """
WITH firsts AS (SELECT symbol, interval, min(page_start) AS first_start FROM bar_pages GROUP BY ALL),
sizes(interval, days) AS (VALUES ('1d', 1000), ('1h', 40)),
planned AS (
  SELECT symbol, interval, unnest(generate_series(first_start, TIMESTAMP '2024-03-31 00:00:00', to_days(days)))
         AS page_start, days
  FROM firsts JOIN sizes USING (interval) WHERE first_start <= TIMESTAMP '2024-03-31 00:00:00'
),
archived AS (
  SELECT symbol, interval, page_start, page_end, count(*) AS fetches,
         arg_max(json_array_length(body), arrival) AS bars
  FROM bar_pages GROUP BY ALL
)
SELECT p.symbol, p.interval, p.page_start, p.page_start + to_days(p.days) AS page_end,
       a.fetches IS NOT NULL AS archived,
       coalesce(a.fetches, 0) AS fetches, a.bars
FROM planned p LEFT JOIN archived a
  ON a.symbol = p.symbol AND a.interval = p.interval AND a.page_start = p.page_start
 AND a.page_end = p.page_start + to_days(p.days)
"""

DAILY_HISTORY_LOAD_SQL = """
WITH raw AS (SELECT symbol, count(*) AS n FROM daily_bars GROUP BY symbol),
bars AS (SELECT symbol, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date
         FROM (SELECT DISTINCT symbol, trade_date FROM daily_bars) GROUP BY symbol)
SELECT symbol, bars, n - bars AS repeated_rows, first_date, last_date FROM bars JOIN raw USING (symbol)
"""

_LATEST_TICK_SQL = f"""
WITH ticks AS ({DECODE_TICKERS_SQL}),
latest_tick AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, arrival DESC) = 1)
"""

UNREALIZED_PNL_SQL = _LATEST_TICK_SQL + """
, pos AS (
  SELECT * FROM open_positions QUALIFY row_number() OVER (PARTITION BY account, symbol ORDER BY entry_time DESC) = 1
), p AS (
  SELECT p.account, p.symbol, t.price,
    round(CASE WHEN direction = 'short' THEN -1 ELSE 1 END * (t.price - CAST(entry_price AS DOUBLE))
          * CAST(size AS DOUBLE) / CAST(entry_price AS DOUBLE), 6) AS pnl, CAST(size AS DOUBLE) AS s
  FROM pos p JOIN latest_tick t USING (symbol)
)
SELECT account, symbol, price, pnl, CASE WHEN s <> 0 THEN round(pnl / s * 100, 4) END AS pnl_pct FROM p
"""

RISK_REWARD_SQL = _LATEST_TICK_SQL + """
, x AS (
  SELECT symbol, scenario, price, price * (1 - stop_pct / 100) AS stop, price * (1 + target_pct / 100) AS target,
         contracts
  FROM latest_tick CROSS JOIN (VALUES (1, 1.0, 2.0, 4.0), (2, 5.0, 5.0, 10.0), (3, 3.0, 1.0, 2.0))
       s(scenario, contracts, stop_pct, target_pct)
), y AS (
  SELECT symbol, scenario, price, stop, target, (price - stop) * contracts AS max_loss,
         (target - price) * contracts AS max_profit FROM x
)
SELECT *, round(max_profit / NULLIF(max_loss, 0), 2) AS ratio,
  CASE WHEN round(max_profit / NULLIF(max_loss, 0), 2) >= 2 THEN 'low'
       WHEN round(max_profit / NULLIF(max_loss, 0), 2) >= 1.5 THEN 'medium' ELSE 'high' END AS rating
FROM y
"""

TICKS_WITH_LATEST_FUNDING_SQL = f"""
WITH ticks AS ({DECODE_TICKERS_SQL}), fv AS ({DECODE_FUNDING_SQL.replace("SELECT * EXCLUDE (received_at)", "SELECT *")})
SELECT t.arrival, t.symbol, t.ts, t.price,
  (SELECT f.funding_time FROM fv f WHERE f.symbol = t.symbol AND f.received_at <= t.ts AND f.funding_time IS NOT NULL
   ORDER BY f.funding_time DESC, f.arrival DESC LIMIT 1) AS funding_time,
  (SELECT f.funding_rate FROM fv f WHERE f.symbol = t.symbol AND f.received_at <= t.ts AND f.funding_time IS NOT NULL
   ORDER BY f.funding_time DESC, f.arrival DESC LIMIT 1) AS funding_rate
FROM ticks t
"""
