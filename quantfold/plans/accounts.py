"""Jobs that depend on account settings, costs of closed trades, and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.functions import labels as L
from quantfold.functions.timeutil import minus, ts_lit
from quantfold.operators import accounts as A
from quantfold.operators import backtest as BT
from quantfold.operators import market as M
from quantfold.operators import patterns as P
from quantfold.operators import positions as PS
from quantfold.operators import signals as SG
from quantfold.operators.signals import model_symbol
from quantfold.operators.bars import close_returns
from quantfold.plans import market, model, positions
from quantfold.plans.common import AS_OF, AS_OF_DATE, table
from quantfold.plans.daily import CLOSE_RETURNS_SQL, daily
from quantfold.sources import responses as R


ACTION_COLUMNS = ["account", "symbol", "price", "action", "reason", "stop_loss", "take_profit", "trade_amount"]


def settings(spark: SparkSession, location: str) -> DataFrame:
    """Account settings, one row per change."""
    return table(spark, location, "account_settings").dropDuplicates(["account", "changed_at"])


def order_requests(spark: SparkSession, location: str) -> DataFrame:
    """Order requests of all stored positions and their exits, in the modes set at that moment."""
    held = positions.stored_positions(spark, location)
    exits = PS.first_exits(held, positions.replay_ticks(spark, location)).checkpoint()
    return A.order_requests(PS.order_intents(held, exits), held, exits, settings(spark, location))


def risk_limit_checks(spark: SparkSession, location: str) -> DataFrame:
    """Every live position in every snapshot against its account's limits."""
    responses = table(spark, location, "account_responses")
    return A.risk_limit_checks(R.decode_positions(responses), R.decode_balances(responses), settings(spark, location))


def daily_account_pnl(spark: SparkSession, location: str) -> DataFrame:
    """Money earned per account and day by the stored positions that exit."""
    held = positions.stored_positions(spark, location)
    closed = PS.realized_pnl(PS.first_exits(held, positions.replay_ticks(spark, location)), held)
    closed = closed.join(held.select(*PS.POSITION_KEY, F.col("size").cast("double").alias("size")), PS.POSITION_KEY)
    return A.daily_account_pnl(closed, A.contract_values(table(spark, location, "market_responses")))


def net_trade_returns(spark: SparkSession, location: str, stored: str | None = None) -> DataFrame:
    """Closed trades after fees, slippage and funding."""
    return A.net_trade_returns(table(spark, location, "trade_history"), market.funding(spark, location, stored))


def model_drift(spark: SparkSession, location: str, days: int = 90) -> DataFrame:
    """The live model's win rates against those of the last ``days`` days' trades."""
    end = ts_lit(AS_OF)
    trades = table(spark, location, "trade_history").distinct().filter(
        (F.col("exit_time") > minus(end, f"{days} days")) & (F.col("exit_time") <= end))
    day_before = F.create_map(*[F.lit(x) for i, day in enumerate(L.WEEKDAYS) for x in (day, L.WEEKDAYS[i - 1])])
    trades = trades.select(model_symbol(F.col("symbol")).alias("symbol"), L.english_pattern("pattern_type").alias("pattern"),
                           F.try_element_at(day_before, L.english_weekday("day_of_week")).alias("week_period"), "profit_pct")
    return A.model_drift(P.model_lookup(table(spark, location, "pattern_snapshots"), AS_OF), trades)


def walk_forward_patterns(spark: SparkSession, location: str) -> DataFrame:
    """The weekday-pattern rule day by day, each from earlier days only."""
    return BT.walk_forward_patterns(daily(spark, location))


def hourly_closes(spark: SparkSession, location: str) -> DataFrame:
    """Hourly backfill bars with a positive close."""
    return market.hourly_bars(spark, location).filter(F.col("close") > 0).select("symbol", "open_time", "close")


def strategy_backtest(spark: SparkSession, location: str) -> DataFrame:
    """The trading loop over the hourly archive."""
    return BT.strategy_backtest(hourly_closes(spark, location))


def backtest_report(spark: SparkSession, location: str) -> DataFrame:
    """The backtest judged per symbol."""
    bars = hourly_closes(spark, location)
    return BT.backtest_report(BT.strategy_backtest(bars), bars)


def next_actions(spark: SparkSession, location: str) -> DataFrame:
    """What the trading loop does now, per account and instrument it holds or has held: open, close, move the stop, hold or stay out."""
    responses = table(spark, location, "account_responses")
    prices = M.latest_tick(market.ticks(spark, location)).select("symbol", "price")
    active = PS.active_positions(responses, table(spark, location, "open_positions"))
    holding = PS.act_on_price(active, prices, AS_OF)
    seen = R.decode_positions(responses).filter(F.col("inst_id").isNotNull()).select("account", F.col("inst_id").alias("symbol"))
    pairs = active.select("account", "symbol").union(seen).distinct()
    flat = pairs.join(holding, ["account", "symbol"], "left_anti").join(prices, "symbol", "left")
    now = pairs.select("symbol").distinct().select(F.col("symbol").alias("signal_id"), "symbol", ts_lit(AS_OF).alias("signal_time"))
    costly = M.funding_gate(now, market.funding(spark, location)).filter("rejected")
    cash = (R.cash_balances(responses)[0].groupBy("account").agg(F.max_by("cash_balance", "arrival").alias("cash_balance")))
    entries = SG.entry_actions(flat, model.entry_decisions(spark, location), cash, costly, model.volatility(spark, location), AS_OF_DATE)
    return entries.select(*ACTION_COLUMNS).unionByName(holding, allowMissingColumns=True)


def portfolio_risk(spark: SparkSession, location: str) -> DataFrame:
    """What each account's current positions would have lost together on the worst days of the past year."""
    held = PS.active_positions(table(spark, location, "account_responses"), table(spark, location, "open_positions"))
    contracts = A.contract_values(table(spark, location, "market_responses"))
    values = A.money_value(contracts, held, M.latest_tick(market.ticks(spark, location)))
    year = F.col("trade_date").between(F.date_sub(F.lit(AS_OF_DATE), 364), F.lit(AS_OF_DATE))
    return A.portfolio_risk(values, close_returns(daily(spark, location)).filter(year))


def equity_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Each account's daily change in equity, split into what its closed trades explain and the rest."""
    return A.equity_reconciliation(R.decode_balances(table(spark, location, "account_responses")), table(spark, location, "trade_history"),
                                   A.contract_values(table(spark, location, "market_responses")))


RISK_LIMIT_CHECKS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({market.DECODE_POSITIONS_SQL}) WHERE pos <> 0),
b AS ({market.DECODE_BALANCES_SQL}),
x AS (
  SELECT p.*, (SELECT s.risk_level FROM account_settings s WHERE s.account = p.account AND s.changed_at <= p.received_at
               ORDER BY s.changed_at DESC LIMIT 1) AS given,
    (SELECT b.total_eq FROM b WHERE b.account = p.account AND b.arrival < p.arrival ORDER BY b.arrival DESC LIMIT 1) AS total_eq
  FROM p
), y AS (
  SELECT *, CASE WHEN given IN ('medium', 'aggressive') THEN given ELSE 'conservative' END AS risk_level,
    CASE WHEN total_eq > 0 THEN margin / total_eq END AS position_pct FROM x
), z AS (
  SELECT *, CASE risk_level WHEN 'medium' THEN 5.0 WHEN 'aggressive' THEN 10.0 ELSE 2.0 END AS max_leverage,
    CASE risk_level WHEN 'medium' THEN 0.5 WHEN 'aggressive' THEN 0.8 ELSE 0.2 END AS max_position_pct FROM y
)
SELECT account, arrival, position_index, received_at, inst_id, risk_level, lever, max_leverage, position_pct, max_position_pct,
  coalesce(lever > max_leverage, false) AS over_leverage, coalesce(position_pct > max_position_pct, false) AS over_position
FROM z
"""

NET_TRADE_RETURNS_SQL = market.FUNDING_TABLE_SQL.replace("SELECT * FROM funding", "") + """
, t AS (
  SELECT *, sign(profit_pct) * sign(exit_price - entry_price) AS side,
    (SELECT count(funding_rate) FROM funding f WHERE f.symbol = h.symbol AND f.funding_time > h.entry_time
       AND f.funding_time <= h.exit_time) AS periods,
    (SELECT sum(funding_rate) FROM funding f WHERE f.symbol = h.symbol AND f.funding_time > h.entry_time
       AND f.funding_time <= h.exit_time) AS rate
  FROM trade_history h
), c AS (SELECT *, CASE WHEN periods = 0 THEN 0.0 WHEN side > 0 THEN rate WHEN side < 0 THEN -rate END AS funding FROM t)
SELECT account, symbol, entry_time, exit_time, profit_pct AS gross_return, 0.002 AS fees, periods AS funding_periods, funding,
  profit_pct - 0.002 - funding AS net_return FROM c
"""

MODEL_DRIFT_SQL = model.PATTERN_MODEL_LOOKUP_SQL.replace("SELECT * FROM model", "") + f"""
, t AS (
  SELECT split_part(symbol, '-', 1) || '-USD' AS symbol, {model._PATTERN_SQL.format(c="pattern_type")} AS pattern,
    {model._WEEKDAY_SQL.format(c="day_of_week")} AS traded, profit_pct
  FROM (SELECT DISTINCT * FROM trade_history)
  WHERE exit_time > {model._AS_OF_SQL} - INTERVAL 90 DAY AND exit_time <= {model._AS_OF_SQL}
), next_day(week_period, traded) AS (
  VALUES ('Monday', 'Tuesday'), ('Tuesday', 'Wednesday'), ('Wednesday', 'Thursday'), ('Thursday', 'Friday'),
         ('Friday', 'Saturday'), ('Saturday', 'Sunday'), ('Sunday', 'Monday')
), g AS (
  SELECT m.symbol, m.week_period, m.pattern, m.win_rate, count(t.symbol) AS trades,
    avg(CASE WHEN t.profit_pct > 0 THEN 1.0 WHEN t.symbol IS NOT NULL THEN 0.0 END) AS realized
  FROM model m LEFT JOIN next_day n ON n.week_period = m.week_period
  LEFT JOIN t ON t.symbol = m.symbol AND t.pattern = m.pattern AND t.traded = n.traded GROUP BY ALL
)
SELECT symbol, week_period, pattern, win_rate AS model_win_rate, trades, realized AS realized_win_rate, realized - win_rate AS drift,
  (realized - win_rate) / NULLIF(sqrt(win_rate * (1 - win_rate) / NULLIF(trades, 0)), 0) AS z_score FROM g
"""

WALK_FORWARD_PATTERNS_SQL = CLOSE_RETURNS_SQL + """
, h AS (
  SELECT a.symbol, a.trade_date, a.week_period, a.pattern, a.next_return, count(b.next_return) AS cases,
    avg(CASE WHEN b.next_return > 0 THEN 1.0 WHEN b.next_return <= 0 THEN 0.0 END) AS win_rate, avg(b.next_return) AS avg_next_return
  FROM patterns a LEFT JOIN patterns b ON b.symbol = a.symbol AND b.week_period = a.week_period AND b.pattern = a.pattern
    AND b.trade_date < a.trade_date GROUP BY ALL
)
SELECT symbol, trade_date, week_period, pattern, cases, win_rate, avg_next_return, coalesce(win_rate > 0.55, false) AS should_trade,
  next_return, CASE WHEN win_rate > 0.55 THEN next_return > 0 END AS hit FROM h
"""

NEXT_ACTIONS_SQL = model._DECISIONS_SQL + f"""
, book AS ({positions.ACTIVE_POSITIONS_SQL}),
pairs AS (SELECT account, symbol FROM book UNION SELECT account, inst_id FROM ({market.DECODE_POSITIONS_SQL}) WHERE inst_id IS NOT NULL),
tick AS (SELECT * FROM ({market.DECODE_TICKERS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, arrival DESC) = 1),
cash AS (SELECT * FROM ({market.CASH_BALANCE_SQL}) QUALIFY row_number() OVER (PARTITION BY account ORDER BY arrival DESC) = 1),
gate AS (SELECT symbol, round(sum(funding_rate * 100), 4) AS cost FROM ({market.FUNDING_TABLE_SQL})
         WHERE funding_time BETWEEN {model._AS_OF_SQL} - INTERVAL 24 HOUR AND {model._AS_OF_SQL} GROUP BY symbol),
x AS (
  SELECT p.account, p.symbol, t.price, b.symbol IS NOT NULL AS held, CASE WHEN b.direction = 'long' THEN 1 ELSE -1 END AS side,
    b.entry_price AS entry, NULLIF(b.stop_loss, 0) AS stop, b.take_profit AS target,
    coalesce({model._AS_OF_SQL} - INTERVAL 24 HOUR > b.entry_time, false) AS late, split_part(p.symbol, '-', 1) || '-USD' AS msym
  FROM pairs p LEFT JOIN tick t USING (symbol) LEFT JOIN book b ON b.account = p.account AND b.symbol = p.symbol
), y AS (
  SELECT x.*, d.size, c.cash_balance, g.cost, {model._VOL_LOOKUP_SQL.format(s="msym", d="'Sunday'")} AS v,
    side * (x.price / NULLIF(entry, 0) - 1) AS gain
  FROM x LEFT JOIN decisions d ON d.symbol = x.msym AND d.decision_date = DATE '2024-03-31' AND d.should_trade AND d.size > 0
  LEFT JOIN cash c ON c.account = x.account LEFT JOIN gate g ON g.symbol = x.symbol
), z AS (
  SELECT *, {model._STOP_SQL.format(v="v", p="price", sign="-")} AS first_stop,
    entry * (1 + side * CASE WHEN gain > 0.03 THEN 0.01 WHEN gain > 0.02 THEN 0.005 WHEN gain > 0.01 THEN 0 END) AS level,
    CASE WHEN price IS NULL THEN 'no_price'
         WHEN held THEN CASE WHEN side * price <= side * stop THEN 'stop_loss'
                             WHEN target > 0 AND side * price >= side * target THEN 'take_profit' WHEN late THEN 'time_limit' END
         WHEN size IS NULL THEN 'unfavorable_conditions' WHEN cash_balance IS NULL THEN 'signal_generation_error'
         WHEN cost > 0.5 THEN 'high_funding_cost' END AS reason
  FROM y
), a AS (
  SELECT *, CASE WHEN price IS NULL OR NOT held AND reason IS NOT NULL THEN 'no_trade' WHEN NOT held THEN 'open_position'
    WHEN reason IS NOT NULL THEN 'close_position' WHEN level IS NOT NULL AND (stop IS NULL OR side * level > side * stop) THEN 'update_stops'
    ELSE 'hold_position' END AS action FROM z
)
SELECT account, symbol, price, action, reason,
  CASE action WHEN 'open_position' THEN first_stop WHEN 'update_stops' THEN level END AS stop_loss,
  CASE action WHEN 'open_position' THEN price * (1 + (price - first_stop) / price * 1.5) END AS take_profit,
  CASE action WHEN 'open_position' THEN size * cash_balance END AS trade_amount FROM a
"""

_CONTRACTS_SQL = f"""
SELECT symbol, value AS v FROM (
  SELECT e.instId AS symbol, {market._num("e.ctVal")} AS value, arrival FROM ({market._INSTRUMENTS_SQL} SELECT arrival, unnest(data) AS e FROM ok))
WHERE value > 0 QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY arrival DESC) = 1
"""

PORTFOLIO_RISK_SQL = f"""
WITH contracts AS ({_CONTRACTS_SQL}),
tick AS (SELECT * FROM ({market.DECODE_TICKERS_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, arrival DESC) = 1),
p AS (
  SELECT b.account, b.symbol, split_part(b.symbol, '-', 1) || '-USD' AS msym, CASE WHEN direction = 'short' THEN -1 ELSE 1 END *
    CASE WHEN b.symbol LIKE '%SWAP%' OR b.symbol LIKE '%FUTURES%' THEN size * coalesce(v, 1) * coalesce(price, entry_price) ELSE size END AS value
  FROM ({positions.ACTIVE_POSITIONS_SQL}) b LEFT JOIN contracts c ON c.symbol = b.symbol LEFT JOIN tick t ON t.symbol = b.symbol
), r AS (
  SELECT symbol, trade_date, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS ret
  FROM (SELECT DISTINCT symbol, trade_date, close FROM daily_bars)
  QUALIFY ret IS NOT NULL AND trade_date BETWEEN DATE '2023-04-02' AND DATE '2024-03-31'
), d AS (
  SELECT account, trade_date, sum(value * ret) AS profit, row_number() OVER (PARTITION BY account ORDER BY sum(value * ret)) AS place,
    count(*) OVER (PARTITION BY account) AS days FROM p JOIN r ON r.symbol = p.msym GROUP BY account, trade_date
), w AS (SELECT account, max(days) AS days, -max(profit) AS value_at_risk, -avg(profit) AS shortfall FROM d WHERE place <= ceil(days / 20) GROUP BY account)
SELECT p.account, count(*) AS positions, sum(abs(value)) AS gross_value,
  count(*) FILTER (WHERE msym NOT IN (SELECT symbol FROM r)) AS uncovered, coalesce(any_value(w.days), 0) AS days,
  any_value(value_at_risk) AS value_at_risk, any_value(shortfall) AS expected_shortfall
FROM p LEFT JOIN w ON w.account = p.account GROUP BY p.account
"""

EQUITY_RECONCILIATION_SQL = f"""
WITH contracts AS ({_CONTRACTS_SQL}),
e AS (
  SELECT account, CAST(received_at AS DATE) AS equity_date, received_at AS snapshot_at, total_eq AS equity FROM ({market.DECODE_BALANCES_SQL})
  WHERE total_eq IS NOT NULL QUALIFY row_number() OVER (PARTITION BY account, CAST(received_at AS DATE) ORDER BY arrival DESC) = 1
), s AS (SELECT *, lag(snapshot_at) OVER w AS since, equity - lag(equity) OVER w AS change FROM e WINDOW w AS (PARTITION BY account ORDER BY equity_date)),
t AS (
  SELECT h.account, exit_time, CASE WHEN h.symbol LIKE '%SWAP%' OR h.symbol LIKE '%FUTURES%' THEN profit_amount * coalesce(v, 1)
    WHEN entry_price = 0 THEN 0 ELSE profit_amount / entry_price END AS money
  FROM (SELECT DISTINCT * FROM trade_history) h LEFT JOIN contracts c ON c.symbol = h.symbol
), g AS (
  SELECT s.*, (SELECT count(*) FROM t WHERE t.account = s.account AND exit_time > since AND exit_time <= snapshot_at) AS n,
    (SELECT coalesce(sum(money), 0) FROM t WHERE t.account = s.account AND exit_time > since AND exit_time <= snapshot_at) AS m FROM s
)
SELECT account, equity_date, snapshot_at, equity, change, CASE WHEN since IS NOT NULL THEN n END AS trades,
  CASE WHEN since IS NOT NULL THEN m END AS realized, change - m AS unexplained FROM g
"""
