"""Jobs over the weekday-pattern model: refresh, freshness, lookups, screens,
entry decisions, sizes, stops and full trade signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import bars as B
from quantfold.operators import patterns as P
from quantfold.operators.positions import distinct_positions
from quantfold.operators import reports as RP
from quantfold.operators import signals as SG
from quantfold.plans.common import AS_OF, table
from quantfold.plans.daily import daily
from quantfold.session import checkpoint_root, work_path
from quantfold.sources import store


def pattern_model_refresh(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Recompute the statistics of every daily-bar symbol and merge them into the stored model.

    The stored model starts as the newest snapshot row per cell with English
    labels; computed cells replace or add, stamped with the refresh time.
    The merged model is written to ``target``.
    """
    stored = P.newest_cells(table(spark, location, "pattern_snapshots"))
    computed = P.pattern_stats(daily(spark, location))
    merged = P.refresh_model(stored, computed, AS_OF)
    return store.overwrite_table(merged, target or work_path(spark, "pattern_model")).select(*P.MODEL_COLUMNS)


def scheduled_model_refresh(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Refresh the stored model where it is due; returns the whole model with each cell's source.

    The table at ``target`` starts as the newest snapshot cells.  It is
    partitioned by symbol, so only due symbols are rewritten, and a second run
    at the same time finds none.
    """
    target = target or work_path(spark, "scheduled_model")
    stored = store.read_if_exists(spark, target)
    if stored is None:
        first = P.newest_cells(table(spark, location, "pattern_snapshots")).select(*P.MODEL_COLUMNS)
        first = first.withColumns({c: F.col(c).cast("double") for c in P.STAT_COLUMNS[1:]})
        stored = store.overwrite_table(first, target, ["symbol"])
    cells = P.due_cells(stored.select(*P.MODEL_COLUMNS), daily(spark, location), table(spark, location, "trade_history"), AS_OF)
    # Computed from the table before it changes, and read again after.
    checkpoint_root(spark)
    cells = cells.checkpoint()
    model = store.keyed_merge(cells.select(*P.MODEL_COLUMNS), target, P.CELL, partition_by=["symbol"])
    return (model.join(cells.select(*P.CELL, "source"), P.CELL, "left")
            .select(*P.MODEL_COLUMNS, F.coalesce("source", F.lit("stored")).alias("source")))


def model_refresh_due(spark: SparkSession, location: str) -> DataFrame:
    """Symbols whose stored model is due: older than the refresh interval, or with no fresh cell."""
    return P.symbols_due(table(spark, location, "pattern_snapshots"),
                         daily(spark, location).select("symbol").distinct(), AS_OF)


def pattern_stats_from_trades(spark: SparkSession, location: str) -> DataFrame:
    """Weekday-pattern statistics rebuilt from trades closed in the last 90 days."""
    return P.pattern_stats_from_trades(table(spark, location, "trade_history"), AS_OF, 90)


def fresh_pattern_stats(spark: SparkSession, location: str) -> DataFrame:
    """Stored pattern statistics written within the last day, as stored."""
    return P.fresh_pattern_stats(table(spark, location, "pattern_snapshots"), AS_OF)


def model(spark: SparkSession, location: str) -> DataFrame:
    """The trading model: newest fresh cell per symbol, weekday and pattern, rates as fractions."""
    return P.model_lookup(table(spark, location, "pattern_snapshots"), AS_OF)


def pattern_model_lookup(spark: SparkSession, location: str) -> DataFrame:
    """The trading model: newest fresh cell per symbol, weekday and pattern, rates as fractions."""
    return model(spark, location)


def weekday_volatility(spark: SparkSession, location: str) -> DataFrame:
    """Largest mean absolute move among each weekday's cells, per symbol."""
    return P.weekday_volatility(model(spark, location))


def model_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Number of cells, weekdays covered and readiness of each symbol's fresh model."""
    return P.model_coverage(model(spark, location))


def pattern_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    """Cells with a next-day win rate above 55 percent and their share, per symbol."""
    return P.pattern_effectiveness(model(spark, location))


def kelly_screen(spark: SparkSession, location: str) -> DataFrame:
    """Kelly fraction and tradeable flag of every model cell by the screening formula."""
    return P.kelly_screen(model(spark, location))


def expected_profit(spark: SparkSession, location: str) -> DataFrame:
    """Stake and expected profit of each tradeable cell for a 10,000 balance."""
    m = model(spark, location)
    return P.expected_profit(P.kelly_screen(m), m, 10000.0)


def model_with_defaults(spark: SparkSession, location: str) -> DataFrame:
    """The model for every daily-bar symbol; symbols without fresh statistics take the default model."""
    symbols = table(spark, location, "daily_bars").select("symbol")
    return P.model_with_defaults(symbols, model(spark, location))


def kelly_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Position size of every model cell at the low, medium and high risk levels."""
    return P.kelly_sizes(model_with_defaults(spark, location))


def refresh_due(spark: SparkSession, location: str) -> DataFrame:
    """For each trade close, the closes of its symbol in the trailing hour and whether a refresh is due."""
    return RP.refresh_due(table(spark, location, "trade_history"))


def entry_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Daily entry decision per symbol from yesterday's weekday and the two-close shape."""
    return SG.entry_decisions(B.price_shapes(daily(spark, location)), model_with_defaults(spark, location))


def same_day_entry_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Older entry rule: the decision day's weekday, the four-close shape and two denied cells."""
    return SG.same_day_entry_decisions(B.price_shapes(daily(spark, location)), model_with_defaults(spark, location))


def volatility(spark: SparkSession, location: str) -> DataFrame:
    """Weekday volatility of every known model symbol (fresh, else the default set)."""
    known = (table(spark, location, "daily_bars").select("symbol")
             .unionByName(table(spark, location, "pattern_snapshots").select("symbol")))
    return SG.volatility_table(weekday_volatility(spark, location), known)


def stop_levels(spark: SparkSession, location: str) -> DataFrame:
    """Initial stop of each stored position from its entry weekday's volatility."""
    positions = distinct_positions(table(spark, location, "open_positions"))
    return SG.stop_levels(positions, volatility(spark, location))


def trade_signals(spark: SparkSession, location: str) -> DataFrame:
    """Full daily signal: decision, stop, target, amount and quantity for a 10,000 balance."""
    bars = daily(spark, location)
    decisions = SG.entry_decisions(B.price_shapes(bars), model_with_defaults(spark, location))
    return SG.trade_signals(decisions, bars, volatility(spark, location), 10000.0)


# DuckDB SQL stating what the model jobs return, over views named after the stored tables.
# Recoding of the stored labels to English (the second vocabulary the store holds).
_WEEKDAY_SQL = ("CASE {c} WHEN '周一' THEN 'Monday' WHEN '周二' THEN 'Tuesday' WHEN '周三' THEN 'Wednesday' "
                "WHEN '周四' THEN 'Thursday' WHEN '周五' THEN 'Friday' WHEN '周六' THEN 'Saturday' "
                "WHEN '周日' THEN 'Sunday' ELSE {c} END")
_PATTERN_SQL = ("CASE {c} WHEN '连续上涨' THEN 'continuous_rise' WHEN '连续下跌' THEN 'continuous_fall' "
                "WHEN '先涨后跌' THEN 'rise_then_fall' WHEN '先跌后涨' THEN 'fall_then_rise' ELSE {c} END")
_AS_OF_SQL = "TIMESTAMP '2024-03-31 00:00:00'"

FRESH_PATTERN_STATS_SQL = f"""
SELECT * FROM pattern_snapshots WHERE updated_at BETWEEN {_AS_OF_SQL} - INTERVAL 1 DAY AND {_AS_OF_SQL}
"""

_MODEL_SQL = f"""
WITH fresh AS (
  SELECT symbol, {_WEEKDAY_SQL.format(c="week_period")} AS week_period, {_PATTERN_SQL.format(c="pattern")} AS pattern,
         cases, next_day_win_rate, avg_next_return, avg_movement, updated_at
  FROM pattern_snapshots WHERE updated_at BETWEEN {_AS_OF_SQL} - INTERVAL 1 DAY AND {_AS_OF_SQL}
), model AS (
  SELECT symbol, week_period, pattern, CAST(next_day_win_rate AS DOUBLE) / 100 AS win_rate,
         CAST(avg_next_return AS DOUBLE) / 100 AS return_rate, CAST(avg_movement AS DOUBLE) / 100 AS movement, cases
  FROM fresh
  QUALIFY row_number() OVER (PARTITION BY symbol, week_period, pattern ORDER BY updated_at DESC, cases DESC) = 1
), symbols AS (SELECT DISTINCT symbol FROM daily_bars),
defaults(week_period, pattern, win_rate, return_rate) AS (VALUES
  ('Sunday', 'rise_then_fall', 0.6125, 0.0064), ('Sunday', 'continuous_fall', 0.6036, 0.0097),
  ('Sunday', 'fall_then_rise', 0.4338, -0.0050), ('Friday', 'continuous_rise', 0.5669, 0.0083),
  ('Friday', 'rise_then_fall', 0.5868, 0.0030), ('Saturday', 'continuous_rise', 0.4424, -0.0060)),
full_model AS (
  SELECT m.symbol, week_period, pattern, win_rate, return_rate, 'fresh' AS source
  FROM model m JOIN symbols s ON s.symbol = m.symbol
  UNION ALL
  SELECT s.symbol, d.week_period, d.pattern, CAST(d.win_rate AS DOUBLE), CAST(d.return_rate AS DOUBLE), 'default'
  FROM symbols s CROSS JOIN defaults d WHERE s.symbol NOT IN (SELECT symbol FROM model)
), vol AS (
  SELECT symbol, week_period, max(movement) AS volatility FROM model GROUP BY ALL
  UNION ALL
  SELECT k.symbol, d.week_period, d.volatility
  FROM (SELECT symbol FROM daily_bars UNION SELECT symbol FROM pattern_snapshots) k
  CROSS JOIN (VALUES ('Monday', 0.0299), ('Wednesday', 0.0295), ('Saturday', 0.0152)) d(week_period, volatility)
  WHERE k.symbol NOT IN (SELECT symbol FROM model)
), vol_symbols AS (SELECT DISTINCT symbol FROM vol)
"""

PATTERN_MODEL_LOOKUP_SQL = _MODEL_SQL + "SELECT * FROM model"

WEEKDAY_VOLATILITY_SQL = _MODEL_SQL + "SELECT symbol, week_period, max(movement) AS volatility FROM model GROUP BY ALL"

MODEL_COVERAGE_SQL = _MODEL_SQL + """
SELECT symbol, count(*) AS cells, list_sort(list_distinct(list(week_period))) AS weekdays, count(*) > 0 AS ready
FROM model GROUP BY symbol
"""

PATTERN_EFFECTIVENESS_SQL = _MODEL_SQL + """
SELECT symbol, count(*) AS total_cells, count(*) FILTER (WHERE win_rate * 100 > 55) AS effective_cells,
       count(*) FILTER (WHERE win_rate * 100 > 55) / count(*) AS effective_share
FROM model GROUP BY symbol
"""

_KELLY_SQL = _MODEL_SQL + """
, k AS (
  SELECT *, win_rate * 100 AS w, return_rate * 100 AS r, movement * 100 / 2 AS loss FROM model
), k2 AS (
  SELECT *, abs((CASE WHEN r > 0 THEN r ELSE loss END) / NULLIF(loss, 0)) AS b FROM k
), screen AS (
  SELECT symbol, week_period, pattern,
    CASE WHEN loss = 0 THEN 0.0 ELSE least(greatest((b * (w / 100) - (1 - w / 100)) / NULLIF(b, 0), 0.0), 0.25) END
      AS kelly,
    return_rate, w
  FROM k2
)
"""

KELLY_SCREEN_SQL = _KELLY_SQL + """
SELECT symbol, week_period, pattern, kelly, w > 55 AND kelly > 0.01 AS tradeable FROM screen
"""

EXPECTED_PROFIT_SQL = _KELLY_SQL + """
SELECT symbol, week_period, pattern, 10000 * kelly AS stake,
       CASE WHEN return_rate > 0 THEN 10000 * kelly * return_rate END AS expected_profit,
       CASE WHEN return_rate > 0 THEN 10000 * kelly * return_rate END / 10000 * 100 AS profit_pct_of_balance
FROM screen WHERE w > 55 AND kelly > 0.01
"""

MODEL_WITH_DEFAULTS_SQL = _MODEL_SQL + "SELECT * FROM full_model"

_SIZE_SQL = ("least(CASE WHEN return_rate > 0 THEN greatest(0.0, win_rate - (1 - win_rate) / (return_rate / 0.01)) "
             "ELSE 0.0 END * {m}, 0.5)")

KELLY_SIZES_SQL = _MODEL_SQL + f"""
SELECT symbol, week_period, pattern, risk_level, {_SIZE_SQL.format(m="m")} AS size
FROM full_model CROSS JOIN (VALUES ('low', 0.1), ('medium', 0.25), ('high', 0.5)) l(risk_level, m)
"""

_DECISIONS_SQL = _MODEL_SQL + f"""
, bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars),
c AS (
  SELECT symbol, trade_date, close, lag(close, 3) OVER w AS p0, lag(close, 2) OVER w AS p1,
         lag(close, 1) OVER w AS p2, close AS p3
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), shapes AS (
  SELECT symbol, trade_date, close,
    CASE WHEN p2 IS NULL THEN 'insufficient_data' WHEN p3 > p2 THEN 'continuous_rise' ELSE 'continuous_fall' END
      AS shape_2,
    CASE WHEN p0 IS NULL THEN 'insufficient_data'
         WHEN p1 > p0 AND p3 > p2 THEN 'continuous_rise' WHEN NOT p1 > p0 AND NOT p3 > p2 THEN 'continuous_fall'
         WHEN p1 > p0 THEN 'rise_then_fall' ELSE 'fall_then_rise' END AS shape_4
  FROM c
), decisions AS (
  SELECT s.symbol, CAST(s.trade_date + INTERVAL 1 DAY AS DATE) AS decision_date, dayname(s.trade_date) AS week_period,
    s.shape_2 AS shape, coalesce(m.win_rate > 0.55, false) AS should_trade,
    CASE WHEN m.win_rate > 0.55 THEN 'long' ELSE 'none' END AS direction,
    CASE WHEN m.win_rate > 0.55 THEN {_SIZE_SQL.format(m="0.1")} ELSE 0.0 END AS size, s.close AS price
  FROM shapes s LEFT JOIN full_model m
    ON m.symbol = s.symbol AND m.week_period = dayname(s.trade_date) AND m.pattern = s.shape_2
), old_decisions AS (
  SELECT s.symbol, CAST(s.trade_date + INTERVAL 1 DAY AS DATE) AS decision_date,
    dayname(s.trade_date + INTERVAL 1 DAY) AS week_period, s.shape_4 AS shape,
    coalesce(m.win_rate > 0.55, false) AS should_trade,
    CASE WHEN m.win_rate > 0.55 THEN 'long' ELSE 'none' END AS direction,
    CASE WHEN m.win_rate > 0.55 THEN {_SIZE_SQL.format(m="0.1")} ELSE 0.0 END AS size
  FROM shapes s LEFT JOIN (
    SELECT * FROM full_model
    WHERE NOT ((week_period = 'Saturday' AND pattern = 'continuous_rise')
               OR (week_period = 'Sunday' AND pattern = 'fall_then_rise'))) m
    ON m.symbol = s.symbol AND m.week_period = dayname(s.trade_date + INTERVAL 1 DAY) AND m.pattern = s.shape_4
)
"""

ENTRY_DECISIONS_SQL = _DECISIONS_SQL + "SELECT * EXCLUDE (price) FROM decisions"

SAME_DAY_ENTRY_DECISIONS_SQL = _DECISIONS_SQL + "SELECT * FROM old_decisions"

# Volatility of (model symbol, weekday): fresh, else defaults for known symbols, else 0.02 if the
# symbol has any volatility; NULL when the symbol is unknown.
_VOL_LOOKUP_SQL = """
CASE WHEN {s} IN (SELECT symbol FROM vol_symbols) THEN
  coalesce((SELECT v.volatility FROM vol v WHERE v.symbol = {s} AND v.week_period = {d}), 0.02) END
"""

_STOP_SQL = ("CASE WHEN {v} IS NULL THEN {p} * (1 {sign} 0.02) ELSE {p} * (1 {sign} {v} * "
             "CASE WHEN {v} > 0.025 THEN 1.5 WHEN {v} < 0.02 THEN 2.0 ELSE 1.8 END) END")

STOP_LEVELS_SQL = _MODEL_SQL + f"""
, pos AS (
  SELECT DISTINCT ON (account, symbol, entry_time) account, symbol, entry_time, direction,
         CAST(entry_price AS DOUBLE) AS price, split_part(symbol, '-', 1) || '-USD' AS msym,
         dayname(entry_time) AS wd
  FROM open_positions
), pv AS (SELECT *, {_VOL_LOOKUP_SQL.format(s="msym", d="wd")} AS volatility FROM pos)
SELECT account, symbol, entry_time, direction, volatility,
  CASE WHEN direction = 'long' THEN {_STOP_SQL.format(v="volatility", p="price", sign="-")}
       ELSE {_STOP_SQL.format(v="volatility", p="price", sign="+")} END AS stop_level
FROM pv
"""

TRADE_SIGNALS_SQL = _DECISIONS_SQL + f"""
, d AS (
  SELECT *, should_trade AND size > 0 AS accepted, split_part(symbol, '-', 1) || '-USD' AS msym,
         dayname(decision_date) AS wd FROM decisions
), dv AS (SELECT *, {_VOL_LOOKUP_SQL.format(s="msym", d="wd")} AS v FROM d),
st AS (SELECT *, {_STOP_SQL.format(v="v", p="price", sign="-")} AS stop FROM dv)
SELECT symbol, decision_date, accepted, CASE WHEN accepted THEN NULL ELSE 'unfavorable_conditions' END AS reason,
  price, CASE WHEN accepted THEN stop END AS stop_loss,
  CASE WHEN accepted THEN price * (1 + (price - stop) / price * 1.5) END AS take_profit,
  CASE WHEN accepted THEN 10000 * size END AS trade_amount,
  CASE WHEN accepted THEN 10000 * size / price END AS quantity
FROM st
"""

PATTERN_STATS_FROM_TRADES_SQL = f"""
SELECT symbol, {_WEEKDAY_SQL.format(c="day_of_week")} AS week_period,
  {_PATTERN_SQL.format(c="pattern_type")} AS pattern, count(*) AS cases,
  round(avg(profit_pct) * 100, 4) AS avg_next_return,
  round(avg(CASE WHEN profit_pct > 0 THEN 1.0 ELSE 0.0 END) * 100, 4) AS next_day_win_rate,
  round(avg(abs(exit_price - entry_price) / entry_price) * 100, 4) AS avg_current_return,
  round(avg(abs(exit_price - entry_price) / entry_price) * 100, 4) AS avg_movement
FROM trade_history
WHERE exit_time > {_AS_OF_SQL} - INTERVAL 90 DAY AND exit_time <= {_AS_OF_SQL} AND pattern_type IS NOT NULL
GROUP BY ALL
"""

PATTERN_MODEL_REFRESH_SQL = f"""
WITH stored AS (
  SELECT symbol, {_WEEKDAY_SQL.format(c="week_period")} AS week_period, {_PATTERN_SQL.format(c="pattern")} AS pattern,
         cases, avg_next_return, next_day_win_rate, avg_current_return, avg_movement, updated_at
  FROM pattern_snapshots
  QUALIFY row_number() OVER (PARTITION BY symbol, {_WEEKDAY_SQL.format(c="week_period")},
                             {_PATTERN_SQL.format(c="pattern")} ORDER BY updated_at DESC, cases DESC) = 1
), bars AS (SELECT DISTINCT symbol, trade_date, close FROM daily_bars),
r AS (SELECT symbol, trade_date, close / NULLIF(lag(close) OVER w, 0) - 1 AS cr
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
a AS (SELECT symbol, trade_date, cr, lag(cr) OVER w AS pr, lead(cr) OVER w AS nr
      FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
computed AS (
  SELECT symbol, dayname(trade_date) AS week_period,
    CASE WHEN pr > 0 AND cr > 0 THEN 'continuous_rise' WHEN pr < 0 AND cr < 0 THEN 'continuous_fall'
         WHEN pr < 0 AND cr > 0 THEN 'fall_then_rise' ELSE 'rise_then_fall' END AS pattern,
    count(*) AS cases, CAST(round(avg(nr) * 100, 2) AS DECIMAL(8,4)) AS avg_next_return,
    CAST(round(avg(CASE WHEN nr > 0 THEN 1.0 ELSE 0.0 END) * 100, 2) AS DECIMAL(8,4)) AS next_day_win_rate,
    CAST(round(avg(cr) * 100, 2) AS DECIMAL(8,4)) AS avg_current_return,
    CAST(round(avg(abs(cr)) * 100, 2) AS DECIMAL(8,4)) AS avg_movement, {_AS_OF_SQL} AS updated_at
  FROM a WHERE pr IS NOT NULL AND cr IS NOT NULL AND nr IS NOT NULL GROUP BY ALL
)
SELECT * FROM computed
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM computed c WHERE c.symbol = s.symbol AND c.week_period = s.week_period AND c.pattern = s.pattern)
"""

REFRESH_DUE_SQL = """
WITH t AS (SELECT DISTINCT symbol, exit_time FROM trade_history)
SELECT symbol, exit_time, n AS recent_closes, n >= 5 AS due FROM (
  SELECT t.symbol, t.exit_time,
    (SELECT count(*) FROM trade_history h WHERE h.symbol = t.symbol
       AND h.exit_time BETWEEN t.exit_time - INTERVAL 1 HOUR AND t.exit_time) AS n
  FROM t)
"""

MODEL_REFRESH_DUE_SQL = f"""
WITH last AS (SELECT symbol, max(updated_at) AS last_refresh FROM pattern_snapshots
              WHERE updated_at <= {_AS_OF_SQL} GROUP BY symbol)
SELECT s.symbol, l.last_refresh,
  l.last_refresh IS NULL OR l.last_refresh < {_AS_OF_SQL} - INTERVAL 8 HOUR
    OR l.last_refresh < {_AS_OF_SQL} - INTERVAL 1 DAY AS due
FROM (SELECT DISTINCT symbol FROM daily_bars) s LEFT JOIN last l USING (symbol)
"""

# Every due close renews its symbol's cells from the bars before its day; the latest write of a cell stays.
TRADE_TRIGGERED_REFRESH_SQL = PATTERN_MODEL_REFRESH_SQL.split("computed AS")[0] + f"""
due AS (SELECT split_part(symbol, '-', 1) || '-USD' AS symbol, exit_time AS at FROM ({REFRESH_DUE_SQL}) WHERE due),
dated AS (SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date FROM a),
renewed AS (
  SELECT d.symbol, dayname(trade_date) AS week_period,
    CASE WHEN pr > 0 AND cr > 0 THEN 'continuous_rise' WHEN pr < 0 AND cr < 0 THEN 'continuous_fall'
         WHEN pr < 0 AND cr > 0 THEN 'fall_then_rise' ELSE 'rise_then_fall' END AS pattern,
    count(*) AS cases, round(avg(nr) * 100, 2) AS avg_next_return,
    round(avg(CASE WHEN nr > 0 THEN 1.0 ELSE 0.0 END) * 100, 2) AS next_day_win_rate,
    round(avg(cr) * 100, 2) AS avg_current_return, round(avg(abs(cr)) * 100, 2) AS avg_movement, d.at AS updated_at
  FROM (SELECT DISTINCT * FROM due) d JOIN dated b ON b.symbol = d.symbol AND b.next_date < CAST(d.at AS DATE)
  WHERE pr IS NOT NULL AND cr IS NOT NULL AND nr IS NOT NULL GROUP BY ALL
)
SELECT * FROM (SELECT *, 'trades' AS source FROM renewed UNION ALL SELECT *, 'stored' FROM stored)
QUALIFY row_number() OVER (PARTITION BY symbol, week_period, pattern ORDER BY updated_at DESC, source DESC) = 1
"""
