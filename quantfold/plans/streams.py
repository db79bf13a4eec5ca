"""Streaming jobs over landed response files.

Each job reads the landed table as a stream, processes everything that has
landed (``availableNow``), and returns the table it maintains.  ``folder``
holds the landed files; with the stored-table layout, where each table is
``<folder>/<name>.parquet`` (one file or a folder of part files), the stream
is restricted to that table.  Output and checkpoint folders default to fresh folders under the
session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import market as M
from quantfold.operators import patterns as P
from quantfold.plans import market, model
from quantfold.plans.common import AS_OF, table
from quantfold.plans.daily import daily
from quantfold.sources import responses as R
from quantfold.sources import store
from quantfold.streaming import trading as T
from quantfold.session import checkpoint_root, work_path
from quantfold.streaming import upserts as U


def _paths(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_path(spark, name)
    return target or f"{base}/table", checkpoint or f"{base}/_checkpoint"


def candle_upsert_stream(spark: SparkSession, folder: str, target: str | None = None,
                         checkpoint: str | None = None, rejects: str | None = None,
                         glob: str | None = "candle_responses.parquet") -> DataFrame:
    """Keep the one-minute candle table current from landed candle responses; returns the table."""
    target, checkpoint = _paths(spark, "candles", target, checkpoint)
    rejects = rejects or f"{target}_rejects"
    U.run_available(U.read_landed(spark, folder, "candle_responses", glob),
                    U.candle_handler(target, rejects), checkpoint)
    return spark.read.parquet(target).select(*M.CANDLE_COLUMNS)


def funding_upsert_stream(spark: SparkSession, folder: str, target: str | None = None,
                          checkpoint: str | None = None, rejects: str | None = None,
                          glob: str | None = "funding_responses.parquet") -> DataFrame:
    """Keep the funding-rate table current from landed funding responses; returns the table."""
    target, checkpoint = _paths(spark, "funding", target, checkpoint)
    rejects = rejects or f"{target}_rejects"
    U.run_available(U.read_landed(spark, folder, "funding_responses", glob),
                    U.funding_handler(target, rejects), checkpoint)
    return spark.read.parquet(target).select(*M.FUNDING_COLUMNS)


def funding_trend_stream(spark: SparkSession, folder: str, target: str | None = None,
                         checkpoint: str | None = None, daily_target: str | None = None,
                         glob: str | None = "funding_responses.parquet") -> DataFrame:
    """Keep daily funding statistics per swap current from landed funding responses."""
    target, checkpoint = _paths(spark, "funding_daily", target, checkpoint)
    daily_target = daily_target or f"{target}_daily"
    U.run_available(U.read_landed(spark, folder, "funding_responses", glob),
                    U.funding_handler(target, None, daily_target), checkpoint)
    return spark.read.parquet(daily_target).select("symbol", "day", "avg_rate", "min_rate", "max_rate", "periods")


def tick_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                glob: str | None = "market_responses.parquet") -> DataFrame:
    """Keep the price-tick table current from landed ticker responses; returns the table."""
    target, checkpoint = _paths(spark, "ticks", target, checkpoint)
    U.run_available(U.read_landed(spark, folder, "market_responses", glob), U.tick_handler(target), checkpoint)
    return spark.read.parquet(target).select("arrival", "symbol", "ts", "price", "received_at")


def position_inputs(spark: SparkSession, folder: str, ticks: DataFrame) -> DataFrame:
    """Per-tick inputs of the trading loop: the day's signal and the funding cost.

    Signals come from the daily bars and the stored pattern model, funding
    costs from the funding table.  Both are computed once, not per micro-batch.
    """
    checkpoint_root(spark)
    signals = model.trade_signals(spark, folder).checkpoint()
    steps = T.funding_cost_steps(market.funding(spark, folder)).checkpoint()
    return T.tick_inputs(ticks, signals, steps)


def position_events(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                    glob: str | None = "market_responses.parquet", files_per_batch: int | None = None,
                    lateness: str = T.LATENESS, rejects: str | None = None) -> DataFrame:
    """Replay the trading loop over ticker responses read as a stream; returns the event table.

    All files that have landed are one batch, replayed in the order of their
    ticks' times whatever the order of the files.  With ``files_per_batch`` a
    backlog is taken in parts, oldest file first, and its files may lie at most
    ``lateness`` out of order.  An instrument's open position and its unsettled
    ticks are carried over in state.  Ticks that land too late to be replayed
    go to the ``rejects`` table.  Each instrument's events go to the accounts
    whose position snapshots list it.  The table at ``target`` holds settled
    events; those of the last ``lateness``, which late ticks could still change,
    are added to the result only.
    """
    target, checkpoint = _paths(spark, "position_events", target, checkpoint)
    rejects = rejects or f"{target}_rejects"
    stream = U.read_landed(spark, folder, "market_responses", glob, files_per_batch)
    ticks = R.ticker_versions(R.endpoint(stream, "ticker")).filter(F.col("ts").isNotNull())
    events = T.position_events(position_inputs(spark, folder, ticks), lateness)
    book = (R.decode_positions(table(spark, folder, "account_responses")).filter(F.col("inst_id").isNotNull())
            .select("account", F.col("inst_id").alias("symbol")).distinct().checkpoint())

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.withColumn("day", F.to_date("ts")).persist()
        late = F.col("event") == T.LATE
        store.keyed_merge(batch.where(~late).join(book, "symbol"), target, ["account", "symbol", "arrival", "event"],
                          partition_by=["day"])
        store.keyed_merge(batch.where(late).select("symbol", "ts", "arrival", "price", "reason", "day"), rejects,
                          ["symbol", "arrival"], partition_by=["day"])
        batch.unpersist()

    stores = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(stores)
    spark.conf.set(stores, T.STATE_STORE)  # a stream takes the setting it starts with
    try:
        query = (events.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(stores, before)
    query.awaitTermination()
    cols = ["account", "symbol", "ts", "arrival", "event", "price", "stop", "target", "size", "reason"]
    recent = T.unsettled_events(spark, checkpoint).join(book, "symbol").select(*cols)
    written = store.read_if_exists(spark, target)
    return recent if written is None else written.select(*cols).unionByName(recent)


def model_refresh_stream(spark: SparkSession, folder: str, target: str | None = None,
                         checkpoint: str | None = None, glob: str | None = "daily_bars.parquet",
                         processing_time: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekday-pattern model current from daily bars read as a stream.

    The model starts as the newest stored snapshot cell per (symbol, weekday,
    pattern) with English labels.  Every micro-batch adds its bars to the
    statistics kept beside the model, by symbol and year, and renews the cells of
    its symbols, stamped with the as-of refresh time; no symbol's history is read again.  With ``processing_time`` (e.g. "8 hours") the
    query keeps running on that schedule; by default it processes what has
    landed and stops.
    """
    target, checkpoint = _paths(spark, "pattern_model", target, checkpoint)
    if store.read_if_exists(spark, target) is None:
        seed = P.newest_cells(table(spark, folder, "pattern_snapshots")).select(*P.MODEL_COLUMNS)
        store.overwrite_table(seed, target)
    if store.read_if_exists(spark, f"{target}_start") is None:
        store.overwrite_table(spark.read.parquet(target), f"{target}_start")
    stream = U.read_landed(spark, folder, "daily_bars", glob, files_per_batch)
    handler = U.model_refresh_handler(target, AS_OF)
    if processing_time:
        (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(processingTime=processing_time).start())
    else:
        U.run_available(stream, handler, checkpoint)
    return spark.read.parquet(target).select(*P.MODEL_COLUMNS)


def trade_triggered_refresh(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                            glob: str | None = "trade_history.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Refresh the weekday-pattern model whenever an instrument's trade closes reach five within an hour.

    Closed trades are read as a stream.  The model starts as the newest stored
    snapshot cells; a due close renews its symbol's cells from the daily bars
    before that day.  The order in which trades land, and how they are split into
    files, changes nothing.  A ``target`` belongs to one ``checkpoint``.
    """
    target, checkpoint = _paths(spark, "triggered_model", target, checkpoint)
    if store.read_if_exists(spark, target) is None:
        store.overwrite_table(U.model_rows(P.newest_cells(table(spark, folder, "pattern_snapshots")), "stored"), target)
    handler = U.trade_refresh_handler(target, daily(spark, folder))
    U.run_available(U.read_landed(spark, folder, "trade_history", glob, files_per_batch), handler, checkpoint)
    return spark.read.parquet(target).select(*P.MODEL_COLUMNS, "source")
