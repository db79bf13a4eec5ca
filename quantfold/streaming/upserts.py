"""Streaming upserts: landed responses in, keyed tables out.

Each job reads a folder of landed response files as a stream with the
declared schema, decodes every micro-batch with the same functions the
batch jobs use, and merges it into a Parquet table with a keyed merge in
``foreachBatch``.  The merge keeps the version of greatest ``arrival`` per
key, so any split into micro-batches, a restart from the checkpoint or a
replayed batch all leave the same table.  Unusable responses are merged
into a quarantine table keyed by (source, arrival).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.operators import market as M
from quantfold.operators import patterns as P
from quantfold.operators import reports as RP
from quantfold.operators.bars import distinct_bars
from quantfold.sources import responses as R
from quantfold.sources import store
from quantfold.sources.schemas import TABLES


def read_landed(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the landed files of table ``name`` in ``folder`` (declared schema, never inferred).

    ``glob`` restricts it to matching names; each may be a file or a folder of part files.
    """
    r = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landed_path(folder, glob))


def landed_path(folder: str, glob: str | None) -> str:
    """The path of landed files, always a pattern where ``glob`` is given: a stream accepts a plain path
    only for a folder, a pattern for files and folders alike."""
    if not glob:
        return folder
    return f"{folder.rstrip('/')}/{glob if any(c in glob for c in '*?[{') else f'{glob[:-1]}[{glob[-1]}]'}"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything landed so far in micro-batches, then stop (resumes from ``checkpoint``)."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()


def _quarantine(landed: DataFrame, source: str, rejects_path: str | None) -> None:
    """Merge the batch's unusable responses into the quarantine table.

    This reads the bodies a second time, for their code and message only.  Parsed bodies are many times
    the size of the files they come from, so they are not kept between the two steps.
    """
    if rejects_path is None:
        return
    # A response's landing day never changes, so it partitions the quarantine: a batch rewrites only
    # the days it landed on.
    bad = R.response_rejects({source: landed}).withColumn("day", F.to_date("received_at"))
    store.keyed_merge(bad, rejects_path, ["source", "arrival"], partition_by=["day"])


def candle_handler(target: str, rejects_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: newest version per (symbol, minute), merged into ``target`` by day."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        landed = R.spread(batch)
        versions = R.candle_versions(landed).filter(F.col("ts").isNotNull()).select(*M.CANDLE_COLUMNS, F.to_date("ts").alias("day"))
        store.keyed_merge(versions, target, ["symbol", "ts"], version="arrival", partition_by=["day"])
        _quarantine(landed, "candle_responses", rejects_path)
    return run


def funding_handler(target: str, rejects_path: str | None = None,
                    daily_target: str | None = None) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: newest version per (symbol, funding_time), merged by month.

    Funding comes every eight hours, so a month is a small partition.  With
    ``daily_target``, the daily statistics of every (symbol, day) the batch
    touched are recomputed from the merged table and replace the old ones,
    so a revised rate counts only in its latest version.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        landed = R.spread(batch)
        rows = M.funding_table(R.funding_versions(landed)).withColumn("month", _month("funding_time")).persist()
        merged = store.keyed_merge(rows, target, ["symbol", "funding_time"], version="arrival",
                                   partition_by=["month"])
        if daily_target is not None:
            touched = rows.select("symbol", "month", F.to_date("funding_time").alias("day")).distinct()
            current = (merged.withColumn("day", F.to_date("funding_time"))
                       .join(touched, ["symbol", "month", "day"], "left_semi"))
            stats = M.daily_funding_stats(current).withColumn("month", _month("day"))
            store.keyed_merge(stats, daily_target, ["symbol", "day"], partition_by=["month"])
        rows.unpersist()
        _quarantine(landed, "funding_responses", rejects_path)
    return run


def _month(col: str) -> F.Column:
    return F.trunc(F.to_date(col), "month")


def tick_handler(target: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: ticker responses to ticks, one row per arrival whatever batch repeats land in."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        ticks = R.ticker_versions(R.endpoint(batch, "ticker")).withColumn("day", F.to_date("ts"))
        store.keyed_merge(ticks, target, ["arrival"], version="arrival", partition_by=["day"])
    return run


def model_refresh_handler(target: str, as_of: datetime) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: bring the weekday-pattern model at ``target`` up to date with new or revised bars.

    Closes are kept by year, with mergeable statistics of every symbol's year.
    A batch reads and summarises only the years its bars fall in; the cells of
    its symbols are then summed over their years' summaries.  A later bar of
    the same day replaces the earlier one.  Cells that no bar supports keep
    what the model started with, stored at ``<target>_start``.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        bars = (distinct_bars(batch.filter(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()))
                .select("symbol", "trade_date", "close", F.year("trade_date").alias("year")))
        closes = store.keyed_merge(bars, f"{target}_closes", ["symbol", "trade_date"], partition_by=["year"])
        touched = bars.select("symbol", "year").distinct().persist()
        changed = store.touched_partitions(closes, touched, ["year"]).join(touched, ["symbol", "year"], "left_semi")
        years = store.keyed_merge(P.year_summaries(changed), f"{target}_years", ["symbol", "year"], partition_by=["year"])
        symbols = touched.select("symbol").distinct()
        start = spark.read.parquet(f"{target}_start").join(symbols, "symbol", "left_semi")
        stats = P.stats_from_years(years.join(symbols, "symbol", "left_semi"))
        store.keyed_merge(P.refresh_model(start, stats, as_of), target, ["symbol"])
        touched.unpersist()
    return run


def model_rows(cells: DataFrame, source: str) -> DataFrame:
    """Cells as a model kept by version: the later write wins, and at the same moment one caused by trades."""
    values = [F.col(c).cast("double").alias(c) for c in P.STAT_COLUMNS[1:]]
    version = F.unix_micros("updated_at") * 2 + int(source == "trades")
    return cells.select(*P.CELL, "cases", *values, "updated_at", F.lit(source).alias("source"), version.alias("version"))


def trade_refresh_handler(target: str, bars: DataFrame) -> Callable[[DataFrame, int], None]:
    """Micro-batch step: renew the weekday-pattern model of symbols whose trade closes reach five within an hour.

    Closes are counted at ``<target>_closes`` per instrument, moment and
    micro-batch, so a batch that runs again counts once.  A batch reads back
    only its own days and the days beside them; there a late trade can also
    make closes due that landed before it.  A symbol's latest due close decides,
    since its statistics hold every cell that an earlier one gives.
    """
    def run(batch: DataFrame, epoch_id: int) -> None:
        closes = (batch.groupBy("symbol", "exit_time").agg(F.count("*").alias("closes"))
                  .withColumns({"batch": F.lit(epoch_id).cast("bigint"), "day": F.to_date("exit_time")}).persist())
        kept = store.keyed_merge(closes, f"{target}_closes", ["symbol", "exit_time", "batch"], partition_by=["day"])
        near = closes.select("symbol", F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day")).distinct()
        around = store.touched_partitions(kept, near, ["day"]).join(near, ["symbol", "day"], "left_semi")
        due = RP.refresh_due(around, weight=F.col("closes")).filter("due")
        moments = due.groupBy(P.model_symbol(F.col("symbol")).alias("symbol")).agg(F.max("exit_time").alias("at"))
        store.keyed_merge(model_rows(P.cells_known_at(bars, moments), "trades"), target, P.CELL, version="version")
        closes.unpersist()
    return run
