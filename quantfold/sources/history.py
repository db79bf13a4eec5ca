"""Daily history from files: the data block of a database dump, and vendor CSV downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quantfold.sources.schemas import DAILY_BARS


def read_copy_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the tab-separated data block of a plain-text database dump.

    The block holds one row per line, fields separated by tabs and ``\\N``
    for NULL; the SQL around it has no line with exactly as many tab-separated
    fields, so a line belongs to the block when its field count matches the
    schema.  Lines are parsed in parallel with ``from_csv``.
    """
    n = len(schema.fields)
    lines = spark.read.text(path)
    data = lines.filter(F.size(F.split("value", "\t")) == n)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = data.select(F.from_csv("value", ddl, {"sep": "\t", "nullValue": "\\N", "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("r.*")


def normalize_daily_history(history: DataFrame, symbol: str | None = None) -> DataFrame:
    """Vendor daily history (``Date, Open, High, Low, Close, Volume`` and any extra columns) as
    daily bars: renamed, typed, ``adj_close`` equal to ``close`` and extra columns dropped.

    ``symbol`` names the asset when the download has no ``Symbol`` column.
    """
    sym = F.lit(symbol) if symbol is not None else F.col("Symbol")
    close = F.col("Close").cast("double")
    return history.select(sym.alias("symbol"), F.to_date(F.col("Date").cast("string")).alias("trade_date"),
                          F.col("Open").cast("double").alias("open"), F.col("High").cast("double").alias("high"),
                          F.col("Low").cast("double").alias("low"), close.alias("close"), close.alias("adj_close"),
                          F.col("Volume").cast("double").alias("volume"))


def read_daily_history_csv(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Read vendor CSV downloads (header row, values as text) and normalise them to daily bars."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return normalize_daily_history(raw, symbol).select(*[f.name for f in DAILY_BARS.fields])
