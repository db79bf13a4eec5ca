"""Shared settings of the jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quantfold.sources.tables import read_table

# As-of instant of the stored data set: reports are "as of" this time, never the wall clock.
AS_OF = datetime(2024, 3, 31, tzinfo=timezone.utc)
AS_OF_DATE = date(2024, 3, 31)


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Typed scan of a stored table.  Jobs bucket times by UTC calendar day, so the session
    time zone is pinned to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, location, name)
