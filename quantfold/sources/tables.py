"""Typed scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantfold.sources.schemas import TABLES


def table_path(location: str, name: str) -> str:
    """Location of a stored table inside a folder."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan ``<location>/<name>.parquet`` with its declared schema.

    The schema is declared, never inferred, so a missing column fails loudly
    and the scan reads only the columns a job projects.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))
