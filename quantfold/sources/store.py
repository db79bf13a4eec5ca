"""Writing tables: full reloads, appends and keyed merges on plain Parquet.

Parquet tables have no MERGE, so a keyed merge reads the partitions the batch
touches, keeps the newest row per key, cuts the lineage with a reliable
checkpoint (in the shared ``spark.checkpoint.dir``) and overwrites exactly
those partitions.  Replaying a batch leaves the table unchanged.  One writer
per table is assumed; the partition swap is not atomic across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quantfold.session import checkpoint_root

#: A merge writes a partition's rows as at most so many files, by a hash of the key.
FILES_PER_PARTITION = 4


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            return None
        raise


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Full reload of a table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append without deduplication."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def newest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row of greatest ``version``.

    Each column is taken on its own, all by the same version and so from the same row.  Where they are
    all of fixed width, Spark then combines rows in a hash table as it reads them; a struct of them, or
    text, would make it sort everything a task reads first.
    """
    vals = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, version).alias(c) for c in vals])


def keyed_merge(batch: DataFrame, path: str, keys: Sequence[str], version: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``path`` and return the table.

    With ``version``, the row of greatest version wins per key (so late or
    replayed rows never undo newer ones); without it, batch rows replace
    stored rows of the same key.  ``partition_by`` columns must be functions
    of the key; only partitions present in the batch are read and rewritten,
    each as a few files.  The batch is computed once.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    keys, partition_by = list(keys), list(partition_by)
    if version:
        batch = newest_per_key(batch, keys, version)
    batch = batch.persist()
    existing = read_if_exists(spark, path, batch.schema)
    if existing is None:
        merged = batch
    else:
        existing = existing.select(*batch.columns)
        if partition_by:
            existing = touched_partitions(existing, batch, partition_by)
        if version:
            merged = newest_per_key(existing.unionByName(batch), keys, version)
        else:
            merged = existing.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        merged = merged.checkpoint(eager=True)
    merged = merged.select(*batch.columns)
    if partition_by:
        merged = merged.repartition(*partition_by, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION)))
    w = merged.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)
    batch.unpersist()
    # Read back with the batch's schema: a first batch with no rows leaves no data file to infer it from.
    return spark.read.schema(batch.schema).parquet(path)


def touched_partitions(existing: DataFrame, batch: DataFrame, partition_by: list[str]) -> DataFrame:
    """Stored rows of the partitions the batch has rows in.

    The partitions' values, a short list, become a filter, so Spark opens no other partition.
    """
    touched = batch.select(*partition_by).distinct()
    rows = touched.collect()
    for c in partition_by:
        values = {row[c] for row in rows}
        there = F.col(c).isin(list(values - {None}))
        existing = existing.filter(there | F.col(c).isNull() if None in values else there)
    if len(partition_by) == 1:
        return existing
    same = F.lit(True)
    for c in partition_by:
        same = same & existing[c].eqNullSafe(touched[c])
    return existing.join(touched, same, "left_semi")


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Additive schema change: columns the newer ``schema`` adds get their default."""
    defaults = defaults or {}
    have = set(df.columns)
    cols = [(F.col(f.name) if f.name in have else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols)
