"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantfold.session import work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, and read it back.

    It lies under ``spark.checkpoint.dir``, so a lost executor costs nothing,
    and Hadoop deletes it when the application ends.
    """
    spark = frame.sparkSession
    target = work_path(spark, name)
    frame.write.option("compression", "zstd").parquet(target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(target)
