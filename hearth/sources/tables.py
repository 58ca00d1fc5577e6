"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of ``<tables_dir>/<name>.parquet`` (filters and column pruning reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer splits than task slots.

    Parsing and cleaning are CPU-bound per row; a table stored as one large row group would run them
    in a single task. Large tables have many row groups and are left as scanned (no extra shuffle).
    The check reads only file metadata.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
