"""Layer tables on shared storage: ``<root>/<layer>/<table>`` Parquet folders.

Bronze and silver tables only grow (append); gold tables are snapshots replaced on every refresh.
Overwriting Parquet is not atomic for a concurrent reader, so the refresh writes the master before
the marts that read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearth.sources.files import STREAM_MAX_FILE_AGE


@dataclass(frozen=True)
class Layout:
    """Where each layer's tables live."""

    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def has_data(spark: SparkSession, path: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in list_children(spark, path))


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Batch scan of a layer table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_layer_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a layer table since the stream's last committed batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", STREAM_MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_layer(df: DataFrame, path: str) -> None:
    """Append a batch to a layer table."""
    df.write.mode("append").parquet(path)


def publish_snapshot(df: DataFrame, path: str) -> None:
    """Replace a snapshot table with the current result."""
    df.write.mode("overwrite").parquet(path)
