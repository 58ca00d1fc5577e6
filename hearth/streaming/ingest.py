"""Landing folders -> raw table, and the chained bronze -> silver appends, as streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.operators import quality
from hearth.plans import bronze, silver
from hearth.plans.runner import BRONZE, CLEANED, FLAT, QUARANTINE, RAW, SILVER, VALIDATED
from hearth.session import prepare_session
from hearth.sources.files import fan_in, scan_files
from hearth.sources.layers import Layout, has_data, read_layer, read_layer_stream


def run_append(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a streaming frame to a Parquet table until all available input is processed.

    The file sink and checkpoint give exactly-once appends: a restart resumes after the last
    committed batch, and a batch that was running when the stream stopped is redone, not doubled.
    """
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_landing(spark: SparkSession, landing_root: str, sources: DataFrame, layout: Layout,
                   glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Ingest files that arrived under ``landing_root`` since the last run into the raw table.

    All sources are read by one streaming query. ``ingestion_time`` is the micro-batch clock, by which
    ``batch_checks`` counts the raw checks. A source that joins later under a landing root of its own gets
    a ``layout`` of its own too, and with it a checkpoint and tables that the others never touch;
    ``read_all`` reads them together.
    """
    prepare_session(spark)
    files = scan_files(spark, landing_root, glob, streaming=True, max_files_per_trigger=max_files_per_trigger)
    run_append(bronze.raw_rows(files, sources), layout.table(BRONZE, RAW), layout.checkpoint(RAW))


def read_all(spark: SparkSession, layouts: Sequence[Layout], layer: str, table: str) -> DataFrame:
    """One table of several layouts as a single frame."""
    return fan_in([read_layer(spark, layout.table(layer, table)) for layout in layouts])


def batch_checks(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows and failures of the five raw checks for every micro-batch that added rows to the raw table.

    They are counted from the stored rows, so no batch is missing, however long the stream has run.
    """
    raw = read_layer(spark, layout.table(BRONZE, RAW))
    return raw.groupBy("ingestion_time").agg(*quality.check_counts(bronze.raw_checks()))


def _schema_of(spark: SparkSession, schema: StructType, transform) -> StructType:
    return transform(spark.createDataFrame([], schema)).schema


def raw_schema(spark: SparkSession) -> StructType:
    files = spark.createDataFrame([], "file_path string, file_name string, file_size bigint, "
                                      "mod_time timestamp, content string")
    sources = spark.createDataFrame([], "source_name string, source_type string, city string, landing_uri string")
    return bronze.raw_rows(files, sources).schema


def stream_bronze_to_silver(spark: SparkSession, landing_root: str, sources: DataFrame, layout: Layout,
                            glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Carry new landing files through the raw, flat, cleaned, validated and quarantine tables.

    Each table is appended by its own checkpointed stream reading the previous table's new rows,
    so a new file adds only its own rows downstream and a restart repeats nothing.
    """
    prepare_session(spark)
    stream_landing(spark, landing_root, sources, layout, glob, max_files_per_trigger)
    raw_s = raw_schema(spark)
    flat_s = _schema_of(spark, raw_s, bronze.flatten_pages)
    clean_s = _schema_of(spark, flat_s, silver.clean_listings)

    raw = read_layer_stream(spark, layout.table(BRONZE, RAW), raw_s)
    run_append(bronze.flatten_pages(raw), layout.table(BRONZE, FLAT), layout.checkpoint(FLAT))

    flat = read_layer_stream(spark, layout.table(BRONZE, FLAT), flat_s)
    run_append(silver.clean_listings(flat), layout.table(SILVER, CLEANED), layout.checkpoint(CLEANED))

    valid, _ = silver.route(silver.judge(read_layer_stream(spark, layout.table(SILVER, CLEANED), clean_s)))
    run_append(valid, layout.table(SILVER, VALIDATED), layout.checkpoint(VALIDATED))
    _, bad = silver.route(silver.judge(read_layer_stream(spark, layout.table(SILVER, CLEANED), clean_s)))
    run_append(bad, layout.table(SILVER, QUARANTINE), layout.checkpoint(QUARANTINE))


def source_counts(spark: SparkSession, layout: Layout, sources: DataFrame) -> DataFrame:
    """Per source: raw files, flat rows, and flat rows split into validated and quarantined."""
    def per_source(layer: str, table: str, name: str) -> DataFrame | None:
        path = layout.table(layer, table)
        if not has_data(spark, path):
            return None
        return read_layer(spark, path).groupBy("source_name").agg(F.count(F.lit(1)).alias(name))

    out = sources.select("source_name")
    for layer, table, name in ((BRONZE, RAW, "raw_files"), (BRONZE, FLAT, "flattened_rows"),
                               (SILVER, VALIDATED, "valid_rows"), (SILVER, QUARANTINE, "quarantined_rows")):
        counts = per_source(layer, table, name)
        if counts is None:
            out = out.withColumn(name, F.lit(0).cast("long"))
        else:
            out = (out.join(counts, "source_name", "left")
                   .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))
    return out
