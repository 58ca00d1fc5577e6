"""Incremental current-listing table: merge each micro-batch of validated records into it.

State lives under one root, keyed by micro-batch id:

* ``versions/batch_id=<n>/bucket=<b>/``   - the distinct valid records seen in batch ``n``, in the
  columns that decide which version is current; the number of distinct record ids per listing is its
  ``valid_versions``.
* ``current/batch_id=<n>/bucket=<b>/``    - the rows of hash bucket ``b`` of the current table as
  rewritten by batch ``n``.

Listings are spread over ``BUCKETS`` hash buckets. Batch ``n`` rewrites only the buckets its records
touch: it reads the versions seen in these buckets and each touched bucket's newest version older than ``n``, replaces the listings it
touches (a stored row is replaced only when a new record wins under the version order), and writes
the whole new bucket under ``batch_id=<n>``. Untouched buckets keep their older versions, so a small
batch rewrites a small part of the table. Replaying a batch after a failure overwrites its own
folders with the same result; the stream checkpoint applies batches in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.latest import latest_per_key
from hearth.plans import gold, silver
from hearth.sources.layers import list_children

BUCKETS = 64

STATE_COLUMNS = ("listing_id", "record_id", "modified_ts", "ingestion_time", "enc_id", "source_file_path")
STATE_SCHEMA = ("listing_id bigint, record_id bigint, modified_ts timestamp, ingestion_time timestamp, "
                "enc_id string, source_file_path string, valid_versions bigint")
OUTPUT_COLUMNS = ("listing_id", "record_id", "modified_ts", "ingestion_time", "valid_versions")


def bucket_of(listing_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(listing_id), F.lit(buckets)).cast("int")


def _ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_children(spark, path) if n.startswith(prefix))


def _bucket_versions(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """(batch id, bucket, folder) of every stored bucket version, from one glob listing."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/current/batch_id=*/bucket=*")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        bucket = int(path.getName().split("=", 1)[1])
        batch = int(path.getParent().getName().split("=", 1)[1])
        found.append((batch, bucket, path.toString()))
    return found


def latest_bucket_paths(spark: SparkSession, root: str, before: int | None = None,
                        only: set[int] | None = None) -> list[str]:
    """For each bucket (or each bucket in ``only``), the folder of its newest version older than
    ``before``. Reads one folder listing, no data."""
    newest: dict[int, tuple[int, str]] = {}
    for batch, bucket, path in _bucket_versions(spark, root):
        if before is not None and batch >= before:
            continue
        if only is not None and bucket not in only:
            continue
        if bucket not in newest or batch > newest[bucket][0]:
            newest[bucket] = (batch, path)
    return [newest[b][1] for b in sorted(newest)]


def read_current(spark: SparkSession, root: str, before: int | None = None,
                 only: set[int] | None = None) -> DataFrame:
    """The current table (or some of its buckets) as of the newest versions older than ``before``."""
    paths = latest_bucket_paths(spark, root, before, only)
    if not paths:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def seen_versions(spark: SparkSession, root: str, up_to: int, only: set[int]) -> DataFrame:
    """The versions that batches up to ``up_to`` brought to the buckets in ``only``; other folders are not read."""
    stored = spark.read.schema("listing_id bigint, record_id bigint, batch_id int, bucket int").parquet(f"{root}/versions")
    return stored.filter((F.col("batch_id") <= up_to) & F.col("bucket").isin(*only))


def merge_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch of flat listing records into the current table under ``root``."""
    spark = batch.sparkSession
    arrived = f"{root}/versions/batch_id={batch_id}"
    valid = silver.judge(silver.clean_listings(batch)).filter(F.col("is_valid"))
    (valid.select(*STATE_COLUMNS, bucket_of(F.col("listing_id"), buckets).alias("bucket")).distinct().repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(arrived))
    touched_buckets = set(_ids(spark, arrived, "bucket="))
    if not touched_buckets:
        return
    # The stored versions are read from here on, so that the batch is cleaned only once.
    candidates = spark.read.schema(STATE_SCHEMA).parquet(arrived).select(*STATE_COLUMNS)
    pairs = seen_versions(spark, root, batch_id, touched_buckets)
    touched = pairs.filter(F.col("batch_id") == batch_id).select("listing_id").distinct()
    previous = read_current(spark, root, before=batch_id, only=touched_buckets)
    counts = (pairs.join(touched, "listing_id", "left_semi").groupBy("listing_id")
              .agg(F.count_distinct("record_id").alias("valid_versions")))
    contenders = previous.join(touched, "listing_id", "left_semi").select(*STATE_COLUMNS).unionByName(candidates)
    winners = latest_per_key(contenders, ["listing_id"], gold.version_order(list(STATE_COLUMNS)))
    updated = winners.join(counts, "listing_id", "inner")
    kept = previous.join(touched, "listing_id", "left_anti")
    merged = kept.unionByName(updated.select(*kept.columns))
    (merged.withColumn("bucket", bucket_of(F.col("listing_id"), buckets)).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/current/batch_id={batch_id}"))


def stream_merge(records: DataFrame, root: str, checkpoint: str, buckets: int = BUCKETS) -> None:
    """Run ``merge_batch`` on every micro-batch of a streaming frame of flat listing records."""
    query = (records.writeStream.foreachBatch(lambda df, i: merge_batch(df, i, root, buckets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged current-listing table (output columns only)."""
    return read_current(spark, root).select(*OUTPUT_COLUMNS)
