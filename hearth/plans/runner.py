"""Run the whole job: landing files -> bronze -> silver -> gold, as plain function calls.

Bronze and silver tables are append-only. A run appends raw rows only for files whose path is not
in the raw table yet, and carries only those new rows downstream, so rerunning over the same files
adds nothing. Gold tables are snapshots: the master is written first, then each mart is recomputed
from the stored master and replaces its previous snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import quality
from hearth.plans import bronze, gold, marts, silver
from hearth.session import scratch_path, prepare_session
from hearth.sources.layers import Layout, append_layer, has_data, publish_snapshot, read_layer

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

RAW, FLAT, RAW_CHECKS = "listings_raw", "bronze_flattened", "raw_checks"
CLEANED, VALIDATED, QUARANTINE = "silver_cleaned", "silver_validated", "silver_quarantine"
MASTER = "gold_listing_master_current"

TABLE_ORDER = (
    (BRONZE, RAW), (BRONZE, FLAT), (SILVER, CLEANED), (SILVER, VALIDATED), (SILVER, QUARANTINE),
    (GOLD, MASTER), *((GOLD, name) for name in marts.MARTS),
)


def missing_files(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The rows of files that the table at ``path`` has no row of. Reads only that table's path column."""
    if not has_data(spark, path):
        return rows
    done = read_layer(spark, path).select("source_file_path").distinct()
    return rows.join(done, "source_file_path", "left_anti").select(*rows.columns)


def ingest_raw(spark: SparkSession, files: DataFrame, sources: DataFrame, layout: Layout,
               clock: Column) -> dict[str, int]:
    """Append raw rows for files whose path is not in the raw table yet. The raw check failure counts
    of the appended rows are returned and added to the table of checks (checks never drop rows)."""
    raw_path = layout.table(BRONZE, RAW)
    raw = missing_files(spark, bronze.raw_rows(files, sources, clock), raw_path)
    observed, checks = quality.observe_expectations(raw, bronze.raw_checks(), "raw_checks")
    append_layer(observed, raw_path)
    counts = dict(checks.get)
    run = spark.range(1).select(clock.alias("ingestion_time"), *[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
    append_layer(run, layout.table(BRONZE, RAW_CHECKS))
    return counts


def run_clock(spark: SparkSession, now: Column | None = None) -> Column:
    """The run's clock as a literal, so every table of one run carries the same ingestion time."""
    now = F.current_timestamp() if now is None else now
    return F.lit(spark.range(1).select(now.alias("t")).first()["t"]).cast("timestamp")


def ingest(spark: SparkSession, files: DataFrame, sources: DataFrame, layout: Layout,
           now: Column | None = None) -> dict[str, int]:
    """Append new files' raw rows, then their flat, cleaned, validated and quarantined rows.

    Each table takes the files that it lacks from the one before it, so a run that was stopped at any
    point is completed by the next, and two runs with the same clock do not mix.

    Returns the raw check failure counts of this run's new rows (rows are never dropped by them).
    """
    clock = run_clock(spark, now)
    checks = ingest_raw(spark, files, sources, layout, clock)

    def carry(source: tuple[str, str], change, target: tuple[str, str]) -> None:
        path = layout.table(*target)
        append_layer(change(missing_files(spark, read_layer(spark, layout.table(*source)), path)), path)

    carry((BRONZE, RAW), bronze.flatten_pages, (BRONZE, FLAT))
    carry((BRONZE, FLAT), silver.clean_listings, (SILVER, CLEANED))
    carry((SILVER, CLEANED), lambda rows: silver.route(silver.judge(rows), clock)[0], (SILVER, VALIDATED))
    carry((SILVER, CLEANED), lambda rows: silver.route(silver.judge(rows), clock)[1], (SILVER, QUARANTINE))
    return checks


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every non-empty file of the inventory as one raw row in a new raw table, then run the
    ingestion again to show that a rerun over the same files appends nothing; return the table."""
    prepare_session(spark)
    layout = Layout(scratch_path(spark, "raw-ingest"))
    files, sources = bronze.landing_files(spark, tables_dir), bronze.feed_sources(spark, tables_dir)
    for _ in range(2):
        ingest_raw(spark, files, sources, layout, run_clock(spark))
    return read_layer(spark, layout.table(BRONZE, RAW))


def refresh_gold(spark: SparkSession, layout: Layout, as_of: dt.date | str | None = gold.DEFAULT_AS_OF) -> None:
    """Recompute the master from the validated table, store it, then replace every mart."""
    validated = read_layer(spark, layout.table(SILVER, VALIDATED))
    publish_snapshot(gold.listing_master(validated, as_of), layout.table(GOLD, MASTER))
    master = read_layer(spark, layout.table(GOLD, MASTER))
    for name, build in marts.MARTS.items():
        publish_snapshot(build(master), layout.table(GOLD, name))


def table_counts(spark: SparkSession, layout: Layout, tables=TABLE_ORDER) -> DataFrame:
    """One row per written table with its row count."""
    frames = []
    for layer, name in tables:
        path = layout.table(layer, name)
        if has_data(spark, path):
            frames.append(read_layer(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def full_refresh(spark: SparkSession, files: DataFrame, sources: DataFrame, root: str,
                 as_of: dt.date | str | None = gold.DEFAULT_AS_OF) -> DataFrame:
    """Run ingestion and the gold refresh under ``root``; return the row count of every table."""
    prepare_session(spark)
    layout = Layout(root)
    ingest(spark, files, sources, layout)
    refresh_gold(spark, layout, as_of)
    return table_counts(spark, layout)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the landing-file inventory, written under a new folder of this run."""
    root = scratch_path(spark, "full-refresh")
    return full_refresh(spark, bronze.landing_files(spark, tables_dir), bronze.feed_sources(spark, tables_dir), root)


def refresh_gold_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the record feed into a silver table, then rebuild the master and all marts from it."""
    prepare_session(spark)
    layout = Layout(scratch_path(spark, "gold-refresh"))
    judged = quality.count_judged(silver.judge(silver.cleaned_records(spark, tables_dir)))
    append_layer(silver.route(judged)[0], layout.table(SILVER, VALIDATED))
    refresh_gold(spark, layout)
    return table_counts(spark, layout, ((GOLD, MASTER), *((GOLD, n) for n in marts.MARTS)))
