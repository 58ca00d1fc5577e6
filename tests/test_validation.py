"""Stored rule outcomes, released records and scheduled runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.quality import FAILED
from hearth.plans import bronze, gold, schedule, silver, validation
from hearth.plans.runner import BRONZE, CLEANED, QUARANTINE, RAW, SILVER, VALIDATED
from hearth.session import scratch_path
from hearth.sources.layers import Layout, read_layer


def table(spark, layout, name):
    return read_layer(spark, layout.table(SILVER, name))


def ids(df):
    return sorted(r[0] for r in df.select("record_id").collect())


def test_each_cleaned_row_is_validated_or_held_then_released(spark, small_tables):
    layout = validation.validate_feed(spark, small_tables)
    valid, held = ids(table(spark, layout, VALIDATED)), ids(table(spark, layout, QUARANTINE))
    everything = ids(table(spark, layout, CLEANED))
    assert sorted(valid + held) == everything == ids(silver.records(spark, small_tables))

    judged = silver.judge(table(spark, layout, CLEANED)).select("record_id", "listing_id", FAILED, *[f for f in gold.VERSION_FIELDS if f != "record_id"])
    without = judged.filter(F.size(F.array_remove(FAILED, "has_images")) == 0)
    winners = {r["listing_id"]: r["record_id"] for r in gold.current_versions(without.withColumn("price", F.lit(1))).collect()}
    winners_before = {r["listing_id"]: r["record_id"] for r in gold.current_versions(without.filter(F.size(FAILED) == 0)).collect()}
    expected = {r["record_id"]: (r["listing_id"], winners[r["listing_id"]] == r["record_id"],
                                 winners_before.get(r["listing_id"]) if winners[r["listing_id"]] == r["record_id"] else None)
                for r in without.filter(F.size(FAILED) == 1).collect()}

    released = validation.release_rule(spark, layout, "has_images")
    assert {r[0]: tuple(r[1:]) for r in released.collect()} == expected != {}
    assert ids(table(spark, layout, VALIDATED)) == ids(without)
    assert ids(table(spark, layout, QUARANTINE)) == [record for record in held if record not in expected]
    assert validation.release_rule(spark, layout, "has_images").count() == 0
    assert ids(table(spark, layout, VALIDATED)) == ids(without)


@pytest.fixture()
def landing(spark):
    """Made-up landing files of two sources, one of which joins later."""
    days = [(1, "a"), (2, "b"), (8, "a"), (9, "b"), (16, "a"), (22, "a")]
    rows = [(f"/in/{s}/{d}.json", f"{d}.json", d, dt.datetime(1970, 1, 1), " " if d == 8 else "{}", dt.datetime(2026, 5, d)) for d, s in days]
    files = spark.createDataFrame(rows, "file_path string, file_name string, file_size long, mod_time timestamp, content string, landed_at timestamp")
    sources = spark.createDataFrame([("a", "github", "Alpha", "/in/a/"), ("b", "aws_s3", "Beta", "/in/b/")],
                                    "source_name string, source_type string, city string, landing_uri string")
    return files, sources


def test_scheduled_runs(spark, landing):
    files, sources = landing
    layout = Layout(scratch_path(spark, "test-schedule"))
    runs = [dt.datetime(2026, 5, day) for day in (8, 15, 22)]
    only_a = sources.filter("source_name = 'a'")

    def record():
        rows = read_layer(spark, layout.table(BRONZE, schedule.RUNS)).select("run_time", "source_name", "new_files", "new_bytes", "raw_json_not_empty_failures")
        return sorted(tuple(r) for r in rows.collect())

    schedule.run_ingestion(spark, files, only_a, layout, runs[0])
    # The second run is stopped after it wrote one of its files to the raw table.
    part = bronze.raw_rows(files.filter("file_path = '/in/b/2.json'"), sources, F.lit(str(runs[1])).cast("timestamp"))
    part.write.parquet(f"{layout.table(BRONZE, RAW)}/{runs[1]:{schedule.RUN_FOLDER}}")
    schedule.run_ingestion(spark, files, sources, layout, runs[2])
    expected = [(runs[0], "a", 1, 1, 0), (runs[1], "a", 1, 8, 1), (runs[1], "b", 2, 11, 0), (runs[2], "a", 1, 16, 0), (runs[2], "b", 0, 0, 0)]
    assert record() == expected
    for run in runs:
        schedule.run_ingestion(spark, files, sources, layout, run)
    assert record() == expected
    raw = read_layer(spark, layout.table(BRONZE, RAW)).select("source_file_path")
    assert sorted(r[0] for r in raw.collect()) == sorted(r[0] for r in files.filter("landed_at < '2026-05-22'").select("file_path").collect())
