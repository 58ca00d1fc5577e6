"""Stored outcome of the listing rules: the cleaned, validated and quarantine tables of the record feed,
and the release of records after a rule is withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.groups import join_on_keys
from hearth.operators.quality import FAILED, FAILED_COUNT, IS_VALID
from hearth.plans import gold, silver
from hearth.plans.runner import CLEANED, QUARANTINE, SILVER, VALIDATED, run_clock
from hearth.session import materialize, scratch_path
from hearth.sources.layers import Layout, append_layer, publish_snapshot, read_layer

c = F.col


def store_validation(cleaned: DataFrame, layout: Layout, clock: Column) -> None:
    """Append cleaned rows to the cleaned table, and each to the validated or the quarantine table as well."""
    path = layout.table(SILVER, CLEANED)
    append_layer(cleaned, path)
    for rows, name in zip(silver.route(silver.judge(read_layer(cleaned.sparkSession, path)), clock), (VALIDATED, QUARANTINE)):
        append_layer(rows, layout.table(SILVER, name))


def validate_feed(spark: SparkSession, tables_dir: str) -> Layout:
    """Write the three tables of the record feed under a new folder. A redelivered record is stored as often as it came."""
    layout = Layout(scratch_path(spark, "validation"))
    store_validation(silver.cleaned_deliveries(spark, tables_dir), layout, run_clock(spark))
    return layout


def validate_listing_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every cleaned record and where the rules sent it; return the rule outcome per record."""
    layout = validate_feed(spark, tables_dir)
    valid, held = (read_layer(spark, layout.table(SILVER, name)) for name in (VALIDATED, QUARANTINE))
    outcome = ["record_id", FAILED, FAILED_COUNT, IS_VALID]
    return silver.distinct_records(valid.withColumn(IS_VALID, F.lit(True)).select(*outcome).unionByName(held.select(*outcome)))


def release_rule(spark: SparkSession, layout: Layout, rule: str) -> DataFrame:
    """Move the quarantined records that failed only ``rule`` to the validated table.

    Returns each released record, whether it becomes its listing's current version, and which record it
    replaces as such. A release that was stopped can be repeated: records that are already validated are not
    added again. The quarantine table is replaced only after its new content is stored.
    """
    valid_path, held_path = layout.table(SILVER, VALIDATED), layout.table(SILVER, QUARANTINE)
    held, valid = read_layer(spark, held_path), read_layer(spark, valid_path)
    only_this = c(FAILED) == F.array(F.lit(rule))
    released = held.filter(only_this)
    before = valid.join(released.select("record_id"), "record_id", "left_anti")

    version = F.struct(*gold.VERSION_FIELDS).alias("version")
    versions = (before.select("listing_id", version, F.lit(False).alias("released"))
                .unionByName(released.select("listing_id", version, F.lit(True).alias("released"))))
    winners = versions.groupBy("listing_id").agg(
        F.max("version").alias("now"), F.max(F.when(~c("released"), c("version"))).alias("old"))
    wins = c("now.record_id") == c("record_id")
    outcome = materialize(join_on_keys(released.select("record_id", "listing_id").distinct(), winners, ["listing_id"], "inner").select(
        "record_id", "listing_id", wins.alias("becomes_current"), F.when(wins, c("old.record_id")).alias("replaced_record_id")), "released")

    passed = released.withColumns({FAILED: F.array().cast("array<string>"), FAILED_COUNT: F.lit(0), "validated_timestamp": run_clock(spark)})
    append_layer(passed.join(valid.select("record_id"), "record_id", "left_anti").select(*valid.columns), valid_path)
    publish_snapshot(materialize(held.filter(~only_this), "still-held"), held_path)
    return outcome


def release_quarantined_listings(spark: SparkSession, tables_dir: str, rule: str = "has_images") -> DataFrame:
    """Validate the record feed, then withdraw ``rule`` and release what only it held back."""
    return release_rule(spark, validate_feed(spark, tables_dir), rule)
