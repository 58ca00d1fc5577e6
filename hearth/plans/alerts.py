"""Warnings when a source suddenly delivers more faulty records than it used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import quality
from hearth.plans import gold, silver
from hearth.session import scratch_path
from hearth.sources.layers import append_layer, has_data, read_layer

c = F.col

# Days before a date that say what is usual.
USUAL_DAYS = 14
# Standard errors above the usual share that raise an alert.
ERRORS = 3


def daily_failures(judged: DataFrame) -> DataFrame:
    """(source_name, alert_date, record_count, rule, failed_count) for every date with records and every rule."""
    rules = [rule.name for rule in silver.listing_rules()]
    records = silver.distinct_records(judged.select("record_id", "source_name", F.to_date("ingestion_time").alias("alert_date"), quality.FAILED))
    days = records.groupBy("source_name", "alert_date").agg(
        F.count(F.lit(1)).alias("record_count"), *[F.count_if(F.array_contains(quality.FAILED, rule)).alias(rule) for rule in rules])
    return days.unpivot(["source_name", "alert_date", "record_count"], rules, "rule", "failed_count")


def quality_alerts(days: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """The dates on which a rule failed clearly more often than in the ``usual_days`` before.

    A date needs earlier records of its source to be judged. Later records never change it.
    """
    past = Window.partitionBy("source_name", "rule").orderBy(F.unix_date("alert_date")).rangeBetween(-usual_days, -1)
    judged = days.withColumns({"failed_share": c("failed_count") / c("record_count"),
                               "usual_share": F.sum("failed_count").over(past) / F.sum("record_count").over(past)})
    limit = ERRORS * F.sqrt(c("usual_share") * (1 - c("usual_share")) / c("record_count"))
    return judged.filter(c("failed_share") - c("usual_share") > limit + 1e-9).select(
        "source_name", "alert_date", "rule", "record_count", "failed_count", "failed_share", "usual_share")


def store_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> None:
    """Append the alerts of dates that the table at ``path`` has none of, so a repeated run adds nothing."""
    if has_data(spark, path):
        alerts = alerts.join(read_layer(spark, path).select("alert_date").distinct(), "alert_date", "left_anti").select(*alerts.columns)
    append_layer(alerts, path)


def feed_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the alerts of every date of the record feed and return their table."""
    table = scratch_path(spark, "quality-alerts")
    store_alerts(spark, quality_alerts(daily_failures(gold.judged_records(spark, tables_dir))), table)
    return read_layer(spark, table)
