"""Reposts: what a property's later listings ask, against the first one's price at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.derive import pct_difference
from hearth.operators.asof import as_of_join
from hearth.operators.quality import IS_VALID
from hearth.plans import crosspost, gold, history, silver
from hearth.session import materialize

c = F.col


def price_gaps(periods: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per period of every repost, with the original's price when the period began.

    ``periods`` are validity periods and ``properties`` says which property each listing shows. The original is the
    property's listing that appeared first, the smaller id on a tie.
    """
    firsts = periods.filter("period_no = 1").select("listing_id", F.struct("valid_from", "listing_id").alias("first")).join(properties, "listing_id")
    originals = firsts.groupBy("property_id").agg(F.min("first")["listing_id"].alias("original_listing_id"))
    members = materialize(properties.join(originals, "property_id").select("listing_id", "original_listing_id"), "originals")
    shown = materialize(periods.join(members, "listing_id"), "periods-of-properties")
    is_original = c("listing_id") == c("original_listing_id")
    reposts = shown.filter(~is_original).select("listing_id", "period_no", "valid_from", "price", "original_listing_id")
    asked = shown.filter(is_original).select("original_listing_id", "valid_from", c("price").alias("original_price"))
    return as_of_join(reposts, asked, "original_listing_id", "valid_from", ["original_price"]).withColumn(
        "price_gap_pct", pct_difference(c("price"), c("original_price")))


def repost_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price gaps of all reposts in the feeds where several sellers post the same home."""
    judged = materialize(silver.judge(silver.clean_listings(silver.records(spark, tables_dir, "reposted_records"))), "judged-reposts")
    current = gold.enrich(gold.current_valid_versions(judged)).select(*crosspost.GROUPING_COLUMNS)
    properties = crosspost.property_groups(materialize(current, "current-listings")).select("listing_id", "property_id")
    return price_gaps(history.validity_periods(judged.filter(IS_VALID)), properties)
