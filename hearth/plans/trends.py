"""Prices across the country and over time: the national price rank, and each locality's rolling median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.ranks import rank_all
from hearth.plans import gold
from hearth.session import materialize, scratch_path
from hearth.sources.layers import append_layer, read_layer

c = F.col

PPSF = "benchmark_price_per_sqft"
# Days that a rolling median looks back, its own included.
TREND_DAYS = 28
# Size of the quantile sketches: exact up to this many values, and beyond it well within 1% of the rank.
SKETCH_SIZE = 1000


def national_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current listing's rank by price per square foot, and the share of listings that are cheaper."""
    current = materialize(gold.current_listings(spark, tables_dir).select("listing_id", PPSF).filter(c(PPSF).isNotNull()), "unit-prices")
    share = F.round(c("n_lower") / F.lit(max(1, current.count())), 4)
    return rank_all(current, PPSF).select("listing_id", PPSF, (c("n_higher") + 1).alias("price_rank"), share.alias("cheaper_share"))


def day_summaries(records: DataFrame) -> DataFrame:
    """(city_name, locality_name, day, n, sketch): the unit prices that each day brought to a locality."""
    return records.groupBy(*gold.LOCALITY_KEYS, F.to_date("ingestion_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(PPSF, F.lit(SKETCH_SIZE)).alias("sketch"))


def rolling_medians(summaries: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """The median unit price of the last ``days`` days, for every day and locality with a record in them.

    It comes from the stored summaries alone: each counts for its own and the following days.
    """
    last = summaries.agg(F.max("day")).first()[0]
    until = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    return (summaries.withColumn("trend_date", F.explode(F.sequence("day", until))).groupBy(*gold.LOCALITY_KEYS, "trend_date")
            .agg(F.sum("n").alias("record_count"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("merged"))
            .select(*gold.LOCALITY_KEYS, "trend_date", "record_count", F.kll_sketch_get_quantile_double("merged", F.lit(0.5)).alias("median_price_per_sqft")))


def rolling_locality_price_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the record feed's day summaries and publish the trend from them.

    Every version of a listing counts, and a redelivered record counts once.
    """
    priced = gold.enrich(gold.valid_records(spark, tables_dir)).select("record_id", "ingestion_time", *gold.LOCALITY_KEYS, PPSF)
    table = scratch_path(spark, "locality-days")
    append_layer(day_summaries(priced.filter(c(PPSF).isNotNull()).dropDuplicates(["record_id"])), table)
    return rolling_medians(read_layer(spark, table))
