"""Histories of the record feed: which version of a listing was current when, and what each city's
market looked like at the end of every day.

A listing's current version at a moment is the greatest valid version ingested up to then, in the order
of ``gold.VERSION_FIELDS``. So both histories are running maxima. They run in two steps, within a day
and over the days, so a listing delivered very many times is spread over as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import text
from hearth.plans import gold
from hearth.session import materialize

c = F.col


def _version(*values: str) -> Column:
    """A version that compares in version order and carries ``values`` with it."""
    return F.struct(*gold.VERSION_FIELDS, *values)


# ---- validity periods --------------------------------------------------------------------------------

def opening_versions(valid: DataFrame, *values: str) -> DataFrame:
    """The versions that became current when they were ingested: (listing_id, day, valid_from, record_id, *values)."""
    arrivals = materialize(
        valid.groupBy("listing_id", "ingestion_time").agg(F.max(_version(*values)).alias("version"))
        .withColumn("day", F.to_date("ingestion_time")), "arrivals")
    earlier_days = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_that_day = Window.partitionBy("listing_id", "day").orderBy("ingestion_time").rowsBetween(Window.unboundedPreceding, -1)
    days = (arrivals.groupBy("listing_id", "day").agg(F.max("version").alias("best"))
            .select("listing_id", "day", F.max("best").over(earlier_days).alias("from_earlier_days")))
    ranked = (arrivals.join(days, ["listing_id", "day"])
              .withColumn("from_that_day", F.max("version").over(earlier_that_day)))
    beaten = [c(best).isNull() | (c("version") > c(best)) for best in ("from_earlier_days", "from_that_day")]
    return ranked.filter(beaten[0] & beaten[1]).select(
        "listing_id", "day", c("ingestion_time").alias("valid_from"), "version.record_id", *[f"version.{name}" for name in values])


def validity_periods(valid: DataFrame) -> DataFrame:
    """One row per period in which one version of a listing stays current, numbered in time order.

    ``valid_to`` is the start of the next period (NULL while open), ``price_change`` the step from the
    period before (NULL for the first).
    """
    openings = materialize(opening_versions(valid, "price"), "openings")
    by_day = Window.partitionBy("listing_id").orderBy("day")
    days = (openings.groupBy("listing_id", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first_from"), F.max_by("price", "valid_from").alias("last_price"))
            .select("listing_id", "day",
                    F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("periods_before"),
                    F.lead("first_from").over(by_day).alias("next_day_from"),
                    F.lag("last_price").over(by_day).alias("price_before")))
    that_day = Window.partitionBy("listing_id", "day").orderBy("valid_from")
    return openings.join(days, ["listing_id", "day"]).select(
        "listing_id",
        (F.ifnull("periods_before", F.lit(0)) + F.row_number().over(that_day)).cast("long").alias("period_no"),
        "record_id", "price",
        (c("price") - F.ifnull(F.lag("price").over(that_day), c("price_before"))).alias("price_change"),
        "valid_from",
        F.ifnull(F.lead("valid_from").over(that_day), c("next_day_from")).alias("valid_to"))


def listing_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table of the record feed and return it."""
    return materialize(validity_periods(gold.valid_records(spark, tables_dir)), "listing-history")


# ---- daily market ------------------------------------------------------------------------------------

def daily_states(valid: DataFrame) -> DataFrame:
    """Spans of days over which a listing keeps one state: its city and price at the end of the day.

    A span covers ``from_day`` up to, not including, ``to_day``. ``is_new`` marks a listing's first span
    and ``is_repriced`` one that starts with another price than the day before.
    """
    by_day = Window.partitionBy("listing_id").orderBy("day")
    city = text.fill_blank(c("city_name"), gold.UNKNOWN_CITY).alias("city_name")
    days = (valid.select("*", F.to_date("ingestion_time").alias("day")).withColumn("city_name", city)
            .groupBy("listing_id", "day").agg(F.max(_version("city_name", "price")).alias("best"))
            .withColumn("state", F.max("best").over(by_day)))
    spans = materialize(days.select(
        "listing_id", "state.city_name", "state.price", c("day").alias("from_day"), F.lead("day").over(by_day).alias("to_day"),
        F.lag("state.price").over(by_day).alias("old_price")), "daily-states")
    after_last = spans.agg(F.date_add(F.max("from_day"), 1)).first()[0]
    return spans.select("city_name", "price", "from_day", F.ifnull("to_day", F.lit(after_last)).alias("to_day"),
                        c("old_price").isNull().alias("is_new"), (c("price") != c("old_price")).alias("is_repriced"))


def price_band(price: Column) -> Column:
    """The price with all but its first three digits set to zero."""
    unit = F.pow(F.lit(10), F.greatest(F.length(price.cast("string")) - 3, F.lit(0))).cast("long")
    return price - price % unit


def banded_days(spans: DataFrame) -> DataFrame:
    """Listings and their summed price per (city, price band, day).

    Spans only add their two ends; the days between are filled in per band, not per listing.
    """
    ends = spans.select("city_name", "band", "price", F.explode(F.array(
        F.struct(c("from_day").alias("day"), F.lit(1).alias("step")), F.struct(c("to_day").alias("day"), F.lit(-1).alias("step")))).alias("end"))
    steps = ends.groupBy("city_name", "band", "end.day").agg(
        F.sum("end.step").alias("n"), F.sum(c("price").cast("decimal(20,0)") * c("end.step")).alias("total"))
    by_day = Window.partitionBy("city_name", "band").orderBy("day")
    levels = steps.select("city_name", "band", "day", F.lead("day").over(by_day).alias("until"),
                          F.sum("n").over(by_day).alias("n"), F.sum("total").over(by_day).alias("total"))
    return levels.filter(c("n") > 0).withColumn("day", F.explode(F.sequence("day", F.date_sub("until", 1)))).drop("until")


def market_days(valid: DataFrame) -> DataFrame:
    """One row per day and city with listings on offer at the end of that day.

    The median is exact: the band that holds it comes from the counts per band, and only listings of
    that band are then counted by price.
    """
    spans = materialize(daily_states(valid).withColumn("band", price_band(c("price"))), "spans")
    bands = materialize(banded_days(spans), "price-bands")
    days = bands.groupBy("city_name", "day").agg(F.sum("n").alias("listing_count"), F.sum("total").alias("total"))
    events = spans.groupBy("city_name", c("from_day").alias("day")).agg(
        F.count_if("is_new").alias("new_count"), F.count_if("is_repriced").alias("repriced_count"))

    upward = Window.partitionBy("city_name", "day").orderBy("band")
    whole = Window.partitionBy("city_name", "day")
    middle = (bands.withColumn("up_to", F.sum("n").over(upward)).withColumn("rank", F.ceil(F.sum("n").over(whole) / 2))
              .filter((c("up_to") >= c("rank")) & (c("up_to") - c("n") < c("rank")))
              .select("city_name", "band", "day", (c("rank") - c("up_to") + c("n")).alias("rank")))
    prices = (middle.join(spans, ["city_name", "band"]).filter((c("from_day") <= c("day")) & (c("day") < c("to_day")))
              .groupBy("city_name", "day", "rank", "price").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("up_to", F.sum("n").over(whole.orderBy("price"))).filter(c("up_to") >= c("rank")))
    medians = prices.groupBy("city_name", "day").agg(F.min("price").alias("median_price"))

    return (days.join(events, ["city_name", "day"], "left").join(medians, ["city_name", "day"])
            .select(c("day").alias("snapshot_date"), "city_name", "listing_count",
                    F.ifnull("new_count", F.lit(0)).cast("long").alias("new_count"),
                    F.ifnull("repriced_count", F.lit(0)).cast("long").alias("repriced_count"),
                    F.round(c("total") / c("listing_count"), 2).cast("double").alias("avg_price"), "median_price"))


def daily_market_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily history of each city's market over the record feed."""
    return market_days(gold.valid_records(spark, tables_dir))
