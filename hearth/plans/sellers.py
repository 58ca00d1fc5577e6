"""Sellers: how many listings each has on offer at once, and how many move from city to city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans import gold, silver
from hearth.session import materialize, scratch_path
from hearth.sources.layers import append_layer, read_layer

c = F.col

# Base-2 logarithm of the entries of a seller sketch; this many keep estimates within about 1%.
SKETCH_ENTRIES = 15
MAY = (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
JUNE = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))


# ---- simultaneous listings ---------------------------------------------------------------------------

def offer_spans(valid: DataFrame) -> DataFrame:
    """(owner_id, first_at, last_at) of every listing, both moments included, with its current seller."""
    version = F.struct(*gold.VERSION_FIELDS, "owner_id")
    spans = valid.groupBy("listing_id").agg(F.min("ingestion_time").alias("first_at"), F.max("ingestion_time").alias("last_at"), F.max(version)["owner_id"].alias("owner_id"))
    return spans.filter(c("owner_id").isNotNull()).select("owner_id", "first_at", "last_at")


def overlaps(spans: DataFrame) -> DataFrame:
    """Per seller: listings, the most on offer at one moment, when that was first reached, and overlapping pairs.

    No pair of listings is ever formed. Listings that begin or end are counted by moment; the running count says
    how many are on offer when others begin, and that is how many pairs they add. The count runs within days
    and then over the days, so a seller with very many listings is spread over many groups.
    """
    ends = spans.select("owner_id", F.explode(F.array(F.struct(c("first_at").alias("at"), F.lit(1).alias("begin"), F.lit(0).alias("end")),
                                                      F.struct(c("last_at").alias("at"), F.lit(0).alias("begin"), F.lit(1).alias("end")))).alias("e"))
    moments = materialize(ends.groupBy("owner_id", "e.at").agg(F.sum("e.begin").alias("begin"), F.sum("e.end").alias("end")).withColumn("day", F.to_date("at")), "seller-moments")
    past = lambda *keys: F.coalesce(F.sum("step").over(Window.partitionBy("owner_id", *keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moments = moments.withColumn("step", c("begin") - c("end"))
    days = moments.groupBy("owner_id", "day").agg(F.sum("step").alias("step")).select("owner_id", "day", past("day").alias("on_offer_before"))
    counted = moments.join(days, ["owner_id", "day"]).withColumn("before", c("on_offer_before") + past("day", "at"))
    peak = F.max(F.struct((c("before") + c("begin")).alias("n"), (-F.unix_micros("at")).alias("earliest")))
    pairs = c("begin") * c("before") + (c("begin") * (c("begin") - 1) / 2).cast("long")
    return (counted.groupBy("owner_id").agg(F.sum("begin").alias("listing_count"), peak.alias("peak"), F.sum(pairs).alias("overlapping_pairs"))
            .select("owner_id", "listing_count", c("peak.n").alias("peak_count"), F.timestamp_micros(-c("peak.earliest")).alias("peak_at"), "overlapping_pairs"))


def seller_peak_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's peak number of listings on offer, over the record feed."""
    return overlaps(offer_spans(gold.valid_records(spark, tables_dir)))


# ---- moves between cities ----------------------------------------------------------------------------

def seller_days(records: DataFrame) -> DataFrame:
    """(city, day, sellers): a sketch of the different sellers whose records each city delivered on each day."""
    return records.groupBy(c("source_city").alias("city"), F.to_date("ingestion_time").alias("day")).agg(
        F.theta_sketch_agg("owner_id", SKETCH_ENTRIES).alias("sellers"))


def city_moves(days: DataFrame, before: tuple[dt.date, dt.date], after: tuple[dt.date, dt.date]) -> DataFrame:
    """Estimated sellers who left one city for another between two ranges of days, both ends included.

    A seller moved if the first city saw it in the first range only, and the second city in the second only.
    Any two ranges are answered from the stored sketches alone. There is a row for every ordered pair of cities.
    """
    union = lambda sketch: F.theta_union_agg(sketch, SKETCH_ENTRIES)
    ever = union(c("sellers"))
    seen = [F.coalesce(union(F.when(c("day").between(*map(F.lit, span)), c("sellers"))), F.theta_difference(ever, ever)).alias(name) for name, span in (("was", before), ("now", after))]
    cities = materialize(days.groupBy("city").agg(*seen), "city-sellers")
    old, new = (cities.select([c(name).alias(f"{side}_{name}") for name in cities.columns]) for side in ("from", "to"))
    everyone = F.theta_union(F.theta_union("from_was", "from_now"), F.theta_union("to_was", "to_now"))
    moved = F.theta_intersection(F.theta_difference("from_was", "from_now"), F.theta_difference("to_now", "to_was"))
    return old.join(new, c("from_city") != c("to_city")).select(
        "from_city", "to_city", F.theta_sketch_estimate(everyone).alias("seller_count"), F.theta_sketch_estimate(moved).alias("moved_count"))


def seller_city_moves(spark: SparkSession, tables_dir: str, before: tuple[dt.date, dt.date] = MAY, after: tuple[dt.date, dt.date] = JUNE) -> DataFrame:
    """Store the record feed's sellers by city and day, and compare two ranges of days."""
    table = scratch_path(spark, "seller-days")
    append_layer(seller_days(silver.cleaned_deliveries(spark, tables_dir).select("source_city", "ingestion_time", "owner_id")), table)
    return city_moves(read_layer(spark, table), before, after)
