"""Comparable listings: what similar homes nearby ask per square foot, as evidence for a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.nearest import nearest_items
from hearth.plans import gold


def comparable_listings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each current listing, the ``k`` nearest others of the same property type and bedroom count.

    Listings without usable coordinates, property type, bedrooms or benchmark price per square foot take no part.
    """
    current = gold.current_listings(spark, tables_dir).select(
        "listing_id", "property_type", "bedrooms", "has_coordinates", "latitude", "longitude", "benchmark_price_per_sqft")
    listings = current.filter("has_coordinates").dropna()
    found = nearest_items(listings, k, within=["property_type", "bedrooms"], item="listing_id", lat="latitude", lon="longitude",
                          carry=["benchmark_price_per_sqft"])
    return found.select("listing_id", F.col("rank").alias("comp_rank"), F.col("neighbour.listing_id").alias("comp_listing_id"),
                        "neighbour.distance_m", F.col("neighbour.benchmark_price_per_sqft").alias("comp_price_per_sqft"))
