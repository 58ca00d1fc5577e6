"""Cross-posted properties: current listings that describe the same property, grouped transitively.

One agreeing fact is weak evidence: the flats of a tower share coordinates, and unrelated listings show the
same placeholder photo. Two listings count as the same property when they agree in bedrooms and covered
area and also share a photo, or coordinates (to about a metre) and the floor. Evidence chains are followed
transitively. Listings are linked to evidence keys, never to each other, so a key shared by many listings
costs one edge per listing rather than one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.components import connected_components
from hearth.operators.groups import join_on_keys
from hearth.plans import gold, silver
from hearth.session import materialize

COORD_DECIMALS = 5
GROUPING_COLUMNS = ("listing_id", "owner_id", "all_image_paths", "has_coordinates", "latitude", "longitude", "floor_no", "bedrooms", "covered_area_sqft")


#: Names of pictures that stand in for a missing photo.
PLACEHOLDER = r"(?i)no[-_]?(?:photo|image)|placeholder|default[-_]?(?:photo|image)"


def evidence_keys(current: DataFrame) -> DataFrame:
    """(listing_id, key) pairs: one per distinct photo link and one for the place, each with the home's size."""
    size = [F.col("bedrooms").cast("string"), F.col("covered_area_sqft").cast("string")]
    sized = current.filter(F.col("bedrooms").isNotNull() & F.col("covered_area_sqft").isNotNull())
    photos = (sized.select("listing_id", *size, F.explode(F.array_distinct("all_image_paths")).alias("photo"))
              .filter((F.trim("photo") != "") & ~F.col("photo").rlike(PLACEHOLDER))
              .select("listing_id", F.concat_ws("|", F.lit("photo"), "photo", "bedrooms", "covered_area_sqft").alias("key")))
    place = [F.format_number(F.round(c, COORD_DECIMALS), COORD_DECIMALS) for c in ("latitude", "longitude")]
    places = (sized.filter(F.col("has_coordinates") & F.col("floor_no").isNotNull())
              .select("listing_id", F.concat_ws("|", F.lit("place"), *place, F.col("floor_no").cast("string"), *size).alias("key")))
    # Every listing keys itself, so listings without evidence still get a group of their own.
    own = current.select("listing_id", F.concat(F.lit("id:"), F.col("listing_id").cast("string")).alias("key"))
    return photos.unionByName(places).unionByName(own)


def property_groups(current: DataFrame) -> DataFrame:
    """Per current listing: its property id (smallest listing id of its group), the group's size and
    its number of distinct sellers."""
    comp = connected_components(evidence_keys(current), item="listing_id", key="key")
    members = current.select("listing_id", "owner_id").join(comp, "listing_id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_listings"),
                                              F.count_distinct("owner_id").alias("group_sellers"))
    out = join_on_keys(members, sizes, ["component"], "left", null_safe=False)
    return out.select("listing_id", F.col("component").alias("property_id"), "group_listings", "group_sellers")


def cross_posted_property_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property groups over the current listings of the record feed and of the feeds with reposts."""
    delivered = silver.records(spark, tables_dir).unionByName(silver.records(spark, tables_dir, "reposted_records"))
    current = gold.current_valid_versions(silver.judge(silver.clean_listings(delivered)))
    return property_groups(materialize(gold.enrich(current).select(*GROUPING_COLUMNS), "current-listings"))
