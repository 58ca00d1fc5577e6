"""A price index from repricings of the same listings, so that a changed mix of listings doesn't move it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import text
from hearth.plans import gold
from hearth.plans.history import opening_versions

c = F.col


def weekly_growth(openings: DataFrame) -> DataFrame:
    """Summed log growth and number of repricings per city and pair of weeks.

    ``openings`` has (listing_id, valid_from, price, city_name) for every version that became current. Two
    successive ones in different weeks are the last of one week and the first of the listing's next.
    """
    weeks = openings.groupBy("listing_id", F.date_trunc("week", "valid_from").cast("date").alias("week_start")).agg(
        F.min_by("city_name", "valid_from").alias("city_name"), F.min_by("price", "valid_from").alias("first_price"),
        F.max_by("price", "valid_from").alias("last_price"))
    before = Window.partitionBy("listing_id").orderBy("week_start")
    pairs = weeks.select("city_name", F.lag("week_start").over(before).alias("from_week"), "week_start",
                         F.ln(c("first_price") / F.lag("last_price").over(before)).alias("growth"))
    return pairs.filter("from_week is not null").groupBy("city_name", "from_week", "week_start").agg(
        F.sum("growth").alias("growth"), F.count(F.lit(1)).alias("pairs"))


def _levels(city: pd.DataFrame) -> pd.DataFrame:
    """One city's index by least squares. Its rows are pairs of weeks, so the calendar bounds their number."""
    weeks, at = np.unique(np.concatenate([city["from_week"], city["week_start"]]), return_inverse=True)
    old, new = at[:len(city)], at[len(city):]
    pairs, growth = city["pairs"].to_numpy(float), city["growth"].to_numpy()

    linked = np.arange(len(weeks)) == 0
    while True:
        reached = linked.copy()
        reached[new[linked[old]]] = reached[old[linked[new]]] = True
        if (reached == linked).all():
            break
        linked = reached

    normal, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for a, b, sign in ((old, old, 1), (new, new, 1), (old, new, -1), (new, old, -1)):
        np.add.at(normal, (a, b), sign * pairs)
    np.add.at(right, new, growth)
    np.add.at(right, old, -growth)
    free = np.flatnonzero(linked)[1:]
    level = np.where(linked, 0.0, np.nan)
    level[free] = np.linalg.solve(normal[np.ix_(free, free)], right[free])
    return pd.DataFrame({"city_name": city["city_name"].iloc[0], "week_start": weeks, "price_index": 100 * np.exp(level),
                         "pair_count": np.bincount(new, pairs, len(weeks)).astype(np.int64)})


def price_index(growth: DataFrame) -> DataFrame:
    """Per city and week: the price level, 100 in the city's first week, and the repricings that end in it.

    The level fits all log growths with the least squared error. It is NULL where no chain of repricings links
    the week to the city's first.
    """
    index = growth.groupBy("city_name").applyInPandas(_levels, "city_name string, week_start date, price_index double, pair_count long")
    return index.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))


def repeat_listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's weekly index of asking prices over the record feed."""
    valid = gold.valid_records(spark, tables_dir).withColumn("city_name", text.fill_blank("city_name", gold.UNKNOWN_CITY))
    return price_index(weekly_growth(opening_versions(valid, "price", "city_name")))
