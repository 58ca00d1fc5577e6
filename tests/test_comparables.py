"""Nearest items against a comparison of all pairs."""

import math
import random

from hearth.operators.nearest import EARTH_RADIUS_M, nearest_items
from hearth.plans import comparables


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1))))


def all_pairs(rows, k):
    out = []
    for kind, item, lat, lon in rows:
        others = sorted((metres((lat, lon), (r[2], r[3])), r[1]) for r in rows if r[0] == kind and r[1] != item)
        out += [(item, rank + 1, *found) for rank, found in enumerate(others[:k])]
    return sorted(out)


def found(df, k):
    return sorted((r["id"], r["rank"], r["neighbour"]["distance_m"], r["neighbour"]["id"])
                  for r in nearest_items(df, k, within=["kind"]).collect())


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    spots = [(19.07, 72.87), (0.001, 179.9999), (0.001, -179.9999), (89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (28.61, 77.2)]
    rows = []
    for i in range(700):
        lat, lon = rng.choice(spots)
        spread = rng.choice([0, 0, 1e-5, 1e-3, 0.1])
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        rows.append((rng.choice("aaab"), i, lat, lon + rng.uniform(-spread, spread) if abs(lon) < 179 else lon))
    rows += [("few", 900, 10.0, 10.0), ("few", 901, -10.0, -170.0), ("alone", 902, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "kind string, id long, lat double, lon double")
    assert found(df, 5) == all_pairs(rows, 5)
    assert found(df.filter("false"), 5) == []


def test_far_items_are_left_out_before_sorting(spark):
    df = spark.createDataFrame([("a", i, 10.0 + i / 100, 20.0) for i in range(30)], "kind string, id long, lat double, lon double")
    plan = nearest_items(df, 2, within=["kind"])._jdf.queryExecution().sparkPlan().toString()
    assert [line for line in plan.split("\n") if "Join" in line and "(reach" in line]


def test_listings_of_the_same_kind(spark, small_tables):
    rows = comparables.comparable_listings(spark, small_tables).collect()
    assert rows and all(r["listing_id"] != r["comp_listing_id"] and 1 <= r["comp_rank"] <= 5 for r in rows)
    assert len({(r["listing_id"], r["comp_rank"]) for r in rows}) == len(rows)
