"""Transitive property grouping against a brute-force union-find, and the ppsf model's held-out error."""

import random

from pyspark.sql import functions as F

from hearth.operators.components import connected_components, link_components
from hearth.plans import crosspost, gold, model


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for item, key in edges:
        find(item)
        by_key.setdefault(key, []).append(item)
    for items in by_key.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for item in parent:
        groups.setdefault(find(item), []).append(item)
    return {item: min(members) for members in groups.values() for item in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(i, f"k{rng.randrange(60)}") for i in range(200) for _ in range(rng.randrange(0, 3))]
    edges += [(i, f"own{i}") for i in range(200)]
    # A chain needing many rounds, and one hot key shared by a large share of the items.
    edges += [(300 + i, f"chain{i}") for i in range(12)] + [(301 + i, f"chain{i}") for i in range(12)]
    edges += [(i, "hot") for i in range(400, 470)]
    df = spark.createDataFrame(edges, "item long, key string")
    got = {r["item"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_property_groups_on_built_listings(spark):
    # Made-up current listings. 1 and 2 share a photo and 2 and 3 a place, each with equal sizes. 4 is another
    # floor of the same tower as 3; 5 and 6 share only a placeholder photo; 7 shares a photo but not the size.
    rows = [
        (1, 11, ["a.jpg"], True, 12.0, 77.0, 1, 3, 1200.0),
        (2, 12, ["a.jpg", "b.jpg"], True, 12.5, 77.5, 4, 3, 1200.0),
        (3, 13, ["c.jpg"], True, 12.5, 77.5, 4, 3, 1200.0),
        (4, 11, None, True, 12.5, 77.5, 5, 3, 1200.0),
        (5, 14, ["https://x.example/no-photo.jpg"], False, 0.0, 0.0, 1, 2, 800.0),
        (6, 15, ["https://x.example/no-photo.jpg"], False, 0.0, 0.0, 1, 2, 800.0),
        (7, 15, ["a.jpg"], False, 0.0, 0.0, 1, 2, 800.0),
    ]
    df = spark.createDataFrame(rows, "listing_id long, owner_id long, all_image_paths array<string>, has_coordinates boolean, "
                                     "latitude double, longitude double, floor_no long, bedrooms long, covered_area_sqft double")
    got = {r["listing_id"]: (r["property_id"], r["group_listings"], r["group_sellers"])
           for r in crosspost.property_groups(df).collect()}
    assert got == {1: (1, 3, 3), 2: (1, 3, 3), 3: (1, 3, 3), **{i: (i, 1, 1) for i in (4, 5, 6, 7)}}


def test_long_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5000), (None, 3), (6001, 6000), (6000, 6001)]
    got = {r["node"]: r["component"] for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1001)}, 5000: 5000, 6000: 6000, 6001: 6000}
    assert link_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_model_beats_constant_on_held_out_listings(spark, data_root):
    current = gold.current_listings(spark, f"{data_root}/sf0.01")
    fold = F.pmod(F.xxhash64("listing_id"), F.lit(5))
    train, test = current.filter(fold != 0), current.filter(fold == 0)
    fitted = model.fit(train)
    scored = model.score(fitted, test).filter(F.col("benchmark_price_per_sqft").isNotNull())
    base = train.filter(F.col("benchmark_price_per_sqft").isNotNull()).agg(
        F.avg(F.log("benchmark_price_per_sqft"))).first()[0]
    err = scored.select(
        F.avg(F.abs(F.log("benchmark_price_per_sqft") - F.log("expected_price_per_sqft"))).alias("m"),
        F.avg(F.abs(F.log("benchmark_price_per_sqft") - F.lit(base))).alias("c")).first()
    assert err["m"] < 0.7 * err["c"]
    flags = {r[0] for r in scored.select("pricing_flag").distinct().collect()}
    assert flags <= {"over", "under", "fair"}
