"""Connected components of large graphs, by alternating star contraction.

Every round points all larger neighbours of a node at the smallest one (large star), then all smaller
ones (small star). Paths shrink by a constant factor a round, so a chain of a million links needs some
twenty rounds, not a million. A round is two grouped minimums, which combine before the shuffle, and
joins that adaptive execution splits where a node has very many neighbours. The edge table is written
after each round, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").filter(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).unionByName(moved).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link: the smallest node that any chain of links reaches.

    Links have no direction and may repeat; those with a null end are ignored. A node linked only to
    itself is its own component.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a is not null and b is not null")
    edges = materialize(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    alone = edges.filter("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    stars = edges.filter("high > low")
    before = None
    while (now := _mark(stars)) != before:
        before = now
        stars = materialize(_small_star(_large_star(stars)), "stars")
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """(item, component): the smallest item connected to each item through any chain of shared keys.

    Each item is linked to the smallest item of each of its keys, never to all items that share the
    key, so a key of a million items costs a million links.
    """
    pairs = edges.select(F.col(item).alias("item"), F.col(key).alias("key"))
    first = pairs.groupBy("key").agg(F.min("item").alias("first"))
    return link_components(pairs.join(first, "key"), "item", "first").select(F.col("node").alias(item), "component")
