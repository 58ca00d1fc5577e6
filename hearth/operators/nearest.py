"""Exact nearest neighbours on the globe, without comparing all pairs.

Positions become points of the unit sphere, so neither the poles nor the 180th meridian are special. Cubes
of several sizes cover the sphere. Each place looks for its neighbours around the smallest cube that holds
enough items besides itself: whatever is nearer than the far corner of that cube is a candidate. Crowded
areas are thus searched in small cubes and empty ones in large cubes, and the number of comparisons
grows with the number of places. Items at the same place share one search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.groups import join_on_keys
from hearth.session import materialize

EARTH_RADIUS_M = 6_371_000

# Cube sides are 2 / 4^level of the earth's radius: level 12 is under a metre, level 0 holds everything.
FINEST_LEVEL = 12

c = F.col
_AXES = ("x", "y", "z")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    chord = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")


def _side(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(4.0), level)


def _cell(value: Column, level: Column) -> Column:
    """Number of the cube along one axis; the sphere spans -1 to 1."""
    last = F.pow(F.lit(4.0), level) - 1
    return F.greatest(F.lit(0), F.least(F.floor((value + 1) / _side(level)), last)).cast("long")


def nearest_items(items: DataFrame, k: int, within: Sequence[str], item: str = "id", lat: str = "lat", lon: str = "lon",
                  carry: Sequence[str] = ()) -> DataFrame:
    """(item, rank, neighbour): the ``k`` nearest other items with the same values in ``within``.

    ``item`` is unique and not null, like the position. ``neighbour`` is a struct of ``distance_m``, the
    neighbour's ``item`` and its ``carry`` columns. Ranks follow the distance in whole metres and then the
    item. Items with fewer than ``k`` others get fewer rows.
    """
    place = [*within, lat, lon]
    items = materialize(items.select(item, *place, *carry), "positions")

    # Only the first k + 1 items of a place can be among anyone's k nearest.
    first = F.row_number().over(Window.partitionBy(*place).orderBy(item))
    angle = {a: F.radians(c(a)) for a in (lat, lon)}
    points = materialize(
        items.withColumn("nth", first).filter(c("nth") <= k + 1)
        .withColumns({"x": F.cos(angle[lat]) * F.cos(angle[lon]), "y": F.cos(angle[lat]) * F.sin(angle[lon]), "z": F.sin(angle[lat])}), "points")

    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))
    in_cells = points.withColumn("level", levels).withColumns({f"cell_{a}": _cell(c(a), c("level")) for a in _AXES})
    cell = [*within, "level", *[f"cell_{a}" for a in _AXES]]
    full = in_cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).filter((c("n") > k) | (c("level") == 0))
    places = in_cells.filter(c("nth") == 1)
    search = join_on_keys(places, full, cell, "inner").groupBy(*place, *_AXES).agg(F.max("level").alias("level"))

    # A neighbour may round to the same metre as one at the cube's far corner: look two metres further.
    # The area to search is covered by cubes one size up, at most two along each axis.
    reach = F.sqrt(F.lit(3.0)) * _side(c("level")) + 2 / EARTH_RADIUS_M
    wider = F.greatest(c("level") - 1, F.lit(0))
    search = search.withColumn("reach", reach).withColumn("level", wider)
    for a in _AXES:
        around = F.sequence(_cell(c(a) - c("reach"), c("level")), _cell(c(a) + c("reach"), c("level")))
        search = search.withColumn(f"cell_{a}", F.explode(around))
    search = search.select(*cell, c(lat).alias("from_lat"), c(lon).alias("from_lon"), "reach", *[c(a).alias(f"from_{a}") for a in _AXES])

    # The cubes hold much more than the reach does. What lies outside it is left out here, before anything is sorted.
    found = join_on_keys(search, in_cells.select(*cell, lat, lon, item, *_AXES, *carry), cell, "inner")
    apart = sum(((c(a) - c(f"from_{a}")) * (c(a) - c(f"from_{a}")) for a in _AXES), F.lit(0.0))
    found = found.filter(apart <= c("reach") * c("reach")).select(*within, "from_lat", "from_lon", F.struct(
        distance_m(c("from_lat"), c("from_lon"), c(lat), c(lon)).alias("distance_m"), item, *carry).alias("neighbour"))
    start = [*within, "from_lat", "from_lon"]
    best = Window.partitionBy(*start).orderBy("neighbour.distance_m", f"neighbour.{item}")
    nearest = (found.withColumn("nth", F.row_number().over(best)).filter(c("nth") <= k + 1)
               .groupBy(*start).agg(F.sort_array(F.collect_list(F.struct("nth", "neighbour"))).alias("nearest"))
               .withColumnsRenamed({"from_lat": lat, "from_lon": lon}))

    others = F.slice(F.filter("nearest", lambda n: n["neighbour"][item] != c(item)), 1, k)
    return (join_on_keys(items.select(item, *place), nearest, place, "inner")
            .select(item, F.posexplode(others).alias("position", "found"))
            .select(item, (c("position") + 1).cast("int").alias("rank"), "found.neighbour"))
