"""Regions where sets with long interruptions lie close together.

Everything within some distance of a place is summed up without pairing places: space is cut
into nested cubes, and a cube that lies wholly within reach counts as one row. Only
cubes on the edge are opened, down to single places in the smallest ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.operators.graph import connected_components, set_municipality_edges
from voltwatch.operators.local_weather import EARTH_KM, in_degrees, on_sphere
from voltwatch.worktables import WorkTable

REACH_KM = 100.0
HOT = 1.96
#: Halvings of the smallest cube's number that give the larger ones; the largest is as wide as the reach.
LEVELS = (6, 4, 2, 0)
PLACE = ["latitude", "longitude"]


def _chord(km: float) -> float:
    """Straight distance, in earth radii, of two points that are ``km`` apart over ground."""
    return 2 * math.sin(km / EARTH_KM / 2)


def _side(km: float) -> float:
    """Side of the smallest cubes."""
    return _chord(km) * 1.001 / (1 << LEVELS[0])


def _cube(side: float, level: int, step: tuple[int, int, int] = (0, 0, 0)) -> Column:
    numbers = [F.shiftright(F.floor(F.col(f"at.{axis}") / side).cast("int"), level) + s for axis, s in zip("xyz", step)]
    return F.struct(*[n.alias(axis) for n, axis in zip(numbers, "xyz")])


def within_reach(places: DataFrame, km: float, merge: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Per place, the columns named in ``merge`` merged over all places at most ``km`` away, itself included.

    ``places`` has one row per latitude and longitude, with its point ``at``. ``merge`` gives each column an
    aggregate that may be applied in steps, such as a sum or a minimum.
    """
    side, reach = _side(km), _chord(km)
    merged = [how(c).alias(c) for c, how in merge.items()]
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    todo = places.select(*PLACE, "at", F.explode(F.array(*[_cube(side, LEVELS[0], s) for s in steps])).alias("_outer"))
    whole = []
    for outer, level in zip(LEVELS, LEVELS[1:]):
        width = side * (1 << level)
        cubes = places.groupBy(_cube(side, outer).alias("_outer"), _cube(side, level).alias("_cube")).agg(*merged)
        middle = F.sqrt(sum(F.pow((F.col(f"_cube.{axis}") + 0.5) * width - F.col(f"at.{axis}"), 2) for axis in "xyz"))
        half = width * math.sqrt(3) / 2 + 1e-9
        met = todo.join(cubes, "_outer").withColumn("_middle", middle).where(F.col("_middle") <= reach + half)
        met = WorkTable.write(met.withColumn("_whole", F.col("_middle") <= reach - half).drop("_outer", "_middle"), "cubes in reach").df
        whole.append(met.where("_whole").select(*PLACE, *merge))
        todo = met.where("not _whole").select(*PLACE, "at", F.col("_cube").alias("_outer"))
    others = places.select(_cube(side, LEVELS[-1]).alias("_outer"), F.col("at").alias("_to"), *merge)
    chord = F.sqrt(sum(F.pow(F.col(f"at.{axis}") - F.col(f"_to.{axis}"), 2) for axis in "xyz"))
    every = todo.join(others, "_outer").where(2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0))) <= km).select(*PLACE, *merge)
    for part in whole:
        every = every.union(part)
    return every.groupBy(*PLACE).agg(*merged)


def set_points(current: DataFrame, crosswalk: DataFrame, coordinates: DataFrame, year: int) -> DataFrame:
    """``set_id, latitude, longitude, mean_dec`` of every set with a position and a DEC value in ``year``.

    A set lies in the middle of those of its municipalities whose position is known.
    """
    seats = in_degrees(coordinates, "latitude", "longitude").select("municipality_code", "lat", "lon")
    middle = set_municipality_edges(crosswalk).join(seats, "municipality_code").groupBy("set_id").agg(F.avg("lat").alias("latitude"), F.avg("lon").alias("longitude"))
    dec = current.where((F.col("year") == year) & (F.col("indicator") == "DEC")).groupBy("set_id").agg(F.avg("value").alias("mean_dec"))
    return middle.join(dec, "set_id")


def _regions(hot: DataFrame, km: float) -> DataFrame:
    """``latitude, longitude, hotspot``: the smallest set that each hot place reaches over hot places.

    Each round joins every region with the smallest and the largest other one that its places
    reach, which at least halves the number of regions that are not yet whole.
    """
    table = WorkTable.write(hot.groupBy(*PLACE, "at").agg(F.min("set_id").alias("hotspot")), "hot places").df
    while True:
        both = table.withColumns({"least": F.col("hotspot"), "most": F.col("hotspot")})
        met = within_reach(both, km, {"least": F.min, "most": F.max})
        links = WorkTable.write(met.where("least != most").join(table, PLACE).select("hotspot", F.explode(F.array("least", "most")).alias("other")), "linked regions").df
        if links.isEmpty():
            return table.select(*PLACE, "hotspot")
        joined = connected_components(links, "hotspot", "other")
        renamed = table.join(joined, F.col("hotspot") == F.col("node"), "left")
        table = WorkTable.write(renamed.select(*PLACE, "at", F.coalesce("component", "hotspot").alias("hotspot")), "hot places").df


def outage_hotspots(points: DataFrame, km: float = REACH_KM, hot: float = HOT) -> DataFrame:
    """How far the sets around each set exceed the mean duration, and the hot region that it belongs to.

    ``z_score`` compares the summed durations within ``km`` with those of as many sets drawn at random. It is
    null where all sets are near or durations hardly vary. Sets from ``hot`` on form regions by steps of up to ``km``.
    """
    points = WorkTable.write(points.withColumn("at", on_sphere("latitude", "longitude")), "set points").df
    places = WorkTable.write(points.groupBy(*PLACE, "at").agg(F.count(F.lit(1)).alias("near_sets"), F.sum("mean_dec").alias("_near")), "places").df
    near = within_reach(places, km, {"near_sets": F.sum, "_near": F.sum})
    n, mean, deviation, least, most = points.agg(F.count(F.lit(1)), F.avg("mean_dec"), F.stddev_pop("mean_dec"), F.min("mean_dec"), F.max("mean_dec")).first()
    score = F.lit(None).cast("double")
    if n > 1 and most - least > 1e-9 * max(abs(most), abs(least)):
        k = F.col("near_sets").cast("double")
        expected = deviation * F.sqrt((n * k - k * k) / (n - 1))
        score = F.when(k < n, F.round(F.try_divide(F.col("_near") - k * mean, expected), 9))
    scored = WorkTable.write(points.join(near, PLACE).withColumn("z_score", score), "scored sets").df
    regions = _regions(scored.where(F.col("z_score") >= hot), km)
    return scored.join(regions, PLACE, "left").select(
        "set_id", *PLACE, "mean_dec", "near_sets", "z_score", F.when(F.col("z_score") >= hot, F.col("hotspot")).alias("hotspot")
    )
