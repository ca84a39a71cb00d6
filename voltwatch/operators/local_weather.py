"""Weather near a place: stations by distance, and the storms that each station recorded.

Positions become points on the unit sphere in three dimensions. There the straight distance
grows with the distance over ground, and cubes of equal side serve as a grid everywhere, at
the poles and the date line too. A search looks into the cubes around a place, and only places
that find too few stations look again in a coarser grid, so no step compares all places
with all stations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.functions import parse_weather_number, trim_ws
from voltwatch.operators.weather import dedup_hours
from voltwatch.worktables import WorkTable

EARTH_KM = 6371.0
#: Sides of the grids' cubes in earth radii, about 320 and 2,500 km; the last grid holds the whole sphere.
GRID_SIDES = (0.05, 0.4, 2.1)
FIRST_NEIGHBOURS = 8
STATION = ["station_code", "station", "state"]


def in_degrees(rows: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """The rows with two valid coordinates, and these as the numbers ``lat`` and ``lon``."""
    lat, lon = (parse_weather_number(trim_ws(c)) for c in (latitude, longitude))
    return rows.withColumns({"lat": lat, "lon": lon}).where("abs(lat) <= 90 and abs(lon) <= 180")


def on_sphere(lat: str, lon: str) -> Column:
    """The point on the unit sphere at two coordinates in degrees."""
    a, b = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z"))


def positioned(rows: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """The rows with two valid coordinates, and ``at``, their point on the unit sphere."""
    return in_degrees(rows, latitude, longitude).withColumn("at", on_sphere("lat", "lon")).drop("lat", "lon")


def station_positions(preambles: DataFrame) -> DataFrame:
    """``station_code, at``: from the first file of a station that states a valid position."""
    value = lambda key: F.max(F.when(F.col("meta_key") == key, F.col("meta_value")))
    files = preambles.groupBy("file_name").agg(
        value("CODIGO (WMO)").alias("station_code"), value("LATITUDE").alias("_latitude"), value("LONGITUDE").alias("_longitude")
    )
    valid = positioned(files.where("station_code is not null"), "_latitude", "_longitude")
    return valid.groupBy("station_code").agg(F.min_by("at", "file_name").alias("at"))


def _cell(point: str, side: float, step: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(F.col(f"{point}.{axis}") / side) + s).cast("int").alias(axis) for axis, s in zip("xyz", step)])


def _around(point: str, side: float) -> Column:
    """The cube of a point and the 26 next to it."""
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    return F.array(*[_cell(point, side, step) for step in steps])


def _km(a: str, b: str) -> Column:
    """Distance over ground between two points of the unit sphere."""
    chord = F.sqrt(sum(F.pow(F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}"), 2) for axis in "xyz"))
    return 2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def station_neighbours(stations: DataFrame, most_km: float) -> DataFrame:
    """``station_code, other, km, place``: other stations within ``most_km``, at most GRID_SIDES[0] radii, nearest first."""
    side = GRID_SIDES[0]
    around = stations.select("station_code", F.col("at").alias("_from"), F.explode(_around("at", side)).alias("_cell"))
    others = stations.select(F.col("station_code").alias("other"), "at", _cell("at", side).alias("_cell"))
    near = around.join(others, "_cell").where("other != station_code").select("station_code", "other", _km("at", "_from").alias("km"))
    order = Window.partitionBy("station_code").orderBy("km", "other")
    return near.where(F.col("km") <= most_km).withColumn("place", F.row_number().over(order))


def fill_rain_gaps(hours: DataFrame, stations: DataFrame, year: int, most_km: float = 300.0, k: int = 3) -> DataFrame:
    """Every hour of ``year`` from a station's first to its last line, with rain measured or taken from its neighbours.

    An hour without a reading gets the mean of the ``k`` nearest readings of that hour within
    ``most_km``, weighted by the inverse square of the distance. Only measured rain fills gaps. Most
    gaps find their readings at the FIRST_NEIGHBOURS nearest stations; only the others ask all.
    """
    rain = F.when(F.col("rain_mm") >= 0, F.struct("file_name", "line_no", F.col("rain_mm").alias("rain")))
    given = _hourly(hours.where((F.year("obs_date") == year) & F.col("station_code").isNotNull())).withColumn("_t", _since_1970())
    read = WorkTable.write(given.groupBy("station_code", "_t").agg(F.min(rain)["rain"].alias("rain_mm")), "hourly rain").df
    life = read.groupBy("station_code").agg(F.min("_t").alias("first"), F.max("_t").alias("last"))
    every = life.select("station_code", F.explode(F.sequence("first", "last")).alias("_t"))
    every = WorkTable.write(every.join(read, ["station_code", "_t"], "left"), "all station hours").df
    readings = read.where("rain_mm is not null").select(F.col("station_code").alias("other"), "_t", "rain_mm")

    neighbours = WorkTable.write(station_neighbours(stations, most_km), "station neighbours").df
    gaps = every.where("rain_mm is null").select("station_code", "_t")
    nearest = Window.partitionBy("station_code", "_t").orderBy("place")

    def found(gaps: DataFrame, neighbours: DataFrame) -> DataFrame:
        offers = gaps.join(neighbours, "station_code").join(readings, ["other", "_t"])
        return offers.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k)

    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    mean = [(F.sum(weight * F.col("rain_mm")) / F.sum(weight)).alias("_filled"), F.count(F.lit(1)).cast("int").alias("_used")]
    first = found(gaps, neighbours.where(F.col("place") <= FIRST_NEIGHBOURS)).groupBy("station_code", "_t").agg(*mean)
    first = WorkTable.write(first.where(F.col("_used") == k), "filled hours").df
    open_gaps = gaps.join(first, ["station_code", "_t"], "left_anti")
    filled = first.union(found(open_gaps, neighbours).groupBy("station_code", "_t").agg(*mean))
    measured = F.col("rain_mm").isNotNull()
    return every.join(filled, ["station_code", "_t"], "left").select(
        "station_code", F.date_from_unix_date(F.floor(F.col("_t") / 24).cast("int")).alias("obs_date"), F.pmod("_t", F.lit(24)).cast("int").alias("hour"),
        F.coalesce("rain_mm", "_filled").alias("rain_mm"),
        F.when(measured, "measured").when(F.col("_used") > 0, "filled").otherwise("missing").alias("source"),
        F.coalesce("_used", F.lit(0)).alias("neighbours"),
    )


def nearest_stations(places: DataFrame, stations: DataFrame, months: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest stations of every place in every month, fewer if a month has fewer.

    ``places`` has ``municipality_code, at``; ``months`` one row per station and month of a
    single year with the STATION columns, ``year`` and ``month``; ``stations`` their positions. Adds ``km`` to the rows
    of ``months``. Stations at one distance go by code, name and state.
    """
    readings = WorkTable.write(months.join(stations, "station_code"), "positioned station months").df
    todo = places.select("municipality_code", "at", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    order = Window.partitionBy("municipality_code", "month").orderBy("km", *STATION)
    found = []
    for side in GRID_SIDES:
        around = todo.select("municipality_code", "month", F.col("at").alias("_from"), F.explode(_around("at", side)).alias("_cell"))
        chord = F.sqrt(sum(F.pow(F.col(f"at.{axis}") - F.col(f"_from.{axis}"), 2) for axis in "xyz"))
        near = around.join(readings.withColumn("_cell", _cell("at", side)), ["month", "_cell"]).withColumn("_chord", chord)
        near = near.where(F.col("_chord") <= side).withColumn("km", 2 * EARTH_KM * F.asin(F.least(F.col("_chord") / 2, F.lit(1.0))))
        best = near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
        best = WorkTable.write(best.drop("_from", "_cell", "_chord", "at"), "nearest stations").df
        if side == GRID_SIDES[-1]:
            found.append(best)
            break
        full = best.where(F.col("_place") == k).select("municipality_code", "month")
        found.append(best.join(full, ["municipality_code", "month"], "left_semi"))
        todo = todo.join(full, ["municipality_code", "month"], "left_anti")
    return reduce(DataFrame.unionByName, found).drop("_place")


def weather_by_distance(nearest: DataFrame) -> DataFrame:
    """Monthly weather of each municipality from its nearest stations."""
    return nearest.groupBy("municipality_code", "year", "month").agg(
        F.avg("rain_total_mm").alias("rain_mm"),
        F.max("max_gust_ms").alias("max_gust_ms"),
        F.avg("heavy_rain_hours").alias("heavy_rain_hours"),
        F.count(F.lit(1)).cast("int").alias("stations"),
        F.min("km").alias("nearest_km"),
    )


def _hourly(hours: DataFrame) -> DataFrame:
    """Rows with a valid hour, as two digits."""
    return hours.withColumn("hour", F.substring(F.trim("hour"), 1, 2)).where(F.col("hour").rlike("^([01][0-9]|2[0-3])$"))


def _since_1970() -> Column:
    """Hours from the start of 1970 to a row's date and two-digit hour."""
    return F.unix_date("obs_date") * 24 + F.col("hour").cast("int")


def storm_episodes(hours: DataFrame, heavy_mm: float = 10.0, dry_hours: int = 6) -> DataFrame:
    """Storms of each station: rainy hours at most ``dry_hours`` apart, at least one of them heavy.

    An hour reported more than once counts once. A station has one row per hour of its life by
    then, which is what a window over it may hold.
    """
    rainy = dedup_hours(_hourly(hours)).where("rain_mm > 0").withColumn("_t", _since_1970())
    by_time = Window.partitionBy("station_code").orderBy("_t")
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(by_time) > dry_hours).cast("int"), F.lit(1))
    storms = rainy.withColumn("_starts", starts).withColumn("_storm", F.sum("_starts").over(by_time))
    out = storms.groupBy("station_code", "_storm").agg(
        F.min_by(F.struct("obs_date", F.col("hour").cast("int").alias("hour"), "state"), "_t").alias("first"),
        (F.max("_t") - F.min("_t") + 1).cast("int").alias("duration_hours"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("rain_mm").alias("peak_mm"),
        F.count_if(F.col("rain_mm") >= heavy_mm).alias("heavy_hours"),
        F.max("gust_ms").alias("max_gust_ms"),
    )
    return out.where("heavy_hours > 0").select(
        "station_code", F.col("first.obs_date").alias("start_date"), F.col("first.hour").alias("start_hour"), "duration_hours",
        F.col("first.state").alias("state"), "rain_mm", "peak_mm", "heavy_hours", "max_gust_ms",
    )
