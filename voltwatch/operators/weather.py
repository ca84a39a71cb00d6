"""Weather roll-ups and station data-quality reports over the hourly rows.

Hourly rows become station-months and then state-months. Both steps are
hash aggregations that combine map-side, so a station holding a large share
of the hours never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, STATION_SENTINEL, StudyParams

STATION_KEY = ["state", "station", "station_code", "year", "month"]
STATE_KEY = ["state", "year", "month"]


def _keyed(hours: DataFrame, params: StudyParams) -> DataFrame:
    """Target-year hours whose station-month key is complete (null keys are dropped)."""
    cond = F.col("year") == params.year
    for k in STATION_KEY:
        cond = cond & F.col(k).isNotNull()
    return hours.filter(cond)


def station_months(hours: DataFrame, params: StudyParams = DEFAULT_PARAMS, empty_as_null: bool = False) -> DataFrame:
    """One row per station and month of the target year.

    Rain totals are 0 when no hour has a reading (null with ``empty_as_null``,
    so that such months do not pull a state mean down); the strongest gust is
    null when none was measured; heavy hours count rain at or above the
    threshold. Repeated hours count each time.
    """
    total = F.sum("rain_mm") if empty_as_null else F.coalesce(F.sum("rain_mm"), F.lit(0.0))
    out = _keyed(hours, params).groupBy(*STATION_KEY).agg(
        total.alias("rain_total_mm"),
        F.max("gust_ms").alias("max_gust_ms"),
        F.count_if(F.col("rain_mm") >= params.rain_threshold_mm).cast("bigint").alias("heavy_rain_hours"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
    )
    return out.select(*STATION_KEY, "rain_total_mm", "max_gust_ms", "heavy_rain_hours", "hours")


def state_months(stations: DataFrame) -> DataFrame:
    """One row per state and month: mean station total, max gust, heavy hours, stations.

    ``station_count`` counts distinct station names, so two codes sharing a
    name count once while both totals enter the mean.
    """
    return stations.groupBy(*STATE_KEY).agg(
        F.avg("rain_total_mm").alias("mean_rain_mm"),
        F.max("max_gust_ms").alias("max_gust_ms"),
        F.sum("heavy_rain_hours").cast("bigint").alias("heavy_rain_hours"),
        F.count_distinct("station").cast("bigint").alias("station_count"),
    )


def dedup_hours(hours: DataFrame) -> DataFrame:
    """One row per station code, date and hour: the copy from the smallest file, then line.

    Rows without a station code or a valid date are dropped. The choice is a
    minimum aggregate, so the copies never meet in one window partition.
    """
    valid = hours.filter(F.col("station_code").isNotNull() & F.col("obs_date").isNotNull())
    cols = ["file_name", "line_no", "state", "station", "year", "month", "rain_mm", "gust_ms"]
    best = valid.groupBy("station_code", "obs_date", "hour").agg(F.min(F.struct(*cols)).alias("b"))
    return best.select("station_code", "obs_date", "hour", *[F.col(f"b.{c}").alias(c) for c in cols])


def duplicate_hours(hours: DataFrame) -> DataFrame:
    """Station hours reported more than once, within a file or across files."""
    valid = hours.filter(F.col("station_code").isNotNull() & F.col("obs_date").isNotNull())
    reading = F.struct("rain_mm", "gust_ms")
    out = valid.groupBy("station_code", "obs_date", "hour").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min(reading).alias("lo"),
        F.max(reading).alias("hi"),
    )
    return out.filter(F.col("copies") > 1).select(
        "station_code",
        "obs_date",
        "hour",
        F.col("copies").cast("bigint"),
        F.col("files").cast("bigint"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differing"),
    )


def data_gaps(hours: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per station code and month: calendar hours, distinct hours present and missing readings."""
    rows = _keyed(hours, params)
    days = F.dayofmonth(F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    per_hour = rows.groupBy("station_code", "year", "month", "obs_date", "hour").agg(
        F.count_if(F.col("rain_mm").isNull()).alias("rain_missing"),
        F.count_if(F.col("gust_ms").isNull()).alias("gust_missing"),
        F.max(F.col("rain_mm").isNotNull()).alias("has_rain"),
    )
    present = F.col("obs_date").isNotNull() & F.col("hour").isNotNull()
    out = per_hour.groupBy("station_code", "year", "month").agg(
        F.count_if(present).alias("distinct_hours"),
        F.sum("rain_missing").alias("rain_missing"),
        F.sum("gust_missing").alias("gust_missing"),
        F.count_if(present & F.col("has_rain")).alias("rain_hours"),
    )
    hours_in_month = (days * 24).cast("int")
    return out.select(
        "station_code",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        hours_in_month.alias("hours_in_month"),
        F.col("distinct_hours").cast("bigint"),
        F.col("rain_missing").cast("bigint"),
        F.col("gust_missing").cast("bigint"),
        (F.col("rain_hours") / hours_in_month).alias("coverage"),
    )


def sentinel_counts(hours: DataFrame, sentinel: float = STATION_SENTINEL) -> DataFrame:
    """Per file with a sentinel reading: sentinel counts and rain sums with and without them."""
    out = hours.groupBy("file_name").agg(
        F.count_if(F.col("rain_mm") == sentinel).alias("rain_sentinels"),
        F.count_if(F.col("gust_ms") == sentinel).alias("gust_sentinels"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("rain_mm").alias("rain_sum_with"),
        F.sum(F.when(F.col("rain_mm") != sentinel, F.col("rain_mm"))).alias("rain_sum_without"),
    )
    return out.filter((F.col("rain_sentinels") > 0) | (F.col("gust_sentinels") > 0)).select(
        "file_name",
        F.col("rain_sentinels").cast("bigint"),
        F.col("gust_sentinels").cast("bigint"),
        F.col("rows").cast("bigint"),
        "rain_sum_with",
        "rain_sum_without",
    )


def name_collisions(stations: DataFrame) -> DataFrame:
    """Station names shared by several codes within a state."""
    out = stations.groupBy("state", "station").agg(
        F.count_distinct("station_code").alias("codes"),
        F.count(F.lit(1)).alias("station_months"),
    )
    return out.filter(F.col("codes") > 1).select(
        "state", "station", F.col("codes").cast("bigint"), F.col("station_months").cast("bigint")
    )


def coverage(hours: DataFrame, stations: DataFrame, states: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per state: months with weather, station names, files and heavy hours of the target year."""
    months = states.groupBy("state").agg(
        F.count_distinct("month").alias("months_covered"),
        F.sum("heavy_rain_hours").alias("heavy_rain_hours"),
    )
    names = stations.groupBy("state").agg(F.count_distinct("station").alias("station_names"))
    files = _keyed(hours, params).groupBy("state").agg(F.count_distinct("file_name").alias("files"))
    j = months.join(names, "state", "left").join(files, "state", "left")
    return j.select(
        "state",
        F.col("months_covered").cast("bigint"),
        F.coalesce("station_names", F.lit(0)).cast("bigint").alias("station_names"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.col("heavy_rain_hours").cast("bigint"),
    )


def weather_profile(lines_files: DataFrame, states: DataFrame) -> dict[str, int]:
    """Station files offered, states covered and state-month rows (three small counts)."""
    files = lines_files.agg(F.count(F.lit(1))).first()[0]
    s = states.agg(F.count_distinct("state"), F.count(F.lit(1))).first()
    return {"station_files": int(files), "weather_states": int(s[0]), "weather_state_months": int(s[1])}
