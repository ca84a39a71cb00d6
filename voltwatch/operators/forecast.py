"""Forecast a set's monthly interruption duration from the years before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_YEARS = 2
SMALLEST_RATIO, LARGEST_RATIO = 0.1, 4.0


def monthly_forecast(current: DataFrame, year: int, code: str = "DEC") -> DataFrame:
    """Twelve forecasts for each set with a value in the year before, and the actual values known.

    A set's level is its median over the last two years. The season of a month is the geometric
    mean ratio of all sets' values to their levels, each kept between ``SMALLEST_RATIO`` and
    ``LARGEST_RATIO`` so that single storms do not count as season. Nothing of ``year`` or later is learned from.
    """
    values = current.where((F.col("indicator") == code) & F.col("year").isNotNull()).select("set_id", "year", "month", "value")
    past = values.where(F.col("year").between(year - LEVEL_YEARS, year - 1))
    levels = past.groupBy("set_id").agg(F.percentile("value", 0.5).alias("level"), F.max("year").alias("_last")).where(F.col("_last") == year - 1)
    ratio = F.least(F.greatest(F.col("value") / F.col("level"), F.lit(SMALLEST_RATIO)), F.lit(LARGEST_RATIO))
    ratios = past.join(levels.where("level > 0"), "set_id").select("month", ratio.alias("ratio"))
    season = ratios.groupBy("month").agg(F.exp(F.avg(F.log("ratio"))).alias("season"))
    actual = values.where(F.col("year") == year).select("set_id", "month", F.col("value").alias("actual"))
    months = levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.join(F.broadcast(season), "month", "left").join(actual, ["set_id", "month"], "left").select(
        "set_id", F.lit(year).alias("year"), "month",
        F.greatest(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast"), "actual",
    )
