"""Lasting changes of level in each set's monthly interruption duration and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["set_id", "indicator"]
LEAST_MONTHS = 12
#: Delivered rows of all indicators for each task that looks through series.
ROWS_PER_TASK = 1_000_000


def level_shifts(current: DataFrame, least: int = LEAST_MONTHS) -> DataFrame:
    """The month from which each set's DEC and FEC lay on another level, and how clear the change is.

    A series is cut in two where the means of its parts explain most of its variance; both parts
    have ``least`` months or more. Series that are shorter than two parts or never vary give no row.
    Among equally good cuts the earliest counts. A series has one value per month, which bounds
    what a window over it holds.
    """
    series = current.where("year is not null and indicator in ('DEC', 'FEC')").select(*SERIES, "year", "month", "value")
    whole = Window.partitionBy(*SERIES)
    in_time = whole.orderBy("year", "month")
    before, after = in_time.rowsBetween(Window.unboundedPreceding, -1), in_time.rowsBetween(0, Window.unboundedFollowing)
    cuts = series.withColumns({
        "_a": F.count("value").over(before), "_b": F.count("value").over(after),
        "mean_before": F.avg("value").over(before), "mean_after": F.avg("value").over(after),
        "_spread": F.var_pop("value").over(whole), "_varies": F.max("value").over(whole) > F.min("value").over(whole),
    }).where((F.col("_a") >= least) & (F.col("_b") >= least) & F.col("_varies"))
    months = F.col("_a") + F.col("_b")
    gain = F.col("_a") * F.col("_b") / months * F.pow(F.col("mean_after") - F.col("mean_before"), 2)
    found = F.struct(
        (-F.round(gain, 9)).alias("order"), "year", "month", "mean_before", "mean_after",
        F.least(F.try_divide(gain, F.col("_spread") * months), F.lit(1.0)).alias("explained"), months.alias("months"),
    )
    return cuts.groupBy(*SERIES).agg(F.min(found).alias("_cut")).select(
        *SERIES, *[f"_cut.{c}" for c in ("year", "month", "mean_before", "mean_after", "explained", "months")]
    )
