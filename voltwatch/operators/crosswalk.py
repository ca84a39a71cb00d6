"""The set-to-municipality crosswalk: trimming, fan-out profiles and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.functions import trim_ws

CROSSWALK_COLUMNS = ["set_id", "municipality_code", "municipality_name", "state"]


def load_crosswalk(raw: DataFrame) -> DataFrame:
    """Crosswalk rows with every column trimmed; repeats kept, codes not reformatted."""
    return raw.select(*[trim_ws(c).alias(c) for c in CROSSWALK_COLUMNS])


def crosswalk_profile(crosswalk: DataFrame) -> DataFrame:
    """One row: distinct non-null sets and sets with over one distinct non-null code."""
    per_set = crosswalk.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.count_distinct("municipality_code").alias("m")
    )
    return per_set.agg(
        F.count(F.lit(1)).cast("bigint").alias("crosswalk_sets"),
        F.count_if(F.col("m") > 1).cast("bigint").alias("crosswalk_multi_sets"),
    )


def crosswalk_fanout(crosswalk: DataFrame) -> DataFrame:
    """Per set: rows, distinct municipalities and states, and whether it spans several."""
    out = crosswalk.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("municipality_code").alias("municipalities"),
        F.count_distinct("state").alias("states"),
    )
    return out.select(
        "set_id",
        F.col("rows").cast("bigint"),
        F.col("municipalities").cast("bigint"),
        F.col("states").cast("bigint"),
        (F.col("municipalities") > 1).alias("multi"),
    )


def crosswalk_orphans(indicators: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sets present on only one side: indicators without crosswalk rows and vice versa.

    Both sides are first reduced to one row per set, so the full outer join
    works on set counts rather than on delivered rows.
    """
    ind = indicators.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.count(F.lit(1)).alias("ind_rows"))
    cw = crosswalk.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.count(F.lit(1)).alias("cw_rows"))
    j = ind.join(cw, "set_id", "full_outer")
    side = F.when(F.col("cw_rows").isNull(), "no_crosswalk").when(F.col("ind_rows").isNull(), "no_indicators")
    out = j.select("set_id", side.alias("side"), F.coalesce("ind_rows", "cw_rows").cast("bigint").alias("rows"))
    return out.filter(F.col("side").isNotNull())


def sets_per_municipality(crosswalk: DataFrame, population: DataFrame) -> DataFrame:
    """Per municipality code: distinct sets serving it, rows, and its census entry."""
    per_code = crosswalk.filter(F.col("set_id").isNotNull() & F.col("municipality_code").isNotNull()).groupBy(
        "municipality_code"
    ).agg(F.count_distinct("set_id").alias("sets"), F.count(F.lit(1)).alias("rows"))
    census = population.groupBy("municipality_code").agg(F.min("census_name").alias("census_name"))
    j = per_code.join(census.withColumn("in_census", F.lit(True)), "municipality_code", "left")
    return j.select(
        "municipality_code",
        F.col("sets").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.coalesce("in_census", F.lit(False)).alias("in_census"),
        "census_name",
    )


def state_conflicts(crosswalk: DataFrame, code_states: DataFrame) -> DataFrame:
    """Codes whose rows disagree on state, or whose state differs from the code's prefix state.

    ``code_states`` maps a two-character code prefix to its expected state.
    """
    rows = crosswalk.filter(F.col("municipality_code").isNotNull() & F.col("state").isNotNull())
    per_code = rows.groupBy("municipality_code").agg(F.array_sort(F.collect_set("state")).alias("states"))
    per_code = per_code.withColumn("prefix", F.substring("municipality_code", 1, 2))
    j = per_code.join(code_states, "prefix", "left")
    bad = (F.size("states") > 1) | F.coalesce(F.col("states")[0] != F.col("expected_state"), F.lit(False))
    return j.filter(bad).select("municipality_code", "states", "expected_state")


def state_pairs(crosswalk: DataFrame) -> DataFrame:
    """Distinct (set_id, state) pairs with a non-null state; a set may have several."""
    return crosswalk.filter(F.col("state").isNotNull() & F.col("set_id").isNotNull()).select("set_id", "state").distinct()


def main_state(crosswalk: DataFrame) -> DataFrame:
    """A set's most frequent non-null state (repeats counted), ties to the smallest state."""
    counts = crosswalk.filter(F.col("state").isNotNull() & F.col("set_id").isNotNull()).groupBy("set_id", "state").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("set_id").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("state").alias("s"))).alias("b"))
    return best.select("set_id", F.col("b.s").alias("state"))
