"""Distributors by tax id, and sets that exceed the regulator's yearly limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwatch.functions import parse_br_number, parse_iso_date, trim_ws, whole_number


def tax_id(column: str) -> Column:
    """The digits of a tax id with lost leading zeros restored; null without any digit."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(F.length(digits) >= 14, digits).when(digits != "", F.lpad(digits, 14, "0"))


def distributor_registry(raw: DataFrame) -> DataFrame:
    """One row per tax id: its latest name, all names, number of sets, first and last delivery, rows.

    Rows are first reduced to one per company, name and set, so that a large company is no large group.
    """
    name = F.when(trim_ws("distributor") != "", trim_ws("distributor"))
    rows = raw.select(
        tax_id("cnpj").alias("cnpj"), name.alias("name"), trim_ws("set_id").alias("set_id"), parse_iso_date("generated_on").alias("on")
    ).where("cnpj is not null")
    small = rows.groupBy("cnpj", "name", "set_id").agg(F.min("on").alias("first"), F.max("on").alias("last"), F.count(F.lit(1)).alias("n"))
    age = F.coalesce(-F.unix_date("last"), F.lit(2**31 - 1))
    return small.groupBy("cnpj").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct(age.alias("age"), "name")))["name"].alias("distributor"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.count_distinct("set_id").alias("sets"),
        F.min("first").alias("first_delivery"),
        F.max("last").alias("last_delivery"),
        F.sum("n").alias("rows"),
    )


def limits_in_force(raw: DataFrame) -> DataFrame:
    """The latest published limit of each set, indicator and year; the largest of one day."""
    typed = raw.select(
        trim_ws("set_id").alias("set_id"), whole_number("year_text").alias("year"), trim_ws("indicator").alias("indicator"),
        F.struct(parse_iso_date("generated_on").alias("on"), parse_br_number("limit_text").alias("limit")).alias("published"),
    ).where("set_id is not null and year is not null and published.limit is not null and indicator in ('DEC', 'FEC')")
    return typed.groupBy("set_id", "year", "indicator").agg(F.max("published")["limit"].alias("limit_value"))


def limit_violations(annual: DataFrame, limits: DataFrame) -> DataFrame:
    """Set-years above their limit, ranked by excess within each indicator.

    Ranks are counted in bands of a tenth, so that no task orders all rows of an indicator.
    """
    values = annual.select("set_id", "year", F.explode(F.create_map(F.lit("DEC"), "annual_dec", F.lit("FEC"), "annual_fec")).alias("indicator", "annual_value"))
    excess = F.round(F.col("annual_value") - F.col("limit_value"), 9)
    over = values.join(limits, ["set_id", "year", "indicator"]).withColumn("excess", excess).where("excess > 0")
    over = over.withColumn("_band", F.floor(F.col("excess") * 10))
    bands = over.groupBy("indicator", "_band").agg(F.count(F.lit(1)).alias("_n"))
    above = F.sum("_n").over(Window.partitionBy("indicator").orderBy(F.desc("_band"))) - F.col("_n")
    within = F.rank().over(Window.partitionBy("indicator", "_band").orderBy(F.desc("excess")))
    return over.withColumn("_within", within).join(bands.withColumn("_above", above), ["indicator", "_band"]).select(
        "set_id", "year", "indicator", "annual_value", "limit_value", "excess", (F.col("_within") + F.col("_above")).cast("int").alias("excess_rank")
    )


def set_companies(raw: DataFrame, year: int) -> DataFrame:
    """``set_id, cnpj``: the company that last delivered values of ``year`` for each set."""
    rows = raw.select(
        trim_ws("set_id").alias("set_id"), tax_id("cnpj").alias("cnpj"), whole_number("year_text").alias("year"), parse_iso_date("generated_on").alias("on")
    ).where((F.col("year") == year) & F.col("set_id").isNotNull() & F.col("cnpj").isNotNull())
    age = F.coalesce(-F.unix_date("on"), F.lit(2**31 - 1))
    return rows.groupBy("set_id").agg(F.min(F.struct(age.alias("age"), "cnpj"))["cnpj"].alias("cnpj"))


def continuity_index(wide: DataFrame, companies: DataFrame, limits: DataFrame, year: int) -> DataFrame:
    """Yearly DEC and FEC of each company relative to its limits, and its place among all companies.

    ``wide`` has a set's indicators of a month of ``year`` side by side. Values and limits are weighted by
    consumers: months by those of the month, yearly limits by a set's mean. A company without values,
    limits or consumers has no index and no place; one with a limit of 0 neither.
    """
    codes = ("dec", "fec")
    known = wide.withColumn("numcon", F.when(F.col("numcon") > 0, F.col("numcon")))

    def weighted(code: str, weight: str) -> Column:
        both = F.col(code).isNotNull() & F.col(weight).isNotNull()
        return F.try_divide(F.sum(F.when(both, F.col(code) * F.col(weight))), F.sum(F.when(both, F.col(weight)))).alias(code)

    months = known.join(companies, "set_id").groupBy("cnpj", "month").agg(*[weighted(c, "numcon") for c in codes])
    values = months.groupBy("cnpj").agg(*[F.sum(c).alias(c) for c in codes])
    of_set = limits.where(F.col("year") == year).groupBy("set_id").agg(
        *[F.max(F.when(F.col("indicator") == c.upper(), F.col("limit_value"))).alias(c) for c in codes]
    )
    consumers = known.groupBy("set_id").agg(F.avg("numcon").alias("consumers"))
    allowed = companies.join(of_set, "set_id", "left").join(consumers, "set_id", "left").groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("sets"), *[weighted(c, "consumers").alias(f"{c}_limit") for c in codes]
    )
    index = (F.try_divide("dec", "dec_limit") + F.try_divide("fec", "fec_limit")) / 2
    every = allowed.join(values, "cnpj", "left").withColumn("continuity_index", index)
    place = F.rank().over(Window.orderBy(F.round("continuity_index", 9).asc_nulls_last()))  # one row per company
    return every.select(
        "cnpj", "sets", "dec", "dec_limit", "fec", "fec_limit", "continuity_index",
        F.when(F.col("continuity_index").isNotNull(), place).cast("int").alias("position"),
    )
