"""Indicator deliveries: typing, the study filters, quarantine and current values.

The indicator table is the largest input (one row per delivered value, with
re-deliveries and corrections), so everything here is a single narrow pass or
a partial aggregation keyed by set, indicator and period. No step groups all
rows of one set into one task: keys always include the period, and
aggregations combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, StudyParams
from voltwatch.functions import fold_spaced, parse_br_number, parse_iso_date, trim_ws, whole_number

PERIOD_KEY = ["set_id", "indicator", "year", "month"]
LOAD_COLUMNS = ["set_id", "set_name", "distributor", "indicator", "year", "month", "value"]


def typed_indicators(raw: DataFrame) -> DataFrame:
    """Trim text columns and type year, month, value and delivery date; no row is dropped."""
    return raw.select(
        "*",
        trim_ws("set_id").alias("_set_id"),
        trim_ws("set_name").alias("_set_name"),
        trim_ws("distributor").alias("_distributor"),
        trim_ws("indicator").alias("_indicator"),
        whole_number("year_text").alias("year"),
        whole_number("month_text").alias("month"),
        parse_br_number("value_text").alias("value"),
        parse_iso_date("generated_on").alias("generated_date"),
    ).select(
        F.col("generated_on"),
        F.col("generated_date"),
        F.col("_set_id").alias("set_id"),
        F.col("_set_name").alias("set_name"),
        F.col("_distributor").alias("distributor"),
        F.col("cnpj"),
        F.col("_indicator").alias("indicator"),
        "year",
        "month",
        "value",
        "year_text",
        "month_text",
        "value_text",
    )


def _indicator_ok(params: StudyParams) -> Column:
    return F.col("indicator").isin(list(params.indicators))


def _month_ok() -> Column:
    return F.col("month").between(1, 12)


def _numbers() -> Column:
    """``year, month, value``, parsed once out of an array: a filter on plain columns would parse their texts again."""
    numbers = F.struct(whole_number("year_text").alias("year"), whole_number("month_text").alias("month"), parse_br_number("value_text").alias("value"))
    return F.inline(F.array(numbers))


def load_indicators(raw: DataFrame, params: StudyParams = DEFAULT_PARAMS, observation: Observation | None = None) -> DataFrame:
    """Rows of the target year's valid values of the studied indicators.

    Repeats and corrections all stay; zero and negative values stay. Only the
    columns the filters need are typed before filtering; names are trimmed
    for the kept rows. When an ``Observation`` is given it receives
    ``rows_read`` and ``rows_kept`` from the same pass that produces the rows.
    """
    if observation is None:  # other rows aren't typed at all
        raw = raw.where((whole_number("year_text") == params.year) & trim_ws("indicator").isin(list(params.indicators)))
    typed = raw.select("set_id", "set_name", "distributor", trim_ws("indicator").alias("indicator"), _numbers())
    keep = (
        (F.col("year") == params.year)
        & _indicator_ok(params)
        & _month_ok()
        & F.col("value").isNotNull()
    )
    if observation is not None:
        typed = typed.withColumn("_keep", F.coalesce(keep, F.lit(False)))
        typed = typed.observe(
            observation,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_keep")).alias("rows_kept"),
        )
        kept = typed.filter("_keep")
    else:
        kept = typed.filter(keep)
    return kept.select(
        trim_ws("set_id").alias("set_id"),
        trim_ws("set_name").alias("set_name"),
        trim_ws("distributor").alias("distributor"),
        "indicator", "year", "month", "value",
    )


def filter_funnel(raw: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows left after each study filter, in load order, from one aggregation pass."""
    t = typed_indicators(raw)
    s1 = F.coalesce(F.col("year") == params.year, F.lit(False))
    s2 = s1 & F.coalesce(_indicator_ok(params), F.lit(False))
    s3 = s2 & F.coalesce(_month_ok(), F.lit(False))
    s4 = s3 & F.col("value").isNotNull()
    counts = t.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(s1).alias("year"),
        F.count_if(s2).alias("indicator"),
        F.count_if(s3).alias("month"),
        F.count_if(s4).alias("value"),
    )
    stages = ["read", "year", "indicator", "month", "value"]
    pairs = ", ".join(f"'{s}', {i}, `{s}`, `{prev}`" for i, (s, prev) in enumerate(zip(stages, ["read"] + stages[:-1])))
    long = counts.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, step, rows, before)")
    return long.select(
        "stage",
        F.col("step").cast("int").alias("step"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("before") - F.col("rows")).cast("bigint").alias("removed"),
    )


RAW_COLUMNS = [
    "generated_on", "set_id", "set_name", "distributor", "cnpj",
    "indicator", "year_text", "month_text", "value_text",
]


def quarantine_reason() -> Column:
    """First failing typing check of a row, or null when it passes all of them."""
    return (
        F.when(F.col("_set_id").isNull() | (F.col("_set_id") == ""), F.lit("no_set"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
        .when(F.col("month").isNull() | ~F.col("month").between(1, 12), F.lit("bad_month"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed clean rows and raw quarantined rows with a reason."""
    typed = raw.select(
        *RAW_COLUMNS,
        trim_ws("set_id").alias("_set_id"),
        whole_number("year_text").alias("year"),
        whole_number("month_text").alias("month"),
        parse_br_number("value_text").alias("value"),
    ).withColumn("reason", quarantine_reason())
    bad = typed.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    good_raw = typed.filter(F.col("reason").isNull()).select(*RAW_COLUMNS)
    clean = typed_indicators(good_raw)
    return clean, bad


def clean_indicator_rows(raw: DataFrame, params: StudyParams = DEFAULT_PARAMS, year: int | None = None) -> DataFrame:
    """Typed rows of the studied indicators for every year, or for one ``year``.

    Months 1..12, non-null value and set_id; ``generated_on`` becomes a date.
    This is the input of the current-value store.
    """
    if year is not None:  # first, so that other years' rows aren't typed
        raw = raw.where(whole_number("year_text") == year)
    studied = raw.where(F.col("set_id").isNotNull() & trim_ws("indicator").isin(list(params.indicators)))
    typed = studied.select("generated_on", "set_id", "set_name", "distributor", "indicator", _numbers())
    return typed.where(_month_ok() & F.col("value").isNotNull()).select(
        parse_iso_date("generated_on").alias("generated_on"),
        *[trim_ws(c).alias(c) for c in ("set_id", "set_name", "distributor", "indicator")],
        "year", "month", "value",
    )


def stored_indicator_rows(raw: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned rows of all years as the partitioned indicator store keeps them."""
    t = typed_indicators(raw)
    return t.filter(_indicator_ok(params) & _month_ok() & F.col("value").isNotNull()).select(
        F.col("generated_date").alias("generated_on"),
        "set_id", "set_name", "distributor", "indicator", "year", "month", "value",
    )


def _latest(gen: str = "generated_on", value: str = "value") -> Column:
    """Ordering struct of a delivery: later date first, then larger value."""
    return F.struct(F.col(gen).alias("g"), F.col(value).alias("v"))


def current_values(clean: DataFrame) -> DataFrame:
    """One row per set, indicator and period holding the latest delivered value.

    Latest ``generated_on`` wins; among rows of that date the largest value.
    ``versions`` counts the clean rows of the key, repeats included. The
    aggregation is associative, so it gives the same result for any order or
    split of the deliveries. It runs as two hash aggregations: per key and
    delivery date first (repeats and same-day rows collapse map-side), then per
    key, picking the value of the latest date.
    """
    per_date = clean.groupBy(*PERIOD_KEY, "generated_on").agg(
        F.max("value").alias("v"), F.count(F.lit(1)).alias("n")
    )
    order = F.coalesce(F.col("generated_on"), F.lit("0001-01-01").cast("date"))
    agg = per_date.groupBy(*PERIOD_KEY).agg(
        F.max_by("v", order).alias("value"),
        F.max("generated_on").alias("generated_on"),
        F.sum("n").alias("versions"),
    )
    return agg.select(*PERIOD_KEY, "value", "generated_on", F.col("versions").cast("bigint"))


def values_as_of(clean: DataFrame, as_of: str) -> DataFrame:
    """Current values as they stood on ``as_of`` (ISO date), ignoring later deliveries."""
    return current_values(clean.filter(F.col("generated_on") <= F.to_date(F.lit(as_of))))


def correction_history(clean: DataFrame) -> DataFrame:
    """Periods delivered with different values: first and current value and the change."""
    first = F.struct(F.col("generated_on").alias("g"), F.col("value").alias("v"))
    agg = clean.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(first).alias("first"),
        F.max(_latest()).alias("cur"),
    )
    return agg.filter(F.col("distinct_values") > 1).select(
        *PERIOD_KEY,
        F.col("deliveries").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.col("first.g").alias("first_generated_on"),
        F.col("first.v").alias("first_value"),
        F.col("cur.g").alias("last_generated_on"),
        F.col("cur.v").alias("current_value"),
        (F.col("cur.v") - F.col("first.v")).alias("change"),
    )


def delivery_lateness(clean: DataFrame, late_days: int = 90) -> DataFrame:
    """Days between the end of the reported month and delivery, per distributor."""
    known = F.col("year").between(1, 9999) & F.col("month").between(1, 12)
    month_end = F.when(known, F.last_day(F.make_date(F.col("year"), F.col("month"), F.lit(1))))
    rows = clean.select(
        "distributor", "set_id", "indicator", "year", "month",
        F.datediff(F.col("generated_on"), month_end).alias("lag_days"),
    )
    per_key = rows.groupBy("distributor", *PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lag_days").alias("lag_sum"),
        F.count("lag_days").alias("lag_n"),
        F.max("lag_days").alias("lag_max"),
        F.count_if(F.col("lag_days") > late_days).alias("late"),
    )
    out = per_key.groupBy("distributor").agg(
        F.sum("n").alias("rows"),
        F.try_divide(F.sum("lag_sum"), F.sum("lag_n")).alias("mean_lag_days"),
        F.max("lag_max").alias("max_lag_days"),
        F.sum("late").alias("late_rows"),
        F.count_if(F.col("n") > 1).alias("resent_keys"),
    )
    return out.select(
        "distributor",
        F.col("rows").cast("bigint"),
        F.col("mean_lag_days").cast("double"),
        F.col("max_lag_days").cast("int"),
        F.col("late_rows").cast("bigint"),
        F.col("resent_keys").cast("bigint"),
    )


def code_validation(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Status of every distinct raw indicator text against the code list."""
    per_raw = raw.groupBy(F.col("indicator").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    per_raw = per_raw.withColumn("trimmed", trim_ws("raw"))
    exact = codes.select(F.col("code").alias("trimmed"), F.lit(True).alias("known"))
    folded = codes.select(F.upper("code").alias("upper_trimmed")).distinct().withColumn("case_known", F.lit(True))
    j = per_raw.join(exact, "trimmed", "left").join(
        folded, F.upper(per_raw["trimmed"]) == folded["upper_trimmed"], "left"
    )
    status = (
        F.when(F.col("known") & (F.col("raw") == F.col("trimmed")), "known")
        .when(F.col("known"), "padded")
        .when(F.col("case_known"), "case_mismatch")
        .otherwise("unknown")
    )
    return j.select("raw", "trimmed", status.alias("status"), F.col("rows").cast("bigint"))


def set_name_variants(raw: DataFrame) -> DataFrame:
    """Sets whose name is written differently across rows."""
    rows = raw.select(trim_ws("set_id").alias("set_id"), "set_name").filter(
        F.col("set_id").isNotNull() & F.col("set_name").isNotNull()
    )
    per_name = rows.groupBy("set_id", "set_name").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_name.withColumn("folded", fold_spaced("set_name"))
    out = per_name.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("folded").alias("folded_variants"),
        F.sum("n").alias("rows"),
    )
    return out.filter(F.col("variants") > 1).select(
        "set_id",
        F.col("variants").cast("bigint"),
        F.col("folded_variants").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


def parse_value_texts(raw: DataFrame) -> DataFrame:
    """Every distinct value text with its parsed number under the indicator rule."""
    texts = raw.select("value_text").filter(F.col("value_text").isNotNull()).distinct()
    return texts.select(
        "value_text",
        parse_br_number("value_text").alias("value"),
    ).withColumn("valid", F.col("value").isNotNull())


def coerce_period_texts(raw: DataFrame) -> DataFrame:
    """Every distinct year or month text with its whole-number reading."""
    texts = raw.select(F.explode(F.array("year_text", "month_text")).alias("raw"))
    texts = texts.filter(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", whole_number("raw").alias("number"))
