"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the library's entry points for reports and analyses. Each builds a
``Study`` over the folder and composes the operators; nothing is collected
except the one-row population choice and broadcast size checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, WEIGHTED_INDICATORS, StudyParams
from voltwatch.functions import fold_text, parse_slash_date, parse_weather_number
from voltwatch.operators import companies as co
from voltwatch.operators import crosswalk as cw
from voltwatch.operators import enrich as en
from voltwatch.operators import forecast as fo
from voltwatch.operators import hotspots as hs
from voltwatch.operators import indicators as ind
from voltwatch.operators import local_weather as lw
from voltwatch.operators import population as pop
from voltwatch.operators import shifts as sh
from voltwatch.operators import weather as wx
from voltwatch.plans.study import Study
from voltwatch.session import new_work_dir
from voltwatch.sources import station_files as sf

log = logging.getLogger(__name__)

def _study(spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT_PARAMS) -> Study:
    return Study(spark, data_dir, params)


# ---------------------------------------------------------------- indicators

def load_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-year rows of the studied indicators, trimmed and typed; logs rows read and kept."""
    s = _study(spark, data_dir)
    rows = en.materialize(s.indicators, "indicator rows")
    log.info("indicators: %d rows read, %d kept", s.raw_indicators.count(), rows.count())
    return rows


def parse_br_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct indicator value text parsed by the Brazilian number rule."""
    return ind.parse_value_texts(_study(spark, data_dir).raw_indicators)


def coerce_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct year or month text read as a whole number."""
    return ind.coerce_period_texts(_study(spark, data_dir).raw_indicators)


def indicator_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed by each study filter, in load order."""
    s = _study(spark, data_dir)
    return ind.filter_funnel(s.raw_indicators, s.params)


def indicator_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered indicator codes checked against the code list."""
    s = _study(spark, data_dir)
    return ind.code_validation(s.raw_indicators, s.indicator_codes)


def set_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets whose name is written differently across rows."""
    return ind.set_name_variants(_study(spark, data_dir).raw_indicators)


def fold_text_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct municipality and set name with its folded form."""
    s = _study(spark, data_dir)
    names = s.raw_crosswalk.select(F.col("municipality_name").alias("raw")).unionByName(
        s.raw_indicators.select(F.col("set_name").alias("raw"))
    )
    names = names.filter(F.col("raw").isNotNull()).distinct()
    return names.select("raw", fold_text("raw").alias("folded"))


def incremental_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per set, indicator and period over all deliveries."""
    return _study(spark, data_dir).current


def indicator_values_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Current values as they stood on ``as_of``."""
    return ind.values_as_of(_study(spark, data_dir).clean_all_years, as_of)


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods delivered with different values, with first and current value."""
    return ind.correction_history(_study(spark, data_dir).clean_all_years)


def indicator_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag after the reported month and resends, per distributor."""
    return ind.delivery_lateness(_study(spark, data_dir).clean_all_years)


# ----------------------------------------------------------------- crosswalk

def load_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk rows, trimmed; logs the number of sets and of those in several municipalities."""
    crosswalk = _study(spark, data_dir).crosswalk
    log.info("crosswalk: %s", cw.crosswalk_profile(crosswalk).first().asDict())
    return crosswalk


def crosswalk_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many municipalities and states each set covers."""
    return cw.crosswalk_fanout(_study(spark, data_dir).crosswalk)


def crosswalk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets on only one side of the indicator-crosswalk join."""
    s = _study(spark, data_dir)
    return cw.crosswalk_orphans(s.indicators, s.crosswalk)


def crosswalk_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes with inconsistent states."""
    s = _study(spark, data_dir)
    prefix = pop.zero_pad_digits(F.col("state_part"), 2)
    code_states = s.population_data_rows.filter(prefix.isNotNull() & F.col("uf").isNotNull()).groupBy(
        prefix.alias("prefix")
    ).agg(F.min("uf").alias("expected_state"))
    return cw.state_conflicts(s.crosswalk, code_states)


def distinct_sets_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sets serve each municipality, and whether the census knows it."""
    s = _study(spark, data_dir)
    return cw.sets_per_municipality(s.crosswalk, s.population)


# ---------------------------------------------------------------- population

def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows that look like the population header, with codes below them."""
    s = _study(spark, data_dir)
    return pop.header_candidates(s.sheet_rows, s.params).drop("header")


def _some(rows: DataFrame, complaint: str) -> DataFrame:
    """The rows, or an error if there are none."""
    if rows.isEmpty():
        raise ValueError(complaint)
    return rows


def choose_population_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks offered and the one chosen."""
    return _some(pop.workbook_choice(_study(spark, data_dir).sheet_rows), "no population workbook is offered")


def choose_population_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, the chosen sheet and header row."""
    s = _study(spark, data_dir)
    found = pop.sheet_choice(pop.header_candidates(s.sheet_rows, s.params)).select(
        "workbook", "sheet_idx", "sheet_name", "header_row_idx", "codes_below", "rejected_before"
    )
    chosen = pop.workbook_choice(s.sheet_rows).filter("chosen")
    _some(found.join(chosen, "workbook", "left_semi"), "the chosen population workbook has no municipality sheet")
    return found


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code, census name and population per municipality; logs the chosen sheet and what was rejected."""
    s = _study(spark, data_dir)
    source, candidates = s.population_source
    log.info("population: %s", pop.load_audit(s.sheet_rows, s.params, source).first())
    for r in pop.rejected_headers(candidates).collect():  # a few rows that look like headers
        log.info("population: rejected header in sheet %s, row %d, with %d codes below it", r.sheet_name, r.row_idx, r.codes_below)
    return s.population


def municipality_code_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-digit codes built from the code cells of each data row."""
    s = _study(spark, data_dir)
    from voltwatch.functions import municipality_code

    return s.population_data_rows.select(
        "row_idx", "state_part", "muni_part", municipality_code("state_part", "muni_part").alias("code")
    )


def parse_population_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct population cells with their parsed value."""
    s = _study(spark, data_dir)
    from voltwatch.functions import parse_population_number

    d = s.population_data_rows.select(F.col("population_cell").alias("cell")).filter(F.col("cell").isNotNull()).distinct()
    return d.select("cell", parse_population_number("cell").alias("population")).withColumn(
        "dropped", F.col("population").isNull()
    )


def population_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the population load went, in one row."""
    s = _study(spark, data_dir)
    return pop.load_audit(s.sheet_rows, s.params, s.population_source[0])


def census_state_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed municipal population per state against the summary sheet."""
    s = _study(spark, data_dir)
    return pop.state_totals_check(s.sheet_rows, s.params)


# ------------------------------------------------------------------- weather

def list_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files offered, with their sizes in lines."""
    offered = _study(spark, data_dir).station_lines.where(F.lower("file_name").endswith(".csv"))
    return _some(sf.file_inventory(offered), "no station file is offered")


def station_preamble_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value metadata of each station file's preamble."""
    s = _study(spark, data_dir)
    return sf.preamble_entries(s.station_lines, s.params)


def station_column_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header positions of the date, rain and gust values per station file."""
    s = _study(spark, data_dir)
    return sf.file_layouts(s.station_lines, s.params).select("file_name", "columns", "date_pos", "rain_pos", "gust_pos")


def rejected_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files the weather load skips, with the reason."""
    s = _study(spark, data_dir)
    return sf.rejected_files(s.station_lines, s.params)


def load_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of every usable station file; logs how many files were skipped, by reason."""
    s = _study(spark, data_dir)
    skipped = sf.rejected_files(s.station_lines, s.params).groupBy("reason").count()
    log.info("station files skipped or used in part: %s", {r["reason"]: r["count"] for r in skipped.collect()})
    return s.station_hours.select(*sf.HOURLY_COLUMNS)


def parse_station_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Data texts of the hourly lines with their parsed date."""
    h = _study(spark, data_dir).station_hours
    d = h.select("data_text").filter(F.col("data_text").isNotNull()).distinct()
    obs = parse_slash_date("data_text")
    return d.select("data_text", obs.alias("obs_date"), F.year(obs).alias("year"), F.month(obs).alias("month"))


def parse_station_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rain and gust texts with their value under the weather rule."""
    h = _study(spark, data_dir).station_hours
    t = h.select(F.explode(F.array("rain_text", "gust_text")).alias("field_text"))
    t = t.filter(F.col("field_text").isNotNull()).distinct()
    return t.select("field_text", parse_weather_number("field_text").alias("value"))


def station_month_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-months of the target year."""
    return _study(spark, data_dir).station_months


def state_month_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-months of the target year; logs the files offered, states and rows."""
    s = _study(spark, data_dir)
    states = en.materialize(s.state_months, "state-month weather")
    log.info("weather: %s", wx.weather_profile(s.station_lines.select("file_name").distinct(), states))
    return states


def state_month_weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-months with each station hour counted once."""
    s = _study(spark, data_dir)
    return wx.state_months(wx.station_months(wx.dedup_hours(s.station_hours), s.params))


def station_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names shared by several codes in a state."""
    return wx.name_collisions(_study(spark, data_dir).station_months)


def station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings and hour coverage per station-month."""
    s = _study(spark, data_dir)
    return wx.data_gaps(s.station_hours, s.params)


def sentinel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel readings per station file."""
    return wx.sentinel_counts(_study(spark, data_dir).station_hours)


def duplicate_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours reported more than once."""
    return wx.duplicate_hours(_study(spark, data_dir).station_hours)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months, station names and files with weather per state."""
    s = _study(spark, data_dir)
    return wx.coverage(s.station_hours, s.station_months, s.state_months, s.params)


# -------------------------------------------------------------------- joins

def join_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean indicator rows with their municipalities."""
    s = _study(spark, data_dir)
    j = en.join_crosswalk(s.indicators, s.crosswalk_dim)
    return j.select("set_id", "indicator", "year", "month", "value", "municipality_code", "municipality_name", "state")


def join_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator-municipality rows with census name and population."""
    s = _study(spark, data_dir)
    j = en.join_population(en.join_crosswalk(s.indicators, s.crosswalk_dim), s.population_dim)
    return j.select(
        "set_id", "indicator", "year", "month", "value", "municipality_code", "state", "census_name", "population"
    )


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows with the state-month weather of their municipality."""
    s = _study(spark, data_dir)
    rows = en.join_population(en.join_crosswalk(s.indicators, s.crosswalk_dim), s.population_dim)
    j = en.join_weather(rows, s.weather_dim)
    return j.select(
        "set_id", "indicator", "year", "month", "value", "municipality_code", "state",
        "mean_rain_mm", "max_gust_ms", "heavy_rain_hours", "station_count",
    )


# ------------------------------------------------------------------ analysis


def draw_sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw every row with the same chance, by a hash of its values, its copy number and the seed.

    The same rows are drawn however they are dealt over files and tasks. Equal rows are counted
    first and then drawn one by one.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    chance = lambda k: F.pmod(F.xxhash64(F.lit(seed), k, *rows.columns), F.lit(1 << 40)) < int(fraction * (1 << 40))
    return counted.select(*rows.columns, F.explode(F.filter(F.sequence(F.lit(1), "_copies"), chance)).alias("_copy")).drop("_copy")


def stratified_indicator_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of clean indicator-municipality rows with a state."""
    s = _study(spark, data_dir)
    rows = en.join_crosswalk(s.indicators, s.crosswalk_dim).filter(F.col("state").isNotNull())
    rows = rows.select("set_id", "indicator", "year", "month", "value", "municipality_code", "municipality_name", "state")
    return draw_sample(rows, fraction, seed)



def overlapping_set_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of sets that share municipalities."""
    from voltwatch.operators.graph import overlapping_components

    return overlapping_components(_study(spark, data_dir).crosswalk)


# ------------------------------------------------------ municipalities and companies

def station_distance_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather of every municipality from its three nearest stations."""
    return _study(spark, data_dir).distance_weather


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storm that a weather station recorded, from its first to its last rainy hour."""
    return lw.storm_episodes(_study(spark, data_dir).station_hours)


def distributor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributors by tax id, whatever their name was at the time."""
    return co.distributor_registry(_study(spark, data_dir).raw_indicators)


def set_dec_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each set's monthly interruption duration in the target year, forecast from the years before."""
    s = _study(spark, data_dir)
    return fo.monthly_forecast(s.current, s.params.year)


def continuity_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each set's monthly duration or frequency moved lastingly to another level."""
    s = _study(spark, data_dir)
    series = s.clean_all_years.where("year is not null and indicator in ('DEC', 'FEC')")
    # Whole series are dealt out once, to more tasks the more rows there are, so that what a task holds doesn't grow.
    series = series.repartition(s.raw_indicators.count() // sh.ROWS_PER_TASK + 1, *sh.SERIES)
    return sh.level_shifts(ind.current_values(series))


def gap_filled_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rain of every station, with gaps filled from stations nearby so that a broken gauge isn't dry weather."""
    s = _study(spark, data_dir)
    return lw.fill_rain_gaps(s.station_hours, s.station_positions, s.params.year)


def outage_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions where sets with long interruptions cluster in space, whatever state they lie in."""
    s = _study(spark, data_dir)
    return hs.outage_hotspots(hs.set_points(s.current, s.crosswalk, s.coordinates, s.params.year))
