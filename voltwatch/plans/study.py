"""One study run over a data folder: loaded inputs and derived tables, built once each.

``Study`` reads the input tables of a folder and exposes every intermediate
relation of the enrichment (clean indicators, crosswalk, population, station
hours, station-months, state-months, the enriched table, current values) as
lazily built DataFrames. Queries compose these instead of re-deriving them,
so one run plans each relation once. Only the population choice (one row)
and the size checks of broadcast dimensions run before the final action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, STATION_SENTINEL, StudyParams
from voltwatch.operators import crosswalk as cw
from voltwatch.operators import enrich as en
from voltwatch.operators import indicators as ind
from voltwatch.operators import local_weather as lw
from voltwatch.operators import population as pop
from voltwatch.operators import weather as wx
from voltwatch.sources import station_files as sf
from voltwatch.sources import tables


class Study:
    """Inputs and derived relations of one data folder under fixed parameters."""

    def __init__(self, spark: SparkSession, data_dir: str, params: StudyParams = DEFAULT_PARAMS):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params

    # raw inputs
    @cached_property
    def raw_indicators(self) -> DataFrame:
        return tables.read_indicators(self.spark, self.data_dir)

    @cached_property
    def raw_crosswalk(self) -> DataFrame:
        return tables.read_crosswalk(self.spark, self.data_dir)

    @cached_property
    def station_lines(self) -> DataFrame:
        return tables.read_station_lines(self.spark, self.data_dir)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return tables.read_sheet_rows(self.spark, self.data_dir)

    @cached_property
    def indicator_codes(self) -> DataFrame:
        return tables.read_indicator_codes(self.spark, self.data_dir)

    @cached_property
    def limits(self) -> DataFrame:
        return tables.read_limits(self.spark, self.data_dir)

    @cached_property
    def coordinates(self) -> DataFrame:
        return tables.read_coordinates(self.spark, self.data_dir)

    # indicators
    @cached_property
    def indicators(self) -> DataFrame:
        return ind.load_indicators(self.raw_indicators, self.params)

    @cached_property
    def clean_all_years(self) -> DataFrame:
        return ind.clean_indicator_rows(self.raw_indicators, self.params)

    @cached_property
    def clean_year(self) -> DataFrame:
        """Typed values of the target year, written once for the reports that need them several times."""
        rows = ind.clean_indicator_rows(self.raw_indicators, self.params, self.params.year)
        return en.materialize(rows.select("generated_on", *ind.PERIOD_KEY, "value"), "values of the year")

    @cached_property
    def current(self) -> DataFrame:
        return ind.current_values(self.clean_all_years)

    # crosswalk
    @cached_property
    def crosswalk(self) -> DataFrame:
        return cw.load_crosswalk(self.raw_crosswalk)

    @cached_property
    def state_pairs(self) -> DataFrame:
        return cw.state_pairs(self.crosswalk)

    # population
    @cached_property
    def population_source(self) -> tuple[pop.PopulationSource, DataFrame]:
        return pop.resolve_source(self.sheet_rows, self.params)

    @cached_property
    def population_data_rows(self) -> DataFrame:
        return pop.data_rows(self.sheet_rows, self.population_source[0])

    @cached_property
    def population_with_state(self) -> DataFrame:
        return pop.population_rows(self.population_data_rows)

    @cached_property
    def population(self) -> DataFrame:
        return self.population_with_state.select("municipality_code", "census_name", "population")

    # weather
    @cached_property
    def usable_station_files(self) -> DataFrame:
        files = sf.usable_files(self.station_lines, self.params)
        return en.checked_broadcast(files, en.STATION_FILES_BROADCAST_ROWS, "station files")

    @cached_property
    def station_hours(self) -> DataFrame:
        return sf.station_hours(self.station_lines, self.params, self.usable_station_files)

    @cached_property
    def station_months(self) -> DataFrame:
        return wx.station_months(self.station_hours, self.params)

    @cached_property
    def state_months(self) -> DataFrame:
        return wx.state_months(self.station_months)

    @cached_property
    def station_positions(self) -> DataFrame:
        return lw.station_positions(sf.preamble_entries(self.station_lines, self.params))

    @cached_property
    def distance_weather(self) -> DataFrame:
        """Monthly weather of each municipality's nearest stations, written once."""
        hours = sf.station_hours(self.station_lines, self.params, self.usable_station_files, sentinels=(STATION_SENTINEL,))
        months = wx.station_months(hours, self.params, empty_as_null=True).where("rain_total_mm is not null")
        places = lw.positioned(self.coordinates, "latitude", "longitude")
        return en.materialize(lw.weather_by_distance(lw.nearest_stations(places, self.station_positions, months)), "weather by distance")

    # enrichment
    @cached_property
    def weather_dim(self) -> DataFrame:
        return en.checked_broadcast(self.state_months, en.WEATHER_BROADCAST_ROWS, "state-month weather")

    @cached_property
    def population_dim(self) -> DataFrame:
        return en.checked_broadcast(self.population, en.POPULATION_BROADCAST_ROWS, "population")

    @cached_property
    def crosswalk_dim(self) -> DataFrame:
        return en.checked_broadcast(self.crosswalk, en.CROSSWALK_BROADCAST_ROWS, "crosswalk")

    @cached_property
    def pairs_dim(self) -> DataFrame:
        return en.checked_broadcast(self.state_pairs, en.CROSSWALK_BROADCAST_ROWS, "set-state pairs")

    def enriched_from(self, indicator_rows: DataFrame) -> DataFrame:
        return en.enrich(indicator_rows, self.crosswalk_dim, self.population_dim, self.weather_dim)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_from(self.indicators)
