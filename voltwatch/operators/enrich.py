"""The three left joins that build the enriched table, and the size-checked broadcast.

Join order is fixed by the keys: the crosswalk brings the municipality and
state that the population and weather joins need. The indicator side is the
large one; the crosswalk, population and state-month weather are dimension
tables. Each dimension is materialised once (reliable checkpoint, so a lost
executor recomputes nothing upstream), its row count is checked, and only
then is it broadcast. A dimension over the limit is joined by shuffle, where
adaptive execution splits skewed sets.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.worktables import WorkTable

log = logging.getLogger(__name__)

ENRICHED_COLUMNS = [
    "set_id", "set_name", "distributor", "municipality_code", "census_name", "state",
    "year", "month", "indicator", "value", "population",
    "mean_rain_mm", "max_gust_ms", "heavy_rain_hours", "station_count",
]

# Row limits under which a dimension table is broadcast to every task.
CROSSWALK_BROADCAST_ROWS = 2_000_000
POPULATION_BROADCAST_ROWS = 1_000_000
WEATHER_BROADCAST_ROWS = 1_000_000
STATION_FILES_BROADCAST_ROWS = 2_000_000
# And its largest size as written; in memory a table takes several times as much.
BROADCAST_BYTES = 64 << 20


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Lineage ends here: later jobs read the written rows, and a lost executor
    recomputes nothing upstream. Unlike an RDD checkpoint, the rows are
    computed by a single job.
    """
    return WorkTable.write(df, label).df


def checked_broadcast(df: DataFrame, max_rows: int, label: str = "dimension") -> DataFrame:
    """Materialise ``df`` and broadcast it only if it is small.

    It may have ``max_rows`` rows and ``BROADCAST_BYTES`` bytes at most. The rows are written once to the shared checkpoint folder, so the count
    and the later join read the same rows; the count of a written Parquet
    table comes from file footers.
    """
    table = WorkTable.write(df, label)
    n, size = table.df.count(), table.written_bytes()
    if n <= max_rows and size <= BROADCAST_BYTES:
        return F.broadcast(table.df)
    log.warning("%s has %d rows in %d bytes, too many to broadcast; joining by shuffle", label, n, size)
    return table.df


def _left_join(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    if not null_safe:
        return left.join(right, keys, "left")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_crosswalk(indicators: DataFrame, crosswalk: DataFrame, null_safe: bool = False) -> DataFrame:
    """Each indicator row once per matching crosswalk row, or once with null municipality.

    Keys compare as exact text after the loads' trimming; a null set id never
    matches unless ``null_safe`` is set. Repeated crosswalk rows repeat the fact.
    """
    cw = crosswalk.select("set_id", "municipality_code", "municipality_name", "state")
    return _left_join(indicators, cw, ["set_id"], null_safe)


def join_population(rows: DataFrame, population: DataFrame, null_safe: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Add census name and population, and ``extra`` columns, by exact municipality code."""
    pop = population.select("municipality_code", "census_name", "population", *extra)
    return _left_join(rows, pop, ["municipality_code"], null_safe)


def join_weather(rows: DataFrame, weather: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Add state-month weather, and ``extra`` columns, by the crosswalk's state, year and month."""
    w = weather.select("state", "year", "month", "mean_rain_mm", "max_gust_ms", "heavy_rain_hours", "station_count", *extra)
    return rows.join(w, ["state", "year", "month"], "left")


def enrich(indicators: DataFrame, crosswalk: DataFrame, population: DataFrame, weather: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The 15-column enriched table; every indicator row appears at least once.

    ``extra`` names further columns of the indicators, population or weather to keep behind the 15.
    """
    rows = join_population(join_crosswalk(indicators, crosswalk), population, extra=[c for c in extra if c in population.columns])
    rows = join_weather(rows, weather, [c for c in extra if c in weather.columns])
    return rows.select(*ENRICHED_COLUMNS, *extra)
