"""The whole enrichment on a hand-made study with answers worked out by hand."""

from __future__ import annotations

import os

import pytest

from tests.golden import write_study
from voltwatch.config import StudyParams
from voltwatch.plans.study import Study

PARAMS = StudyParams(min_codes=1)


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_study(spark, folder)
    return Study(spark, folder, PARAMS)


def test_load_keeps_seven_rows(study):
    assert study.indicators.count() == 7


def test_state_month_weather(study):
    rows = {(r.state, r.year, r.month): r for r in study.state_months.collect()}
    sp = rows[("SP", 2025, 1)]
    assert sp.mean_rain_mm == pytest.approx(5.25)
    assert sp.max_gust_ms == 7.0
    assert sp.heavy_rain_hours == 1
    assert sp.station_count == 2


def test_population_drops_annotated_value(study):
    got = {r.municipality_code: (r.census_name, r.population) for r in study.population.collect()}
    assert got == {"3500001": ("Alfa do Sul", 12345.0), "3500002": ("Beta do Norte", 500.0)}


def test_null_safe_join_matches_missing_keys(spark):
    from voltwatch.operators import enrich as en

    left = spark.createDataFrame([(None, 1.0), ("7", 2.0)], "municipality_code string, value double")
    right = spark.createDataFrame([(None, "n", 5.0)], "municipality_code string, census_name string, population double")
    plain = en.join_population(left, right).collect()
    safe = en.join_population(left, right, null_safe=True).collect()
    assert all(r.population is None for r in plain)
    assert sorted((r.value, r.population) for r in safe) == [(1.0, 5.0), (2.0, None)]
