"""Local weather, storms, driver fits, companies, limits and forecasts on small rows made up for these tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltwatch.operators import companies, forecast, local_weather


def _km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_stations_equal_a_search_of_all(spark):
    rng = random.Random(4)
    spot = lambda: (round(rng.uniform(-90, 90), 3), round(rng.uniform(-180, 180), 3))
    places = {f"p{i}": spot() for i in range(25)} | {"pole": (90.0, 0.0), "line": (-10.0, 180.0)}
    stations = {f"s{i:02d}": spot() for i in range(40)} | {"twin": (1.0, 1.0), "twin2": (1.0, 1.0)}
    months = [(s, "n", "GO", 2025, m, 1.0, None, 0) for s in stations for m in (1, 2, 3) if m < 3 or s < "s02"]
    rows = lambda of, key: local_weather.positioned(
        spark.createDataFrame([(k, f" {a} ".replace(".", ","), str(b)) for k, (a, b) in of.items()] + [("bad", "91", "0"), ("none", None, "0")], f"{key} string, a string, b string"), "a", "b"
    )
    table = spark.createDataFrame(months, "station_code string, station string, state string, year int, month int, rain_total_mm double, max_gust_ms double, heavy_rain_hours int")
    got = {}
    for r in local_weather.nearest_stations(rows(places, "municipality_code"), rows(stations, "station_code").select("station_code", "at"), table).collect():
        got.setdefault((r.municipality_code, r.month), {})[r.station_code] = r.km
    want = {}
    for p, at in places.items():
        for m in (1, 2, 3):
            near = sorted((round(_km(at, stations[s]), 6), s) for s, *_, in months if (s, m) in {(x[0], x[4]) for x in months})
            want[p, m] = {s: km for km, s in sorted(set(near))[:3]}
    assert got.keys() == want.keys()
    for key, near in want.items():
        assert got[key] == pytest.approx(near, abs=1e-4)


def test_storms_cross_midnight_and_count_repeated_hours_once(spark):
    day = dt.date(2025, 1, 31)
    hour = lambda d, h, rain, file="a", line=1: (file, line, "GO", "x", "S1", d, h, d.year, d.month, rain, None)
    rows = [
        hour(day, "2200 UTC", 3.0), hour(day, "2200 UTC", 50.0, "b"), hour(day + dt.timedelta(1), "0400 UTC", 10.0),
        hour(day + dt.timedelta(1), "1100 UTC", 2.0), hour(day, "2500 UTC", 99.0), hour(day, None, 99.0),
    ]
    hours = spark.createDataFrame(rows, "file_name string, line_no long, state string, station string, station_code string, obs_date date, hour string, year int, month int, rain_mm double, gust_ms double")
    (storm,) = local_weather.storm_episodes(hours).collect()
    assert tuple(storm) == ("S1", day, 22, 7, "GO", 13.0, 10.0, 1, None)


def test_companies_are_their_tax_id(spark):
    rows = [
        ("2024-01-01", "1", " OLD ", "12.345.678/0001-90"), ("2025-01-01", "1 ", "NEW", "12345678000190"), ("2025-02-01", None, " ", "12345678000190"),
        ("2025-01-01", "2", None, "7"), ("2025-01-01", "2", "X", "n/d"), ("2025-01-01", "2", "X", None), ("2025-01-01", "3", "L", "123456789012345"),
    ]
    found = {r.cnpj: tuple(r)[1:] for r in companies.distributor_registry(spark.createDataFrame(rows, "generated_on string, set_id string, distributor string, cnpj string")).collect()}
    day = dt.date(2025, 1, 1)
    assert found == {
        "12345678000190": ("NEW", ["NEW", "OLD"], 1, dt.date(2024, 1, 1), dt.date(2025, 2, 1), 3),
        "00000000000007": (None, [], 1, day, day, 1),
        "123456789012345": ("L", ["L"], 1, day, day, 1),
    }


def test_violations_use_the_latest_limit_and_rank_by_excess(spark):
    limits = spark.createDataFrame(
        [("2024-01-01", " 1", "DEC", "2025.0", "1"), ("2024-06-01", "1", "DEC ", "2025", "9,5"), ("2024-06-01", "2", "DEC", "2025", "10"), ("2024-06-01", "3", "DEC", "2025", "10"),
         ("2024-06-01", "4", "DEC", "2025", "-"), ("2024-06-01", "5", "DEC", "2025", "5"), ("2024-06-01", "6", "DEC", "2025", "8")],
        "generated_on string, set_id string, indicator string, year_text string, limit_text string",
    )
    annual = spark.createDataFrame([("1", 2025, 10.0, None), ("2", 2025, 10.0, 4.0), ("3", 2025, 10.52, None), ("4", 2025, 99.0, None), ("5", 2025, 5.52, None), ("6", 2025, 8.51, 1.0)], "set_id string, year int, annual_dec double, annual_fec double")
    found = {r.set_id: (r.excess, r.excess_rank) for r in companies.limit_violations(annual, companies.limits_in_force(limits)).collect()}
    assert found == {"3": (0.52, 1), "5": (0.52, 1), "6": (0.51, 3), "1": (0.5, 4)}


def test_forecast_ignores_the_target_year(spark):
    rows = [(str(s), "DEC", y, m, float(s + (m == 1) * s)) for s in (1, 2, 5) for y in (2023, 2024) for m in range(1, 13)] + [("9", "DEC", 2023, 1, 4.0)]
    past = spark.createDataFrame(rows, "set_id string, indicator string, year int, month int, value double")
    later = past.union(past.where("year = 2024").select("set_id", "indicator", F.lit(2025), "month", F.lit(70.0)))
    before, after = ({(r.set_id, r.month): r.forecast for r in forecast.monthly_forecast(t, 2025).collect()} for t in (past, later))
    assert before == after and len(before) == 36
    assert (before["5", 1], before["5", 2]) == pytest.approx((10, 5))
