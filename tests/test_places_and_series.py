"""Level shifts, company index, rain gaps, hot regions and releases against plain Python, on rows made up for these tests."""

import datetime as dt
import math
import random
from statistics import fmean, pstdev

import pytest

from voltwatch.operators import companies, hotspots, local_weather, shifts
from voltwatch.sinks import stores

HOURS = "file_name string, line_no long, station_code string, obs_date date, hour string, rain_mm double"


def _km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_level_shifts_equal_a_trial_of_every_cut(spark):
    rng = random.Random(2)
    months = [(y, m) for y in range(2020, 2026) for m in range(1, 13)]
    series = {str(i): {ym: rng.random() + 2 * (ym > rng.choice(months)) for ym in sorted(rng.sample(months, rng.randint(22, 60)))} for i in range(12)}
    series |= {"flat": {ym: 0.1 for ym in months}, "step": {ym: float(ym >= (2023, 1)) for ym in months}, "even": {ym: float(ym[1] % 2) for ym in months}}
    rows = [(s, "DEC", y, m, v) for s, values in series.items() for (y, m), v in values.items()] + [("step", "DEC", None, 1, 9e9), ("step", "NumCon", 2025, 1, 1.0)]
    rng.shuffle(rows)
    got = {r.set_id: tuple(r)[2:] for r in shifts.level_shifts(spark.createDataFrame(rows, "set_id string, indicator string, year int, month int, value double")).collect()}
    want = {}
    for s, values in series.items():
        at, v = list(values), list(values.values())
        if len(v) < 24 or len(set(v)) == 1:
            continue
        gain = lambda a: a * (len(v) - a) / len(v) * (fmean(v[a:]) - fmean(v[:a])) ** 2
        a = max(range(12, len(v) - 11), key=lambda a: (round(gain(a), 9), -a))
        want[s] = (*at[a], fmean(v[:a]), fmean(v[a:]), gain(a) / (pstdev(v) ** 2 * len(v)), len(v))
    assert got.keys() == want.keys() and "flat" not in got and got["step"][:2] == (2023, 1)
    for s in want:
        assert got[s] == pytest.approx(want[s])


def test_company_index_weighs_values_and_limits_by_consumers(spark):
    raw = spark.createDataFrame(
        [("2025-01-01", "1 ", "7", "2025"), ("2025-02-01", "1", "8", "2025.0"), ("2025-02-01", "1", "08", "2025"), ("2025-03-01", "1", "9", "2024"), ("2025-03-01", "1", "-", "2025"),
         ("2025-01-01", "2", "8", "2025"), ("2025-01-01", "3", "5", "2025"), ("2025-01-01", "4", None, "2025"), ("2025-01-01", "5", "6", "2025")],
        "generated_on string, set_id string, cnpj string, year_text string",
    )
    owners = companies.set_companies(raw, 2025)
    id_of = lambda digit: digit.rjust(14, "0")
    assert {tuple(r) for r in owners.collect()} == {("1", id_of("8")), ("2", id_of("8")), ("3", id_of("5")), ("5", id_of("6"))}
    wide = spark.createDataFrame(
        [("1", 1, 2.0, 1.0, 10.0), ("2", 1, 5.0, 1.0, 30.0), ("1", 2, 4.0, None, 30.0), ("2", 2, 9.0, 1.0, 0.0), ("3", 1, 1.0, 1.0, 5.0), ("4", 1, 1.0, 1.0, 5.0)],
        "set_id string, month int, dec double, fec double, numcon double",
    )
    limits = spark.createDataFrame(
        [(s, y, i, v) for s, y, i, v in [("1", 2025, "DEC", 10.0), ("2", 2025, "DEC", 5.0), ("1", 2025, "FEC", 2.0), ("1", 2024, "FEC", 9.0), ("3", 2025, "DEC", 0.0), ("3", 2025, "FEC", 1.0)]],
        "set_id string, year int, indicator string, limit_value double",
    )
    got = {r.cnpj: tuple(r)[1:] for r in companies.continuity_index(wide, owners, limits, 2025).collect()}
    dec, limit = (2 * 10 + 5 * 30) / 40 + 4, (10 * 20 + 5 * 30) / 50
    assert got[id_of("8")] == pytest.approx((2, dec, limit, 1.0, 2.0, (dec / limit + 0.5) / 2, 1))
    assert got[id_of("5")] == (1, 1.0, 0.0, 1.0, 1.0, None, None)
    assert got[id_of("6")] == (1, None, None, None, None, None, None)


@pytest.mark.parametrize("first_neighbours", [1, 8])
def test_rain_gaps_equal_a_search_of_all_stations(spark, monkeypatch, first_neighbours):
    monkeypatch.setattr(local_weather, "FIRST_NEIGHBOURS", first_neighbours)
    rng = random.Random(5)
    places = {f"s{i:02d}": (round(rng.uniform(-14, -10), 2), round(rng.uniform(-52, -48), 2)) for i in range(14)} | {"far": (60.0, 10.0)}
    places["twin"] = places["s00"]
    start = dt.datetime(2025, 1, 31, 20)
    rows = []
    for station in [*places, "lost"]:
        for h in sorted(rng.sample(range(12), 8)):
            t = start + dt.timedelta(hours=h)
            for line in range(rng.choice([1, 1, 2])):
                rows.append((rng.choice("ab"), len(rows), station, t.date(), f"{t.hour:02d}00 UTC", rng.choice([None, -9999.0, 0.0, 1.5, 7.0])))
    odd = [("a", 1, "s00", start.date(), "2400 UTC", 5.0), ("a", 2, None, start.date(), "2000", 5.0), ("a", 3, "s00", dt.date(2024, 12, 31), "2000", 5.0), ("a", 4, "s00", None, "2000", 5.0)]
    stations = local_weather.positioned(spark.createDataFrame([(s, str(a), str(b)) for s, (a, b) in places.items()], "station_code string, a string, b string"), "a", "b")
    filled = local_weather.fill_rain_gaps(spark.createDataFrame(rows + odd, HOURS), stations.select("station_code", "at"), 2025)
    got = {(r.station_code, dt.datetime.combine(r.obs_date, dt.time(r.hour))): tuple(r)[3:] for r in filled.collect()}

    seen, read = {}, {}
    for _, _, station, day, hour, rain in sorted(rows, key=lambda r: r[:2]):
        t = dt.datetime.combine(day, dt.time(int(hour[:2])))
        seen.setdefault(station, set()).add(t)
        if rain is not None and rain >= 0:
            read.setdefault((station, t), rain)
    want = {}
    for station, times in seen.items():
        t = min(times)
        while t <= max(times):
            near = sorted((_km(places[station], places[o]), o) for o in places if o != station and (o, t) in read) if station in places else []
            near = [(max(km, 1), read[o, t]) for km, o in near if km <= 300][:3]
            if (station, t) in read:
                want[station, t] = (read[station, t], "measured", 0)
            elif near:
                want[station, t] = (sum(r / km**2 for km, r in near) / sum(1 / km**2 for km, _ in near), "filled", len(near))
            else:
                want[station, t] = (None, "missing", 0)
            t += dt.timedelta(hours=1)
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][1:] == want[key][1:] and got[key][0] == pytest.approx(want[key][0], abs=1e-9)


def test_hot_regions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    points = {f"{i}": (rng.uniform(-16, -8), rng.uniform(-52, -44), rng.random()) for i in range(150)}
    points |= {f"chain{i}": (-30 + 0.8 * i, 179.9 + 0.1 * i - 360 * (i > 1), 30.0 + i) for i in range(6)}  # 90 km steps over the date line
    points |= {f"town{i}": (-12.5, -48.0, 25.0) for i in range(9)}
    frame = spark.createDataFrame([(s, *p) for s, p in points.items()], "set_id string, latitude double, longitude double, mean_dec double")
    got = {r.set_id: tuple(r)[4:] for r in hotspots.outage_hotspots(frame).collect()}
    mean, deviation, n = fmean(p[2] for p in points.values()), pstdev(p[2] for p in points.values()), len(points)
    near = {s: [o for o, q in points.items() if _km(p[:2], q[:2]) <= 100] for s, p in points.items()}
    score = {s: (sum(points[o][2] for o in of) - len(of) * mean) / (deviation * math.sqrt((n * len(of) - len(of) ** 2) / (n - 1))) for s, of in near.items()}
    for s, of in near.items():
        reached, todo = set(), [s] if score[s] >= 1.96 else []
        while todo:
            reached.add(at := todo.pop())
            todo += [o for o in near[at] if score[o] >= 1.96 and o not in reached]
        assert got[s] == (len(of), pytest.approx(score[s], abs=1e-8), min(reached, default=None))
    assert {got[f"chain{i}"][2] for i in range(6)} == {"chain0"}
    alike = hotspots.outage_hotspots(frame.selectExpr("set_id", "latitude", "longitude", "0.1D as mean_dec"))
    assert alike.where("z_score is not null or hotspot is not null").isEmpty() and alike.count() == n


def test_an_earlier_release_stays_readable(spark, scratch):
    first = stores.write_snapshot(spark.range(3), scratch)
    second = stores.write_snapshot(spark.range(5), scratch)
    assert [stores.read_snapshot(spark, scratch, v).count() for v in (first, second, None)] == [3, 5, 5]
