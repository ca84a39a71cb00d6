"""Station and population loads against plain-Python versions over whole stored tables."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from voltwatch.config import StudyParams
from voltwatch.operators import weather as wx
from voltwatch.plans.study import Study
from voltwatch.sources import station_files as sf
from voltwatch.sources import tables

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _num(text):
    if text is None:
        return None
    t = text.strip().replace(",", ".")
    return float(t) if NUMBER.match(t) else None


def _date(text):
    if text is None or not re.match(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", text):
        return None
    y, m, d = (int(x) for x in text.split("/"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def python_station_hours(rows):
    files: dict[str, dict[int, str]] = {}
    for name, no, line in rows:
        if name.lower().endswith(".csv"):
            files.setdefault(name, {})[no] = line[:-1] if line.endswith("\r") else line
    out = []
    for name, lines in files.items():
        if 9 not in lines:
            continue
        meta = {}
        for no in range(1, 9):
            t = lines.get(no, "").strip()
            if ":;" in t:
                k, v = t.split(":;", 1)
                meta[k.strip().upper()] = v.strip()
        header = [(h.strip(), i) for i, h in enumerate(lines[9].split(";")) if h.strip() != ""]
        date_i = next((i for h, i in header if h == "Data"), None)
        rain_i = next((i for h, i in header if "PRECIPITA" in h.upper()), None)
        gust_i = next((i for h, i in header if "RAJADA" in h.upper()), None)
        if None in (date_i, rain_i, gust_i):
            continue
        for no, line in lines.items():
            if no <= 9 or line.strip() == "":
                continue
            f = line.split(";")
            get = lambda i: f[i] if i < len(f) else None
            d = _date(get(date_i))
            out.append((name, meta.get("UF"), meta.get("ESTACAO"), meta.get("CODIGO (WMO)"),
                        d.year if d else None, d.month if d else None, _num(get(rain_i)), _num(get(gust_i))))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_station_hours_match_python(spark, folder):
    rows = [tuple(r) for r in tables.read_station_lines(spark, folder).collect()]
    expected = sorted(python_station_hours(rows), key=_key)
    got = sorted((tuple(r) for r in sf.station_hours(tables.read_station_lines(spark, folder)).select(*sf.HOURLY_COLUMNS).collect()), key=_key)
    assert got == expected


def test_station_months_match_python(spark, folder):
    rows = [tuple(r) for r in tables.read_station_lines(spark, folder).collect()]
    groups: dict[tuple, list] = {}
    for name, state, station, code, year, month, rain, gust in python_station_hours(rows):
        if year == 2025 and None not in (state, station, code, month):
            groups.setdefault((state, station, code, year, month), []).append((rain, gust))
    expected = []
    for k, vals in groups.items():
        rains = [r for r, _ in vals if r is not None]
        gusts = [g for _, g in vals if g is not None]
        expected.append((*k, round(sum(rains), 6), max(gusts) if gusts else None,
                         sum(1 for r in rains if r >= 10.0), len(vals)))
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
           for r in wx.station_months(sf.station_hours(tables.read_station_lines(spark, folder)), StudyParams()).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_population_matches_python(spark, folder):
    study = Study(spark, folder)
    src, _ = study.population_source
    rows = [r for r in tables.read_sheet_rows(spark, folder).collect()
            if r.workbook == src.workbook and r.sheet_idx == src.sheet_idx and r.row_idx > src.header_row_idx]
    expected = []
    for r in rows:
        cells = list(r.cells)
        cell = lambda i: cells[i] if i < len(cells) else None
        s, m = cell(src.state_code_pos), cell(src.muni_code_pos)
        if s is None or m is None:
            continue
        sd, md = re.search(r"[0-9]+", s), re.search(r"[0-9]+", m)
        code = sd.group(0).zfill(2) + md.group(0).zfill(5) if sd and md else None
        p = cell(src.population_pos)
        t = None if p is None else p.replace(".", "").replace(",", ".")
        pop = float(t) if t is not None and NUMBER.match(t) else None
        name = cell(src.name_pos)
        if pop is not None:
            expected.append((code, name.strip() if name is not None else None, pop))
    got = [tuple(r) for r in study.population.collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
