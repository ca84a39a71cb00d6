"""Station files: per-file layouts, metadata, rejected files and hourly rows."""

from __future__ import annotations

from tests.golden import HEADER, line_rows, station_file
from voltwatch.config import StudyParams
from voltwatch.operators import weather as wx
from voltwatch.sources import station_files as sf
from voltwatch.sources import tables

SWAPPED = "Data;Hora UTC;VENTO, RAJADA MAXIMA (m/s);UMIDADE;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);"


def _files():
    # Station names, codes and readings are made up for the test.
    files = {
        "A.CSV": station_file("SE", "SP", "ALFA", "A001", ["2025/01/01;0000 UTC;9,9;1;", "2025/01/01;0100 UTC;10;2;", "2025/01/01;0200 UTC;;;"]),
        "B.csv": [l + "\r" for l in station_file("SE", "SP", "ALFA", "A009", [])[:8]]
        + [SWAPPED + "\r", "2025/1/2;0000 UTC;3;50;-9999;\r", "2025-01-02;0100 UTC;4;50;1;\r"],
        "C.CSV": station_file("S", "PR", "GAMA", "A003", ["2025/01/01;0000 UTC;1;1;"])[:5],
        "D.CSV": station_file("S", "PR", "DELTA", "A004", [])[:8] + ["Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);", "2025/01/01;0000 UTC;1;"],
        "E.CSV": ["REGIAO:;S", "uf :; pr ", "ESTAÇÃO:;EPS", "CODIGO (WMO):;A005", "K:;a:;b", "UF:;PR", "X", "Y", HEADER, "2025/03/01;0000 UTC;2;3;"],
        "notes.txt": ["not a station file"],
    }
    return files


def _lines(spark):
    return spark.createDataFrame(line_rows(_files()), tables.STATION_LINES_SCHEMA)


def test_layouts_follow_each_files_header(spark):
    got = {r.file_name: (r.columns, r.date_pos, r.rain_pos, r.gust_pos) for r in sf.file_layouts(_lines(spark)).collect()}
    assert got["A.CSV"] == (4, 0, 2, 3)
    assert got["B.csv"] == (5, 0, 4, 2)
    assert got["D.CSV"] == (3, 0, 2, None)
    assert "C.CSV" not in got and "notes.txt" not in got


def test_preamble_keys_later_line_wins(spark):
    meta = {(r.file_name, r.meta_key): (r.meta_value, r.line_no) for r in sf.preamble_entries(_lines(spark)).collect()}
    assert meta[("E.CSV", "UF")] == ("PR", 6)
    assert meta[("E.CSV", "K")] == ("a:;b", 5)
    assert ("E.CSV", "ESTAÇÃO") in meta and ("E.CSV", "ESTACAO") not in meta


def test_rejected_files_with_reasons(spark):
    got = {r.file_name: r.reason for r in sf.rejected_files(_lines(spark)).collect()}
    assert got == {"notes.txt": "too_short", "C.CSV": "too_short", "D.CSV": "no_gust_column", "E.CSV": "missing_metadata"}


def test_hourly_rows_and_station_months(spark):
    hours = sf.station_hours(_lines(spark))
    rows = {(r.file_name, r.hour): r for r in hours.collect()}
    assert rows[("B.csv", "0000 UTC")].rain_mm == -9999.0
    assert rows[("B.csv", "0000 UTC")].gust_ms == 3.0
    assert rows[("B.csv", "0100 UTC")].year is None
    months = {(r.station_code, r.month): r for r in wx.station_months(hours, StudyParams()).collect()}
    a = months[("A001", 1)]
    assert (a.rain_total_mm, a.heavy_rain_hours, a.hours, a.max_gust_ms) == (19.9, 1, 3, 2.0)
    assert ("A005", 3) not in months  # no ESTACAO key: the station-month key is incomplete
    states = {(r.state, r.month): r for r in wx.state_months(wx.station_months(hours, StudyParams())).collect()}
    assert states[("SP", 1)].station_count == 1  # two codes share the name ALFA


def test_raw_station_files_become_the_line_table(spark, scratch):
    import os

    # File contents are made up for the test; one file ends lines with CR LF.
    files = {"X.CSV": "UF:;SP\nESTACAO:;ALFA\n", "Y.csv": "UF:;RJ\r\nESTAÇÃO:;BETA\r\nlast"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(text.encode("latin-1"))
    got = sorted(tuple(r) for r in sf.read_station_files(spark, scratch).collect())
    assert got == [
        ("X.CSV", 1, "UF:;SP"), ("X.CSV", 2, "ESTACAO:;ALFA"),
        ("Y.csv", 1, "UF:;RJ\r"), ("Y.csv", 2, "ESTAÇÃO:;BETA\r"), ("Y.csv", 3, "last"),
    ]


def test_a_file_of_any_name_is_loaded(spark):
    rows = line_rows({"x.txt": station_file("SE", "SP", "ALFA", "A001", ["2025/01/01;0000 UTC;9,9;1;"])})
    assert [(r.file_name, r.rain_mm) for r in sf.station_hours(spark.createDataFrame(rows, tables.STATION_LINES_SCHEMA)).collect()] == [("x.txt", 9.9)]


def test_station_folders_hold_odd_names_and_damaged_files(spark, scratch):
    import os

    # Made-up names and contents; the checksums beside two files deliberately do not fit.
    names = ["_a.csv", ".b.Csv", "c {1}*[x]?.CSV", "d=1.csv", "ação 100%.cSV", "empty.csv"]
    damaged = ["damaged.csv", "_damaged.csv"]
    for name in [*names, *damaged, "notes.txt"]:
        with open(os.path.join(scratch, name), "w", encoding="latin-1") as fh:
            fh.write("" if name == "empty.csv" else f"first of {name}\n\nlast")
    for name in damaged:
        with open(os.path.join(scratch, f".{name}.crc"), "wb") as fh:
            fh.write(b"crc\0\0\0\2\0" + b"\1\2\3\4")
    lines, without_lines = sf.scan_station_folder(spark, scratch)
    want = [(name, *x) for name in names[:-1] for x in ((1, f"first of {name}"), (2, ""), (3, "last"))]
    assert sorted(tuple(r) for r in lines.collect()) == sorted(want)
    assert without_lines == {"empty.csv": "too_short"} | dict.fromkeys(damaged, "unreadable")


def test_sentinel_and_empty_month_options(spark):
    hours = sf.station_hours(_lines(spark), sentinels=(-9999.0,))
    rows = {(r.file_name, r.hour): r for r in hours.collect()}
    assert rows[("B.csv", "0000 UTC")].rain_mm is None
    empty = station_file("SE", "SP", "OMEGA", "A010", ["2025/01/01;0000 UTC;;;"])
    lines = spark.createDataFrame(line_rows({"O.CSV": empty}), tables.STATION_LINES_SCHEMA)
    default = wx.station_months(sf.station_hours(lines), StudyParams()).first()
    as_null = wx.station_months(sf.station_hours(lines), StudyParams(), empty_as_null=True).first()
    assert default.rain_total_mm == 0.0 and as_null.rain_total_mm is None


def test_whole_files_are_split_once_into_numbered_lines(spark):
    files = {"A.CSV": "a\n\nb\n", "B.CSV": "x", "C.CSV": "\n\n"}  # made up for the test
    lines = sf.numbered_lines(spark.createDataFrame([(n, bytearray(t.encode())) for n, t in files.items()], "file_name string, content binary"))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("A.CSV", 1, "a"), ("A.CSV", 2, ""), ("A.CSV", 3, "b"), ("B.CSV", 1, "x"), ("C.CSV", 1, ""), ("C.CSV", 2, "")]
    # A second split would run for every line, over its whole file.
    assert lines._jdf.queryExecution().executedPlan().toString().count("split(") == 1
