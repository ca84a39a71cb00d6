"""Data-quality reports on made-up rows, with every value worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tests.golden import line_rows, station_file
from voltwatch.config import StudyParams
from voltwatch.operators import population as pop
from voltwatch.plans import queries as q
from voltwatch.sources import tables

# Made-up stations: two codes share a name, an hour is repeated within a file and across files, some readings are -9999.
FILES = {
    "a.CSV": station_file("SE", "SP", "ALFA", "A001", ["2025/02/01;0000 UTC;1;5;", "2025/02/01;0000 UTC;1;5;", "2025/02/01;0100 UTC;;;", "2025/02/02;0000 UTC;-9999;4;"]),
    "b.CSV": station_file("SE", "SP", "ALFA", "A009", ["2025/02/01;0000 UTC;2,5;-9999;", "2025/03/01;0000 UTC;2;;"]),
    "c.CSV": station_file("SE", "SP", "BETA", "A003", ["2025/02/01;0000 UTC;3;1;", "2024/12/31;2300 UTC;9;9;"]),
    "d.CSV": station_file("SE", "SP", "BETA", "A003", ["2025/02/01;0000 UTC;3;2;"]),
}
INDICATORS = [
    ("2025-01-01", set_id, name, "D", "1", "DEC", "2025", "1", "1")
    for set_id, name in [("1", "São João"), (" 1 ", "SAO  JOAO"), ("1", "São João"), ("2", "Alfa"), ("2", "Beta"), ("3", "Only"), (None, "x"), ("3", None)]
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    for name, rows in (("station_lines", line_rows(FILES)), ("continuity_indicators", INDICATORS)):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(tables.table_path(path, name))
    return path


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_station_data_gaps(spark, folder):
    columns = ["station_code", "month", "hours_in_month", "distinct_hours", "rain_missing", "gust_missing", "coverage"]
    assert found(q.station_data_gaps(spark, folder).select(*columns)) == [
        ("A001", 2, 672, 3, 1, 1, 2 / 672), ("A003", 2, 672, 1, 0, 0, 1 / 672), ("A009", 2, 672, 1, 0, 0, 1 / 672), ("A009", 3, 744, 1, 0, 1, 1 / 744),
    ]


def test_sentinel_readings(spark, folder):
    columns = ["file_name", "rain_sentinels", "gust_sentinels", "rows", "rain_sum_with", "rain_sum_without"]
    assert found(q.sentinel_readings(spark, folder).select(*columns)) == [("a.CSV", 1, 0, 4, -9997.0, 2.0), ("b.CSV", 0, 1, 2, 4.5, 4.5)]


def test_duplicate_station_hours(spark, folder):
    columns = ["station_code", "obs_date", "hour", "copies", "files", "differing"]
    day = date(2025, 2, 1)
    assert found(q.duplicate_station_hours(spark, folder).select(*columns)) == [("A001", day, "0000 UTC", 2, 1, False), ("A003", day, "0000 UTC", 2, 2, True)]


def test_station_name_collisions(spark, folder):
    assert found(q.station_name_collisions(spark, folder).select("state", "station", "codes", "station_months")) == [("SP", "ALFA", 2, 3)]


def test_set_name_variants(spark, folder):
    assert found(q.set_name_variants(spark, folder).select("set_id", "variants", "folded_variants", "rows")) == [("1", 2, 1, 3), ("2", 2, 2, 2)]


def test_population_load_audit(spark):
    header = ["UF", "COD. UF", "COD. MUNIC", "NOME DO MUNICÍPIO", "POPULAÇÃO ESTIMADA"]
    rows = [("p.xls", 0, "Municípios", i, cells) for i, cells in enumerate([
        header, ["SP", "35", "1", "A", "10"],
        header, ["SP", "35", "1", "A", "1.000"], ["SP", None, "2", "B", "5"], ["RJ", "33", "3", "C", "7(1)"], ["RJ", "33", "4", "D", "8"], ["RJ", "33", None, "E", "9"],
    ])]
    rows += [("p.xls", 1, "Resumo municípios", 0, ["COD. UF", "MUNICÍPIOS", "POPULAÇÃO"]), ("p.xls", 1, "Resumo municípios", 1, ["35", "2", "1"])]
    sheets = spark.createDataFrame(rows, tables.SHEET_ROWS_SCHEMA)
    source, candidates = pop.resolve_source(sheets, StudyParams(min_codes=4))
    audit = pop.load_audit(sheets, StudyParams(min_codes=4), source).first()
    assert (audit.workbook, audit.sheet_name, audit.header_row_idx, audit.rejected_candidates) == ("p.xls", "Municípios", 0, 0)
    assert (audit.data_rows, audit.dropped_no_code, audit.dropped_population, audit.loaded) == (7, 2, 2, 3)
    assert pop.rejected_headers(candidates).count() == 0
    late = sheets.where("sheet_idx = 1 or row_idx > 1")
    swapped = late.selectExpr("workbook", "1 - sheet_idx as sheet_idx", "sheet_name", "row_idx", "cells")
    source, candidates = pop.resolve_source(swapped, StudyParams(min_codes=4))
    assert source.rejected_before == 1
    assert found(pop.rejected_headers(candidates).select("sheet_name", "codes_below")) == [("Resumo municípios", 0)]
