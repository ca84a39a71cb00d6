"""Population sheet detection over a cell table."""

from __future__ import annotations

import pytest

from tests.golden import MUNI_HEADER
from voltwatch.config import StudyParams
from voltwatch.operators import population as pop
from voltwatch.sources import tables


def _rows(n_codes: int, book: str = "b.xls"):
    # Municipality names and populations are made up for the test.
    rows = [
        (book, 0, "Resumo", 0, ["BRASIL", "COD. UF", "NÚMERO DE MUNICÍPIOS", "POPULAÇÃO"]),
        (book, 0, "Resumo", 1, ["SP", "35", "3", "30"]),
        (book, 1, "Municípios", 0, ["título", None, None, None, None]),
        (book, 1, "Municípios", 1, MUNI_HEADER),
    ]
    rows += [(book, 1, "Municípios", 2 + i, ["SP", "35", str(i), f"M{i}", "1.000"]) for i in range(n_codes)]
    return rows


def test_threshold_is_inclusive(spark):
    params = StudyParams(min_codes=5)
    accepted = spark.createDataFrame(_rows(5), tables.SHEET_ROWS_SCHEMA)
    rejected = spark.createDataFrame(_rows(4), tables.SHEET_ROWS_SCHEMA)
    c = {(r.sheet_idx, r.row_idx): (r.code_column, r.codes_below, r.accepted) for r in pop.header_candidates(accepted, params).collect()}
    assert c[(0, 0)] == (None, 0, False)
    assert c[(1, 1)] == (2, 5, True)
    with pytest.raises(ValueError):
        pop.resolve_source(rejected, params)


def test_municipality_sheet_first_and_legacy_format_preferred(spark):
    params = StudyParams(min_codes=2)
    rows = _rows(3, "a.xlsx") + _rows(3, "b.xls") + _rows(3, "c.XLS")
    df = spark.createDataFrame(rows, tables.SHEET_ROWS_SCHEMA)
    choice = {r.workbook: (r.chosen, r.candidates) for r in pop.workbook_choice(df).collect()}
    assert choice == {"a.xlsx": (False, 3), "b.xls": (True, 3), "c.XLS": (False, 3)}
    src, _ = pop.resolve_source(df, params)
    assert (src.workbook, src.sheet_idx, src.header_row_idx, src.rejected_before) == ("b.xls", 1, 1, 0)
    loaded = pop.population_rows(pop.data_rows(df, src)).collect()
    assert sorted(r.municipality_code for r in loaded) == ["3500000", "3500001", "3500002"]
    assert {r.population for r in loaded} == {1000.0}
