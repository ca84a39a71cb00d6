"""Column expressions against hand-worked values and Python reference rules."""

from __future__ import annotations

import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltwatch.functions import (
    fold_spaced,
    fold_text,
    fold_text_exact,
    municipality_code,
    parse_br_number,
    parse_population_number,
    parse_slash_date,
    parse_weather_number,
    trim_ws,
    whole_number,
)
from voltwatch.functions.text import fold_python


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_trim_removes_unicode_space_only_at_the_ends(spark):
    got = _one(spark, trim_ws, ["  a  b ", "\t\xa0x　", None, "", " "])
    assert got == ["a  b", "x", None, "", ""]


def test_fold_cases(spark):
    got = _one(spark, fold_text, [" São  João ", "nº", "straße", None, "ÇOMOBA", "café", "ABC", "´a", "cafe\u0301"])
    assert got == ["SAO  JOAO", "No", "STRASSE", None, "COMOBA", "CAFE", "ABC", " A", "CAFE"]


def test_fold_agrees_with_unicodedata_on_every_character(spark):
    chars = [chr(cp) for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000]
    texts = ["a" + "|".join(chars[i : i + 64]) + "b" for i in range(0, len(chars), 64)]
    got = _one(spark, fold_text, texts)
    mismatched = [(x, y) for t, g in zip(texts, got) for x, y in zip(g.split("|"), fold_python(t).split("|")) if x != y]
    assert not mismatched, (len(mismatched), mismatched[:20])


def test_exact_fold_udf_matches_rule(spark):
    texts = ["Ãrvore ﬁm", "ǅemal", "Ⅻ", None]
    got = _one(spark, lambda c: fold_text_exact(c), texts)
    assert got == [fold_python(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=12))
def test_fold_is_ascii_and_ignores_case_and_composition(spark_text):
    once = fold_python(spark_text)
    assert once.isascii()
    assert fold_python(spark_text.upper()) == once
    letters = "".join(ch for ch in spark_text if ch.isalpha())
    assert fold_python(unicodedata.normalize("NFD", letters)) == fold_python(letters)


def test_fold_spaced_collapses_runs(spark):
    assert _one(spark, fold_spaced, ["  rio   claro ", "Rio Claro"]) == ["RIO CLARO", "RIO CLARO"]


def test_brazilian_numbers(spark):
    vals = ["1,57", ",57", "1.234,5", "1.57", "-0,5", " 2,0 ", "", "abc", "1,2,3", "nan", "1d", "NA", "5.", "+3", "1e3", None]
    got = _one(spark, parse_br_number, vals)
    assert got == [1.57, 0.57, 1234.5, 157.0, -0.5, 2.0, None, None, None, None, None, None, 5.0, 3.0, None, None]


def test_whole_numbers(spark):
    vals = ["2025", "2025.0", "07", "+3", "1.5", "x", "", " 12 ", "2147483648", "-2147483648", ".0", "2025.", None]
    got = _one(spark, whole_number, vals)
    assert got == [2025, 2025, 7, 3, None, None, None, 12, None, -2147483648, 0, 2025, None]


def test_weather_numbers_keep_sentinels(spark):
    vals = [",2", "1,5", "1.5", "-9999", "", "1,2,3", " 7 ", None]
    assert _one(spark, parse_weather_number, vals) == [0.2, 1.5, 1.5, -9999.0, None, None, 7.0, None]


def test_population_numbers(spark):
    vals = ["12.345", "5758.0", "12.345(1)", " 12", "500", None]
    assert _one(spark, parse_population_number, vals) == [12345.0, 57580.0, None, None, 500.0, None]


def test_municipality_codes(spark):
    df = spark.createDataFrame(
        [("35", "1"), ("35", "123456"), ("35", "n/d"), ("3.0", "00002"), (None, "1")], "s string, m string"
    )
    got = [r[0] for r in df.select(municipality_code("s", "m")).collect()]
    assert got == ["3500001", "35123456", None, "0300002", None]


def test_slash_dates(spark):
    got = _one(spark, parse_slash_date, ["2025/01/05", "2025/1/5", "2025-01-05", "2025/02/30", "25/1/5", None])
    assert [None if d is None else d.isoformat() for d in got] == ["2025-01-05", "2025-01-05", None, None, None, None]


def test_unicodedata_is_available():
    assert unicodedata.normalize("NFKD", "ã") == "ã"
