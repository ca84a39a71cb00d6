"""A hand-made study small enough to work out every answer by hand.

All names, codes and readings are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from voltwatch.sources import tables

INDICATOR_ROWS = [
    # generated_on, set_id, set_name, distributor, cnpj, indicator, year, month, value
    ("2025-02-10", "101", "Alfa", "DIST", "1", "DEC", "2025", "1", "1,50"),
    ("2025-02-10", "101", "Alfa", "DIST", "1", "FEC", "2025", "1", ",75"),
    ("2025-02-10", "101", "Alfa", "DIST", "1", "NumCon", "2025", "1", "3.000"),
    ("2025-02-10", "102", "Beta", "DIST", "1", "DEC", "2025", "1", "4,50"),
    ("2025-02-10", "102", "Beta", "DIST", "1", "NumCon", "2025", "1", "1.000"),
    ("2025-03-10", "103", "Gama", "DIST", "1", "DEC", "2025", "2", "2,00"),
    ("2025-02-10", "999", "Omega", "DIST", "1", "DEC", "2025", "1", "9,00"),
    ("2024-02-10", "101", "Alfa", "DIST", "1", "DEC", "2024", "1", "5,00"),
    ("2025-02-10", "101", "Alfa", "DIST", "1", "FECIP", "2025", "1", "1,00"),
    ("2025-02-10", "101", "Alfa", "DIST", "1", "DEC", "2025", "13", "1,00"),
    ("2025-02-10", "102", "Beta", "DIST", "1", "FEC", "2025", "1", "abc"),
]

CROSSWALK_ROWS = [
    ("101", "3500001", "Alfa do Sul", "SP"),
    ("101", "3500002", "Beta do Norte", "SP"),
    ("102", "3500002", "Beta do Norte", "SP"),
    ("103", "3300001", "Gama", "RJ"),
]

MUNI_HEADER = ["UF", "COD. UF", "COD. MUNIC", "NOME DO MUNICÍPIO", "POPULAÇÃO ESTIMADA"]
SHEET_ROWS = [
    ("pop.xls", 0, "RESUMO POR UF", 0, ["ESTIMATIVAS POR UF", None, None, None]),
    ("pop.xls", 0, "RESUMO POR UF", 1, ["UF", "COD. UF", "NÚMERO DE MUNICÍPIOS", "POPULAÇÃO ESTIMADA"]),
    ("pop.xls", 0, "RESUMO POR UF", 2, ["SP", "35", "2", "12845"]),
    ("pop.xls", 0, "RESUMO POR UF", 3, ["RJ", "33", "1", "7000"]),
    ("pop.xls", 1, "MUNICÍPIOS", 0, ["ESTIMATIVAS POR MUNICÍPIO", None, None, None, None]),
    ("pop.xls", 1, "MUNICÍPIOS", 1, [None, None, None, None, None]),
    ("pop.xls", 1, "MUNICÍPIOS", 2, MUNI_HEADER),
    ("pop.xls", 1, "MUNICÍPIOS", 3, ["SP", "35", "1", " Alfa do Sul ", "12.345"]),
    ("pop.xls", 1, "MUNICÍPIOS", 4, ["SP", "35", "00002", "Beta do Norte", "500"]),
    ("pop.xls", 1, "MUNICÍPIOS", 5, ["RJ", "33", "1", "Gama", "7.000(1)"]),
    ("pop.xls", 1, "MUNICÍPIOS", 6, ["(1) nota", None, None, None, None]),
]

HEADER = "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);VENTO, RAJADA MAXIMA (m/s);"


def station_file(region: str, state: str, name: str, code: str, hours: list[str]) -> list[str]:
    return [
        f"REGIAO:;{region}", f"UF:;{state}", f"ESTACAO:;{name}", f"CODIGO (WMO):;{code}",
        "LATITUDE:;-23,5", "LONGITUDE:;-46,6", "ALTITUDE:;780", "DATA DE FUNDACAO:;01/01/00",
        HEADER, *hours,
    ]


STATION_FILES = {
    "EST_SE_SP_A001_ALFA.CSV": station_file(
        "SE", "SP", "ALFA", "A001", ["2025/01/01;0000 UTC;10;5,5;", "2025/01/01;0100 UTC;,5;7;"]
    ),
    "EST_SE_SP_A002_BETA.CSV": station_file(
        "SE", "SP", "BETA", "A002", ["2025/01/01;0000 UTC;;;", "2025/01/01;0100 UTC;;;"]
    ),
}


def line_rows(files: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    return [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


def write_study(spark: SparkSession, folder: str) -> str:
    """Write the hand-made inputs as the stored tables of ``folder``."""
    spark.createDataFrame(INDICATOR_ROWS, tables.INDICATORS_SCHEMA).write.parquet(tables.table_path(folder, "continuity_indicators"))
    spark.createDataFrame(CROSSWALK_ROWS, tables.CROSSWALK_SCHEMA).write.parquet(tables.table_path(folder, "set_municipality"))
    spark.createDataFrame(SHEET_ROWS, tables.SHEET_ROWS_SCHEMA).write.parquet(tables.table_path(folder, "census_sheet_rows"))
    spark.createDataFrame(line_rows(STATION_FILES), tables.STATION_LINES_SCHEMA).write.parquet(
        tables.table_path(folder, "station_lines")
    )
    codes = [("DEC", "d", "hours"), ("FEC", "f", "interruptions"), ("DECXN", "d", "hours"), ("FECXN", "f", "interruptions"),
             ("NumCon", "n", "consumers"), ("FECIP", "f", "interruptions")]
    spark.createDataFrame(codes, tables.INDICATOR_CODES_SCHEMA).write.parquet(tables.table_path(folder, "indicator_codes"))
    return folder
