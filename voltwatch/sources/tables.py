"""Readers for the stored input tables, each with an explicit schema.

A data folder holds one Parquet dataset per input, named after the table.
Reading with a fixed schema (never inference) means a column is found by its
name, and a missing or retyped column fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField(name, S)
        for name in (
            "generated_on", "set_id", "set_name", "distributor", "cnpj",
            "indicator", "year_text", "month_text", "value_text",
        )
    ]
)

CROSSWALK_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in ("set_id", "municipality_code", "municipality_name", "state")]
)

STATION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", S),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("workbook", S),
        T.StructField("sheet_idx", T.LongType()),
        T.StructField("sheet_name", S),
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(S)),
    ]
)

INDICATOR_CODES_SCHEMA = T.StructType(
    [T.StructField(n, S) for n in ("code", "description", "unit")]
)

LIMITS_SCHEMA = T.StructType([T.StructField(n, S) for n in ("generated_on", "set_id", "indicator", "year_text", "limit_text")])

COORDINATES_SCHEMA = T.StructType([T.StructField(n, S) for n in ("municipality_code", "latitude", "longitude")])

SCHEMAS = {
    "continuity_indicators": INDICATORS_SCHEMA,
    "set_municipality": CROSSWALK_SCHEMA,
    "station_lines": STATION_LINES_SCHEMA,
    "census_sheet_rows": SHEET_ROWS_SCHEMA,
    "indicator_codes": INDICATOR_CODES_SCHEMA,
    "continuity_limits": LIMITS_SCHEMA,
    "municipality_coordinates": COORDINATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream, whether it is one file or a folder of part files.

    Written as a pattern that matches only itself: Spark takes a plain stream path for a folder.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "continuity_indicators")


def read_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_municipality")


def read_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_lines")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_sheet_rows")


def read_indicator_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_codes")


def read_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "continuity_limits")


def read_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipality_coordinates")
