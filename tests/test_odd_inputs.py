"""Inputs that once lost rows or stopped a job: part files, surplus fields, impossible years, nothing offered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from voltwatch.operators import indicators
from voltwatch.plans import queries
from voltwatch.sources import tables


def as_folders(spark, source: str, target: str, *names: str, parts: int = 3) -> str:
    """Copy tables so that each is a folder of several part files, as a cluster writes it."""
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")
    return target


def test_sample_does_not_depend_on_placement(spark):
    rows = spark.range(40_000).select((F.col("id") % 10_000).alias("a"), F.lit(1.5).alias("b"))  # every row four times
    first, second = (queries.draw_sample(rows.repartition(n), 0.1, 5).groupBy("a").count() for n in (3, 11))
    got = {r.a: r["count"] for r in first.collect()}
    assert got == {r.a: r["count"] for r in second.collect()}
    assert abs(sum(got.values()) - 4000) < 200
    assert sum(n > 1 for n in got.values()) > 300  # copies are drawn independently: about 520 rows twice or more


def test_nothing_offered_is_an_error(spark, scratch):
    for name in ("station_lines", "census_sheet_rows"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(tables.table_path(scratch, name))
    with pytest.raises(ValueError, match="no station file"):
        queries.list_station_files(spark, scratch)
    with pytest.raises(ValueError, match="no population workbook"):
        queries.choose_population_workbook(spark, scratch)
    with pytest.raises(ValueError, match="no municipality sheet"):
        queries.choose_population_sheet(spark, scratch)
