"""Streams: restart without loss or double counting, and late or split station lines."""

from __future__ import annotations

import os


from tests.golden import line_rows, station_file
from voltwatch.config import StudyParams
from voltwatch.operators import indicators as ind
from voltwatch.operators import weather as wx
from voltwatch.sources import station_files as sf
from voltwatch.sources import tables
from voltwatch.streaming.indicators import current_values, run_indicator_ingest
from voltwatch.streaming.stations import run_station_stream


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_indicator_stream_restart_equals_batch(spark, small_dir, scratch):
    raw = tables.read_indicators(spark, small_dir)
    src = os.path.join(scratch, "src")
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    os.makedirs(src)
    first.toPandas().to_parquet(os.path.join(src, "1.parquet"))
    args = (spark, src, os.path.join(scratch, "store"), os.path.join(scratch, "ckpt"))
    run_indicator_ingest(*args)
    second.toPandas().to_parquet(os.path.join(src, "2.parquet"))
    run_indicator_ingest(*args)
    store = run_indicator_ingest(*args)
    written = spark.read.schema(tables.INDICATORS_SCHEMA).parquet(src)
    expected = ind.current_values(ind.clean_indicator_rows(written))
    assert written.count() == raw.count()
    assert _same_rows(current_values(store), expected)


def test_station_stream_with_split_and_late_lines(spark, scratch):
    # Station lines are made up for the test.
    files = {
        "A.CSV": station_file("SE", "SP", "ALFA", "A001", [f"2025/0{m}/01;0000 UTC;{m};{m};" for m in (1, 2, 3)]),
        "B.CSV": station_file("SE", "SP", "BETA", "A002", ["2025/01/05;0000 UTC;12;1;", "2025/02/05;0000 UTC;1;9;"]),
    }
    rows = line_rows(files)
    lines = spark.createDataFrame(rows, tables.STATION_LINES_SCHEMA)
    expected = sorted(map(tuple, wx.station_months(sf.station_hours(lines), StudyParams()).collect()))
    src = os.path.join(scratch, "src")
    late_first = [r for r in rows if r[1] > 9 and r[0] == "A.CSV"]
    rest = [r for r in rows if r not in late_first]
    os.makedirs(src)
    spark.createDataFrame(late_first, tables.STATION_LINES_SCHEMA).toPandas().to_parquet(os.path.join(src, "1.parquet"))
    args = (spark, src, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt"))
    state = run_station_stream(*args)
    assert state.station_months().count() == 0
    spark.createDataFrame(rest, tables.STATION_LINES_SCHEMA).toPandas().to_parquet(os.path.join(src, "2.parquet"))
    state = run_station_stream(*args)
    got = sorted(map(tuple, state.station_months().select(*wx.STATION_KEY, "rain_total_mm", "max_gust_ms", "heavy_rain_hours", "hours").collect()))
    assert got == expected
    state = run_station_stream(*args)
    assert sorted(map(tuple, state.station_months().collect())) == got
