"""Stored tables: snapshot switching, the current-value merge and partition overwrite."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from voltwatch.operators import indicators as ind
from voltwatch.sinks import stores
from voltwatch.sinks.stores import CURRENT_COLUMNS, CurrentValueStore
from voltwatch.sources import tables


def _deliveries(spark):
    # Deliveries are made up for the test: corrections, a same-day tie and a repeat.
    rows = [
        ("2025-02-01", "1", "n", "d", "c", "DEC", "2025", "1", "1,0"),
        ("2025-03-01", "1", "n", "d", "c", "DEC", "2025", "1", "2,0"),
        ("2025-03-01", "1", "n", "d", "c", "DEC", "2025", "1", "1,5"),
        ("2025-03-01", "1", "n", "d", "c", "DEC", "2025", "1", "1,5"),
        ("2024-02-01", "1", "n", "d", "c", "FEC", "2024", "1", "3,0"),
        ("2024-02-01", "2", "m", "e", "c", "NumCon", "2024", "12", "10"),
    ]
    return ind.clean_indicator_rows(spark.createDataFrame(rows, tables.INDICATORS_SCHEMA))


def _as_set(df):
    return sorted(tuple(r) for r in df.select(*CURRENT_COLUMNS).collect())


def test_snapshot_switches_versions(spark, scratch):
    root = os.path.join(scratch, "t")
    stores.write_snapshot(spark.range(3).withColumn("year", F.lit(1)), root, ["year"])
    stores.write_snapshot(spark.range(5).withColumn("year", F.lit(2)), root, ["year"])
    back = stores.read_snapshot(spark, root)
    assert back.count() == 5 and {r.year for r in back.collect()} == {2}


def test_merge_order_and_split_do_not_matter_and_repeats_are_ignored(spark, scratch):
    clean = _deliveries(spark)
    expected = _as_set(ind.current_values(clean))
    rows = clean.collect()
    random.Random(3).shuffle(rows)
    parts = [rows[:2], rows[2:3], rows[3:]]
    store = CurrentValueStore(spark, os.path.join(scratch, "cur"))
    for i, part in enumerate(parts):
        store.merge(spark.createDataFrame(part, clean.schema), f"d{i}")
    store.merge(spark.createDataFrame(parts[0], clean.schema), "d0")
    store.cleanup()
    assert store.merged_ids() == {"d0", "d1", "d2"}
    got = _as_set(store.read())
    assert got == expected
    cur = {(r.set_id, r.indicator, r.year): (r.value, r.versions) for r in store.read().collect()}
    assert cur[("1", "DEC", 2025)] == (2.0, 4)


def test_old_deliveries_are_folded_and_final(spark, scratch):
    clean = _deliveries(spark)
    rows = [r for r in clean.collect() if r.year == 2025]
    store = CurrentValueStore(spark, os.path.join(scratch, "cur"), most_deliveries=2)
    for i in range(5):
        store.merge(spark.createDataFrame(rows[i % len(rows) :][:1], clean.schema), f"d{i}")
        _, folded, single = store.stored_parts(2025)
        assert len(single) < 2 and len(folded) + len(single) == i + 1
    expected = _as_set(store.read())
    assert [r[-1] for r in expected] == [5]
    store.merge(spark.createDataFrame(rows[:1], clean.schema), "d0")
    assert _as_set(store.read()) == expected and store.merged_ids() == {f"d{i}" for i in range(5)}


def test_partition_overwrite_keeps_untouched_partitions(spark, scratch):
    path = os.path.join(scratch, "p")
    stores.overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, k string"), path, ["k"])
    stores.overwrite_partitions(spark.createDataFrame([(3, "a")], "v int, k string"), path, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "k").collect())
    assert got == [(2, "b"), (3, "a")]


def test_first_delivery_is_not_aggregated_again(spark, tmp_path):
    rows = spark.createDataFrame(
        [("1", "A", "D", "DEC", 2025, 1, 2.5, None), ("1", "B", "D", "DEC", 2025, 1, 3.5, None)],
        "set_id string, set_name string, distributor string, indicator string, year int, month int, value double, generated_on date",
    )
    store = CurrentValueStore(spark, str(tmp_path / "store"))
    store.merge(rows, "first")
    assert [(r.value, r.generated_on, r.versions, r.set_name) for r in store.read().collect()] == [(3.5, None, 2, "B")]
    assert [p.name for p in (tmp_path / "store" / "_staging").glob("*/*")] == ["delivery"]
