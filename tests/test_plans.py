"""Plan checks and laws: no Python or cartesian steps, lossless joins, grain invariance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.golden import write_study
from voltwatch.config import StudyParams
from voltwatch.operators import enrich as en
from voltwatch.operators import shifts
from voltwatch.plans import queries as q
from voltwatch.plans.study import Study


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plans"))
    write_study(spark, folder)
    return Study(spark, folder, StudyParams(min_codes=1))


def test_left_join_loses_no_fact(spark, small_dir):
    s = Study(spark, small_dir)
    left = s.indicators
    joined = en.join_crosswalk(left, s.crosswalk)
    matches = s.crosswalk.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.count(F.lit(1)).alias("m"))
    expected = left.join(matches, "set_id", "left").select(F.sum(F.greatest(F.coalesce("m", F.lit(1)), F.lit(1)))).first()[0]
    assert joined.count() == expected


def test_level_shifts_deal_series_to_more_tasks_the_more_rows_there_are(spark, small_dir, monkeypatch):
    monkeypatch.setattr(shifts, "ROWS_PER_TASK", 100)
    tasks = Study(spark, small_dir).raw_indicators.count() // 100 + 1
    plan = q.continuity_level_shifts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(dealt) == 1 and f", {tasks})" in dealt[0]
