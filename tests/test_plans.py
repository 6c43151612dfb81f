"""Physical plans: native jobs stay in the JVM, scans read only the columns they need."""

from __future__ import annotations

import pytest

from tidewater.catalog import jobs
from tidewater.plans import streams

# Jobs that run Python on purpose: a per-partition summary, merges of salted
# partials by registered aggregates, and a registered table function.
PYTHON_BY_DESIGN = {"approx_frequent_items", "user_weighted_avg_time", "student_avg_scores", "hourly_top2_users"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "PythonUDTF", "ArrowEvalPythonUDTF", "BatchEvalPythonUDTF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - PYTHON_BY_DESIGN - set(streams.JOBS)))
def test_native_jobs_run_no_python(spark, small_dir, name):
    plan = _plan(jobs()[name](spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_scans_are_pruned_and_filtered(spark, small_dir):
    plan = _plan(jobs()["user_url_counts"](spark, small_dir))
    assert "ReadSchema: struct<user_name:string,url:string>" in plan
    plan = _plan(jobs()["top_purchased_items"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(behavior_type), EqualTo(behavior_type,buy)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_group_limits_apply_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs()["category_top_items"](spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2
