"""Physical plan checks: the flagship stays on the JVM, parses once and prunes its scan."""

from __future__ import annotations

from forgelake.operators import commits as C
from forgelake.plans import common, repo_stats


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_or_nested_loop_and_parses_each_line_once(spark, sf01):
    plan = physical_plan(C.daily_commits(common.commits(spark, sf01)))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan
    assert plan.count("parseJson") == 1
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan
    assert "HashAggregate" in plan


def test_time_window_filters_reach_the_scan(spark, sf01):
    plan = physical_plan(repo_stats.traffic_counts(spark, sf01))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "LessThan(ts" in plan
