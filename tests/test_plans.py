"""Physical-plan guards: no cartesian products or nested-loop joins, no
Python in the plans, filters pushed to the scan, only needed columns read."""

import inspect

import pytest

from wardline import jobs
from wardline.plans import writes

SKIP = {"duration_prediction", "admission_prediction", "procedure_risk_classifier"}  # fitted models, not plans
BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
       "MapInPandas"]
NAMES = sorted(n for n, f in vars(jobs).items()
               if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
               and not n.startswith("stream_") and n not in SKIP)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_cross_products_or_python(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    assert not [b for b in BAD if b in plan], name


def test_month_filter_reaches_the_scan(spark, sf_tiny):
    plan = _plan(jobs.busy_preceptors(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(arrived_at), GreaterThanOrEqual(arrived_at," in plan
    assert "LessThan(arrived_at," in plan


def test_only_needed_columns_are_read(spark, sf_tiny):
    plan = _plan(jobs.unit_mean_wait(spark, sf_tiny))
    assert "ReadSchema: struct<encounter_id:bigint,started_at:timestamp_ntz>" in plan
    assert "note" not in plan


def test_deletions_are_reported_without_joins(spark):
    """Joins and sorts of all rows take memory that grows with the table."""
    table = spark.createDataFrame([(1, 1, False), (1, 1, True), (1, 2, True), (2, 1, False), (2, 1, False), (3, 1, False), (None, 1, False)],
                                  "encounter_id long, procedure_id long, billed boolean")
    asked = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (9, 9), (None, 1)], "encounter_id long, procedure_id long")
    done = writes.delete_unbilled(table, asked)
    assert "Join" not in _plan(done.report)
    assert {tuple(r) for r in done.report.collect()} == {
        (1, 1, True, 1), (1, 2, False, 1), (2, 1, True, 0), (9, 9, False, 0), (None, 1, False, 0)}
    kept = [tuple(r) for r in done.tables["encounter_procedure"].collect()]
    assert len(kept) == 4 and set(kept) == {(1, 1, True), (1, 2, True), (3, 1, False), (None, 1, False)}
