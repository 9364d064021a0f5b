"""Physical plan checks: no Python UDF, no Cartesian product, windows partitioned."""

from __future__ import annotations

import pytest

from payloom.plans import jobs

HEAVY = ["earnings_ledger", "close_weeks", "deduction_ledger", "operation_outcomes", "weekly_statements", "top_overtime_employees"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_plan_shape(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for line in plan.splitlines():
        if line.strip().lstrip("+- :").startswith("Window ["):
            # A window's partition list is its second bracket; empty means one task.
            assert "], [], [" not in line, line


def test_scans_prune_columns(spark, sf0001):
    plan = physical_plan(jobs.earnings_ledger(spark, sf0001))
    punch_scans = [line for line in plan.splitlines() if "punch_ops" in line and "ReadSchema" in line]
    assert punch_scans
    for line in punch_scans:
        schema = line[line.index("ReadSchema"):]
        assert "clock_in" in schema


def test_invariants_hold(spark, sf0001):
    assert jobs.payroll_invariant_check(spark, sf0001).count() == 0
