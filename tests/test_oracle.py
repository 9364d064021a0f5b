"""Every job with an SQL restatement equals it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from payloom.plans import jobs, payroll_sql

from oracle import assert_same_rows

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(payroll_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql_on_small_tables(spark, sf0001, name):
    if name == "payroll_recompute":
        pytest.skip("its tables are compared in test_weekly_close")
    assert_same_rows(getattr(jobs, name)(spark, sf0001), getattr(payroll_sql, name.upper() + "_SQL"), sf0001)


ODD_CHECKED = [
    "hire_employees",
    "ingest_operation_feed",
    "earnings_ledger",
    "deduction_ledger",
    "close_weeks",
    "monthly_totals",
    "weekly_statements",
    "late_punch_report",
    "outcome_counts_by_day",
    "apply_employee_edits",
]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), getattr(payroll_sql, name.upper() + "_SQL"), odd_dir)


def test_outcome_codes_match_sql(spark, sf0001):
    outcomes = jobs.operation_outcomes(spark, sf0001).drop("reason")
    assert_same_rows(outcomes, payroll_sql.WITH_OUTCOMES + "SELECT kind, feed_file, op_date, pos, document, code FROM outcomes", sf0001)
