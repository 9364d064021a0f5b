"""Role rules of the portal and the balance of the accounting journal, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from payloom.operators.access import portal_access_breaches
from payloom.operators.journal import check_balanced
from payloom.rules import Rules


def test_breaches_of_role_rules(spark):
    accounts = spark.createDataFrame([("Ada", 1, None), ("bo", 2, "E1"), (None, 2, "E9")], "username string, role int, employee_id string")
    asked = [
        (1, "weekly_statements", "bo", "E1", None),
        (2, "weekly_statements", "BO", "E2", "other_employee"),
        (3, "weekly_detail", "ada", "E1", "not_impersonating"),
        (4, "impersonate", "ada", "E1", None),
        (5, "weekly_detail", "ADA", "E1", None),
        # Impersonation lasts overnight, until the next one or a logout.
        (31, "monthly_statements", "ada", "E1", None),
        (32, "monthly_statements", "ada", "E2", "not_impersonating"),
        (33, "logout", "ada", None, None),
        (34, "weekly_deductions", "ada", "E1", "not_impersonating"),
        (35, "employee_search", "bo", None, "not_admin"),
        (36, "logout", "nobody", None, "unknown_actor"),
        (37, "weekly_detail", "bo", None, "other_employee"),
    ]
    rows = [(n, datetime(2026, 1, 1 + n // 24, n % 24), kind, actor, employee) for n, kind, actor, employee, _ in asked]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, kind string, actor string, employee_id string")
    found = {r.request_id: r.breach for r in portal_access_breaches(requests, accounts, Rules()).collect()}
    assert found == {n: breach for n, *_, breach in asked if breach}


def test_unbalanced_journal_is_refused(spark):
    schema = "posting_date date, position string, debit decimal(19,4), credit decimal(19,4)"
    day, ten, nine = date(2026, 1, 8), Decimal(10), Decimal(9)
    check_balanced(spark.createDataFrame([(day, "Clerk", ten, Decimal(0)), (day, "Clerk", Decimal(0), ten)], schema))
    with pytest.raises(ValueError, match="Clerk"):
        check_balanced(spark.createDataFrame([(day, "Clerk", ten, Decimal(0)), (day, "Clerk", Decimal(0), nine)], schema))
