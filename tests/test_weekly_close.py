"""One complete pay week built from rows written here, closed in both calendars.

An employee is hired on Thursday 2026-03-05 with the day shift for the week
03-06 to 03-12, enrols in a 5% deduction on 03-06 and in a fixed deduction of
20000 a month on 03-07, and punches on 03-08 (a Sunday), 03-09, 03-10 and 03-11.
Names, documents and digests are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from payloom.operators import analytics, audit, journal, reports
from payloom.plans import jobs
from payloom.plans.payroll import PayrollPlan
from payloom.rules import Rules
from payloom.sinks.feed_store import typed_feed

D = dt.date


def _catalog_row():
    return (
        [("Welder", Decimal("1200.0000"))],
        [(1, "Day", 360, 840), (2, "Evening", 840, 1320), (3, "Night", 1320, 360)],
        [(1, "Holiday", D(2026, 4, 2))],
        [(14, "Week closed")],
        [(1, "Ordinary", "C"), (2, "Overtime", "C"), (3, "Double", "C"), (4, "Unused", "C"),
         (5, "Mandatory debit", "D"), (6, "Optional debit", "D"), (7, "Fixed A debit", "D"), (8, "Fixed B debit", "D")],
        [(1, "Mandatory", True, True, Decimal("0.0950"), "Mandatory debit"),
         (2, "Optional", False, True, Decimal("0.0500"), "Optional debit"),
         (3, "Fixed A", False, False, Decimal("0.0000"), "Fixed A debit"),
         (4, "Fixed B", False, False, Decimal("0.0000"), "Fixed B debit")],
        [("admin.one", "00ff", 1)],
        [(50008, "Database error")],
    )


CATALOG_SCHEMA = (
    "positions array<struct<name:string,hourly_rate:decimal(19,4)>>, "
    "shift_types array<struct<id:int,name:string,start_minute:int,end_minute:int>>, "
    "holidays array<struct<id:int,name:string,holiday_date:date>>, "
    "event_types array<struct<id:int,name:string>>, "
    "movement_types array<struct<id:int,name:string,action:string>>, "
    "deduction_types array<struct<id:int,name:string,is_mandatory:boolean,is_percent:boolean,rate:decimal(6,4),movement_name:string>>, "
    "accounts array<struct<username:string,credential_digest:string,role:int>>, "
    "error_codes array<struct<code:int,description:string>>"
)

FEED = "feed.xml"
DOC = "000000123"


@pytest.fixture(scope="module")
def week_dir(spark):
    folder = tempfile.mkdtemp(prefix="payloom-week-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    write("payroll_catalog", [_catalog_row()], CATALOG_SCHEMA)
    days = [D(2026, 3, 5) + dt.timedelta(days=i) for i in range(8)]
    write("feed_days", [(FEED, d, i) for i, d in enumerate(days)], "feed_file string, op_date date, day_pos int")
    common = "feed_file string, op_date date, pos int, document string"
    write(
        "hire_ops",
        [(FEED, D(2026, 3, 5), 0, DOC, "Test Person", "welder ", "BANK-1", "", "test.person", "abcd")],
        common + ", name string, position string, bank_account string, hire_date string, username string, password_digest string",
    )
    write("termination_ops", [], common)
    write(
        "enrol_ops",
        [(FEED, D(2026, 3, 6), 0, DOC, "Optional", ""), (FEED, D(2026, 3, 7), 0, DOC, "Fixed A", "20000.00")],
        common + ", deduction_name string, fixed_amount string",
    )
    write("unenrol_ops", [], common + ", deduction_name string")
    write("shift_ops", [(FEED, D(2026, 3, 5), 0, DOC, "Day", "2026-03-06")], common + ", shift_name string, week_start string")
    write(
        "punch_ops",
        [
            (FEED, D(2026, 3, 8), 0, DOC, "2026-03-08 06:00:00", "2026-03-08 16:00:00"),
            (FEED, D(2026, 3, 9), 0, DOC, "2026-03-09 06:00:00", "2026-03-09 14:00:00"),
            (FEED, D(2026, 3, 10), 0, DOC, "2026-03-10 06:00:00", "2026-03-10 16:30:00"),
            (FEED, D(2026, 3, 11), 0, DOC, "2026-03-11T06:00:00", "2026-03-11 14:45:00"),
        ],
        common + ", clock_in string, clock_out string",
    )
    write("employee_edits", [], "edit_id bigint, employee_id string, edited_at timestamp_ntz, name string, document_type string, document string, bank_account string, position string, actor string, ip string")
    write("login_attempts", [], "attempt_id bigint, attempted_at timestamp_ntz, username string, credential_digest string, ip string")
    write("portal_requests", [], "request_id bigint, requested_at timestamp_ntz, kind string, actor string, ip string, employee_id string, period_start date, name_filter string")
    return folder


def test_running_balance(spark, week_dir):
    rows = jobs.running_balance(spark, week_dir).orderBy("op_date", "movement_type").collect()
    assert [r["balance"] for r in rows] == [Decimal(x) for x in ("9600", "14400", "24000", "33600", "37200", "46800", "46800")]


def test_close_first_friday_calendar(spark, week_dir):
    week = jobs.close_weeks(spark, week_dir).where("week_start = date'2026-03-06'").first()
    assert week["gross"] == Decimal("46800")
    assert week["deductions"] == Decimal("13452.6666")
    assert week["net"] == Decimal("33347.3334")
    lines = {r["deduction_type_id"]: r["amount"] for r in jobs.deduction_ledger(spark, week_dir).collect()}
    assert lines == {1: Decimal("4446"), 2: Decimal("2340"), 3: Decimal("6666.6666")}
    month = jobs.monthly_totals(spark, week_dir).where("month_start = date'2026-03-06'").first()
    assert month["gross"] == Decimal("46800") and month["net"] == Decimal("33347.3334")


def test_close_contiguous_calendar(spark, week_dir):
    month = jobs.monthly_totals_contiguous(spark, week_dir).first()
    assert month["month_start"] == D(2026, 3, 1)
    assert month["gross"] == Decimal("46800")
    assert month["deductions"] == Decimal("11786")
    assert month["net"] == Decimal("35014")


def test_hours_by_category(spark, week_dir):
    week = jobs.weekly_statements(spark, week_dir).where("week_start = date'2026-03-06'").first()
    assert (week["ordinary_hours"], week["overtime_hours"], week["double_hours"]) == (32, 2, 2)
    assert week["week_start_text"] == "06/03/2026" and week["week_end_text"] == "12/03/2026"


#: The tables that jobs compute, by job.
FRAMES = {
    "bank_payment_file": lambda p: analytics.bank_payment_file(p.closed_weeks, p.current_records),
    "build_audit_trail": lambda p: audit.build_audit_trail(
        audit.operation_audit(p),
        audit.employee_edit_audit(p),
        audit.classify_login_attempts(p.attempts, p.accounts),
        audit.access_audit(p.requests, reports.statement_span(p.weekly_sheets, p.monthly_sheets, p.months), p.months),
    ),
    "close_weeks": lambda p: p.closed_weeks,
    "deduction_history_by_employee": lambda p: analytics.deduction_history_by_employee(p.intervals, p.charged, p.deduction_ledger),
    "deduction_ledger": lambda p: p.deduction_ledger,
    "deduction_remittance_by_month": lambda p: analytics.deduction_remittance_by_month(p.deduction_ledger),
    "double_time_by_date": lambda p: analytics.double_time_by_date(p.clocked_earnings, p.catalog),
    "earnings_ledger": lambda p: p.earnings,
    "earnings_ledger_keep_all": lambda p: PayrollPlan(p.spark, p.catalog, p.feeds, keep_all_punches=True).earnings,
    "export_statement_json": lambda p: reports.weekly_deduction_detail(p.deduction_ledger, p.catalog, ordered=False),
    "hours_by_employee_month": lambda p: analytics.hours_by_employee_month(p.earnings),
    "payroll_journal": lambda p: journal.payroll_journal(p.closed_weeks, p.earnings, p.deduction_ledger, p.weeks, p.accepted_hires),
    "payroll_recompute": lambda p: p.monthly_totals,
    "percent_deductions": lambda p: p.percent_deductions,
    "ingest_operation_feed": lambda p: typed_feed(p.feeds, "shift"),
    "labour_cost_by_position_month": lambda p: analytics.labour_cost_by_position_month(p.earnings, p.accepted_hires),
    "late_punch_corrections": lambda p: p.with_tables(weekly_sheets=p.weekly_sheets.where("is_closed")).closed_weeks,
    "late_punch_report": lambda p: analytics.late_punch_report(p.distinct_ops("punch"), audit.operation_outcomes(p)),
    "monthly_deduction_detail": lambda p: reports.monthly_deduction_detail(p.monthly_deductions, p.catalog),
    "monthly_statements": lambda p: reports.monthly_statements(p.monthly_totals, p.months),
    "monthly_totals_contiguous": lambda p: p.with_rules(Rules(calendar="contiguous")).monthly_totals,
    "negative_net_weeks": lambda p: analytics.negative_net_weeks(p.closed_weeks),
    "operation_audit": audit.operation_audit,
    "operation_outcomes": audit.operation_outcomes,
}


def broadcasts_of_operations(df, column: str = "document") -> int:
    """How many broadcast sides read a feed of operations, which all have a ``document``, or a file with ``column``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = 0
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found += any("FileScan" in below and f"{column}#" in below for below in lines[i:end])
    return found


@pytest.fixture(scope="module")
def week_plan(spark, week_dir):
    return PayrollPlan.from_directory(spark, week_dir)


@pytest.mark.parametrize("name", FRAMES)
def test_growing_tables_are_not_broadcast(week_plan, name):
    assert broadcasts_of_operations(FRAMES[name](week_plan)) == 0
