"""Runnable jobs: one function per table or report, taking ``(spark, input_dir)``.

``input_dir`` is a directory of Parquet tables: ``payroll_catalog``,
``feed_days``, the six operation feeds (``hire_ops``, ``termination_ops``,
``enrol_ops``, ``unenrol_ops``, ``shift_ops``, ``punch_ops``),
``employee_edits``, ``login_attempts`` and ``portal_requests``. Each job
returns a DataFrame with the columns documented on it.

Jobs that store their result take a ``root`` too: a folder that doesn't hold these tables yet, by
default a new one below ``spark.checkpoint.dir``. They return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.operators import access, analytics, audit, close, employees, journal, reports, unpaid
from payloom.plans import corrections, portal, recompute
from payloom.plans.payroll import PayrollPlan
from payloom.sinks import feed_store, statements
from payloom.sinks.runs import input_state, publish_run
from payloom.sinks.store import append_new, ensure_checkpoint_dir, new_run_dir, work_root, write_table
from payloom.rules import KINDS, Rules
from payloom.sources.catalog import CATALOG_LISTS, load_catalog_rows, read_catalog
from payloom.sources.feeds import first_operations, flag_first, operation_dates as feed_operation_dates, read_feeds


def plan(spark: SparkSession, input_dir: str, **kwargs) -> PayrollPlan:
    return PayrollPlan.from_directory(spark, input_dir, **kwargs)


def _stored(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    write_table(df, f"{root}/{table}", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{table}").select(df.columns)


# Catalog and feed ------------------------------------------------------------


def load_catalog(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """catalog, entry_key, name, movement_id: every element of the eight catalog lists.

    Stores each list as a typed table of its name, deduction types with their movement id.
    """
    catalog, root = read_catalog(spark, f"{input_dir}/payroll_catalog.parquet"), root or new_run_dir(spark, "catalog")
    for name in CATALOG_LISTS:
        write_table(catalog.resolved_deduction_types if name == "deduction_types" else catalog.entries(name), f"{root}/{name}")
    return load_catalog_rows(catalog)


def resolve_deduction_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduction types with the movement type id they post to (null when unknown)."""
    return read_catalog(spark, f"{input_dir}/payroll_catalog.parquet").resolved_deduction_types


def operation_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """op_date, is_close_day: feed dates including empty days; Thursdays close a week."""
    return feed_operation_dates(read_feeds(spark, input_dir).days)


def first_operation_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """kind, op_date, document, feed_file, pos: the surviving operation per kind, day and document."""
    feeds = read_feeds(spark, input_dir)
    parts = [
        first_operations(feeds.ops[kind], kind).select(
            F.lit(kind).alias("kind"), "op_date", "document", "feed_file", "pos"
        )
        for kind in KINDS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_operation_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """kind, feed_file, op_date, pos, document, is_first, parse_ok per distinct operation.

    Stores the typed feeds by feed date, the quarantine and the feed dates, and publishes them as
    the newest finished ingest; the result is read from there.
    """
    inputs, root = input_state(spark, input_dir, recompute.INPUTS), new_run_dir(spark, "ingest")
    feed_store.write_ingested_feed(read_feeds(spark, input_dir), root)
    publish_run(spark, "ingest", inputs, root)
    return feed_store.stored_operations(spark, root)


# Employees -------------------------------------------------------------------


def hire_employees(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """The employee table, stored as ``employees``: one row per accepted hire."""
    hired = plan(spark, input_dir).accepted_hires.select(
        "employee_id", "name", "position", "hourly_rate", "bank_account", "username", "hired_on", "hire_date", "document_type"
    )
    return _stored(hired, root or new_run_dir(spark, "hires"), "employees")


def terminate_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, hired_on, terminated_on (null while active)."""
    return plan(spark, input_dir).employees.select("employee_id", "hired_on", "terminated_on")


def employee_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Administrator accounts plus one account per accepted hire."""
    return plan(spark, input_dir).accounts


def apply_employee_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current editable record of each employee after administrator edits."""
    return plan(spark, input_dir).current_records


# Calendar ----------------------------------------------------------------------


def pay_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """week_start, week_end, opened_on, is_closed per feed Thursday."""
    return plan(spark, input_dir).weeks


def pay_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """month_start, month_end, week_count of the first-Friday calendar."""
    return plan(spark, input_dir).months


def pay_months_contiguous(spark: SparkSession, input_dir: str) -> DataFrame:
    """week_start, month_start, week_count: each week in the month of its closing Thursday."""
    p = plan(spark, input_dir, rules=Rules(calendar="contiguous"))
    return p.calendar.select("week_start", "month_start", "week_count")


def assign_weeks_to_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """week_start, month_start (null for weeks straddling two months)."""
    return plan(spark, input_dir).calendar.select("week_start", "month_start")


def open_monthly_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, month_start for employees active on the month's opening Thursday."""
    return plan(spark, input_dir).monthly_sheets


def open_weekly_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, week_start, month_start (the linked monthly sheet, if any)."""
    return plan(spark, input_dir).weekly_sheets.select("employee_id", "week_start", "month_start")


def assign_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, week_start, shift_type_id, start_minute, end_minute."""
    return plan(spark, input_dir).shifts


# Attendance --------------------------------------------------------------------


def resolve_attendance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted punches with parsed times, hourly rate and shift."""
    return plan(spark, input_dir).attendance.select(
        "employee_id", "op_date", "week_start", "clock_in", "clock_out", "hourly_rate", "shift_type_id", "end_minute"
    )


def punch_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shift end, ordinary and overtime hours and the double-time flag per accepted punch."""
    return plan(spark, input_dir).hours.select(
        "employee_id", "op_date", "shift_end", "ordinary_hours", "has_overtime", "overtime_hours", "is_double"
    )


def earnings_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, op_date, week_start, movement_type, hours, amount: the credit lines."""
    return plan(spark, input_dir).earnings


def earnings_ledger_keep_all(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credit lines pricing every distinct punch, not only the first of each day."""
    return plan(spark, input_dir, keep_all_punches=True).earnings.select(
        "employee_id", "op_date", "feed_file", "pos", "week_start", "movement_type", "hours", "amount"
    )


def running_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, op_date, movement_type, balance: cumulative weekly gross."""
    return plan(spark, input_dir).running_balance.select("employee_id", "op_date", "movement_type", "balance")


def weekly_gross(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, week_start, gross for every weekly sheet."""
    return plan(spark, input_dir).gross.select("employee_id", "week_start", "gross")


# Deductions --------------------------------------------------------------------


def enrol_mandatory(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, deduction_type_id, valid_from, rate of the mandatory enrolments."""
    return plan(spark, input_dir).mandatory_enrolments


def enrolment_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduction validity intervals, closed by end operations."""
    return plan(spark, input_dir).intervals


def percent_deductions(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, week_start, deduction_type_id, amount for percentage types."""
    return plan(spark, input_dir).percent_deductions.select("employee_id", "week_start", "deduction_type_id", "amount")


def fixed_deductions(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, week_start, deduction_type_id, amount for fixed types."""
    return plan(spark, input_dir).fixed_deductions.select("employee_id", "week_start", "deduction_type_id", "amount")


def deduction_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """One debit line per closed sheet and deduction type."""
    return plan(spark, input_dir).deduction_ledger.select(
        "employee_id", "week_start", "deduction_type_id", "movement_id", "line_date", "amount"
    )


# Close ---------------------------------------------------------------------------


def close_weeks(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Weekly sheets with gross, deductions, net and is_closed, stored as ``weekly_sheets``.

    Also stores ``week_closes``, one row for each Thursday in the feed.
    """
    p, root = plan(spark, input_dir), root or new_run_dir(spark, "closes")
    write_table(feed_operation_dates(p.feeds.days).where("is_close_day").select(F.col("op_date").alias("closed_on")), f"{root}/week_closes")
    sheets = p.closed_weeks.select("employee_id", "week_start", "week_end", "gross", "deductions", "net", "is_closed")
    return _stored(sheets, root, "weekly_sheets")


def monthly_deductions(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, month_start, deduction_type_id, amount accumulated per pay month."""
    return plan(spark, input_dir).monthly_deductions


def monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """employee_id, month_start, gross, deductions, net per monthly sheet."""
    return plan(spark, input_dir).monthly_totals


def monthly_totals_contiguous(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly totals in the contiguous calendar: every closed week in its closing Thursday's month."""
    p = plan(spark, input_dir, rules=Rules(calendar="contiguous"))
    return close.monthly_totals(p.monthly_sheets, p.closed_weeks).join(
        p.closed_weeks.where(F.col("is_closed")).select("employee_id", "month_start").distinct(),
        ["employee_id", "month_start"],
        "left_semi",
    )


def year_to_date_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Year-to-date gross, deductions and net after each closed week."""
    return close.year_to_date_pay(plan(spark, input_dir).closed_weeks)


# Reports -------------------------------------------------------------------------


def weekly_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every employee's weekly statements, newest first."""
    p = plan(spark, input_dir)
    return reports.weekly_statements(p.closed_weeks, p.earnings)


def weekly_earnings_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credit lines of each week with clock times and movement names."""
    p = plan(spark, input_dir)
    return reports.weekly_earnings_detail(p.clocked_earnings, p.catalog)


def weekly_deduction_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduction lines of each week with the current percentage text."""
    p = plan(spark, input_dir)
    return reports.weekly_deduction_detail(p.deduction_ledger, p.catalog)


def monthly_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every employee's monthly statements, newest first."""
    p = plan(spark, input_dir)
    return reports.monthly_statements(p.monthly_totals, p.months)


def monthly_deduction_detail(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accumulated deductions per pay month and type."""
    p = plan(spark, input_dir)
    return reports.monthly_deduction_detail(p.monthly_deductions, p.catalog)


def statement_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Earliest start and latest end of each employee's weekly and monthly sheets."""
    p = plan(spark, input_dir)
    return reports.statement_span(p.weekly_sheets, p.monthly_sheets, p.months)


def list_employees(spark: SparkSession, input_dir: str, name_filter: str = "") -> DataFrame:
    """Active employees with position, by name, optionally filtered by a name pattern."""
    p = plan(spark, input_dir)
    return reports.list_employees(p.employees, p.current_records, name_filter)


def employee_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full current record of every employee."""
    p = plan(spark, input_dir)
    return reports.employee_profiles(p.employees, p.current_records)


def list_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalog positions with hourly rates, by name."""
    return reports.list_positions(read_catalog(spark, f"{input_dir}/payroll_catalog.parquet"))


def account_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Usernames with role, employee and the employee's current name."""
    p = plan(spark, input_dir)
    return reports.account_directory(p.accounts, p.current_records)


def employee_record_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each employee's editable record with its validity."""
    p = plan(spark, input_dir)
    return employees.employee_record_history(p.accepted_hires, p.edits)


# Audit ---------------------------------------------------------------------------


def operation_outcomes(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """One outcome per distinct operation: 0, a rejection code, or null when dropped.

    Stored as ``outcomes`` by feed date.
    """
    outcomes = audit.operation_outcomes(plan(spark, input_dir))
    return _stored(outcomes, root or new_run_dir(spark, "outcomes"), "outcomes", ["op_date"])


def operation_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """JSON audit events of accepted operations and weekly closes."""
    return audit.operation_audit(plan(spark, input_dir))


def employee_edit_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit events of employee edits with before and after images."""
    return audit.employee_edit_audit(plan(spark, input_dir))


def classify_login_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sign-in attempts labelled unknown user, credential mismatch or success."""
    p = plan(spark, input_dir)
    return audit.classify_login_attempts(p.attempts, p.accounts)


def access_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit events of portal requests."""
    p = plan(spark, input_dir)
    spans = reports.statement_span(p.weekly_sheets, p.monthly_sheets, p.months)
    return audit.access_audit(p.requests, spans, p.months)


def build_audit_trail(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """The complete audit trail: feed operations, edits, sign-ins and portal access.

    Appended to one table, ``audit_trail``, by date of the event. Events that it holds already aren't
    stored again, so each run adds what is new since the last one over this folder.
    """
    p = plan(spark, input_dir)
    spans = reports.statement_span(p.weekly_sheets, p.monthly_sheets, p.months)
    trail = audit.build_audit_trail(
        audit.operation_audit(p),
        audit.employee_edit_audit(p),
        audit.classify_login_attempts(p.attempts, p.accounts),
        audit.access_audit(p.requests, spans, p.months),
    )
    dated = trail.withColumn("event_date", F.to_date("event_time"))
    root = root or f"{work_root(spark)}/payloom/audit/{hashlib.sha256(input_dir.encode()).hexdigest()[:16]}"
    return append_new(dated, f"{root}/audit_trail", ["source", "source_id", "event_type_id"], ["event_date"]).select(trail.columns)


# Analytics -----------------------------------------------------------------------


def headcount_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sheets and terminations per pay week and position."""
    p = plan(spark, input_dir)
    return analytics.headcount_by_week(p.weekly_sheets, p.accepted_hires)


def deduction_remittance_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduction amounts to remit per type and calendar month."""
    return analytics.deduction_remittance_by_month(plan(spark, input_dir).deduction_ledger)


def enrolment_census_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Employees enrolled per deduction type at the end of each pay week."""
    p = plan(spark, input_dir)
    return analytics.enrolment_census_by_week(p.intervals, p.weeks)


def paid_after_termination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Earnings lines dated after the employee's termination."""
    p = plan(spark, input_dir)
    return analytics.paid_after_termination(p.earnings, p.employees)


def top_overtime_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten employees with the most overtime hours per calendar month."""
    return analytics.top_overtime_employees(plan(spark, input_dir).earnings)


def bank_payment_file(spark: SparkSession, input_dir: str) -> DataFrame:
    """Payment instructions for closed weeks with positive net; writes one file per pay date."""
    p = plan(spark, input_dir)
    root = new_run_dir(spark, "payments")
    payments = analytics.bank_payment_file(p.closed_weeks, p.current_records)
    write_table(payments, root)
    stored = spark.read.parquet(root)
    feed_store.write_payment_files(stored, f"{root}-files")
    return stored


def failed_logins_by_ip_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sign-in attempts and failures per address and day."""
    p = plan(spark, input_dir)
    return analytics.failed_logins_by_ip_day(audit.classify_login_attempts(p.attempts, p.accounts))


def portal_usage_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Portal requests and distinct actors per day and kind."""
    return analytics.portal_usage_daily(spark.read.parquet(f"{input_dir}/portal_requests.parquet"))


def punch_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accepted punches that are reversed, very long or clocked on another day."""
    return analytics.punch_anomalies(plan(spark, input_dir).attendance)


def shift_assignment_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly sheets without a shift and the punches they will reject."""
    p = plan(spark, input_dir)
    return analytics.shift_assignment_gaps(p.weekly_sheets, p.shifts, p.survivors("punch"))


def labour_cost_by_position_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labour cost per position and calendar month by pay category."""
    p = plan(spark, input_dir)
    return analytics.labour_cost_by_position_month(p.earnings, p.accepted_hires)


def overtime_by_shift_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overtime per pay week and shift type."""
    return analytics.overtime_by_shift_week(plan(spark, input_dir).hours)


def double_time_by_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Double-time overtime per Sunday or holiday on which shifts ended."""
    p = plan(spark, input_dir)
    return analytics.double_time_by_date(p.clocked_earnings, p.catalog)


def negative_net_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Closed weeks whose deductions exceed gross pay."""
    return analytics.negative_net_weeks(plan(spark, input_dir).closed_weeks)


def late_punch_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Punches delivered after the day they were clocked, with delay and outcome."""
    p = plan(spark, input_dir)
    return analytics.late_punch_report(p.distinct_ops("punch"), audit.operation_outcomes(p))


def outcome_counts_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operation outcomes per kind, feed day and code."""
    return analytics.outcome_counts_by_day(audit.operation_outcomes(plan(spark, input_dir)))


def repeated_feed_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Feed rows delivered more than once."""
    return analytics.repeated_feed_rows(read_feeds(spark, input_dir))


def sheets_without_punches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly sheets with no priced punch."""
    p = plan(spark, input_dir)
    return analytics.sheets_without_punches(p.closed_weeks, p.earnings, p.shifts)


def payroll_invariant_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Violations of the payroll invariants; empty for a consistent payroll."""
    p = plan(spark, input_dir)
    return analytics.payroll_invariant_check(
        p.closed_weeks, p.running_balance, p.gross, p.monthly_totals, audit.operation_outcomes(p), p.ingested_operations
    )


def unpaid_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clocked time that was never paid, per punch, with the reason and its value."""
    p = plan(spark, input_dir)
    punches = flag_first(p.distinct_ops("punch"), p.survivors("punch"))
    return unpaid.unpaid_work(unpaid.punch_pay_status(punches, p.accepted_hires, p.employee_weeks))


def late_punch_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Closed weeks whose pay changes once late punches count for the day they were worked."""
    return corrections.late_punch_corrections(plan(spark, input_dir))


# Stored outputs ----------------------------------------------------------------


def payroll_recompute(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute, store and publish every payroll table; return the weekly sheets."""
    return recompute.run_payroll_recompute(spark, input_dir)


def serve_statement_requests(spark: SparkSession, input_dir: str, run: str | None = None) -> DataFrame:
    """The lines that answer each portal request for a pay statement, as a JSON array.

    Read from the stored tables of ``run``, by default the newest finished payroll of these inputs.
    """
    stored = recompute.stored_payroll(spark, run or recompute.finished_payroll(spark, input_dir))
    return portal.serve_statement_requests(stored, spark.read.parquet(f"{input_dir}/portal_requests.parquet"))


def export_statement_json(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """One ordered JSON array per drill-down statement (weekly earnings, weekly and monthly deductions).

    Stored as ``statements``, a set of JSON documents for each report.
    """
    p, path = plan(spark, input_dir), f"{root or new_run_dir(spark, 'statements')}/statements"
    documents = statements.export_statement_json(
        reports.weekly_earnings_detail(p.clocked_earnings, p.catalog, ordered=False),
        reports.weekly_deduction_detail(p.deduction_ledger, p.catalog, ordered=False),
        reports.monthly_deduction_detail(p.monthly_deductions, p.catalog, ordered=False),
    )
    statements.write_statement_json(documents, path)
    return spark.read.schema(documents.schema).json(path).select(documents.columns)


def deduction_history_by_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each enrolment interval with the weeks it was charged and the total deducted."""
    p = plan(spark, input_dir)
    return analytics.deduction_history_by_employee(p.intervals, p.charged, p.deduction_ledger)


def hours_by_employee_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordinary, overtime and double-time hours and pay per employee and calendar month."""
    return analytics.hours_by_employee_month(plan(spark, input_dir).earnings)


def pay_month_hours_by_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ordinary, overtime and double-time hours and pay per employee and pay month."""
    p = plan(spark, input_dir)
    return analytics.pay_month_hours_by_employee(p.earnings, p.weekly_sheets)


def portal_access_breaches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Portal requests that the role rules should have refused, with the rule broken."""
    p = plan(spark, input_dir)
    return access.portal_access_breaches(p.requests, p.accounts, p.rules)


def payroll_journal(spark: SparkSession, input_dir: str) -> DataFrame:
    """The balanced journal of closed weeks per closing date and position; stored once it balances."""
    p = plan(spark, input_dir)
    ensure_checkpoint_dir(spark)
    entries = journal.payroll_journal(p.closed_weeks, p.earnings, p.deduction_ledger, p.weeks, p.accepted_hires).checkpoint()
    journal.check_balanced(entries)
    path = new_run_dir(spark, "journal")
    write_table(entries, path)
    return spark.read.parquet(path)
