"""The payroll plan: every derived table of one feed, built lazily.

A :class:`PayrollPlan` holds the inputs (catalog, feeds, edits, sign-ins,
portal requests) and exposes each derived table as a DataFrame property. Each
property is a lazy logical plan; nothing runs until a caller writes or
collects, so Catalyst sees the whole query and prunes what a report does not
need.

Physical layout, designed for many executors:

* catalog lists and the pay calendar are bounded (a fixed document, one row
  per feed Thursday) and are broadcast;
* employees, sheets, punches and ledgers are hash-partitioned on
  ``employee_id`` (plus ``week_start``) by the joins and aggregations that use
  them and never broadcast, and every window is partitioned by employee;
* first-wins deduplication is a map-side-combined minimum, so a shared badge
  holding a large share of all punches does not skew a reducer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.frames import large
from payloom.operators import attendance, calendar, close, deductions, employees
from payloom.rules import KINDS, Rules
from payloom.sources.catalog import Catalog, read_catalog
from payloom.sources.feeds import (
    Feeds,
    distinct_operations,
    feed_dates,
    first_operations,
    ingest_operations,
    read_feeds,
)


#: Derived tables with a row per feed date at most.
CALENDAR = ("dates", "weeks", "months", "calendar")


def large_table(build: Callable[[PayrollPlan], DataFrame]) -> cached_property:
    """A derived table that grows with the number of employees or operations."""

    @wraps(build)
    def table(plan: PayrollPlan) -> DataFrame:
        return large(build(plan))

    return cached_property(table)


class PayrollPlan:
    """All derived payroll tables of one catalog and feed."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        feeds: Feeds,
        edits: DataFrame | None = None,
        attempts: DataFrame | None = None,
        requests: DataFrame | None = None,
        rules: Rules | None = None,
        keep_all_punches: bool = False,
    ):
        self.spark = spark
        self.catalog = catalog
        self.feeds = feeds
        self.edits_input = edits
        self.attempts = None if attempts is None else large(attempts)
        self.requests = None if requests is None else large(requests)
        self.rules = rules or Rules()
        self.keep_all_punches = keep_all_punches
        self.given: dict[str, DataFrame] = {}

    @classmethod
    def from_directory(
        cls, spark: SparkSession, input_dir: str, rules: Rules | None = None, keep_all_punches: bool = False
    ) -> "PayrollPlan":
        """Read the catalog, feeds and interactive tables from one directory of Parquet tables."""
        return cls(
            spark,
            read_catalog(spark, f"{input_dir}/payroll_catalog.parquet"),
            read_feeds(spark, input_dir),
            edits=spark.read.parquet(f"{input_dir}/employee_edits.parquet"),
            attempts=spark.read.parquet(f"{input_dir}/login_attempts.parquet"),
            requests=spark.read.parquet(f"{input_dir}/portal_requests.parquet"),
            rules=rules,
            keep_all_punches=keep_all_punches,
        )

    def with_rules(self, rules: Rules) -> "PayrollPlan":
        return PayrollPlan(
            self.spark, self.catalog, self.feeds, self.edits_input, self.attempts, self.requests, rules, self.keep_all_punches
        )

    def with_tables(self, **tables: DataFrame) -> "PayrollPlan":
        """The same payroll with these derived tables as given; all others follow from them."""
        plan = self.with_rules(self.rules)
        plan.given = {**self.given, **{name: df if name in CALENDAR else large(df) for name, df in tables.items()}}
        plan.__dict__.update(plan.given)
        return plan

    # Feed operations -----------------------------------------------------

    def distinct_ops(self, kind: str) -> DataFrame:
        return self._distinct[kind]

    def survivors(self, kind: str) -> DataFrame:
        return self._survivors[kind]

    @cached_property
    def _distinct(self) -> dict[str, DataFrame]:
        return {kind: distinct_operations(self.feeds.ops[kind]) for kind in KINDS}

    @cached_property
    def _survivors(self) -> dict[str, DataFrame]:
        return {kind: first_operations(self.feeds.ops[kind], kind) for kind in KINDS}

    @large_table
    def ingested_operations(self) -> DataFrame:
        """Every distinct operation with its kind, first-wins flag and parse check."""
        return ingest_operations(self.feeds)

    @cached_property
    def dates(self) -> DataFrame:
        return feed_dates(self.feeds.days)

    @cached_property
    def feed_bounds(self) -> tuple:
        """First and last feed date: two scalars that bound each employee's sheets."""
        row = self.dates.agg(F.min("op_date").alias("lo"), F.max("op_date").alias("hi")).first()
        return row["lo"], row["hi"]

    # Employees ----------------------------------------------------------

    @large_table
    def hire_candidates(self) -> DataFrame:
        return employees.hire_candidates(self.survivors("hire"), self.catalog)

    @large_table
    def accepted_hires(self) -> DataFrame:
        return employees.accepted_hires(self.hire_candidates, self.rules)

    @large_table
    def employees(self) -> DataFrame:
        """Accepted employees with ``terminated_on``."""
        return employees.terminate_employees(self.accepted_hires, self.survivors("termination"))

    @large_table
    def accounts(self) -> DataFrame:
        return employees.employee_accounts(self.accepted_hires, self.catalog, self.rules)

    @large_table
    def edits(self) -> DataFrame:
        return employees.known_edits(self.accepted_hires, self.edits_input)

    @large_table
    def current_records(self) -> DataFrame:
        return employees.apply_employee_edits(self.accepted_hires, self.edits)

    # Calendar and sheets ------------------------------------------------

    @cached_property
    def weeks(self) -> DataFrame:
        return calendar.pay_weeks(self.dates)

    @cached_property
    def months(self) -> DataFrame:
        return calendar.pay_months(self.weeks)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.calendar(self.weeks, self.rules)

    @large_table
    def weekly_sheets(self) -> DataFrame:
        lo, hi = self.feed_bounds
        return calendar.open_weekly_sheets(self.employees, self.calendar, lo, hi, self.rules)

    @large_table
    def monthly_sheets(self) -> DataFrame:
        return calendar.open_monthly_sheets(self.weekly_sheets, self.rules)

    @large_table
    def shifts(self) -> DataFrame:
        return calendar.assign_shifts(self.survivors("shift"), self.weekly_sheets, self.catalog)

    # Attendance and earnings ---------------------------------------------

    @large_table
    def shift_requests(self) -> DataFrame:
        return calendar.shift_requests(self.survivors("shift"), self.catalog)

    @large_table
    def employee_weeks(self) -> DataFrame:
        # Joining sheets to the requests directly keeps only requests with a
        # sheet, as assign_shifts does, with one join fewer.
        return attendance.employee_weeks(self.weekly_sheets, self.shift_requests)

    @large_table
    def punches(self) -> DataFrame:
        """The punches that count: first per day, or every distinct one."""
        if self.keep_all_punches:
            return self.distinct_ops("punch").where(F.col("document").isNotNull())
        return self.survivors("punch")

    @large_table
    def punch_status(self) -> DataFrame:
        return attendance.punch_status(attendance.parsed_punches(self.punches), self.employee_weeks)

    @large_table
    def attendance(self) -> DataFrame:
        extra = ["feed_file", "pos"]
        return attendance.resolve_attendance(self.punch_status, extra)

    @large_table
    def hours(self) -> DataFrame:
        return attendance.punch_hours(self.attendance, self.catalog)

    @large_table
    def clocked_earnings(self) -> DataFrame:
        """Earnings lines with the clock times and the shift end of their punch."""
        keys = ["employee_id", "op_date"] + (["feed_file", "pos"] if self.keep_all_punches else [])
        return attendance.earnings_lines(self.hours, self.rules, [*keys, "clock_in", "clock_out", "shift_end"])

    @large_table
    def earnings(self) -> DataFrame:
        return self.clocked_earnings.drop("clock_in", "clock_out", "shift_end")

    @large_table
    def running_balance(self) -> DataFrame:
        return attendance.running_balance(self.earnings)

    @large_table
    def gross(self) -> DataFrame:
        return attendance.weekly_gross(self.weekly_sheets, self.earnings)

    # Deductions ------------------------------------------------------------

    @large_table
    def mandatory_enrolments(self) -> DataFrame:
        return deductions.enrol_mandatory(self.accepted_hires, deductions.mandatory_types(self.catalog))

    @large_table
    def enrolments(self) -> DataFrame:
        return deductions.resolve_enrolments(self.survivors("enrol"), self.accepted_hires, self.catalog)

    @large_table
    def unenrolments(self) -> DataFrame:
        return deductions.resolve_unenrolments(self.survivors("unenrol"), self.accepted_hires, self.catalog)

    @large_table
    def intervals(self) -> DataFrame:
        return deductions.enrolment_intervals(self.mandatory_enrolments, self.enrolments, self.unenrolments)

    @large_table
    def charged(self) -> DataFrame:
        closed = self.weekly_sheets.where(F.col("is_closed"))
        return deductions.charged_intervals(closed, self.intervals)

    @large_table
    def percent_deductions(self) -> DataFrame:
        return deductions.percent_deductions(self.charged, self.gross)

    @large_table
    def fixed_deductions(self) -> DataFrame:
        return deductions.fixed_deductions(self.charged, self.rules)

    @large_table
    def deduction_ledger(self) -> DataFrame:
        return deductions.deduction_ledger(self.percent_deductions, self.fixed_deductions, self.catalog)

    # Close -----------------------------------------------------------------

    @large_table
    def closed_weeks(self) -> DataFrame:
        return close.close_weeks(self.gross, self.deduction_ledger)

    @large_table
    def monthly_deductions(self) -> DataFrame:
        return close.monthly_deductions(self.deduction_ledger)

    @large_table
    def monthly_totals(self) -> DataFrame:
        return close.monthly_totals(self.monthly_sheets, self.closed_weeks)
