"""Statements, drill-downs and directory views.

Every report is computed for all employees at once; an optional key narrows it
with a filter that Catalyst pushes toward the scans. Ledgers are aggregated
per sheet before they meet the sheets. Reports come sorted, unless the caller
groups their lines anyway and asks for them unordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import text_clock, text_ddmmyyyy
from payloom.functions.frames import keep_first, small
from payloom.functions.text import contains_pattern
from payloom.sources.catalog import Catalog


def _for_employee(df: DataFrame, employee_id: str | None) -> DataFrame:
    return df if employee_id is None else df.where(F.col("employee_id") == employee_id)


def percent_text(is_percent, rate) -> "F.Column":
    """Current catalog rate as a percentage with four decimals (0.1050 -> 10.5000)."""
    return F.when(is_percent, (rate * F.lit(100)).cast("decimal(10,4)").cast("string"))


def weekly_statements(closed: DataFrame, earnings: DataFrame, employee_id: str | None = None, ordered: bool = True) -> DataFrame:
    """Weekly statements with pay totals and hours by category, newest first."""
    hours = earnings.groupBy("employee_id", "week_start").agg(
        F.sum(F.when(F.col("movement_type") == 1, F.col("hours")).otherwise(0)).cast("bigint").alias("_ord"),
        F.sum(F.when(F.col("movement_type") == 2, F.col("hours")).otherwise(0)).cast("bigint").alias("_ot"),
        F.sum(F.when(F.col("movement_type") == 3, F.col("hours")).otherwise(0)).cast("bigint").alias("_dbl"),
    )
    zero = F.lit(0).cast("bigint")
    out = _for_employee(closed, employee_id).join(hours, ["employee_id", "week_start"], "left").select(
        "employee_id",
        "week_start",
        text_ddmmyyyy(F.col("week_start")).alias("week_start_text"),
        text_ddmmyyyy(F.col("week_end")).alias("week_end_text"),
        "gross",
        "deductions",
        "net",
        F.coalesce(F.col("_ord"), zero).alias("ordinary_hours"),
        F.coalesce(F.col("_ot"), zero).alias("overtime_hours"),
        F.coalesce(F.col("_dbl"), zero).alias("double_hours"),
    )
    return out.orderBy(F.col("employee_id"), F.col("week_start").desc()) if ordered else out


def weekly_earnings_detail(
    clocked_earnings: DataFrame, catalog: Catalog, employee_id: str | None = None, ordered: bool = True
) -> DataFrame:
    """Credit lines of each week with date, clock times, movement name, hours and amount."""
    credits = small(
        keep_first(catalog.movement_types.where(F.col("action") == "C"), ["id"], [], ["name"]).select(
            F.col("id").alias("movement_type"), F.col("name").alias("movement_name")
        )
    )
    out = _for_employee(clocked_earnings, employee_id).join(credits, "movement_type").select(
        "employee_id",
        "week_start",
        "op_date",
        "movement_type",
        text_ddmmyyyy(F.col("op_date")).alias("line_date"),
        text_clock(F.col("clock_in")).alias("clock_in_time"),
        text_clock(F.col("clock_out")).alias("clock_out_time"),
        "movement_name",
        "hours",
        "amount",
    )
    return out.orderBy("employee_id", "week_start", "op_date", "movement_type") if ordered else out


def _deduction_names(catalog: Catalog) -> DataFrame:
    return small(
        keep_first(catalog.resolved_deduction_types, ["deduction_type_id"], [], ["name", "is_percent", "rate"]).select(
            "deduction_type_id",
            F.col("name").alias("deduction_name"),
            percent_text(F.col("is_percent"), F.col("rate")).alias("percent_text"),
        )
    )


def weekly_deduction_detail(ledger: DataFrame, catalog: Catalog, employee_id: str | None = None, ordered: bool = True) -> DataFrame:
    """Deduction lines of each week: name, current percentage text and amount."""
    out = (
        _for_employee(ledger, employee_id)
        .where(F.col("movement_id").isin(5, 6, 7, 8))
        .join(_deduction_names(catalog), "deduction_type_id")
        .select("employee_id", "week_start", "deduction_type_id", "deduction_name", "percent_text", "amount")
    )
    return out.orderBy("employee_id", "week_start", "deduction_name") if ordered else out


def monthly_statements(totals: DataFrame, months: DataFrame, employee_id: str | None = None, ordered: bool = True) -> DataFrame:
    """Monthly statements, newest first, with the pay month's dates as text."""
    m = small(months.select("month_start", "month_end"))
    out = _for_employee(totals, employee_id).join(m, "month_start", "left").select(
        "employee_id",
        "month_start",
        text_ddmmyyyy(F.col("month_start")).alias("month_start_text"),
        text_ddmmyyyy(F.col("month_end")).alias("month_end_text"),
        "gross",
        "deductions",
        "net",
    )
    return out.orderBy(F.col("employee_id"), F.col("month_start").desc()) if ordered else out


def monthly_deduction_detail(monthly: DataFrame, catalog: Catalog, employee_id: str | None = None, ordered: bool = True) -> DataFrame:
    """Accumulated deductions of each pay month by type, with the current percentage text."""
    out = (
        _for_employee(monthly, employee_id)
        .join(_deduction_names(catalog), "deduction_type_id")
        .select("employee_id", "month_start", "deduction_type_id", "deduction_name", "percent_text", "amount")
    )
    return out.orderBy("employee_id", "month_start", "deduction_name") if ordered else out


def statement_span(weekly_sheets: DataFrame, monthly_sheets: DataFrame, months: DataFrame) -> DataFrame:
    """Earliest start and latest end of each employee's weekly and monthly sheets."""
    weekly = weekly_sheets.groupBy("employee_id").agg(
        F.min("week_start").alias("first_start"), F.max("week_end").alias("last_end")
    ).withColumn("grain", F.lit("weekly"))
    m = small(months.select("month_start", "month_end"))
    monthly = (
        monthly_sheets.join(m, "month_start")
        .groupBy("employee_id")
        .agg(F.min("month_start").alias("first_start"), F.max("month_end").alias("last_end"))
        .withColumn("grain", F.lit("monthly"))
    )
    return weekly.unionByName(monthly).select("employee_id", "grain", "first_start", "last_end")


def list_employees(employees: DataFrame, records: DataFrame, name_filter: str = "") -> DataFrame:
    """Active employees with current name and position, by name; optional LIKE search."""
    active = employees.where(F.col("terminated_on").isNull()).select("employee_id")
    out = active.join(records.select("employee_id", "name", "position"), "employee_id")
    if name_filter:
        out = out.where(contains_pattern(F.col("name"), name_filter))
    return out.orderBy("name", "employee_id")


def employee_profiles(employees: DataFrame, records: DataFrame, employee_id: str | None = None) -> DataFrame:
    """Full current record of every employee, inactive ones included."""
    return _for_employee(records, employee_id).join(
        employees.select("employee_id", "hire_date", "hired_on", "terminated_on"), "employee_id"
    ).select(
        "employee_id",
        "name",
        "document_type",
        "document",
        "bank_account",
        "position",
        "hire_date",
        "hired_on",
        "terminated_on",
        F.col("terminated_on").isNull().alias("is_active"),
    )


def list_positions(catalog: Catalog) -> DataFrame:
    return catalog.positions.select("name", "hourly_rate").orderBy("name")


def account_directory(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Username to role and employee, with the employee's current name."""
    names = records.select("employee_id", F.col("name").alias("employee_name"))
    return accounts.join(names, "employee_id", "left").select("username", "role", "employee_id", "employee_name")
