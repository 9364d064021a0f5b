"""Deductions: enrolment intervals and the weekly deduction ledger.

An enrolment opens a validity interval on its feed date; an end closes every
interval of that employee and type still open on its date (a forward as-of
join, done as a window over the union of both event kinds). A closed week is
charged the interval containing its closing Thursday, once per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import parse_decimal
from payloom.functions.frames import keep_first, small
from payloom.functions.money import divide_truncating, to_money
from payloom.functions.text import name_key
from payloom.rules import Rules
from payloom.sources.catalog import Catalog


def mandatory_types(catalog: Catalog) -> list[tuple[int, object]]:
    """(id, rate) of the mandatory percentage deduction types.

    The catalog is one fixed document, so its few mandatory types are read
    once and attached to every hire as constants.
    """
    rows = (
        catalog.resolved_deduction_types.where(F.col("is_mandatory") & F.col("is_percent"))
        .select("deduction_type_id", "rate")
        .collect()
    )
    return [(r["deduction_type_id"], r["rate"]) for r in rows]


def enrol_mandatory(employees: DataFrame, mandatory: list[tuple[int, object]]) -> DataFrame:
    """Every accepted hire enrolled in every mandatory percentage type from hire_date."""
    if not mandatory:
        return employees.select(
            "employee_id",
            F.lit(None).cast("int").alias("deduction_type_id"),
            F.col("hire_date").alias("valid_from"),
            F.lit(None).cast("decimal(6,4)").alias("rate"),
        ).limit(0)
    types = F.array(
        *[
            F.struct(F.lit(type_id).cast("int").alias("deduction_type_id"), F.lit(rate).cast("decimal(6,4)").alias("rate"))
            for type_id, rate in mandatory
        ]
    )
    return employees.select("employee_id", F.col("hire_date").alias("valid_from"), F.inline(types)).select(
        "employee_id", "deduction_type_id", "valid_from", "rate"
    )


def resolve_enrolments(enrol_survivors: DataFrame, employees: DataFrame, catalog: Catalog) -> DataFrame:
    """Surviving enrol operations with employee, type and amount checks.

    Columns added: ``hired`` (the document was hired on or before the feed
    date), the catalog type (null when unknown) and ``amount_ok``.
    """
    hires = employees.select(F.col("employee_id").alias("document"), "hired_on")
    return (
        enrol_survivors.join(hires, "document", "left")
        .withColumn("hired", F.coalesce(F.col("hired_on") <= F.col("op_date"), F.lit(False)))
        .withColumn("deduction_key", name_key(F.col("deduction_name")))
        .join(catalog.deduction_by_key, "deduction_key", "left")
        .withColumn("amount", parse_decimal(F.col("fixed_amount")))
        .withColumn("type_ok", F.col("deduction_type_id").isNotNull())
        .withColumn("amount_ok", F.col("is_percent") | F.col("amount").isNotNull())
    )


def resolve_unenrolments(unenrol_survivors: DataFrame, employees: DataFrame, catalog: Catalog) -> DataFrame:
    hires = employees.select(F.col("employee_id").alias("document"), "hired_on")
    return (
        unenrol_survivors.join(hires, "document", "left")
        .withColumn("hired", F.coalesce(F.col("hired_on") <= F.col("op_date"), F.lit(False)))
        .withColumn("deduction_key", name_key(F.col("deduction_name")))
        .join(catalog.deduction_by_key, "deduction_key", "left")
        .withColumn("type_ok", F.col("deduction_type_id").isNotNull())
    )


def enrolment_intervals(mandatory: DataFrame, enrolments: DataFrame, ends: DataFrame) -> DataFrame:
    """Validity intervals of every enrolment, closed by later end operations.

    ``valid_to`` is the date of the first end of the same employee and type on
    or after ``valid_from``; an end on the enrolment date closes it, since
    ends apply after enrolments of the same day. Percentage types keep the
    catalog rate, fixed types the monthly amount.
    """
    opened = mandatory.select(
        "employee_id",
        "deduction_type_id",
        "valid_from",
        F.lit(None).cast("string").alias("feed_file"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(True).alias("is_percent"),
        F.col("rate").cast("decimal(6,4)").alias("rate"),
        F.lit(None).cast("decimal(19,4)").alias("monthly_amount"),
    ).unionByName(
        enrolments.where(F.col("hired") & F.col("type_ok") & F.col("amount_ok")).select(
            F.col("document").alias("employee_id"),
            "deduction_type_id",
            F.col("op_date").alias("valid_from"),
            "feed_file",
            "pos",
            "is_percent",
            F.when(F.col("is_percent"), F.col("rate")).cast("decimal(6,4)").alias("rate"),
            F.when(~F.col("is_percent"), F.col("amount")).cast("decimal(19,4)").alias("monthly_amount"),
        )
    )
    closing = ends.where(F.col("hired") & F.col("type_ok")).select(
        F.col("document").alias("employee_id"), "deduction_type_id", F.col("op_date").alias("_end")
    )
    events = opened.withColumn("_phase", F.lit(0)).withColumn("_end", F.lit(None).cast("date")).withColumn(
        "_at", F.col("valid_from")
    ).unionByName(
        closing.withColumn("_phase", F.lit(1)).withColumn("_at", F.col("_end")),
        allowMissingColumns=True,
    )
    onwards = (
        Window.partitionBy("employee_id", "deduction_type_id")
        .orderBy("_at", "_phase")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        events.withColumn("valid_to", F.min("_end").over(onwards))
        .where(F.col("_phase") == 0)
        .select(
            "employee_id",
            "deduction_type_id",
            "valid_from",
            "feed_file",
            "pos",
            "is_percent",
            "rate",
            "monthly_amount",
            "valid_to",
        )
    )


def charged_intervals(closed_sheets: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per closed sheet and type, the earliest-created interval covering week_end.

    Earliest created means smallest ``valid_from``, the mandatory enrolment
    first, then lowest ``(feed_file, pos)``. Overlapping enrolments of one type
    are thereby charged once.
    """
    covering = closed_sheets.select(
        "employee_id", "week_start", "week_end", "month_start", "week_count"
    ).join(intervals, "employee_id").where(
        (F.col("valid_from") <= F.col("week_end"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("week_end")))
    ).withColumn("_manual", F.col("feed_file").isNotNull())
    return keep_first(
        covering,
        ["employee_id", "week_start", "deduction_type_id"],
        ["valid_from", "_manual", "feed_file", "pos"],
        ["week_end", "month_start", "week_count", "is_percent", "rate", "monthly_amount"],
    )


def percent_deductions(charged: DataFrame, gross: DataFrame) -> DataFrame:
    """Gross times the rate stored at enrolment, rounded to four places."""
    return (
        charged.where(F.col("is_percent"))
        .join(gross.select("employee_id", "week_start", "gross"), ["employee_id", "week_start"])
        .select(
            "employee_id",
            "week_start",
            "deduction_type_id",
            to_money(F.col("gross") * F.col("rate")).alias("amount"),
            "week_end",
            "month_start",
        )
    )


def fixed_deductions(charged: DataFrame, rules: Rules) -> DataFrame:
    """Monthly amount over the weeks of the week's month, truncated at four places.

    A week with no pay month divides by the default of four. Charged even when
    the week's gross is zero.
    """
    weeks = F.coalesce(F.col("week_count"), F.lit(rules.default_weeks_per_month))
    return charged.where(~F.col("is_percent")).select(
        "employee_id",
        "week_start",
        "deduction_type_id",
        divide_truncating(F.col("monthly_amount"), weeks).alias("amount"),
        "week_end",
        "month_start",
    )


def deduction_ledger(percent: DataFrame, fixed: DataFrame, catalog: Catalog) -> DataFrame:
    """One debit line per closed sheet and type, dated the closing Thursday."""
    movement = small(
        keep_first(catalog.resolved_deduction_types, ["deduction_type_id"], [], ["movement_id"])
    )
    return (
        percent.unionByName(fixed)
        .join(movement, "deduction_type_id", "left")
        .select(
            "employee_id",
            "week_start",
            "deduction_type_id",
            "movement_id",
            F.col("week_end").alias("line_date"),
            "amount",
            F.col("month_start").alias("sheet_month_start"),
        )
    )
