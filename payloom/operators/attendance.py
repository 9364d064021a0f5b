"""Attendance: resolving punches, hours, the earnings ledger and weekly gross.

A punch is priced in the pay week of its **feed date**, not of its clock
times. The week of a feed date is the latest Friday on or before it, which
turns the range lookup "which sheet contains this day" into an equi join on
``(employee_id, week_start)``. After first-wins there is at most one punch per
employee and day, so that join has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import is_sunday, minutes_between, parse_timestamp, plus_minutes, week_start_of
from payloom.functions.money import money_sum, to_money, zero_money
from payloom.rules import Rules
from payloom.sources.catalog import Catalog


def employee_weeks(weekly_sheets: DataFrame, shifts: DataFrame) -> DataFrame:
    """Weekly sheets with the employee's rate and the week's shift, if any."""
    return weekly_sheets.join(
        shifts.select("employee_id", "week_start", "shift_type_id", "end_minute"),
        ["employee_id", "week_start"],
        "left",
    )


def parsed_punches(punches: DataFrame) -> DataFrame:
    """Punches with parsed clock times and the pay week of their feed date."""
    return (
        punches.withColumn("clock_in_ts", parse_timestamp(F.col("clock_in")))
        .withColumn("clock_out_ts", parse_timestamp(F.col("clock_out")))
        .withColumn("week_start", week_start_of(F.col("op_date")))
    )


def punch_status(parsed: DataFrame, weeks: DataFrame) -> DataFrame:
    """Each punch joined to its employee week, with acceptance flags.

    ``has_sheet`` and ``has_shift`` tell why a punch cannot be priced. A sheet
    exists only for employees hired by the Thursday before the week, so an
    accepted punch is always on or after the hire.
    """
    w = weeks.select(
        F.col("employee_id").alias("document"),
        "week_start",
        "hourly_rate",
        "shift_type_id",
        "end_minute",
        F.lit(True).alias("has_sheet"),
    )
    joined = parsed.join(w, ["document", "week_start"], "left")
    return (
        joined.withColumn("times_ok", F.col("clock_in_ts").isNotNull() & F.col("clock_out_ts").isNotNull())
        .withColumn("has_sheet", F.coalesce(F.col("has_sheet"), F.lit(False)))
        .withColumn("has_shift", F.col("shift_type_id").isNotNull())
        .withColumn("accepted", F.col("times_ok") & F.col("has_sheet") & F.col("has_shift"))
    )


def resolve_attendance(status: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted punches with parsed times, hourly rate and shift."""
    return status.where(F.col("accepted")).select(
        F.col("document").alias("employee_id"),
        "op_date",
        "week_start",
        F.col("clock_in_ts").alias("clock_in"),
        F.col("clock_out_ts").alias("clock_out"),
        "hourly_rate",
        "shift_type_id",
        "end_minute",
        *(extra or []),
    )


def punch_hours(attendance: DataFrame, catalog: Catalog) -> DataFrame:
    """Shift end, whole ordinary and overtime hours, and the double-time flag.

    The shift ends on the clock-in date at ``end_minute``, or a day later when
    that is at or before clock-in. Minutes are counted between instants
    truncated to the minute and floored to whole hours, so a reversed punch
    gives negative ordinary hours. Overtime is double when the shift-end date
    is a Sunday or a catalog holiday.
    """
    same_day_end = plus_minutes(F.to_date("clock_in").cast("timestamp_ntz"), F.col("end_minute"))
    shift_end = F.when(same_day_end <= F.col("clock_in"), plus_minutes(same_day_end, F.lit(24 * 60))).otherwise(
        same_day_end
    )
    with_end = attendance.withColumn("shift_end", shift_end)
    holidays = catalog.holiday_dates.select(F.col("holiday_date").alias("_holiday"))
    return (
        with_end.join(holidays, F.to_date("shift_end") == F.col("_holiday"), "left")
        .withColumn(
            "ordinary_hours",
            F.floor(minutes_between(F.col("clock_in"), F.least("clock_out", "shift_end")) / 60).cast("int"),
        )
        .withColumn("has_overtime", F.col("clock_out") > F.col("shift_end"))
        .withColumn(
            "overtime_hours",
            F.when(F.col("has_overtime"), F.floor(minutes_between(F.col("shift_end"), F.col("clock_out")) / 60)).cast(
                "int"
            ),
        )
        .withColumn(
            "is_double",
            F.col("has_overtime") & (is_sunday(F.to_date("shift_end")) | F.col("_holiday").isNotNull()),
        )
        .drop("_holiday")
    )


def earnings_lines(hours: DataFrame, rules: Rules, keys: list[str]) -> DataFrame:
    """Price punches into credit lines.

    Every punch gives an ordinary line; a punch with overtime also gives a
    normal (x1.5) or double (x2) overtime line, even for zero hours. Each amount
    is rounded half up to four places.
    """

    def line(movement: Column, hours_col: Column, multiplier) -> Column:
        amount = to_money(hours_col * F.col("hourly_rate") * F.lit(multiplier))
        return F.struct(movement.cast("int").alias("movement_type"), hours_col.cast("int").alias("hours"), amount.alias("amount"))

    ordinary = line(F.lit(rules.ordinary_movement), F.col("ordinary_hours"), rules.ordinary_multiplier)
    overtime = F.when(
        F.col("has_overtime"),
        F.when(
            F.col("is_double"),
            line(F.lit(rules.double_movement), F.col("overtime_hours"), rules.double_multiplier),
        ).otherwise(line(F.lit(rules.overtime_movement), F.col("overtime_hours"), rules.overtime_multiplier)),
    )
    lines = F.filter(F.array(ordinary, overtime), lambda x: x.isNotNull())
    return hours.select(*keys, "week_start", F.inline(lines))


def running_balance(earnings: DataFrame) -> DataFrame:
    """Cumulative weekly gross after each line, restarting every pay week.

    The window is partitioned by (employee_id, week_start), the same keys the
    ledger was joined on, so it needs no further shuffle.
    """
    upto = (
        Window.partitionBy("employee_id", "week_start")
        .orderBy("op_date", "movement_type")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return earnings.select(
        "employee_id", "op_date", "week_start", "movement_type", F.sum("amount").over(upto).cast("decimal(19,4)").alias("balance")
    )


def weekly_gross(weekly_sheets: DataFrame, earnings: DataFrame) -> DataFrame:
    """Gross per weekly sheet; 0 for sheets without punches."""
    sums = earnings.groupBy("employee_id", "week_start").agg(money_sum(F.col("amount")).alias("_gross"))
    return weekly_sheets.join(sums, ["employee_id", "week_start"], "left").withColumn(
        "gross", F.coalesce(F.col("_gross"), zero_money())
    ).drop("_gross")
