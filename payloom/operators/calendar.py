"""Pay calendar, weekly and monthly sheets, and shift assignment.

Each feed Thursday T opens the pay week T+1 .. T+7, closed when T+7 is a feed
date too. The calendar holds one row per feed Thursday, about 52 a year
whatever the data volume, so it is broadcast to every join with sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.dates import (
    is_thursday,
    last_thursday_of_month,
    parse_date,
    thursday_on_or_after,
    thursday_on_or_before,
    thursdays_in_month,
)
from payloom.functions.frames import small
from payloom.functions.text import name_key
from payloom.rules import Rules
from payloom.sources.catalog import Catalog


def pay_weeks(dates: DataFrame) -> DataFrame:
    """One week per feed Thursday; closed when its last Thursday is a feed date."""
    closers = small(dates.select(F.col("op_date").alias("_close_date")))
    return (
        dates.where(is_thursday(F.col("op_date")))
        .select(F.col("op_date").alias("opened_on"))
        .withColumn("week_start", F.date_add("opened_on", 1))
        .withColumn("week_end", F.date_add("opened_on", 7))
        .join(closers, F.col("week_end") == F.col("_close_date"), "left")
        .select(
            "week_start",
            "week_end",
            "opened_on",
            F.col("_close_date").isNotNull().alias("is_closed"),
        )
    )


def pay_months(weeks: DataFrame) -> DataFrame:
    """Pay months of the first-Friday calendar.

    A week opens a month when its Friday is day 1 to 7 of a calendar month, or
    when it is the first week of all. The month ends on that calendar month's
    last Thursday; ``week_count`` counts the Thursdays from the opening Friday
    on. A first week starting after that Thursday opens no month.
    """
    first = small(weeks.agg(F.min("week_start").alias("_first_week")))
    opening = weeks.join(first, F.col("week_start") == F.col("_first_week"), "left").where(
        (F.dayofmonth("week_start") <= 7) | F.col("_first_week").isNotNull()
    )
    months = opening.select(
        F.col("week_start").alias("month_start"),
        last_thursday_of_month(F.col("week_start")).alias("month_end"),
    ).withColumn(
        "week_count",
        F.floor((F.datediff("month_end", "month_start") + 1) / 7).cast("int"),
    )
    return months.where(F.col("week_count") > 0)


def assign_weeks_to_months(weeks: DataFrame, months: DataFrame) -> DataFrame:
    """The pay month of each week; null for weeks straddling two months.

    A month lies inside one calendar month, so the range lookup is an equi join
    on the calendar month plus the range predicate.
    """
    m = small(
        months.select(
            F.col("month_start").alias("_m_start"),
            F.col("month_end").alias("_m_end"),
            F.col("week_count").alias("_m_weeks"),
            F.trunc("month_start", "month").alias("_m_key"),
        )
    )
    joined = weeks.join(
        m,
        (F.trunc("week_start", "month") == F.col("_m_key"))
        & (F.col("week_start") >= F.col("_m_start"))
        & (F.col("week_start") <= F.col("_m_end")),
        "left",
    )
    return joined.select(
        *weeks.columns,
        F.col("_m_start").alias("month_start"),
        F.col("_m_end").alias("month_end"),
        F.col("_m_weeks").alias("week_count"),
    )


def contiguous_months(weeks: DataFrame) -> DataFrame:
    """Contiguous calendar: each week in the calendar month of its closing Thursday."""
    return weeks.select(
        "week_start",
        F.trunc("week_end", "month").alias("month_start"),
        thursdays_in_month(F.col("week_end")).alias("week_count"),
    )


def calendar(weeks: DataFrame, rules: Rules) -> DataFrame:
    """The broadcast pay calendar: one row per week with its month.

    Columns: week_start, week_end, opened_on, is_closed, month_start,
    month_end, week_count, opens_month.
    """
    if rules.calendar == "first_friday":
        linked = assign_weeks_to_months(weeks, pay_months(weeks))
    else:
        linked = weeks.join(contiguous_months(weeks), "week_start").withColumn(
            "month_end", F.date_sub(F.add_months("month_start", 1), 1)
        )
    return linked.withColumn("opens_month", F.coalesce(F.col("week_start") == F.col("month_start"), F.lit(False)))


def open_weekly_sheets(
    employees: DataFrame, cal: DataFrame, first_feed_date, last_feed_date, rules: Rules
) -> DataFrame:
    """One sheet per employee and week opened while the employee was active.

    Active on the opening Thursday T means ``hired_on <= T`` and no termination
    on or before T. Each employee's opening Thursdays are generated as a date
    sequence and matched to the broadcast calendar by an equi join, so the work
    is proportional to the sheets produced.

    In the first-Friday calendar a sheet links to its week's month only when the
    employee holds that month's monthly sheet, i.e. was hired by the month's
    opening Thursday; a mid-month hire's weeks belong to no month.
    """
    first_lit = F.lit(first_feed_date).cast("date")
    last_lit = F.lit(last_feed_date).cast("date")
    start = thursday_on_or_after(F.greatest(F.col("hired_on"), first_lit))
    stop = thursday_on_or_before(
        F.least(F.coalesce(F.date_sub("terminated_on", 1), last_lit), last_lit)
    )
    thursdays = F.when(
        start <= stop, F.sequence(start, stop, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))
    per_employee = employees.select(
        "employee_id", "hired_on", "terminated_on", "hourly_rate", F.explode(thursdays).alias("opened_on")
    )
    sheets = per_employee.join(small(cal), "opened_on")
    if rules.calendar == "first_friday":
        linked = F.when(F.col("hired_on") <= F.date_sub("month_start", 1), F.col("month_start"))
    else:
        linked = F.col("month_start")
    return sheets.select(
        "employee_id",
        "week_start",
        "week_end",
        "opened_on",
        "is_closed",
        linked.alias("month_start"),
        F.col("month_start").alias("calendar_month_start"),
        "week_count",
        "opens_month",
        "hourly_rate",
        "hired_on",
        "terminated_on",
    )


def open_monthly_sheets(weekly_sheets: DataFrame, rules: Rules) -> DataFrame:
    """One monthly sheet per employee active on the Thursday opening the month.

    That Thursday opens the month's first week, so the monthly sheets are the
    weekly sheets of month-opening weeks. In the contiguous calendar every
    employee with a week in a month gets its sheet.
    """
    if rules.calendar == "first_friday":
        return weekly_sheets.where(F.col("opens_month") & F.col("month_start").isNotNull()).select(
            "employee_id", "month_start"
        )
    return weekly_sheets.where(F.col("month_start").isNotNull()).select("employee_id", "month_start").distinct()


def shift_requests(shift_survivors: DataFrame, catalog: Catalog) -> DataFrame:
    """Valid shift requests: dated on a Thursday, for the week starting the next
    day, naming a catalog shift. At most one per employee and week."""
    return (
        shift_survivors.where(is_thursday(F.col("op_date")))
        .withColumn("_week", parse_date(F.col("week_start")))
        .where(F.col("_week") == F.date_add("op_date", 1))
        .withColumn("shift_key", name_key(F.col("shift_name")))
        .join(catalog.shift_by_key, "shift_key")
        .select(
            F.col("document").alias("employee_id"),
            F.col("_week").alias("week_start"),
            "shift_type_id",
            "start_minute",
            "end_minute",
        )
    )


def assign_shifts(shift_survivors: DataFrame, weekly_sheets: DataFrame, catalog: Catalog) -> DataFrame:
    """Shift of each weekly sheet, from the assignment made the Thursday before.

    An assignment counts when it is a valid request and finds the employee's sheet.
    """
    requests = shift_requests(shift_survivors, catalog)
    return requests.join(weekly_sheets.select("employee_id", "week_start"), ["employee_id", "week_start"], "left_semi")
