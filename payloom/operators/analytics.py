"""Management and data-quality reports over the payroll tables.

All are aggregations or filters keyed by employee, week, month or day. The
only ranking (top overtime per month) ranks within hash buckets of employees
first and then across the few surviving candidates, so no single task ever
holds a whole month of employees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.dates import is_sunday, parse_timestamp
from payloom.functions.frames import small
from payloom.functions.money import money_sum, zero_money
from payloom.rules import KINDS


def headcount_by_week(weekly_sheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Sheets and terminations per pay week and hire position."""
    staff = employees.select("employee_id", "position")
    return (
        weekly_sheets.select("employee_id", "week_start", "week_end", "terminated_on")
        .join(staff, "employee_id")
        .groupBy("week_start", "position")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.count(
                F.when(
                    (F.col("terminated_on") >= F.col("week_start")) & (F.col("terminated_on") <= F.col("week_end")),
                    F.lit(1),
                )
            ).alias("terminations"),
        )
    )


def deduction_remittance_by_month(ledger: DataFrame) -> DataFrame:
    """Amounts to remit per deduction type and calendar month of the closing Thursday."""
    return (
        ledger.withColumn("month", F.trunc("line_date", "month"))
        .groupBy("deduction_type_id", "month")
        .agg(
            F.min("movement_id").alias("movement_id"),
            F.countDistinct("employee_id").alias("employees"),
            F.count(F.lit(1)).alias("lines"),
            money_sum(F.col("amount")).alias("amount"),
        )
    )


def enrolment_census_by_week(intervals: DataFrame, weeks: DataFrame) -> DataFrame:
    """Employees enrolled in each deduction type at the end of each pay week.

    Each interval is expanded to the closing Thursdays it covers (bounded by
    the calendar) and matched to the broadcast weeks by an equi join.
    """
    lo_hi = weeks.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi")).first()
    if lo_hi["lo"] is None:
        return intervals.select(
            F.lit(None).cast("date").alias("week_start"), "deduction_type_id", F.lit(0).cast("bigint").alias("employees")
        ).limit(0)
    lo, hi = F.lit(lo_hi["lo"]).cast("date"), F.lit(lo_hi["hi"]).cast("date")
    first = F.next_day(F.date_sub(F.greatest("valid_from", lo), 1), "THU")
    last = F.next_day(F.date_sub(F.least(F.coalesce("valid_to", hi), hi), 7), "THU")
    ends = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array().cast("array<date>"))
    covered = intervals.select("employee_id", "deduction_type_id", F.explode(ends).alias("week_end"))
    w = small(weeks.select("week_start", "week_end"))
    return (
        covered.join(w, "week_end")
        .groupBy("week_start", "deduction_type_id")
        .agg(F.countDistinct("employee_id").alias("employees"))
    )


def paid_after_termination(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Earnings lines dated after the employee's termination."""
    ended = employees.where(F.col("terminated_on").isNotNull()).select("employee_id", "terminated_on")
    return (
        earnings.join(ended, "employee_id")
        .where(F.col("terminated_on") < F.col("op_date"))
        .select("employee_id", "op_date", "movement_type", "terminated_on", "amount")
    )


def top_overtime_employees(earnings: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The employees with the most overtime hours per calendar month, ranked 1..top.

    Ties break by employee_id. Ranking happens first inside hash buckets of
    employees, keeping ``top`` per bucket and month, then across those
    candidates, which is exact and keeps every window small.
    """
    monthly = (
        earnings.where(F.col("movement_type").isin(2, 3))
        .groupBy(F.trunc("op_date", "month").alias("month"), "employee_id")
        .agg(F.sum("hours").cast("bigint").alias("overtime_hours"))
        .where(F.col("overtime_hours") > 0)
    )
    order = [F.col("overtime_hours").desc(), F.col("employee_id").asc()]
    bucket = F.pmod(F.xxhash64("employee_id"), F.lit(buckets))
    local = Window.partitionBy("month", "_bucket").orderBy(*order)
    candidates = (
        monthly.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= top)
    )
    overall = Window.partitionBy("month").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(overall).cast("int"))
        .where(F.col("rank") <= top)
        .select("month", "rank", "employee_id", "overtime_hours")
    )


def bank_payment_file(closed: DataFrame, records: DataFrame) -> DataFrame:
    """Net pay of closed weeks to each employee's current bank account."""
    accounts = records.select("employee_id", "bank_account")
    return (
        closed.where(F.col("is_closed") & (F.col("net") > 0))
        .join(accounts, "employee_id", "left")
        .select("employee_id", "week_start", "bank_account", F.col("week_end").alias("pay_date"), F.col("net").alias("amount"))
    )


def failed_logins_by_ip_day(classified: DataFrame) -> DataFrame:
    """Attempts, failures and distinct usernames per address and day."""
    return classified.groupBy("ip", F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("code") != 0, F.lit(1))).alias("failures"),
        F.countDistinct("username").alias("usernames"),
    )


def portal_usage_daily(requests: DataFrame) -> DataFrame:
    """Requests and distinct actors per day and request kind."""
    return requests.groupBy(F.to_date("requested_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("actor").alias("actors"),
    )


def punch_anomalies(attendance: DataFrame) -> DataFrame:
    """Accepted punches that are reversed, longer than 16 hours or clocked on another day."""
    span_seconds = F.timestamp_diff("SECOND", F.col("clock_in"), F.col("clock_out"))
    flagged = attendance.select(
        "employee_id",
        "op_date",
        (F.col("clock_out") < F.col("clock_in")).alias("reversed"),
        (span_seconds > 16 * 3600).alias("long_span"),
        (F.to_date("clock_in") != F.col("op_date")).alias("off_day"),
    )
    return flagged.where(F.col("reversed") | F.col("long_span") | F.col("off_day"))


def shift_assignment_gaps(weekly_sheets: DataFrame, shifts: DataFrame, punch_survivors: DataFrame) -> DataFrame:
    """Weekly sheets without a shift, with the surviving punches their week holds."""
    missing = weekly_sheets.select("employee_id", "week_start").join(
        shifts.select("employee_id", "week_start"), ["employee_id", "week_start"], "left_anti"
    )
    punches = (
        punch_survivors.select(
            F.col("document").alias("employee_id"), F.next_day(F.date_sub("op_date", 7), "FRI").alias("week_start")
        )
        .groupBy("employee_id", "week_start")
        .agg(F.count(F.lit(1)).alias("_punches"))
    )
    return missing.join(punches, ["employee_id", "week_start"], "left").select(
        "employee_id", "week_start", F.coalesce(F.col("_punches"), F.lit(0)).cast("bigint").alias("punches")
    )


def labour_cost_by_position_month(earnings: DataFrame, employees: DataFrame) -> DataFrame:
    """Labour cost per hire position and calendar month, by pay category."""
    staff = employees.select("employee_id", "position")

    def part(movement: int):
        return money_sum(F.when(F.col("movement_type") == movement, F.col("amount")).otherwise(zero_money()))

    out = (
        earnings.join(staff, "employee_id")
        .groupBy("position", F.trunc("op_date", "month").alias("month"))
        .agg(
            part(1).alias("ordinary_amount"),
            part(2).alias("overtime_amount"),
            part(3).alias("double_amount"),
            F.countDistinct("employee_id").alias("employees"),
        )
    )
    return out.select(
        "position",
        "month",
        "ordinary_amount",
        "overtime_amount",
        "double_amount",
        (F.col("ordinary_amount") + F.col("overtime_amount") + F.col("double_amount")).cast("decimal(19,4)").alias("total_amount"),
        "employees",
    )


def overtime_by_shift_week(hours: DataFrame) -> DataFrame:
    """Punches, hours by category and overtime share per pay week and shift type."""
    ot = F.coalesce(F.col("overtime_hours"), F.lit(0))
    out = hours.groupBy("week_start", "shift_type_id").agg(
        F.count(F.lit(1)).alias("punches"),
        F.sum("ordinary_hours").cast("bigint").alias("ordinary_hours"),
        F.sum(F.when(~F.coalesce(F.col("is_double"), F.lit(False)), ot).otherwise(0)).cast("bigint").alias("overtime_hours"),
        F.sum(F.when(F.coalesce(F.col("is_double"), F.lit(False)), ot).otherwise(0)).cast("bigint").alias("double_hours"),
    )
    total = F.col("ordinary_hours") + F.col("overtime_hours") + F.col("double_hours")
    share = F.when(total != 0, (F.col("overtime_hours") + F.col("double_hours")).cast("double") / total.cast("double"))
    return out.withColumn("overtime_share", share)


def double_time_by_date(clocked_earnings: DataFrame, catalog) -> DataFrame:
    """Double-time lines, hours and pay per date on which shifts ended."""
    holidays = catalog.holiday_dates.select(F.col("holiday_date").alias("shift_end_date"), F.lit(True).alias("_holiday"))
    return (
        clocked_earnings.where(F.col("movement_type") == 3)
        .groupBy(F.to_date("shift_end").alias("shift_end_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("hours").cast("bigint").alias("hours"),
            money_sum(F.col("amount")).alias("amount"),
        )
        .join(holidays, "shift_end_date", "left")
        .select(
            "shift_end_date",
            F.coalesce(F.col("_holiday"), F.lit(False)).alias("is_holiday"),
            is_sunday(F.col("shift_end_date")).alias("is_sunday"),
            "lines",
            "hours",
            "amount",
        )
    )


def negative_net_weeks(closed: DataFrame) -> DataFrame:
    return closed.where(F.col("is_closed") & (F.col("net") < 0)).select(
        "employee_id", "week_start", "gross", "deductions", "net"
    )


def late_punch_report(distinct_punches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Punches delivered on a feed day after the day they were clocked."""
    codes = outcomes.where(F.col("kind") == "punch").select("feed_file", "op_date", "pos", "code")
    late = (
        distinct_punches.withColumn("clock_date", F.to_date(parse_timestamp(F.col("clock_in"))))
        .where(F.col("clock_date").isNotNull() & (F.col("op_date") > F.col("clock_date")))
        .select("feed_file", "op_date", "pos", "document", "clock_date", F.datediff("op_date", "clock_date").alias("days_late"))
    )
    return late.join(codes, ["feed_file", "op_date", "pos"], "left")


def outcome_counts_by_day(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("kind", "op_date", "code").agg(F.count(F.lit(1)).alias("operations"))


def repeated_feed_rows(feeds) -> DataFrame:
    """Feed rows delivered more than once, with the number of copies."""
    parts = [
        feeds.ops[kind]
        .groupBy("feed_file", "op_date", "pos")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(kind).alias("kind"), "feed_file", "op_date", "pos", "copies")
        for kind in KINDS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sheets_without_punches(closed: DataFrame, earnings: DataFrame, shifts: DataFrame) -> DataFrame:
    """Weekly sheets with no priced punch, with their shift flag and deductions."""
    priced = earnings.select("employee_id", "week_start").distinct()
    has_shift = shifts.select("employee_id", "week_start", F.lit(True).alias("_shift"))
    return (
        closed.join(priced, ["employee_id", "week_start"], "left_anti")
        .join(has_shift, ["employee_id", "week_start"], "left")
        .select(
            "employee_id",
            "week_start",
            "is_closed",
            "deductions",
            F.coalesce(F.col("_shift"), F.lit(False)).alias("has_shift"),
        )
    )


def payroll_invariant_check(closed: DataFrame, balance: DataFrame, gross: DataFrame, totals: DataFrame, outcomes: DataFrame, distinct_ops: DataFrame) -> DataFrame:
    """Every violated invariant as a row; a consistent payroll gives none.

    * ``net``: a closed week whose net is not gross less deductions;
    * ``balance``: a sheet whose last running balance differs from its gross;
    * ``month``: a monthly total that differs from its linked closed weeks;
    * ``outcome``: an operation without exactly one outcome.
    """
    wide = "decimal(38,4)"
    net = closed.where(F.col("is_closed") & (F.col("net") != F.col("gross") - F.col("deductions"))).select(
        F.lit("net").alias("check"),
        "employee_id",
        F.col("week_start").alias("period_start"),
        (F.col("gross") - F.col("deductions")).cast(wide).alias("expected"),
        F.col("net").cast(wide).alias("actual"),
    )
    last = balance.groupBy("employee_id", "week_start").agg(
        F.max_by("balance", F.struct("op_date", "movement_type")).alias("_last")
    )
    bal = (
        gross.select("employee_id", "week_start", "gross")
        .join(last, ["employee_id", "week_start"])
        .where(F.col("_last") != F.col("gross"))
        .select(
            F.lit("balance").alias("check"),
            "employee_id",
            F.col("week_start").alias("period_start"),
            F.col("gross").cast(wide).alias("expected"),
            F.col("_last").cast(wide).alias("actual"),
        )
    )
    linked = (
        closed.where(F.col("is_closed") & F.col("month_start").isNotNull())
        .groupBy("employee_id", "month_start")
        .agg(F.sum("gross").alias("_g"), F.sum("deductions").alias("_d"), F.sum("net").alias("_n"))
    )
    month_rows = totals.join(linked, ["employee_id", "month_start"], "left").select(
        "employee_id",
        "month_start",
        F.array(
            F.struct(F.col("gross").cast(wide).alias("actual"), F.coalesce(F.col("_g"), F.lit(0)).cast(wide).alias("expected")),
            F.struct(F.col("deductions").cast(wide).alias("actual"), F.coalesce(F.col("_d"), F.lit(0)).cast(wide).alias("expected")),
            F.struct(F.col("net").cast(wide).alias("actual"), F.coalesce(F.col("_n"), F.lit(0)).cast(wide).alias("expected")),
        ).alias("_pairs"),
    )
    month = (
        month_rows.select("employee_id", "month_start", F.inline("_pairs"))
        .where(F.col("actual") != F.col("expected"))
        .select(
            F.lit("month").alias("check"),
            "employee_id",
            F.col("month_start").alias("period_start"),
            "expected",
            "actual",
        )
    )
    counts = outcomes.groupBy("kind", "feed_file", "op_date", "pos").agg(F.count(F.lit(1)).alias("_n"))
    outcome = (
        distinct_ops.select("kind", "feed_file", "op_date", "pos", "document")
        .join(counts, ["kind", "feed_file", "op_date", "pos"], "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) != 1)
        .select(
            F.lit("outcome").alias("check"),
            F.col("document").alias("employee_id"),
            F.col("op_date").alias("period_start"),
            F.lit(1).cast(wide).alias("expected"),
            F.coalesce(F.col("_n"), F.lit(0)).cast(wide).alias("actual"),
        )
    )
    return net.unionByName(bal).unionByName(month).unionByName(outcome)


def deduction_history_by_employee(intervals: DataFrame, charged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every enrolment interval with the weeks it was charged and the total deducted.

    A closed week charges one interval per type (the earliest created); this
    report attributes each deduction line to that interval, so overlapping or
    ended enrolments show which one was actually charged. Intervals never
    charged show zero weeks.
    """
    key = ["employee_id", "deduction_type_id", "valid_from", "feed_file", "pos"]
    lines = charged.select(*key, "week_start").join(
        ledger.select("employee_id", "week_start", "deduction_type_id", "amount"),
        ["employee_id", "week_start", "deduction_type_id"],
    )
    per_interval = lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("weeks_charged"),
        money_sum(F.col("amount")).alias("amount_charged"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
    # Mandatory enrolments have no feed position, so match keys null-safely.
    h = per_interval.select(*[F.col(c).alias(f"_h_{c}") for c in key], "weeks_charged", "amount_charged", "first_week", "last_week")
    match = None
    for c in key:
        cond = F.col(c).eqNullSafe(F.col(f"_h_{c}"))
        match = cond if match is None else match & cond
    return intervals.join(h, match, "left").select(
        *key,
        "valid_to",
        F.coalesce(F.col("weeks_charged"), F.lit(0)).cast("bigint").alias("weeks_charged"),
        F.coalesce(F.col("amount_charged"), zero_money()).alias("amount_charged"),
        "first_week",
        "last_week",
    )


def _hours_and_pay() -> list[Column]:
    """Sums of hours and pay of earnings lines by pay category, and of all pay."""
    def hours(movement: int):
        return F.sum(F.when(F.col("movement_type") == movement, F.col("hours")).otherwise(0)).cast("bigint")

    def pay(movement: int):
        return money_sum(F.when(F.col("movement_type") == movement, F.col("amount")).otherwise(zero_money()))

    return [
        hours(1).alias("ordinary_hours"),
        hours(2).alias("overtime_hours"),
        hours(3).alias("double_hours"),
        pay(1).alias("ordinary_amount"),
        pay(2).alias("overtime_amount"),
        pay(3).alias("double_amount"),
        money_sum(F.col("amount")).alias("total_amount"),
    ]


def hours_by_employee_month(earnings: DataFrame) -> DataFrame:
    """Hours and pay per employee and calendar month, by pay category.

    The monthly view of the weekly statements: months follow the calendar of
    each line's feed date, so weeks straddling two months are split.
    """
    return earnings.groupBy("employee_id", F.trunc("op_date", "month").alias("month")).agg(*_hours_and_pay())


def pay_month_hours_by_employee(earnings: DataFrame, weekly_sheets: DataFrame) -> DataFrame:
    """Hours and pay per employee and pay month, by pay category.

    Each line follows its weekly sheet. Lines of sheets without a pay month form
    a row with a null month, so that an employee's rows add up to all their pay.
    """
    months = weekly_sheets.select("employee_id", "week_start", "month_start")
    return earnings.join(months, ["employee_id", "week_start"]).groupBy("employee_id", "month_start").agg(*_hours_and_pay())
