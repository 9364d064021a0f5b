"""Weekly close and monthly totals.

All of these aggregate by employee first and join on the sheet keys, so the
ledgers are reduced before they meet the sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.functions.money import money_sum, zero_money


def close_weeks(gross: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deductions and net pay of every weekly sheet.

    Closed weeks sum their deduction lines (0 when none) and net is gross less
    deductions, possibly negative. Open weeks show gross with zero deductions
    and zero net.
    """
    totals = ledger.groupBy("employee_id", "week_start").agg(money_sum(F.col("amount")).alias("_deductions"))
    deductions = F.when(F.col("is_closed"), F.coalesce(F.col("_deductions"), zero_money())).otherwise(zero_money())
    net = F.when(F.col("is_closed"), (F.col("gross") - deductions).cast("decimal(19,4)")).otherwise(zero_money())
    return gross.join(totals, ["employee_id", "week_start"], "left").select(
        "employee_id",
        "week_start",
        "week_end",
        "gross",
        deductions.alias("deductions"),
        net.alias("net"),
        "is_closed",
        "month_start",
    )


def monthly_deductions(ledger: DataFrame) -> DataFrame:
    """Deduction amounts per employee, pay month and type; sheets without a month are left out."""
    return (
        ledger.where(F.col("sheet_month_start").isNotNull())
        .groupBy("employee_id", F.col("sheet_month_start").alias("month_start"), "deduction_type_id")
        .agg(money_sum(F.col("amount")).alias("amount"))
    )


def monthly_totals(monthly_sheets: DataFrame, closed: DataFrame) -> DataFrame:
    """Gross, deductions and net of each monthly sheet over its closed weeks."""
    sums = (
        closed.where(F.col("is_closed") & F.col("month_start").isNotNull())
        .groupBy("employee_id", "month_start")
        .agg(
            money_sum(F.col("gross")).alias("_gross"),
            money_sum(F.col("deductions")).alias("_deductions"),
            money_sum(F.col("net")).alias("_net"),
        )
    )
    return monthly_sheets.join(sums, ["employee_id", "month_start"], "left").select(
        "employee_id",
        "month_start",
        F.coalesce(F.col("_gross"), zero_money()).alias("gross"),
        F.coalesce(F.col("_deductions"), zero_money()).alias("deductions"),
        F.coalesce(F.col("_net"), zero_money()).alias("net"),
    )


def year_to_date_pay(closed: DataFrame) -> DataFrame:
    """Running gross, deductions and net over each employee's closed weeks of a year.

    The year is that of ``week_end``; the window is partitioned by employee and
    year, which bounds it to about 52 rows.
    """
    ytd = (
        Window.partitionBy("employee_id", F.year("week_end"))
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return closed.where(F.col("is_closed")).select(
        "employee_id",
        "week_start",
        F.sum("gross").over(ytd).cast("decimal(19,4)").alias("ytd_gross"),
        F.sum("deductions").over(ytd).cast("decimal(19,4)").alias("ytd_deductions"),
        F.sum("net").over(ytd).cast("decimal(19,4)").alias("ytd_net"),
    )
