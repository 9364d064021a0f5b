"""The accounting journal of closed pay weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.frames import small
from payloom.functions.money import money_sum, zero_money


def payroll_journal(closed_weeks: DataFrame, earnings: DataFrame, ledger: DataFrame, weeks: DataFrame, employees: DataFrame) -> DataFrame:
    """Wages as debits, deductions and net pay as credits, per closing date and hire position.

    ``type_id`` is the movement type of earnings and the deduction type of deductions. Open weeks
    aren't posted. Negative sums stay on their side, and zero sums keep their row.
    """

    def lines(rows: DataFrame, entry: str, type_id: Column, debit: Column, credit: Column) -> DataFrame:
        return rows.select(
            "employee_id", "week_start", F.lit(entry).alias("entry"), type_id.cast("int").alias("type_id"), debit.alias("debit"), credit.alias("credit")
        )

    posted = (
        lines(earnings, "earning", F.col("movement_type"), F.col("amount"), zero_money())
        .unionByName(lines(ledger, "deduction", F.col("deduction_type_id"), zero_money(), F.col("amount")))
        .unionByName(lines(closed_weeks, "net_pay", F.lit(None), zero_money(), F.col("net")))
    )
    closed = small(weeks.where("is_closed").select("week_start", F.col("week_end").alias("posting_date")))
    return (
        posted.join(closed, "week_start")
        .join(employees.select("employee_id", "position"), "employee_id")
        .groupBy("posting_date", "position", "entry", "type_id")
        .agg(money_sum(F.col("debit")).alias("debit"), money_sum(F.col("credit")).alias("credit"))
    )


def check_balanced(journal: DataFrame) -> None:
    """Raise unless debits equal credits for every posting date and position."""
    totals = journal.groupBy("posting_date", "position").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    wrong = totals.where("debit <> credit").first()
    if wrong:
        raise ValueError(f"{wrong.position} on {wrong.posting_date}: debits of {wrong.debit}, credits of {wrong.credit}")
