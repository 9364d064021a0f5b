"""Exact money arithmetic on Spark decimals.

Money is ``decimal(19,4)``. Every stored line is rounded half up to four
places when it is written; sums are cast back to money so a later product does
not lose scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
RATE = "decimal(6,4)"
WIDE_MONEY = "decimal(38,4)"


def to_money(col: Column) -> Column:
    """Round half up to four places (Spark's decimal cast rounds HALF_UP)."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum of money values, typed back to money."""
    return F.sum(col).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def divide_truncating(amount: Column, divisor: Column) -> Column:
    """``amount / divisor`` truncated toward zero at four decimals.

    Money divided by a whole number keeps four places and drops the rest, so
    20000 / 3 is 6666.6666 rather than the rounded 6666.6667. The division runs
    on whole ten-thousandths with integral division (``div``), which is exact.
    A null or zero divisor gives null.
    """
    units = (amount * F.lit(10000)).cast("decimal(38,0)")
    safe_divisor = F.when(divisor != 0, divisor)
    quotient = F.call_function("div", units, safe_divisor)
    return (quotient.cast("decimal(38,0)") / F.lit(10000)).cast(MONEY)
