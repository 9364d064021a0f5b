"""Date and time helpers for the Friday-to-Thursday pay calendar.

All instants are ``timestamp_ntz`` (wall clock, no zone), so nothing here
depends on the session time zone. Weekday numbers follow Spark's
``dayofweek``: Sunday is 1 and Thursday is 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY = 1
THURSDAY = 5

# Raw timestamps arrive as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):([0-5]\d):([0-5]\d)\z"
# Raw dates arrive as ``yyyy-MM-dd``.
DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})\z"
# A plain decimal number such as ``4550.00`` or ``0``.
DECIMAL_TEXT = r"^-?\d+(\.\d+)?\z"

_MINUTE_EPOCH = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse feed text into ``timestamp_ntz``; null when not a real instant.

    The text must match one of the two accepted layouts exactly and name a real
    calendar date and time of day (``2026-02-30`` and ``25:61`` give null).
    """
    # One layout check, then fixed-position fields: much cheaper than a
    # regular-expression extraction per field.
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; null when not a real date."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_decimal(text: Column, type_name: str = "decimal(19,4)") -> Column:
    """Parse a plain decimal number; null for anything else."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_name))


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def is_thursday(day: Column) -> Column:
    return F.dayofweek(day) == THURSDAY


def is_sunday(day: Column) -> Column:
    return F.dayofweek(day) == SUNDAY


def week_start_of(day: Column) -> Column:
    """The latest Friday on or before ``day``: the start of its pay week."""
    return F.next_day(F.date_sub(day, 7), "FRI")


def thursday_on_or_after(day: Column) -> Column:
    return F.next_day(F.date_sub(day, 1), "THU")


def thursday_on_or_before(day: Column) -> Column:
    return F.next_day(F.date_sub(day, 7), "THU")


def last_thursday_of_month(day: Column) -> Column:
    return F.next_day(F.date_sub(F.last_day(day), 7), "THU")


def thursdays_in_month(day: Column) -> Column:
    """Number of Thursdays in the calendar month of ``day`` (4 or 5)."""
    first_thursday = thursday_on_or_after(F.trunc(day, "month"))
    return (F.datediff(last_thursday_of_month(day), first_thursday) / 7 + 1).cast("int")


def at_midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Whole minutes since a fixed epoch: the instant truncated to the minute."""
    return F.timestamp_diff("MINUTE", F.expr(_MINUTE_EPOCH), ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` after truncating both to the minute."""
    return minute_index(end) - minute_index(start)


def plus_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def text_ddmmyyyy(day: Column) -> Column:
    return F.date_format(day, "dd/MM/yyyy")


def text_iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def text_iso_instant(ts: Column) -> Column:
    return F.replace(F.substring(ts.cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def text_clock(ts: Column) -> Column:
    # Not date_format: that reads a wall clock in the session's zone, where some hours don't exist.
    return F.substring(ts.cast("string"), 12, 8)
