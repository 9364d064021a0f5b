"""Golden cases of the pay rules on rows built here.

Punches are priced at 1200 an hour under a day (06:00-14:00), evening
(14:00-22:00) and night (22:00-06:00) shift; 2026-04-02 is a holiday.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payloom.functions.dates import parse_timestamp
from payloom.functions.money import divide_truncating
from payloom.functions.text import contains_pattern
from payloom.operators.attendance import earnings_lines, punch_hours
from payloom.rules import Rules
from payloom.sources.catalog import Catalog

SHIFT_END = {"day": 840, "evening": 1320, "night": 360}

# case: shift, clock in, clock out, ordinary, normal overtime, double overtime, pay
PUNCHES = [
    ("P1", "day", "2026-03-09 06:00:00", "2026-03-09 14:00:00", 8, None, None, "9600"),
    ("P2", "day", "2026-03-10 06:00:00", "2026-03-10 16:30:00", 8, 2, None, "13200"),
    ("P3", "day", "2026-03-08 06:00:00", "2026-03-08 16:00:00", 8, None, 2, "14400"),
    ("P4", "night", "2026-03-07 22:00:00", "2026-03-08 08:00:00", 8, None, 2, "14400"),
    ("P5", "night", "2026-03-08 22:00:00", "2026-03-09 08:00:00", 8, 2, None, "13200"),
    ("P6", "evening", "2026-03-07 14:00:00", "2026-03-08 01:00:00", 8, 3, None, "15000"),
    ("P7", "day", "2026-04-02 06:00:00", "2026-04-02 15:00:00", 8, None, 1, "12000"),
    ("P8", "day", "2026-03-11 06:00:00", "2026-03-11 14:45:00", 8, 0, None, "9600"),
    ("P9", "day", "2026-03-09 06:10:00", "2026-03-09 14:00:00", 7, None, None, "8400"),
    ("P10", "day", "2026-03-09 06:00:59", "2026-03-09 14:00:00", 8, None, None, "9600"),
    ("P11", "day", "2026-03-09 14:00:00", "2026-03-09 23:00:00", 9, None, None, "10800"),
    ("P12", "day", "2026-03-09 04:00:00", "2026-03-09 14:00:00", 10, None, None, "12000"),
    ("P13", "day", "2026-03-09 08:00:00", "2026-03-09 07:30:00", -1, None, None, "-1200"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    document = spark.createDataFrame(
        [([(1, "New Year", dt.date(2026, 1, 1)), (2, "Spring", dt.date(2026, 4, 2))],)],
        "holidays array<struct<id:int,name:string,holiday_date:date>>",
    )
    return Catalog(document)


def test_punch_cases(spark, catalog):
    rows = [
        (case, dt.date.fromisoformat(cin[:10]), cin, cout, Decimal("1200.0000"), SHIFT_END[shift])
        for case, shift, cin, cout, *_ in PUNCHES
    ]
    punches = spark.createDataFrame(
        rows, "employee_id string, op_date date, cin string, cout string, hourly_rate decimal(19,4), end_minute int"
    ).select(
        "employee_id",
        "op_date",
        F.lit(None).cast("date").alias("week_start"),
        parse_timestamp(F.col("cin")).alias("clock_in"),
        parse_timestamp(F.col("cout")).alias("clock_out"),
        "hourly_rate",
        "end_minute",
    )
    lines = earnings_lines(punch_hours(punches, catalog), Rules(), ["employee_id", "op_date"]).collect()
    by_case: dict[str, dict[int, tuple[int, Decimal]]] = {}
    for r in lines:
        by_case.setdefault(r["employee_id"], {})[r["movement_type"]] = (r["hours"], r["amount"])
    for case, _, _, _, ordinary, normal, double, pay in PUNCHES:
        got = by_case[case]
        assert got[1][0] == ordinary, case
        assert got.get(2, (None,))[0] == normal, case
        assert got.get(3, (None,))[0] == double, case
        assert sum(v[1] for v in got.values()) == Decimal(pay), case


def test_money_division_truncates(spark):
    row = spark.range(1).select(
        divide_truncating(F.lit(Decimal("20000")).cast("decimal(19,4)"), F.lit(3)).alias("third"),
        divide_truncating(F.lit(Decimal("20000")).cast("decimal(19,4)"), F.lit(4)).alias("quarter"),
    ).first()
    assert row["third"] == Decimal("6666.6666")
    assert row["quarter"] == Decimal("5000.0000")


def test_timestamp_parsing(spark):
    # Made-up raw clock texts, including impossible ones.
    texts = ["2026-03-09 06:00:00", "2026-03-09T06:00:59", "2026-02-30 07:58:00", "25:61", "", None, "2026-13-01 06:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 9, 6, 0, 0)
    assert got[1] == dt.datetime(2026, 3, 9, 6, 0, 59)
    assert got[2:] == [None] * 5


def test_name_search_pattern(spark):
    names = spark.createDataFrame([("Ana Pérez",), ("ANA_ROSA",), ("50% Bob",), (None,), ("back\\slash",)], "n string")

    def hits(pattern):
        return sorted(r[0] for r in names.where(contains_pattern(F.col("n"), pattern)).collect())

    assert hits("ana") == ["ANA_ROSA", "Ana Pérez"]
    assert hits("perez") == []
    assert hits("a_r") == ["ANA_ROSA"]
    assert hits("0%") == ["50% Bob"]
    assert hits("k\\s") == ["back\\slash"]
