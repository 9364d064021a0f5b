"""Earnings streams: stops, repeated and late days, and state between batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from payloom.streaming.weekly_gross_stream import LINE_SCHEMA, WeeklyGrossStream


def test_weekly_gross_counts_late_lines_and_survives_stops(spark, tmp_path):
    friday, late = dt.date(2026, 3, 6), dt.date(2026, 1, 5)

    def deliver(*lines):
        rows = [(who, day, friday, movement, hours, Decimal(amount)) for who, day, movement, hours, amount in lines]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")

    deliver(("1", friday, 1, 8, "80"), ("2", friday, 1, 4, "40"))
    deliver(("1", friday + dt.timedelta(6), 2, 1, "15"))
    WeeklyGrossStream(spark, f"{tmp_path}/lines", f"{tmp_path}/store").run(stop_after_batches=1)
    stream = WeeklyGrossStream(spark, f"{tmp_path}/lines", f"{tmp_path}/store")
    stream.run()
    deliver(("1", late, 3, 2, "40"), ("1", friday, 1, 1, "10.5"))
    stream.run()
    stream.run()
    assert {tuple(r) for r in stream.weekly_gross().collect()} == {
        ("1", friday, Decimal("105.5000"), 9, 1, 0),
        ("2", friday, Decimal("40.0000"), 4, 0, 0),
        ("1", dt.date(2026, 1, 2), Decimal("40.0000"), 0, 0, 2),
    }
    # The last delivery changed two totals, and only those were stored again.
    newest = stream.totals.read().where(F.col("batch") == stream.totals.log()[-1]["version"])
    assert newest.count() <= 2
