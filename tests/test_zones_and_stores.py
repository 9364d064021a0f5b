"""Clock texts and weeks in any session time zone, strict times, and versioned tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payloom.functions.dates import parse_date, parse_timestamp, text_clock, text_iso_instant
from payloom.sinks.store import VersionedTable, write_table
from payloom.streaming.weekly_gross_stream import LINE_SCHEMA, weekly_totals


@pytest.fixture(params=["UTC", "America/Costa_Rica", "America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_text_is_as_delivered(spark, zone):
    # 02:30 doesn't exist on this day in New York.
    row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:05' AS ts").select(text_clock(F.col("ts")), text_iso_instant(F.col("ts"))).first()
    assert tuple(row) == ("02:30:05", "2026-03-08T02:30:05")


def test_weeks_run_from_friday(spark, zone):
    days = [date(2026, 3, 5), date(2026, 3, 6), date(2026, 3, 12)]
    lines = spark.createDataFrame([("1", d, None, 1, 8, None) for d in days], LINE_SCHEMA)
    found = {r.week_start: r.ordinary_hours for r in weekly_totals(lines).collect()}
    assert found == {date(2026, 2, 27): 8, date(2026, 3, 6): 16}


def test_unreal_times(spark):
    texts = ["2026-01-02 06:59:59", "2026-01-02T06:59:60", "2026-01-02 06:60:00", "2026-01-02 06:59:59\n", "2026-02-30 07:58:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp(F.col("t"))).collect()
    assert [r[0] for r in rows] == [datetime(2026, 1, 2, 6, 59, 59), None, None, None, None]
    assert spark.createDataFrame([("2026-01-02\n",)], "t string").select(parse_date(F.col("t"))).first()[0] is None


def test_large_partition_gets_several_files(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(name, "200k")
    try:
        write_table(spark.range(400_000).select(F.lit("2026-01-02").alias("day"), F.rand(1).alias("x"), "id"), str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.unset(name)
    assert len(list((tmp_path / "t" / "day=2026-01-02").glob("*.parquet"))) > 3


def test_a_repeated_write_replaces_the_earlier_one(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"), "day")
    assert table.read() is None
    for n in range(6):
        table.write(spark.createDataFrame([("d", n)], "day string, n int"), "v1")
        assert [r.n for r in table.read().collect()] == [n]


def test_missing_data_is_an_error(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"), "day")
    table.write(spark.createDataFrame([("d", 1)], "day string, n int"), "v1")
    next((tmp_path / "v" / "version=v1").glob("attempt=*")).rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException):
        table.read()
