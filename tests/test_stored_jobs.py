"""Jobs that store their result return what they stored."""

from pyspark.sql import functions as F

from payloom.plans import jobs
from payloom.sources.catalog import CATALOG_LISTS


def same(one, two):
    return one.columns == two.columns and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_tables_can_be_read_back(spark, sf0001, tmp_path):
    root = str(tmp_path)
    listed = jobs.load_catalog(spark, sf0001, root).groupBy("catalog").count().collect()
    assert {r["catalog"]: r["count"] for r in listed} == {name: spark.read.parquet(f"{root}/{name}").count() for name in CATALOG_LISTS}
    assert "movement_id" in spark.read.parquet(f"{root}/deduction_types").columns

    assert same(jobs.hire_employees(spark, sf0001, root), spark.read.parquet(f"{root}/employees"))

    sheets = jobs.close_weeks(spark, sf0001, root)
    assert same(sheets, spark.read.parquet(f"{root}/weekly_sheets"))
    days = spark.read.parquet(f"{sf0001}/feed_days.parquet").where(F.dayofweek("op_date") == 5).select("op_date").distinct()
    assert {r[0] for r in spark.read.parquet(f"{root}/week_closes").collect()} == {r[0] for r in days.collect()}

    outcomes = jobs.operation_outcomes(spark, sf0001, root)
    assert same(outcomes, spark.read.parquet(f"{root}/outcomes").select(outcomes.columns)) and not outcomes.isEmpty()


def test_audit_trail_by_date(spark, sf0001, tmp_path):
    trail = jobs.build_audit_trail(spark, sf0001, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/audit_trail")
    assert same(trail, stored.select(trail.columns))
    held = stored.count()
    assert jobs.build_audit_trail(spark, sf0001, str(tmp_path)).count() == held
    attempts = spark.read.parquet(f"{sf0001}/login_attempts.parquet").count()
    assert held > attempts and stored.where(F.col("event_date") != F.to_date("event_time")).isEmpty()
