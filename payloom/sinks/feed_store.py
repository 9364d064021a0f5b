"""Typed storage of the ingested feed, partitioned by feed date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import parse_date, parse_decimal, parse_timestamp
from payloom.rules import KINDS
from payloom.sinks.store import write_table
from payloom.sources.feeds import (
    FEED_ATTRIBUTES,
    Feeds,
    distinct_operations,
    feed_dates,
    first_operations,
    flag_first,
    parse_ok,
    raw_values,
)

# Typed value of each raw attribute that has one.
TYPED = {
    "hire_date": parse_date,
    "fixed_amount": parse_decimal,
    "week_start": parse_date,
    "clock_in": parse_timestamp,
    "clock_out": parse_timestamp,
}


def typed_feed(feeds: Feeds, kind: str) -> DataFrame:
    """Distinct operations of one kind with typed values, their flags, and the raw text of unreadable ones."""
    columns = [
        TYPED[c](F.col(c)).alias(c) if c in TYPED else F.col(c)
        for c in FEED_ATTRIBUTES[kind]
    ]
    flagged = flag_first(distinct_operations(feeds.ops[kind]), first_operations(feeds.ops[kind], kind))
    return flagged.select(
        "feed_file", "op_date", "pos", "document", "is_first", parse_ok(kind).alias("parse_ok"),
        F.when(~parse_ok(kind), raw_values(kind)).alias("raw_values"), *columns,
    )


def write_ingested_feed(feeds: Feeds, root: str) -> None:
    """Store every typed feed by feed date, the quarantine with raw text, and the feed dates.

    Each feed is read and typed once; the quarantine comes from what was stored.
    """
    for kind in KINDS:
        write_table(typed_feed(feeds, kind), f"{root}/typed/{kind}", ["op_date"])
    spark = feeds.days.sparkSession
    unreadable = _every_kind(spark, root, ["raw_values"]).where("raw_values is not null")
    write_table(unreadable, f"{root}/quarantine", ["op_date"])
    write_table(feed_dates(feeds.days), f"{root}/feed_dates")


def stored_operations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored operation with its kind, first-wins flag and parse check."""
    return _every_kind(spark, root, ["is_first", "parse_ok"])


def _every_kind(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    columns = ["feed_file", "op_date", "pos", "document", *columns]
    parts = [spark.read.parquet(f"{root}/typed/{kind}").select(F.lit(kind).alias("kind"), *columns) for kind in KINDS]
    return reduce(DataFrame.unionByName, parts)


def write_payment_files(payments: DataFrame, root: str) -> None:
    """One payment file per pay date."""
    payments.repartition("pay_date").write.mode("errorifexists").partitionBy("pay_date").csv(root, header=True)
