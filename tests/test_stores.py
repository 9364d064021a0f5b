"""Stored outputs: versioned tables replace partitions without deleting files."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from payloom.sinks.store import VersionedTable, new_run_dir


def test_versioned_table_replaces_partitions(spark):
    root = new_run_dir(spark, "versioned-test")
    table = VersionedTable(spark, root, "day")
    first = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2)], "day string, v int")
    table.write(first, "b000000000001")
    second = spark.createDataFrame([("2026-01-02", 20)], "day string, v int")
    table.write(second, "b000000000002", ["2026-01-02", "2026-01-03"])
    def rows(df):
        # Partition values come back typed (dates here); compare them as text.
        return sorted((str(r["day"]), r["v"]) for r in df.collect())

    assert rows(table.read()) == [("2026-01-01", 1), ("2026-01-02", 20)]
    as_of_first = rows(table.read(versions=["b000000000001"]))
    assert as_of_first == [("2026-01-01", 1), ("2026-01-02", 2)]
    # A retried version supersedes its earlier attempt instead of adding to it.
    table.write(second, "b000000000002", ["2026-01-02"])
    assert table.read().where(F.col("day").cast("string") == "2026-01-02").count() == 1
