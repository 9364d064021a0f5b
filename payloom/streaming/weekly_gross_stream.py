"""Weekly gross pay and hours per employee over a stream of earnings lines.

A stateful aggregation holds one running total per employee and pay week, so a
micro-batch costs what its own lines cost. The state has no watermark: a line that
arrives weeks late still counts. Each batch stores the totals that it changed under
its batch id, and a batch replayed after a restart starts from the state before it
and replaces what it stored, so nothing counts twice. The result is the newest
total of every employee and week.

State is kept by Spark's state store; for many employees set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk instead of in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.dates import week_start_of
from payloom.functions.money import money_sum
from payloom.sinks.store import VersionedTable

LINE_SCHEMA = (
    "employee_id string, op_date date, week_start date, movement_type int, hours int, amount decimal(19,4)"
)


def weekly_totals(lines: DataFrame) -> DataFrame:
    """Gross and hours by category per employee and Friday-to-Thursday week."""

    def hours(movement: int):
        return F.sum(F.when(F.col("movement_type") == movement, F.col("hours")).otherwise(0)).cast("bigint")

    return lines.groupBy("employee_id", week_start_of(F.col("op_date")).alias("week_start")).agg(
        money_sum(F.col("amount")).alias("gross"),
        hours(1).alias("ordinary_hours"),
        hours(2).alias("overtime_hours"),
        hours(3).alias("double_hours"),
    ).select(
        "employee_id",
        "week_start",
        "gross",
        "ordinary_hours",
        "overtime_hours",
        "double_hours",
    )


class WeeklyGrossStream:
    def __init__(self, spark: SparkSession, lines_dir: str, root: str):
        self.spark = spark
        self.lines_dir = lines_dir
        self.root = root.rstrip("/")
        self.totals = VersionedTable(spark, f"{self.root}/totals", "batch")

    def store_changed(self, totals: DataFrame, batch_id: int) -> None:
        version = f"b{batch_id:012d}"
        self.totals.write(totals.withColumn("batch", F.lit(version)), version, [version])

    def run(self, files_per_batch: int = 1, stop_after_batches: int | None = None) -> None:
        lines = self.spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(self.lines_dir)
        query = (
            weekly_totals(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_changed)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        if stop_after_batches is None:
            query.awaitTermination()
            return
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
            query.awaitTermination(0.5)
        query.stop()

    def weekly_gross(self) -> DataFrame:
        totals = self.totals.read()
        if totals is None:
            return self.spark.createDataFrame(
                [],
                "employee_id string, week_start date, gross decimal(19,4), ordinary_hours bigint, "
                "overtime_hours bigint, double_hours bigint",
            )
        values = ["gross", "ordinary_hours", "overtime_hours", "double_hours"]
        newest = totals.groupBy("employee_id", "week_start").agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        return newest.select("employee_id", "week_start", "newest.*")
