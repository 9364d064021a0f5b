"""Tables written to the folder that driver and executors share."""

from __future__ import annotations

import uuid
from math import isqrt

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``, or below the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table once and read it back.

    This cuts the lineage, so a lost executor doesn't repeat the work, and Spark then knows the
    table's true size when it chooses a join.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total UTF-8 bytes of a text column, to size groups by."""
    return df.selectExpr(f"coalesce(sum(octet_length({column})), 0) AS n").first()["n"]


def group_count(df: DataFrame, total_bytes: int, group_bytes: int = 8 << 20, message_bytes: int = 4 << 10) -> int:
    """How many hash groups keep each group near ``group_bytes`` and all tasks busy.

    Groups that all write to each other send as many messages as the square of their number. It
    stays below one for each ``message_bytes``, so messages grow no faster than the data; beyond
    about 16 GB, groups grow with its square root instead.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(max(2 * tasks, -(-total_bytes // group_bytes)), isqrt(total_bytes // message_bytes)))
