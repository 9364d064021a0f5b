"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small(df: DataFrame) -> DataFrame:
    """Mark a side of a join as small enough to broadcast.

    Used only for frames whose size is bounded by construction, never by the
    data volume: the catalog lists (a fixed document) and the pay calendar
    (one row per feed Thursday, about 52 a year). For all other frames see
    :func:`large`.
    """
    return F.broadcast(df)


def large(df: DataFrame) -> DataFrame:
    """Mark a frame that grows with the data: joins with it shuffle both sides.

    Spark estimates a frame by its compressed files and doesn't count the rows that a sequence
    explodes into. Millions of weekly sheets would therefore pass for a few megabytes and be
    broadcast through the driver. A side marked :func:`small` is still broadcast.
    """
    return df.hint("merge")


def keep_first(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` columns.

    ``min(struct(order..., payload...))`` is a decomposable aggregate, so Spark
    combines it map-side before the shuffle. A key holding a large share of all
    rows (a shared badge punching all day) is reduced to one row per map task
    instead of landing whole in one reducer, which a ``row_number`` window
    partitioned by the key would do.
    """
    fields = [c for c in order + payload if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
