"""The dated operation feed: six kinds of operations plus the list of feed days.

Each feed arrives as flattened rows ``(feed_file, op_date, pos, document,
...raw attribute text)``. A file may be delivered twice, so rows equal in
``(feed_file, op_date, pos)`` are one operation. Within a feed day only the
first operation of a kind per document counts (lowest ``(feed_file, pos)``);
later ones of that day are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payloom.functions.dates import is_blank, is_thursday, parse_date, parse_decimal, parse_timestamp
from payloom.functions.frames import keep_first, large
from payloom.rules import KINDS

# Table holding each operation kind.
FEED_TABLE = {
    "hire": "hire_ops",
    "termination": "termination_ops",
    "enrol": "enrol_ops",
    "unenrol": "unenrol_ops",
    "shift": "shift_ops",
    "punch": "punch_ops",
}

# Raw attribute columns of each kind, after the common columns.
FEED_ATTRIBUTES = {
    "hire": ["name", "position", "bank_account", "hire_date", "username", "password_digest"],
    "termination": [],
    "enrol": ["deduction_name", "fixed_amount"],
    "unenrol": ["deduction_name"],
    "shift": ["shift_name", "week_start"],
    "punch": ["clock_in", "clock_out"],
}

OP_KEY = ["feed_file", "op_date", "pos"]
COMMON = ["feed_file", "op_date", "pos", "document"]


@dataclass
class Feeds:
    """The feed-day list and the six operation feeds, as raw DataFrames."""

    days: DataFrame
    ops: dict[str, DataFrame]

    def restrict(self, condition_on_op_date) -> "Feeds":
        """The same feeds limited to op dates meeting a condition."""
        return Feeds(
            self.days.where(condition_on_op_date(F.col("op_date"))),
            {k: v.where(condition_on_op_date(F.col("op_date"))) for k, v in self.ops.items()},
        )


def read_feeds(spark: SparkSession, input_dir: str) -> Feeds:
    days = spark.read.parquet(f"{input_dir}/feed_days.parquet")
    ops = {kind: spark.read.parquet(f"{input_dir}/{FEED_TABLE[kind]}.parquet") for kind in KINDS}
    return Feeds(days, ops)


def parse_ok(kind: str) -> Column:
    """Whether the values a kind needs are readable."""
    if kind == "punch":
        return parse_timestamp(F.col("clock_in")).isNotNull() & parse_timestamp(F.col("clock_out")).isNotNull()
    if kind == "shift":
        return parse_date(F.col("week_start")).isNotNull()
    if kind == "hire":
        return is_blank(F.col("hire_date")) | parse_date(F.col("hire_date")).isNotNull()
    if kind == "enrol":
        return is_blank(F.col("fixed_amount")) | parse_decimal(F.col("fixed_amount")).isNotNull()
    return F.lit(True)


def distinct_operations(feed: DataFrame) -> DataFrame:
    """One row per operation; repeated deliveries of a row count once."""
    return large(feed.dropDuplicates(OP_KEY))


def first_operations(feed: DataFrame, kind: str) -> DataFrame:
    """The surviving operation per (op_date, document): lowest (feed_file, pos).

    Null documents give no survivor. Computed as a map-side-combined minimum so
    a document with a large share of all rows does not skew a reducer. The
    document comes first in the key, as rows are sorted by it: few rows share
    one, while a feed date is shared by most of its neighbours.
    """
    return large(
        keep_first(
            feed.where(F.col("document").isNotNull()),
            ["document", "op_date"],
            ["feed_file", "pos"],
            FEED_ATTRIBUTES[kind],
        )
    )


def flag_first(distinct_ops: DataFrame, survivors: DataFrame) -> DataFrame:
    """Add ``is_first`` to every distinct operation of one kind."""
    marks = survivors.select(*OP_KEY, F.lit(True).alias("_survives"))
    return distinct_ops.join(marks, OP_KEY, "left").withColumn(
        "is_first", F.coalesce(F.col("_survives"), F.lit(False)) & F.col("document").isNotNull()
    ).drop("_survives")


def feed_dates(days: DataFrame) -> DataFrame:
    """Distinct feed dates, including days with no operations."""
    return days.select("op_date").where(F.col("op_date").isNotNull()).distinct()


def operation_dates(days: DataFrame) -> DataFrame:
    return feed_dates(days).withColumn("is_close_day", is_thursday(F.col("op_date")))


def ingest_operations(feeds: Feeds) -> DataFrame:
    """Every distinct operation with its kind, first-wins flag and parse check."""
    parts = []
    for kind in KINDS:
        distinct = distinct_operations(feeds.ops[kind])
        flagged = flag_first(distinct, first_operations(feeds.ops[kind], kind))
        parts.append(
            flagged.select(
                F.lit(kind).alias("kind"),
                "feed_file",
                "op_date",
                "pos",
                "document",
                "is_first",
                parse_ok(kind).alias("parse_ok"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def raw_values(kind: str) -> Column:
    """The attributes of an operation as delivered, as JSON."""
    attributes = FEED_ATTRIBUTES[kind]
    return F.to_json(F.struct(*attributes), {"ignoreNullFields": "false"}) if attributes else F.lit("{}")


def quarantined_operations(feeds: Feeds) -> DataFrame:
    """Distinct operations whose needed values do not parse, with their raw text as JSON.

    Only unreadable rows, which are few, are compared to drop repeated deliveries.
    """
    parts = []
    for kind in KINDS:
        parts.append(
            distinct_operations(feeds.ops[kind].where(~parse_ok(kind)))
            .select(F.lit(kind).alias("kind"), "feed_file", "op_date", "pos", "document", raw_values(kind).alias("raw_values"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# One wide row layout holding any feed row, used for day files that carry
# every kind of operation of a feed day (``kind`` is "day" for a day element).
LANDING_COLUMNS = ["kind", "feed_file", "op_date", "pos", "day_pos", "document"] + sorted(
    {c for attrs in FEED_ATTRIBUTES.values() for c in attrs}
)


def landing_schema() -> T.StructType:
    types = {"op_date": T.DateType(), "pos": T.IntegerType(), "day_pos": T.IntegerType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in LANDING_COLUMNS])


def to_landing_rows(feeds: Feeds) -> DataFrame:
    """The feeds as wide landing rows (the inverse of :func:`from_landing_rows`)."""
    null = {c: F.lit(None).cast(t.dataType) for c, t in ((f.name, f) for f in landing_schema().fields)}
    day = feeds.days.select(
        *[
            F.lit("day").alias(c) if c == "kind" else (F.col(c) if c in ("feed_file", "op_date", "day_pos") else null[c].alias(c))
            for c in LANDING_COLUMNS
        ]
    )
    out = day
    for kind in KINDS:
        cols = set(COMMON + FEED_ATTRIBUTES[kind])
        out = out.unionByName(
            feeds.ops[kind].select(
                *[F.lit(kind).alias(c) if c == "kind" else (F.col(c) if c in cols else null[c].alias(c)) for c in LANDING_COLUMNS]
            )
        )
    return out


def from_landing_rows(rows: DataFrame) -> Feeds:
    """Split wide landing rows back into the feed-day list and the six feeds."""
    days = rows.where(F.col("kind") == "day").select("feed_file", "op_date", "day_pos")
    ops = {
        kind: rows.where(F.col("kind") == kind).select(*COMMON, *FEED_ATTRIBUTES[kind])
        for kind in KINDS
    }
    return Feeds(days, ops)
