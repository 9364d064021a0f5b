"""The payroll catalog: one document holding eight small lists.

The catalog is read from a one-row table with one array-of-struct column per
list. It does not grow with the data, so its lists are broadcast wherever they
are joined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.frames import keep_first, small
from payloom.functions.text import name_key

CATALOG_LISTS = (
    "positions",
    "shift_types",
    "holidays",
    "event_types",
    "movement_types",
    "deduction_types",
    "accounts",
    "error_codes",
)


def read_catalog(spark: SparkSession, path: str) -> "Catalog":
    return Catalog(spark.read.parquet(path))


class Catalog:
    """Typed views over the lists of one catalog document."""

    def __init__(self, document: DataFrame):
        self.document = document

    def entries(self, list_name: str) -> DataFrame:
        """One row per non-null element of a list; null lists give no rows."""
        return (
            self.document.select(F.explode(F.col(list_name)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("e.*")
        )

    @cached_property
    def positions(self) -> DataFrame:
        return self.entries("positions")

    @cached_property
    def shift_types(self) -> DataFrame:
        return self.entries("shift_types")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.entries("holidays")

    @cached_property
    def event_types(self) -> DataFrame:
        return self.entries("event_types")

    @cached_property
    def movement_types(self) -> DataFrame:
        return self.entries("movement_types")

    @cached_property
    def deduction_types(self) -> DataFrame:
        return self.entries("deduction_types")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.entries("accounts")

    @cached_property
    def error_codes(self) -> DataFrame:
        return self.entries("error_codes")

    # Lookups by normalised name (case and trailing spaces ignored).

    @cached_property
    def position_by_key(self) -> DataFrame:
        """name_key -> catalog position name (``catalog_position``) and hourly rate."""
        keyed = self.positions.withColumn("position_key", name_key(F.col("name")))
        return small(
            keep_first(keyed.where(F.col("position_key").isNotNull()), ["position_key"], ["name", "hourly_rate"], [])
            .withColumnRenamed("name", "catalog_position")
        )

    @cached_property
    def shift_by_key(self) -> DataFrame:
        """name_key -> shift type with the lowest id of that name."""
        keyed = self.shift_types.withColumn("shift_key", name_key(F.col("name")))
        return small(
            keep_first(
                keyed.where(F.col("shift_key").isNotNull()),
                ["shift_key"],
                ["id"],
                ["name", "start_minute", "end_minute"],
            ).select(
                "shift_key",
                F.col("id").alias("shift_type_id"),
                F.col("name").alias("catalog_shift_name"),
                "start_minute",
                "end_minute",
            )
        )

    @cached_property
    def resolved_deduction_types(self) -> DataFrame:
        """Deduction types with the id of the movement type they post to.

        The movement is the one whose name equals ``movement_name`` ignoring
        case and trailing spaces, the lowest id if several; null when none.
        """
        movements = keep_first(
            self.movement_types.withColumn("movement_key", name_key(F.col("name"))).where(
                F.col("movement_key").isNotNull()
            ),
            ["movement_key"],
            ["id"],
            [],
        ).withColumnRenamed("id", "movement_id")
        types = self.deduction_types.withColumn("movement_key", name_key(F.col("movement_name")))
        return types.join(small(movements), "movement_key", "left").select(
            F.col("id").alias("deduction_type_id"),
            "name",
            "is_mandatory",
            "is_percent",
            "rate",
            "movement_id",
        )

    @cached_property
    def deduction_by_key(self) -> DataFrame:
        """name_key -> deduction type with the lowest id of that name."""
        keyed = self.resolved_deduction_types.withColumn("deduction_key", name_key(F.col("name")))
        return small(
            keep_first(
                keyed.where(F.col("deduction_key").isNotNull()),
                ["deduction_key"],
                ["deduction_type_id"],
                ["name", "is_mandatory", "is_percent", "rate", "movement_id"],
            ).withColumnRenamed("name", "catalog_deduction_name")
        )

    @cached_property
    def holiday_dates(self) -> DataFrame:
        return small(
            self.holidays.where(F.col("holiday_date").isNotNull())
            .select("holiday_date")
            .distinct()
        )


def load_catalog_rows(catalog: Catalog) -> DataFrame:
    """All eight catalog lists as one key/name listing.

    ``entry_key`` is the element's id as text (the code for error codes, the
    name for positions, the username for accounts); ``movement_id`` is set for
    deduction types only.
    """
    null_int = F.lit(None).cast("int")
    parts = [
        catalog.positions.select(F.lit("positions").alias("catalog"), F.col("name").alias("entry_key"), "name", null_int.alias("movement_id")),
        catalog.shift_types.select(F.lit("shift_types").alias("catalog"), F.col("id").cast("string").alias("entry_key"), "name", null_int.alias("movement_id")),
        catalog.holidays.select(F.lit("holidays").alias("catalog"), F.col("id").cast("string").alias("entry_key"), "name", null_int.alias("movement_id")),
        catalog.event_types.select(F.lit("event_types").alias("catalog"), F.col("id").cast("string").alias("entry_key"), "name", null_int.alias("movement_id")),
        catalog.movement_types.select(F.lit("movement_types").alias("catalog"), F.col("id").cast("string").alias("entry_key"), "name", null_int.alias("movement_id")),
        catalog.resolved_deduction_types.select(F.lit("deduction_types").alias("catalog"), F.col("deduction_type_id").cast("string").alias("entry_key"), "name", "movement_id"),
        catalog.accounts.select(F.lit("accounts").alias("catalog"), F.col("username").alias("entry_key"), F.col("username").alias("name"), null_int.alias("movement_id")),
        catalog.error_codes.select(F.lit("error_codes").alias("catalog"), F.col("code").cast("string").alias("entry_key"), F.col("description").alias("name"), null_int.alias("movement_id")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
