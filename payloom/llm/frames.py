"""Run a vectorised function over the texts of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.llm.words import slices

#: Columns that operators on documents read.
USED = ("doc_id", "text", "source")
#: The struct that holds a caller's other columns while an operator works.
CARRIED = "carried columns"


def add_columns(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus those that ``function`` makes from each bounded slice of rows.

    A made column replaces a kept one of the same name.
    """
    new = StructType.fromDDL(added)
    schema = StructType([df.schema[c] for c in keep if c not in new.names] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            made = function(batch)
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in schema.names], names=schema.names)

    return df.mapInArrow(run, schema)


def keeping_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], replace: bool = False) -> DataFrame:
    """What ``operator`` makes of ``docs``, with all columns of ``docs``, whatever their names.

    The operator sees the columns that it reads and one struct with all others, so its working
    columns clash with none of them. If it adds a column that ``docs`` has too, the one of
    ``docs`` stays, or with ``replace`` the added one.
    """
    others = [c for c in docs.columns if c not in USED]
    fields = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)]
    packed = docs.select(*[c for c in docs.columns if c in USED], F.struct(F.lit(True).alias("row"), *fields).alias(CARRIED))
    found = operator(packed)
    if CARRIED not in found.columns:
        return found
    added = {c.lower(): c for c in found.columns if c not in packed.columns}
    given = {c.lower() for c in docs.columns}
    own = [F.col(c) if c in USED else F.col(f"`{CARRIED}`.c{others.index(c)}").alias(c) for c in docs.columns if not (replace and c.lower() in added)]
    return found.select(*own, *[c for low, c in added.items() if replace or low not in given])


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on documents take tables with columns of any name; those it adds replace others."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        return keeping_columns(docs, lambda packed: operator(packed, *args, **kwargs), replace=True)

    return run
