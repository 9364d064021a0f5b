"""Mix sources to target weights, cutting each source at its exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payloom.llm.frames import keeps_columns

#: Relative weights dealt to the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_EPOCHS = 3
#: Hash ranges that each source is sorted into; a window sorts one range, never a whole source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words for each row (``source``, ``source_size``) of a table of sources.

    Together the targets are as large as all sources. Shares follow the weights, but stop at
    ``max_epochs`` times a source's size; what is above goes to the others by weight. The fixed
    point of that resharing is a common level per unit of weight: with the sources in order of
    the level at which each is full, the first ones are full and the rest share what remains.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("weight", F.element_at(dealt, ((F.row_number().over(names) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
    )
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        ranked.withColumn("level", level)
        .withColumn("shared_level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.col("weight") * F.coalesce("shared_level", F.lit(float("inf")))))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """How many words a mix takes from each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``. Within a
    source, documents stand in the order of a hash of their id and text. Whole epochs are taken
    while the target lasts; the last one stops at the word that meets it, so one document of a
    source may be taken in part. The sum of ``taken`` is the source's target, rounded down.

    Running sums are taken in two steps, over the ranges of a source and inside each range, so a
    source with most of the rows is spread over all tasks. The order depends on the rows alone:
    reruns agree. A null source is a source of its own, last in order; a null or empty text has
    size 0 and gives 0 words; repeated rows count as often as they stand in the table.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key"))
    sized = sized.withColumn("range", F.pmod(F.shiftright("key", 32), F.lit(RANGES)).cast("int"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "range", "before_range", "source_size", "target")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.floor("target") - epochs * F.col("source_size") - F.col("before_range") - F.col("before")
    return (
        placed.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
        .select(
            *(keep or ["doc_id"]), "d.source", "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"),
        )
    )


@keeps_columns
def draw_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """The mix itself: a row for each ``epoch`` (from 1) in which a document is taken.

    All columns of ``docs`` stay. Where a source's budget ends inside a document, ``text`` has the
    words up to there, joined by single spaces. ``epoch_words`` is what the row counts for.
    Documents that the mix takes nothing of are left out; repeated rows become further epochs.
    """
    taken = mix_sources(docs, weights, max_epochs, seed, keep=["key"]).filter("taken > 0")
    taken = taken.groupBy("key").agg(F.sum("taken").alias("taken"), F.first("size").alias("size"))
    drawn = docs.withColumn("key", _key(seed)).join(taken, "key").dropDuplicates(["key"])
    epochs = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    cut = F.array_join(F.slice(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), F.lit(1), words.cast("int")), " ")
    text = F.when(words < F.col("size"), cut).otherwise(F.col("text")).alias("text")
    return epochs.select(*[text if c == "text" else c for c in docs.columns], "epoch", words.alias("epoch_words"))


def mix_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{input_dir}/documents.parquet"))
