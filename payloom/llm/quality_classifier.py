"""Quality of documents by logistic regression on hashed word n-grams, trained on labels.

Training follows the regularised leader: each weight comes from the sum of its past gradients, with
steps that shrink as a feature is seen and a threshold below which a weight is zero. Shards of the
labelled documents train side by side from common sums, and the mean of their changes starts the
next round. Both labels weigh the same in total, however rare one is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import stored
from payloom.llm.words import FACTOR, LOWER, ByteValues, Texts, fold, mix

#: Labelled documents to train on, about, at most; of more, those with the least hashes of their id.
SAMPLE = 40_000
#: Documents that one task trains on in a round, about.
SHARD = 4_096
#: Weights are kept for 2**BITS hashed features; the last one is the constant.
BITS = 18
CONSTANT = (1 << BITS) - 1
#: Changes are summed as whole numbers of this size, so that their order doesn't matter.
STEP = 2.0**-32

#: What a byte is part of: white space, punctuation, digits, or letters (all beyond ASCII too).
KIND = np.array([0 if b in b" \t\n\v\f\r\0" else 2 if 48 <= b < 58 else 3 if b > 127 or chr(b).isalpha() else 1 for b in range(256)], dtype=np.uint8)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and pairs of neighbouring words: first feature of each text, features, counts.

    Runs of letters, digits and punctuation are words of their own. Small and capital letters are
    alike, but a run of capitals is marked. Every text ends with the constant feature.
    """
    found = Texts(texts)
    kind, size = KIND[found.data], len(found.counts)
    cuts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
    cuts = cuts[~np.isin(cuts, found.offsets)]
    starts, ends = np.sort(np.concatenate([found.starts, cuts])), np.sort(np.concatenate([found.ends, cuts]))
    owner = np.searchsorted(found.offsets, starts, side="right") - 1
    capital = (found.data >= 65) & (found.data <= 90)
    shouted = capital[starts] & capital[ends - 1] & (ends - starts > 1)
    words = fold(ByteValues(LOWER[found.data]), starts, ends) + shouted.astype(np.uint64)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(words[pair] * np.uint64(FACTOR) + words[pair + 1])

    keys = np.concatenate([owner, owner[pair]]) << BITS | (np.concatenate([mix(words), pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    ends = np.searchsorted(keys >> BITS, np.arange(size), side="right")
    features = np.insert(keys & CONSTANT, ends, CONSTANT)
    return np.concatenate([[0], ends + np.arange(1, size + 1)]), features, np.insert(counts, ends, 1)


def feature_values(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The logarithms of the counts, scaled to length 1 in each text; the constant feature has 1."""
    values, constant = np.log1p(counts), first[1:] - 1
    values[constant] = 0
    lengths = np.sqrt(np.add.reduceat(values**2, first[:-1])) if len(constant) else values
    values /= np.repeat(np.where(lengths > 0, lengths, 1), np.diff(first))
    values[constant] = 1
    return values


@dataclass
class Leader:
    """Sums of gradients and of their squares for each feature, and the weights that follow."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.1
    sums: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))
    squares: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITS))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        return -np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0) * self.alpha / (self.beta + np.sqrt(self.squares[at]))

    def learn(self, features: np.ndarray, values: np.ndarray, label: float, importance: float) -> None:
        weights, squares = self.weights(features), self.squares[features]
        gradient = importance * (_logistic(weights @ values) - label) * values
        grown = squares + gradient**2
        self.sums[features] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.alpha * weights
        self.squares[features] = grown


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rounds: int = 2, passes: int = 3, sample: int = SAMPLE) -> np.ndarray:
    """Weights that tell texts with a positive ``label`` from those with 0.

    ``labels`` has ``doc_id`` and the label of some ``docs``. In each round a shard is learnt from
    ``passes`` times before the changes of all shards are averaged. Null labels and texts are left out,
    and equal texts count once, as positive if any of them is. Without any rows all weights are 0,
    so every text scores a half.
    """
    spark = docs.sparkSession
    labels = labels.filter(F.col(label).isNotNull()).select("doc_id", (F.col(label) > 0).cast("double").alias("label"))
    total = labels.count()
    if total > sample:  # hashes are even, so this share of their range holds about as many rows
        labels = labels.filter(F.xxhash64("doc_id") < F.lit(int(-(2**63) + 2**64 * sample / total)))
    rows = docs.select("doc_id", "text").filter("text is not null").join(stored(labels), "doc_id")
    rows = rows.select("text", "label", F.xxhash64("text").alias("place"), F.monotonically_increasing_id().alias("row"))

    def features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        first, found, counts = (pa.array(x, pa.int32()) for x in hashed_ngrams(batch["text"]))
        return {"features": pa.ListArray.from_arrays(first, found), "counts": pa.ListArray.from_arrays(first, counts)}

    shards = max(1, round(min(total, sample) / SHARD))
    rows = stored(add_columns(rows, features, "features array<int>, counts array<int>", ["place", "label", "row"]))
    once = stored(rows.groupBy("place").agg(F.max(F.struct("label", "row")).alias("r")).select("r.row"))  # about as many as the sample, at most
    rows = rows.join(F.broadcast(once), "row").withColumn("shard", F.pmod("place", F.lit(shards)))

    good, size = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    importance = [size / 2 / max(size - good, 1), size / 2 / max(good, 1)]
    leader = Leader()
    for _ in range(rounds):
        shipped = spark.sparkContext.broadcast(leader)

        def learn(shard: pa.Table) -> pa.Table:
            start = shipped.value
            own = replace(start, sums=start.sums.copy(), squares=start.squares.copy())
            shard = shard.sort_by("place")
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(shard["features"]).to_numpy())])
            features = pc.list_flatten(shard["features"]).to_numpy()
            values = feature_values(first, pc.list_flatten(shard["counts"]).to_numpy())
            rows = list(zip(first, first[1:], shard["label"].to_pylist()))
            for begin, end, label in rows * passes:
                own.learn(features[begin:end], values[begin:end], label, importance[int(label)])
            sums, squares = np.rint((own.sums - start.sums) / STEP), np.rint((own.squares - start.squares) / STEP)
            at = np.flatnonzero((sums != 0) | (squares != 0))
            return pa.table({"feature": at, "sums": sums[at].astype(np.int64), "squares": squares[at].astype(np.int64)})

        changes = rows.groupBy("shard").applyInArrow(learn, "feature long, sums long, squares long")
        changes = changes.groupBy("feature").agg(F.sum("sums").alias("sums"), F.sum("squares").alias("squares"), F.count("*").alias("shards")).toArrow()  # a row for each weight at most
        at, step = changes["feature"].to_numpy(), STEP / changes["shards"].to_numpy()
        leader.sums[at] += changes["sums"].to_numpy() * step
        leader.squares[at] += changes["squares"].to_numpy() * step
        shipped.unpersist()
    return leader.weights()


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, from 0 to 1; it replaces a column of that name.

    Null and empty texts hold nothing but the constant, so they score as an average text does.
    """
    keep = keep or docs.columns
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        first, features, counts = hashed_ngrams(batch["text"])
        return {"score": pa.array(_logistic(np.add.reduceat(shipped.value[features] * feature_values(first, counts), first[:-1])))}

    return add_columns(docs.select(*dict.fromkeys([*keep, "text"])), run, "score double", keep)


def classify_quality(spark: SparkSession, input_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, by weights trained on four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~held_out)
    scored = score_quality(docs, train(docs, labels), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
