"""Join documents whose sets of five-word shingles have a high Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import keeps_columns
from payloom.llm.groups import connected, found_here, maybe_seen, seen_bits, signatures, similar_groups, whole_groups
from payloom.llm.shared import stored
from payloom.llm.words import ALPHANUMERIC, Texts, fold, mix, slices

SHINGLE, THRESHOLD = 5, 0.8
#: Prefix trees of the forest, values of their full labels, and the recall to reach at THRESHOLD.
TREES, DEPTH, RECALL = 20, 8, 0.999
#: Shingles of a group that are counted at once.
COLUMNS = 4096


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Shorten matched prefixes from the full label until enough pairs share one in some tree."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the first of each text. A shorter text is one shingle."""
    words, n = texts.hashes(), texts.counts
    amount = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(amount)])
    starts = np.arange(first[-1]) - np.repeat(first[:-1] - texts.first[:-1], amount)
    return fold(words, starts, np.minimum(starts + SHINGLE, np.repeat(texts.first[1:], amount))), first


def _content(texts: Texts) -> np.ndarray:
    return fold(texts.hashes(), texts.first[:-1], texts.first[1:]).view(np.int64)


def _labels(hashes: np.ndarray, first: np.ndarray, values: int) -> np.ndarray:
    """For each text that has shingles, the low 16 bits of its least hash under each function."""
    full = np.flatnonzero(np.diff(first))
    factors = mix(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(full), values), dtype="<u2")
    for k, factor in enumerate(factors):
        least[:, k] = mix(np.minimum.reduceat(hashes * factor, first[full])).astype("<u2")
    return least


def sign_documents(docs: DataFrame, depth: int) -> DataFrame:
    """``doc_id``, ``row``, ``item`` (a hash of all words) and ``signature`` (the forest's labels)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch["text"], ALPHANUMERIC, lower=True)
            labels = iter(map(bytes, _labels(*_shingles(texts), TREES * depth)))
            marks = pa.array([next(labels) if n else None for n in texts.counts.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(_content(texts)), marks], names=["doc_id", "row", "item", "signature"])

    return docs.select(F.col("doc_id").cast("long"), _row().alias("row"), "text").mapInArrow(run, "doc_id long, row long, item long, signature binary")


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _alike(one: np.ndarray, two: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the labels agree often enough: four standard errors below the threshold still do."""
    same = (one.view("<u2") == two.view("<u2")).mean(axis=1)
    return same >= threshold - 4 * np.sqrt(threshold * (1 - threshold) / (one.shape[1] / 2))


def _overlaps(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct shingles that each two of n texts share."""
    pairs = np.unique(np.stack([hashes, owner.astype(np.uint64)]), axis=1)
    _, column, counts = np.unique(pairs[0], return_inverse=True, return_counts=True)
    owner, sizes = pairs[1].astype(np.int64), np.zeros((n, n), dtype=np.float32)
    sizes[np.arange(n), np.arange(n)] = np.bincount(owner, counts[column] == 1, minlength=n)
    common = counts[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    for i in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        low, high = np.searchsorted(column, [i, i + COLUMNS])
        held = np.zeros((n, COLUMNS), dtype=np.float32)
        held[owner[low:high], column[low:high] - i] = 1
        sizes += held @ held.T
    return sizes


def _roots(linked: np.ndarray) -> np.ndarray:
    """The least position that each position is connected to."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def verify(groups: DataFrame, texts: DataFrame, depth: int, threshold: float = THRESHOLD) -> DataFrame:
    """Exact links inside each group: ``item``, ``root`` and ``links`` (documents linked here)."""
    keys = ["key", "block", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            hashes, first = _shingles(Texts(pa.concat_arrays(table["text"].chunks), ALPHANUMERIC, lower=True))
            marks, copies = signatures(table["signature"]), table["copies"].to_numpy()
            band, mine, item = (table[c].to_numpy() for c in ("band", "mine", "item"))
            places = np.stack([table[k].to_numpy() for k in keys])
            edges = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
            for i, j in zip(edges, np.append(edges[1:], table.num_rows), strict=True):
                n, part = j - i, slice(first[i], first[j])
                shared = _overlaps(hashes[part], np.repeat(np.arange(n), np.diff(first[i : j + 1])), n)
                total = shared.diagonal()
                close = shared >= threshold * (total[:, None] + total[None, :] - shared) - 1e-4
                close &= item[i:j, None] != item[None, i:j]
                if places[1, i] != places[2, i]:
                    close &= mine[i:j, None] != mine[None, i:j]
                a, b = np.nonzero(close)
                here = found_here(marks, i + a, i + b, band, 2 * depth)
                links = np.bincount(a[here], copies[i + b[here]], minlength=n).astype(np.int64)
                root = item[i:j][_roots(close)]
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(item[i:j][some]), pa.array(root[some]), pa.array(links[some])], names=["item", "root", "links"])

    rows = groups.join(texts, "item").repartition(*keys).sortWithinPartitions(*keys, "item")
    return rows.select("key", "block", "other", "band", "mine", "item", "signature", "copies", "text").mapInArrow(run, "item long, root long, links long")


def join_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of near duplicates of each document, and how many others it is linked to.

    Returns ``doc_id``, ``class_id`` (the least id of the class) and ``n_links``: documents whose
    sets of five-word shingles have a Jaccard similarity of ``threshold`` or more with its own.
    Classes are connected by such links. Words are letters and digits in lower case.

    Documents with the same words are one text from the start, with a count. Each text gets a label
    in every tree of a forest: the least hashes of its shingles under some functions. Sorting by
    label brings texts with a common prefix together. The prefix is as long as the wanted recall
    allows. Pairs that meet are compared exactly, on whole texts, each pair in one tree only.

    A text under five words is one shingle. Null and empty texts have none, and stand alone with
    their own id as class. Rows without an id are linked and counted like others; a class of only
    such rows has no id. Repeated rows are copies of each other.
    """
    return _classes(docs, threshold).select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links")


@keeps_columns
def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of one document of each class: the one with the least id, those without last.

    Texts without words stand alone and stay, once for each id.
    """
    kept = _classes(docs, threshold).filter(F.col("row") == F.col("first.row")).select("row").distinct()
    return docs.withColumn("row", _row()).join(kept, "row").dropDuplicates(["row"]).select(docs.columns)


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """``doc_id``, ``row``, ``n_links`` and the ``first`` document of the class, for every row."""
    depth = prefix_length(threshold)
    signed = stored(sign_documents(docs, depth))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    texts = signed.filter("signature is not null").groupBy("item").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    groups = stored(similar_groups(texts.select("item", "signature"), TREES, 2 * depth, lambda a, b: _alike(a, b, threshold)))
    wanted = groups.select("item").distinct()
    bits = docs.sparkSession.sparkContext.broadcast(seen_bits(wanted))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            content = _content(Texts(batch["text"], ALPHANUMERIC, lower=True))
            _, first = np.unique(content, return_index=True)
            rows = pa.array(np.sort(first[maybe_seen(bits.value, content[first])]))
            yield pa.RecordBatch.from_arrays([pa.array(content).take(rows), batch["text"].take(rows)], names=["item", "text"])

    found = docs.select("text").mapInArrow(fetch, "item long, text string").groupBy("item").agg(F.first("text").alias("text"))
    links = stored(verify(groups, found.join(texts.select("item", "copies"), "item"), depth, threshold))
    classes = connected(links)
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    known = (
        texts.select("item", "first", "copies").join(classes, "item", "left").join(counts, "item", "left")
        .select("item", "first", F.coalesce("root", "item").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    ids = known.groupBy("root").agg(F.min("first").alias("first"))
    known = known.drop("first").join(ids, "root").select("item", "first", "n_links")
    single = signed.filter("signature is null").select("doc_id", "row", place.alias("first"), F.lit(0).cast("long").alias("n_links"))
    return signed.filter("signature is not null").join(known, "item").select("doc_id", "row", "first", "n_links").unionByName(single)


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return join_near_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"))
