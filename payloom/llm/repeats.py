"""Remove passages that already stand in an earlier document, by fixed-block anchors.

Texts are dealt into shards, and shards ask buckets of hashes about their windows. A question is
a sorted list of distinct hashes without document or position, and an answer has one bit for each,
so little more than the hashes themselves is shuffled, and a passage that fills a third of all
documents costs one hash per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.shared import group_count, text_bytes
from payloom.llm.words import Texts, covered, fold, mix, per_text

#: Words of the shortest passage that counts as repeated.
WINDOW = 13
#: Words of an anchor. Any WINDOW consecutive words hold one whole block of this size.
BLOCK = (WINDOW + 1) // 2

QUESTION = "bucket int, shard int, hashes binary, flags binary, docs binary, counts binary"
ANSWER = "shard int, bucket int, kind string, bits binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class Shard:
    """The texts of one shard in the order of their ids, and what it asks about them."""

    def __init__(self, table: pa.Table, buckets: int):
        table = table.sort_by("doc_id")
        ids = table["doc_id"]
        self.ids = ids.fill_null(0).to_numpy()
        self.known = ids.is_valid().to_numpy()
        texts = table["text"].combine_chunks()
        self.texts = Texts(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks))
        self.words, self.owner, self.buckets = self.texts.hashes(), self.texts.owners(), buckets

    def _starts(self, width: int) -> np.ndarray:
        starts = self.texts.windows(width)
        return starts[self.known[self.owner[starts]]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every rolling window of BLOCK words as bucket and 24-bit hash, ascending; its start."""
        starts = self._starts(BLOCK)
        hashes = fold(self.words, starts, starts + BLOCK)
        keys = (hashes % np.uint64(self.buckets)) << np.uint64(24) | hashes >> np.uint64(40)
        order = np.argsort(keys, kind="stable")
        return keys[order], starts[order], np.flatnonzero(np.diff(keys[order], prepend=np.uint64(1 << 63)) != 0)

    def ask_anchors(self, shard: int) -> Iterator[dict]:
        """Each distinct hash, whether a fixed block has it and whether several documents do."""
        keys, starts, first = self.anchors()
        if not len(keys):
            return
        owner = self.owner[starts]
        block = (starts - self.texts.first[owner]) % BLOCK == 0
        ids = self.ids[owner]
        several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        flags = np.logical_or.reduceat(block, first) + 2 * several.astype(np.uint8)
        distinct = keys[first]
        for bucket, part in _by_bucket(distinct >> np.uint64(24)):
            hashes = distinct[part].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            yield {"bucket": bucket, "shard": shard, "hashes": hashes.tobytes(), "flags": flags[part].astype(np.uint8).tobytes()}

    def passages(self, anchors: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows of WINDOW words around answered anchors: bucket, hash and start, ascending.

        A window can repeat only if each BLOCK words in it do somewhere, and one of them is a
        fixed block there. All windows that hold a hit are taken, so hits grow to both sides.
        """
        keys, starts, first = self.anchors()
        hit = np.repeat(_bits(anchors, keys[first] >> np.uint64(24)), np.diff(np.append(first, len(keys))))
        marks = np.concatenate([[0], np.cumsum(np.bincount(starts[hit], minlength=len(self.words)))])
        starts = self._starts(WINDOW)
        starts = starts[marks[starts + WINDOW - BLOCK + 1] > marks[starts]]
        hashes = fold(self.words, starts, starts + WINDOW)
        buckets = mix(fold(self.words, starts, starts + WINDOW - 1) ^ self.words[starts + WINDOW - 1]) % np.uint64(self.buckets)
        order = np.lexsort([starts, hashes, buckets])
        buckets, hashes, starts = buckets[order], hashes[order], starts[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(hashes) != 0) | (np.diff(buckets) != 0)
        return buckets, hashes, starts, np.flatnonzero(new)

    def ask_passages(self, shard: int, anchors: dict[int, bytes]) -> Iterator[dict]:
        """Each distinct passage with the least id of a document that holds it."""
        buckets, hashes, starts, first = self.passages(anchors)
        for bucket, part in _by_bucket(buckets[first]):
            rows = first[part]
            owner = self.owner[starts[rows]]
            docs, back = np.unique(owner, return_inverse=True)
            order = np.argsort(back, kind="stable")
            yield {
                "bucket": bucket, "shard": shard, "hashes": hashes[rows][order].tobytes(),
                "docs": np.diff(self.ids[docs], prepend=0).tobytes(), "counts": np.bincount(back).astype("<u4").tobytes(),
            }

    def repeated(self, anchors: dict[int, bytes], passages: dict[int, bytes]) -> np.ndarray:
        """Words covered by passages that start in a document with a smaller id."""
        buckets, hashes, starts, first = self.passages(anchors)
        earlier = np.zeros(len(first), dtype=bool)
        for bucket, part in _by_bucket(buckets[first]):
            _, back = np.unique(self.owner[starts[first[part]]], return_inverse=True)
            earlier[part][np.argsort(back, kind="stable")] = np.unpackbits(np.frombuffer(passages[bucket], np.uint8), count=len(back)).astype(bool)
        ids = self.ids[self.owner[starts]]
        sizes = np.diff(np.append(first, len(starts)))
        gone = np.repeat(earlier, sizes) | (ids > np.repeat(ids[first], sizes))
        return covered(len(self.words), starts[gone], WINDOW)


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.append(np.flatnonzero(np.diff(buckets, prepend=np.uint64(1 << 63)) != 0), len(buckets))
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield int(buckets[i]), slice(i, j)


def _bits(answers: dict[int, bytes], buckets: np.ndarray) -> np.ndarray:
    out = np.zeros(len(buckets), dtype=bool)
    for bucket, part in _by_bucket(buckets):
        out[part] = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=part.stop - part.start)
    return out


def _table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


def _answer(hashes: list[np.ndarray], verdict: np.ndarray, shards: list[int], bucket: int, kind: str) -> list[dict]:
    ends = np.cumsum([len(h) for h in hashes])
    return [
        {"shard": s, "bucket": bucket, "kind": kind, "bits": np.packbits(verdict[e - len(h) : e]).tobytes()}
        for s, h, e in zip(shards, hashes, ends.tolist(), strict=True)
    ]


def answer_anchors(rows: pa.Table) -> list[dict]:
    """A hash is a hit if two documents have it, in one of them as a fixed block."""
    hashes = []
    for raw in rows["hashes"].to_pylist():
        wide = np.zeros((len(raw) // 3, 4), dtype=np.uint8)
        wide[:, :3] = np.frombuffer(raw, np.uint8).reshape(-1, 3)
        hashes.append(wide.view("<u4").ravel())
    flags = np.frombuffer(b"".join(rows["flags"].to_pylist()), np.uint8)
    everything = np.concatenate(hashes)
    order = np.argsort(everything, kind="stable")
    first = np.flatnonzero(np.diff(everything[order].astype(np.int64), prepend=-1) != 0)
    sizes = np.diff(np.append(first, len(order)))
    found = np.bitwise_or.reduceat(flags[order], first)
    hit = (found & 1 > 0) & ((found & 2 > 0) | (sizes > 1))
    verdict = np.empty(len(order), dtype=bool)
    verdict[order] = np.repeat(hit, sizes)
    return _answer(hashes, verdict, rows["shard"].to_pylist(), rows["bucket"][0].as_py(), "anchor")


def answer_passages(rows: pa.Table) -> list[dict]:
    """Whether a document with a smaller id than the shard's least has the passage."""
    hashes = [np.frombuffer(raw, np.uint64) for raw in rows["hashes"].to_pylist()]
    ids = [
        np.repeat(np.cumsum(np.frombuffer(d, np.int64)), np.frombuffer(c, "<u4"))
        for d, c in zip(rows["docs"].to_pylist(), rows["counts"].to_pylist(), strict=True)
    ]
    everything, ids = np.concatenate(hashes), np.concatenate(ids)
    order = np.argsort(everything, kind="stable")
    ranked = everything[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(order))))
    verdict = np.empty(len(order), dtype=bool)
    verdict[order] = least < ids[order]
    return _answer(hashes, verdict, rows["shard"].to_pylist(), rows["bucket"][0].as_py(), "passage")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document without passages that an earlier one holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by
    one space). A word goes if any 13 consecutive words around it also stand in a document with a
    smaller ``doc_id``, judged on the texts as given.

    1. Index: every document's non-overlapping blocks of 7 words. Probe: all its rolling windows
       of 7 words. Any 13 words hold exactly one block whole, so no repeat is missed.
    2. Hits are extended to all windows of 13 words around them. Those are compared by 64-bit
       hashes inside buckets taken from a second hash, which also rules out false hits.
    3. Overlapping repeats merge into maximal ones, and their words go.

    Null and empty texts have no words. Rows without an id are returned whole, and nothing is
    removed on their account. Rows that repeat an id don't count as earlier than each other.
    """
    groups = group_count(docs, text_bytes(docs))
    shards = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("shard"), F.col("doc_id").cast("long"), "text")
    question, answer, result = (_arrow(s) for s in (QUESTION, ANSWER, RESULT))

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        return _table(list(Shard(table, groups).ask_anchors(key[0].as_py())), question)

    def ask_passages(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], question)
        return _table(list(Shard(table, groups).ask_passages(key[0].as_py(), _said(answers, "anchor"))), question)

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table, groups)
        gone = shard.repeated(_said(answers, "anchor"), _said(answers, "passage"))
        removed = per_text(shard.texts.first, gone)
        rows, first = [], shard.texts.first.tolist()
        for i, n in enumerate(removed.tolist()):
            words = shard.texts.text(i).split()
            if n:
                words = [w for w, out in zip(words, gone[first[i] : first[i + 1]].tolist(), strict=True) if not out]
            doc_id = int(shard.ids[i]) if shard.known[i] else None
            rows.append({"doc_id": doc_id, "n_words": len(words) + n, "n_removed": n, "kept_sha256": sha256(b" ".join(words)).hexdigest()})
        return _table(rows, result)

    by_shard = shards.groupBy("shard")
    anchors = by_shard.applyInArrow(ask_anchors, QUESTION).groupBy("bucket").applyInArrow(lambda t: _table(answer_anchors(t), answer), ANSWER)
    passages = by_shard.cogroup(anchors.groupBy("shard")).applyInArrow(ask_passages, QUESTION)
    answers = anchors.unionByName(passages.groupBy("bucket").applyInArrow(lambda t: _table(answer_passages(t), answer), ANSWER))
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(finish, RESULT)


def _said(answers: pa.Table, kind: str) -> dict[int, bytes]:
    return {r["bucket"]: r["bits"] for r in answers.to_pylist() if r["kind"] == kind}


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return remove_repeats(spark.read.parquet(f"{input_dir}/documents.parquet"))
