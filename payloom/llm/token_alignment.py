"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Where tokens of both end at the same byte, the text is cut. The pieces between such cuts are the
groups: each holds tokens of both tokenizers that spell the same bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import stored

#: Neither tokenizer joins text across a single space, so these parts of a text are encoded alone.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Parts of texts that a Python worker remembers before it starts afresh (about 150 MB).
REMEMBERED_PARTS = 300_000
#: Token pairs that are sent to every executor with their counts, at most; all others are joined.
FREQUENT_PAIRS = 500_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, times: long>>"


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the ascending byte offsets ``a`` also stand in ``b``, by index.

    Each range of offsets is cut at the first common one from its middle on, found by bisecting both
    sides in turn, and both halves are cut the same way; all ranges of one size are cut together.
    The last offset of both is the same.
    """
    found, low, high = [], np.zeros(1, dtype=np.int64), np.array([len(a)])
    while len(low):
        middle = (low + high) // 2
        at, searched = middle.copy(), np.arange(len(low))
        while len(searched):
            other = b[np.searchsorted(b, a[at[searched]])]
            searched, other = (x[other != a[at[searched]]] for x in (searched, other))
            at[searched] = np.searchsorted(a, other)
            searched = searched[at[searched] < high[searched]]
        cut = at < high
        found.append(at[cut])
        low, high = np.concatenate([low, at[cut] + 1]), np.concatenate([middle, high[cut]])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found)) if len(a) else np.zeros(0, dtype=np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Parts(dict):
    """Alignments of text parts, by their number; ``learn`` adds those of new parts."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        letters, vocabulary = _byte_letters(), self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(letters[c] for c in token)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(names)]
        self.lengths = [np.array(list(map(len, spelt))) for spelt in (self.first_bytes, self.second_bytes)]
        # Every token as text with what follows it: "," inside a group, "|" or ";" at the end of its side.
        self.written = pa.array([f"{i}{mark}" for size, marks in ((len(self.first_bytes), ",|"), (len(names), ",;")) for mark in marks for i in range(size)])
        self.width = len(names)  # a pair is stored as first id * width + second id
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.groups: list[str | None] = []
        self.sizes, self.starts, self.pairs, self.times = array("q"), array("q", [0]), array("q"), array("q")

    def learn(self, parts: list[str]) -> None:
        for i in range(0, len(parts), 10_000):
            some = [f" {p}" for p in parts[i : i + 10_000]]
            first = [e.ids for e in self.first.encode_batch_fast(some, add_special_tokens=False)]
            second = self.second.encode(parts[i : i + 10_000], num_threads=1)
            exact = [
                b"".join(map(self.first_bytes.__getitem__, a)) == text.encode() == b"".join(map(self.second_bytes.__getitem__, b))
                for text, a, b in zip(some, first, second)
            ]
            self.update(zip(parts[i : i + 10_000], range(len(self), len(self) + len(some))))
            self._add([a if ok else [] for a, ok in zip(first, exact)], [b if ok else [] for b, ok in zip(second, exact)])

    def _add(self, first: list[list[int]], second: list[list[int]]) -> None:
        """Cut the tokens of many parts, taken as one long text, into groups, and keep those of each part."""
        n_a, n_b = (np.array(list(map(len, ids)), dtype=np.int64) for ids in (first, second))
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=n.sum()) for ids, n in ((first, n_a), (second, n_b)))
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a = common_ends(ends_a, ends_b)
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        part = np.searchsorted(np.cumsum(n_a), last_a, side="right")

        marked_a, marked_b = a.copy(), b + 2 * len(self.first_bytes)
        marked_a[last_a] += len(self.first_bytes)
        marked_b[last_b] += self.width
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = marked_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = marked_b
        tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)]), pa.int32()), self.written.take(pa.array(order)))
        self.groups.extend(text or None for text in pc.binary_join(tokens, "").to_pylist())

        links, n_groups = np.zeros(len(first), dtype=np.int64), np.bincount(part, minlength=len(first))
        np.add.at(links, part, size_a * size_b)
        self.sizes.frombytes(np.stack([n_a, n_b, n_groups, links], axis=1).tobytes())

        large = size_a * size_b > 10_000
        small = np.flatnonzero(~large)
        of_a = _ranges((last_a + 1 - size_a)[small], size_a[small])
        beside = np.repeat(size_b[small], size_a[small])
        pairs = np.repeat(a[of_a], beside) * self.width + b[_ranges(np.repeat((last_b + 1 - size_b)[small], size_a[small]), beside)]
        owner, times = np.repeat(part[small], (size_a * size_b)[small]), np.ones(len(pairs), dtype=np.int64)
        for g in np.flatnonzero(large):  # without a common end for long: by distinct tokens, not by place
            ids_a, m = np.unique(a[last_a[g] + 1 - size_a[g] : last_a[g] + 1], return_counts=True)
            ids_b, n = np.unique(b[last_b[g] + 1 - size_b[g] : last_b[g] + 1], return_counts=True)
            pairs, times = np.append(pairs, np.add.outer(ids_a * self.width, ids_b)), np.append(times, np.outer(m, n))
            owner = np.append(owner, np.full(len(ids_a) * len(ids_b), part[g]))
        order = np.argsort(owner, kind="stable")
        self.starts.frombytes((len(self.pairs) + np.cumsum(np.bincount(owner, minlength=len(first)))).tobytes())
        self.pairs.frombytes(pairs[order].tobytes())
        self.times.frombytes(times[order].tobytes())

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The ``ALIGNED`` columns of each text."""
        if len(self) > REMEMBERED_PARTS:
            self.reset()
        cut = [SINGLE_SPACE.split(t) if t else [] for t in texts]
        self.learn(list(dict.fromkeys(p for parts in cut for p in parts if p not in self)))
        numbers = [[self[p] for p in parts] for parts in cut]
        groups = [[self.groups[n] for n in parts] for parts in numbers]
        whole = [bool(g) and None not in g for g in groups]
        numbers = [n if ok else [] for n, ok in zip(numbers, whole)]

        owner = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        at = np.fromiter((n for parts in numbers for n in parts), dtype=np.int64, count=len(owner))
        sizes = np.zeros((len(texts), 4), dtype=np.int64)
        np.add.at(sizes, owner, np.array(self.sizes).reshape(-1, 4)[at])
        first, pairs, times = self._links(owner, at, len(texts))
        links = pa.StructArray.from_arrays([pa.array(pairs // self.width, pa.int32()), pa.array(pairs % self.width, pa.int32()), pa.array(times)], names=["a", "b", "times"])
        digests = [hashlib.sha256("".join(g)[:-1].encode()).hexdigest() if ok else "" for g, ok in zip(groups, whole)]
        made = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, sizes.T.copy())))
        return made | {"groups_sha256": pa.array(digests, pa.string()), "links": pa.ListArray.from_arrays(pa.array(first, pa.int32()), links)}

    def _links(self, owner: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of each text and how often they are linked there."""
        starts, pairs, times = np.array(self.starts), np.array(self.pairs), np.array(self.times)
        held, uses = np.unique(owner * len(self.groups) + at, return_counts=True)
        owner, at = np.divmod(held, max(len(self.groups), 1))
        lengths = starts[at + 1] - starts[at]
        rows = _ranges(starts[at], lengths)
        every = self.width * len(self.first_bytes)
        keys, weights = np.repeat(owner, lengths) * every + pairs[rows], times[rows] * np.repeat(uses, lengths)
        order = np.argsort(keys)
        keys, begins = np.unique(keys[order], return_index=True)
        sums = np.add.reduceat(weights[order], begins) if len(keys) else weights
        return np.searchsorted(keys, np.arange(size + 1) * every), keys % every, sums


@lru_cache(maxsize=1)
def _parts(byte_level: str, pieces: bytes) -> Parts:
    return Parts(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with the groups and links of its whole text, stored once.

    Both tokenizers see the text after a space: the first is given it, the second adds it. A link
    joins two tokens of one group. Texts that are null, empty, or not spelt exactly by the tokens
    have none. Repeated rows each get their row. Kept columns named like a result are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_text("utf-8"), Path(pieces_file).read_bytes()))

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"").to_pylist()
        return _parts(*shipped.value).align([t.decode("utf-8", "replace") for t in texts])

    return stored(add_columns(docs.select(*dict.fromkeys([*keep, "text"])), run, ALIGNED, keep))


def count_links(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` that hold the pair linked, and whether it is the ``best`` of its ``a``."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return stored(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")))


def weigh_links(aligned: DataFrame, row: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum``: links with the best partner, and the counts of all links.

    Only rows with links are returned; ``row`` tells rows apart. The commonest pairs, which make up
    most links, are looked up from a table of bounded size; the links of all other pairs are joined.
    """
    counts = count_links(aligned)
    by_size = counts.groupBy(F.length(F.bin("documents")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # 64 rows at most
    fitting = [r.bits for r, total in zip(by_size, accumulate(r["count"] for r in by_size)) if total <= frequent_pairs]
    least = 2 ** (min(fitting, default=63) - 1)
    frequent, rare = counts.filter(F.col("documents") >= least), counts.filter(F.col("documents") < least)
    links = aligned.select(row, F.inline("links"))
    found = links.join(F.broadcast(frequent), ["a", "b"])
    if len(fitting) < len(by_size):
        found = found.unionByName(links.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    return found.groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )


def align_tokenizers(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary align over every document, and how usual its token pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    aligned = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", ["doc_id", "row"])
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    sizes = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return sizes.join(weigh_links(aligned, "row"), "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")
