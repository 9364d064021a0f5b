"""Find benchmark passages in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import text_bytes
from payloom.llm.words import ALPHANUMERIC, Texts, covered, per_text

#: Consecutive item words that count as a passage; a shorter item is one passage.
WINDOW = 10
#: Benchmark text that one broadcast holds; a larger benchmark is searched block after block.
BLOCK_BYTES = 16 << 20
#: Candidate positions verified at once.
CANDIDATES = 1 << 20

HITS = "n_words long, hits array<long>, items array<string>"


@dataclass
class Passages:
    """Distinct windows of a block of items, by their rarest word."""

    words: np.ndarray  # (windows, WINDOW) word hashes
    length: np.ndarray
    items: list[list[str]]
    anchor: np.ndarray = None  # the rarest word of each window, ascending
    offset: np.ndarray = None  # where it stands in the window

    @classmethod
    def of(cls, rows: pa.Table) -> Passages:
        texts = Texts(pa.concat_arrays(rows["text"].chunks or [pa.array([], pa.string())]), ALPHANUMERIC, lower=True)
        hashes, ids = texts.hashes(), rows["item_id"].to_pylist()
        found: dict[bytes, set[str]] = {}
        for i, item in enumerate(ids):
            own = hashes[texts.first[i] : texts.first[i + 1]]
            for k in range(max(1, len(own) - WINDOW + 1) if len(own) else 0):
                found.setdefault(own[k : k + WINDOW].tobytes(), set()).add(item or "")
        words, length = np.zeros((len(found), WINDOW), dtype=np.uint64), np.zeros(len(found), dtype=np.int64)
        for k, window in enumerate(found):
            own = np.frombuffer(window, dtype=np.uint64)
            words[k, : len(own)], length[k] = own, len(own)
        return cls(words, length, [sorted(x) for x in found.values()])

    def vocabulary(self) -> np.ndarray:
        return np.unique(self.words[np.arange(WINDOW) < self.length[:, None]])

    def by_rarity(self, words: np.ndarray, counts: np.ndarray) -> Passages:
        """Choose each window's anchor: an occurrence must contain it, so no other word is joined."""
        known = np.arange(WINDOW) < self.length[:, None]
        frequency = np.where(known, counts[np.searchsorted(words, np.where(known, self.words, words[:1]))], np.iinfo(np.int64).max)
        offset = np.argmin(frequency, axis=1)
        anchor = self.words[np.arange(len(offset)), offset]
        order = np.argsort(anchor, kind="stable")
        return Passages(self.words[order], self.length[order], [self.items[k] for k in order], anchor[order], offset[order])


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the benchmark block occurs in all documents."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.Array:
        words, hashes = shipped.value, Texts(batch["text"], ALPHANUMERIC, lower=True).hashes()
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        return np.bincount(at[words[at] == hashes], minlength=len(words))

    def run(batches):
        from payloom.llm.words import slices

        total = np.zeros(len(shipped.value), dtype=np.int64)
        for batch in slices(batches):
            total += count(batch)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _occurrences(texts: Texts, hashes: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of each exact occurrence."""
    low = np.searchsorted(passages.anchor, hashes, side="left")
    found = np.flatnonzero(passages.anchor[np.minimum(low, len(passages.anchor) - 1)] == hashes)
    fans = np.searchsorted(passages.anchor, hashes[found], side="right") - low[found]
    owner, starts, windows = texts.owners(), [], []
    ends = np.cumsum(fans)
    i = 0
    while i < len(found):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + CANDIDATES)))
        fan = fans[i:j]
        step = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
        window = np.repeat(low[found[i:j]], fan) + step
        start = np.repeat(found[i:j], fan) - passages.offset[window]
        text = owner[np.repeat(found[i:j], fan)]
        inside = (start >= texts.first[text]) & (start + passages.length[window] <= texts.first[text + 1])
        start, window = start[inside], window[inside]
        for k in range(WINDOW):
            short = passages.length[window] <= k
            same = short | (hashes[np.minimum(start + k, len(hashes) - 1)] == passages.words[window, k])
            start, window = start[same], window[same]
        starts.append(start)
        windows.append(window)
        i = j
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *windows])


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` with the words that benchmark passages cover.

    Adds ``n_words``, ``hits`` (positions of covered words, from 0) and ``items`` (ids whose
    passages occur, as sorted text) to the ``keep`` columns. Words are letters, digits and
    characters beyond ASCII, with A-Z in lower case. A passage is ``WINDOW`` consecutive words of
    an item, or a whole shorter item.

    Every passage is joined on its rarest word in the corpus alone: wherever the passage stands,
    that word does. The word's offset gives the only possible start, the text's bounds drop
    starts that don't fit, and what remains is compared word for word. The benchmark is broadcast
    in blocks of at most ``BLOCK_BYTES`` of text, one pass over the documents for each.

    Null and empty texts have no words and no hits; items without words never occur; a null item
    id counts as an empty one; repeated items count once, repeated documents each get their row.
    """
    keep = keep or docs.columns
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(F.col("text").isNotNull())
    blocks = max(1, -(-text_bytes(items) // BLOCK_BYTES))
    found = docs.select(*dict.fromkeys([*keep, "text"])).withColumn("hits", F.expr("cast(array() as array<long>)")).withColumn("items", F.expr("cast(array() as array<string>)"))
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        passages = Passages.of(rows)
        words = passages.vocabulary()
        if len(words):
            passages = passages.by_rarity(words, _frequencies(docs, words))
        found = _search(found, passages, keep if k == blocks - 1 else list(dict.fromkeys([*keep, "text"])))
    return found


def _search(docs: DataFrame, passages: Passages, keep: list[str]) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(passages)

    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        passages, texts = shipped.value, Texts(batch["text"], ALPHANUMERIC, lower=True)
        hit, items = np.zeros(len(texts.starts), dtype=bool), batch["items"].to_pylist()
        earlier = batch["hits"]
        at = np.repeat(texts.first[:-1], earlier.value_lengths().to_numpy()) + earlier.flatten().to_numpy()
        hit[at] = True
        if len(passages.items) and len(hit):
            starts, windows = _occurrences(texts, texts.hashes(), passages)
            hit |= covered(len(hit), starts, passages.length[windows])
            owner = texts.owners()[starts]
            for text, window in set(zip(owner.tolist(), windows.tolist(), strict=True)):
                items[text] = sorted({*items[text], *passages.items[window]})
        sizes = np.concatenate([[0], np.cumsum(per_text(texts.first, hit))])
        positions = np.flatnonzero(hit)
        lists = pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), pa.array(positions - texts.first[texts.owners()[positions]]))
        return {"n_words": pa.array(texts.counts.astype(np.int64)), "hits": lists, "items": pa.array(items, pa.list_(pa.string()))}

    return add_columns(docs, search, HITS, keep)


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Benchmark contamination of every document: covered words and a digest of the items found."""
    found = find_passages(spark.read.parquet(f"{input_dir}/documents.parquet"), spark.read.parquet(f"{input_dir}/benchmark.parquet"), ["doc_id"])
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
