"""Quality rules: repetition inside a document, and lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns, keeps_columns
from payloom.llm.shared import stored
from payloom.llm.words import SPACED, ByteValues, Texts, covered, fold, mix, per_text

#: A document needs so many words, and at most this share of them in repeated 8-word runs.
MIN_WORDS, MAX_REPEATED = 20, 0.30
REPEAT_WINDOW = 8
#: A line is boilerplate beyond both this share of a host's documents and this number of them.
MAX_SHARE, MIN_DOCUMENTS = 0.02, 20
#: A document is depleted when fewer of its words than this share stand in other lines.
MIN_LEFT = 0.10

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_common_words long"


class Lines:
    """The lines of each text that hold a word."""

    def __init__(self, texts: Texts):
        data, offsets = texts.data, texts.offsets
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        ends = np.unique(np.concatenate([breaks, offsets[1:]]))
        starts = starts[starts < len(data)]
        ends = np.where(data[starts] == 10, starts, ends[np.searchsorted(ends, starts, side="right")]) if len(starts) else starts
        first = np.searchsorted(texts.starts, starts)
        last = np.searchsorted(texts.starts, ends)
        full = last > first
        self.starts, self.ends, self.first, self.last = starts[full], ends[full], first[full], last[full]
        self.n_words = self.last - self.first
        self.owner = np.searchsorted(offsets, self.starts, side="right") - 1

    def normalised(self, texts: Texts) -> np.ndarray:
        """Hashes of the words in lower case, whatever stands between them."""
        words = texts.hashes()
        return fold(words, self.first, self.last)


def _repeats(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Which keys occur twice or more; with ``later_only``, all but the first of each."""
    _, first, back, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    if later_only:
        return first[back] != np.arange(len(keys))
    return counts[back] > 1


def _salted(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))


def _host_lines(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """For each text its distinct lines, each with its number of words."""
    texts = Texts(batch["text"], SPACED, lower=True)
    lines = Lines(texts)
    hashes, owner = lines.normalised(texts), lines.owner
    keep = ~_repeats(_salted(hashes, owner), later_only=True)
    first = np.searchsorted(owner[keep], np.arange(len(batch) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(hashes[keep].view(np.int64)), pa.array(lines.n_words[keep].astype(np.int64))], names=["line", "n_words"])
    return {"lines": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pairs)}


def common_lines(docs: DataFrame, max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per host: the hashes of its boilerplate ``lines``.

    Counts the distinct documents of each host that hold a line, and takes the share of all its
    distinct documents. A document is told apart by the hashes of all its own lines, those that
    at most ``min_documents`` texts of the host hold. Where such lines have under a tenth of its
    words, it is a copy or near copy of others, and the least hash among its frequent lines, which
    copies share, stands for all of them. Texts without words are no documents here.
    A host's list is bounded: it has at most mean lines per document / ``max_share`` entries.
    """
    hosts = docs.select(_host().alias("host"), F.xxhash64("text").alias("doc"), "text")
    lines = add_columns(hosts, _host_lines, "lines array<struct<line: long, n_words: long>>", ["host", "doc"])
    lines = stored(lines.select("host", "doc", F.explode("lines").alias("l")).select("host", "doc", "l.*").distinct())
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > min_documents).drop("n").withColumn("frequent", F.lit(True))
    marked = stored(lines.join(frequent, ["host", "line"], "left").withColumn("own", F.col("frequent").isNull()).drop("frequent"))
    own_words = F.sum(F.when(F.col("own"), F.col("n_words")).otherwise(0))
    told = F.when(own_words >= MIN_LEFT * F.sum("n_words"), F.bit_xor(F.when(F.col("own"), F.col("line")))).otherwise(F.min(F.when(~F.col("own"), F.col("line"))))
    documents = stored(marked.groupBy("host", "doc").agg(F.coalesce(told, F.min("line")).alias("document")))
    counts = (
        marked.filter("not own").select("host", "doc", "line").join(documents, ["host", "doc"])
        .select("host", "line", "document").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("n"))
        .filter(F.col("n") > min_documents)
    )
    sizes = documents.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("n_host"))
    return counts.join(sizes, "host").filter(F.col("n") > max_share * F.col("n_host")).groupBy("host").agg(F.collect_list("line").alias("common"))


def _host():
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _measure(batch: pa.RecordBatch, with_text: bool) -> dict[str, pa.Array]:
    exact = Texts(batch["text"])
    lines, words, n = Lines(exact), exact.hashes(), len(batch)
    owner = exact.owners()

    starts = exact.windows(REPEAT_WINDOW)
    runs = _salted(fold(words, starts, starts + REPEAT_WINDOW), owner[starts])
    repeated = covered(len(words), starts[_repeats(runs, later_only=False)], REPEAT_WINDOW)

    same = _repeats(_salted(fold(ByteValues(exact.data), lines.starts, lines.ends), lines.owner), later_only=True)

    lists = batch["common"]
    known, of = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(n), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    hashes = lines.normalised(Texts(batch["text"], SPACED, lower=True))
    common = np.isin(_salted(hashes, lines.owner), _salted(known, of))

    def by_text(of: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(of, values, minlength=n).astype(np.int64))

    chars = np.concatenate([[0], np.cumsum(exact.inside & ((exact.data & 0xC0) != 0x80), dtype=np.int64)])
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[exact.data], dtype=np.int64)])
    out = {
        "n_words": pa.array(exact.counts.astype(np.int64)),
        "word_chars": pa.array(np.diff(chars[exact.offsets])),
        "n_symbols": pa.array(np.diff(symbols[exact.offsets])),
        "n_dup_lines": by_text(lines.owner, same),
        "n_repeat_words": pa.array(per_text(exact.first, repeated)),
        "n_common_words": by_text(lines.owner, lines.n_words * common),
    }
    if with_text:
        out["text"] = pa.array(_without(exact, lines, common, batch["text"]), pa.string())
    return out


def _without(texts: Texts, lines: Lines, common: np.ndarray, column: pa.Array) -> list[str | None]:
    """The texts without their common lines; a text that has none is returned unchanged."""
    kept = column.to_pylist()
    for i in np.unique(lines.owner[common]):
        mine = np.flatnonzero(common & (lines.owner == i))
        parts, at = [], int(texts.offsets[i])
        for k in mine:
            parts.append(texts.data[at : lines.starts[k]].tobytes())
            at = int(min(lines.ends[k] + 1, texts.offsets[i + 1]))
        parts.append(texts.data[at : texts.offsets[i + 1]].tobytes())
        kept[i] = b"".join(parts).decode().removesuffix("\n")
    return kept


@keeps_columns
def assess_quality(docs: DataFrame, with_text: bool = False, max_share: float = MAX_SHARE, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every row with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30% of the words in 8-word runs that the text holds
    twice or more. ``kept``: it passed, and at least a tenth of its words stand in lines that
    aren't boilerplate on its host (its ``source``). With ``with_text``, all columns of ``docs``
    stay and ``text`` comes without boilerplate lines; else only ``doc_id`` stays.

    A null or empty text has no words and fails. Rows without a source form a host of their own.
    Repeated rows are judged alike.
    """
    common = stored(common_lines(docs, max_share, min_documents))
    keep = docs.columns if with_text else ["doc_id"]
    rows = docs.select(*dict.fromkeys([*keep, "text"]), _host().alias("host")).join(common, "host", "left")
    measured = add_columns(rows, lambda b: _measure(b, with_text), FEATURES + (", text string" if with_text else ""), keep)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.lit(round(100 * MAX_REPEATED)) * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_LEFT * F.col("n_words")))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repetition measures and the verdict of the quality rules for every document."""
    return assess_quality(spark.read.parquet(f"{input_dir}/documents.parquet"))
