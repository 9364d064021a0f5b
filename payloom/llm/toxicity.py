"""Toxicity of documents by a weighted grammar of clauses, with terms and weights from labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import stored
from payloom.llm.words import ALPHANUMERIC, ByteValues, Texts, fold, slices

#: Labelled documents that the terms and weights are fitted on, at most.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings that may turn out to be insulting stems.
STEMS = (4, 5, 6, 7, 8)
#: A stem needs so many toxic texts, this share of all toxic ones, and this share of those that hold it.
#: The second bounds the number of stems by the words of a mean text of the sample.
MIN_TOXIC, MIN_SUPPORT, MIN_SHARE = 3, 0.015, 0.95

#: Words that play a part in the grammar, in four languages.
INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 4, 8, 16
PARTS = {
    INSULT: "idiot idiots moron morons scum stupid worthless pathetic loser losers imbecile cretin bastard bitch asshole idiota estúpido imbécil crétin connard salaud dummkopf arschloch",
    THREAT: "kill murder hurt stab strangle destroy töten umbringen tuer matar",
    TARGET: "you your he she they them we us du dich ihr sie tu vous toi ils tú usted ellos",
    NEGATION: "not no never isn aren wasn weren don doesn didn ain isn’t aren’t wasn’t weren’t don’t doesn’t didn’t ain’t nicht kein nie pas jamais nunca jamás",
    REPORT: "said says called quoted reported sagte nannte dit appelé dijo llamó",
}
#: How surely a matched clause makes a document toxic, before labels are seen, and the weight of that.
SURE, UNTARGETED, NEGATED, REPORTED, PRIOR = 0.8, 0.1, 0.1, 0.4, 4.0


def _hashes(words: list[str]) -> np.ndarray:
    texts = Texts(pa.array([" ".join(words)]), ALPHANUMERIC, lower=True)
    return texts.hashes()


def _parts() -> tuple[np.ndarray, np.ndarray]:
    words = [(w, part) for part, text in PARTS.items() for w in text.split()]
    hashes, parts = _hashes([w for w, _ in words]), np.array([p for _, p in words])
    order = np.argsort(hashes)
    return hashes[order], parts[order]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _stems(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at least ``length`` bytes, and hashes of their beginnings."""
    words = np.flatnonzero(texts.ends - texts.starts >= length)
    return words, fold(ByteValues(texts.data), texts.starts[words], texts.starts[words] + length)


@dataclass
class Grammar:
    """Insult, threat, target, negation and reported-speech machines, run over clauses together."""

    stems: np.ndarray  # hashes of insulting word beginnings, ascending
    sure: np.ndarray  # by the parts that a clause holds: how surely it is toxic

    def clauses(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The text of each matched clause, and the parts it holds.

        A clause matches with an insult, or with a threat and its target. Words between two stops
        form a clause. It is read from left to right: a negation or a report changes the insults and
        threats that follow, so one that comes after the first of them is passed over. A target
        counts on either side. "Isn't" is read as the words "isn" and "t".
        """
        hashes = texts.hashes()
        words, parts = _parts()
        role = _lookup(words, parts, hashes)
        for length in STEMS:
            at, stems = _stems(texts, length)
            role[at[_lookup(self.stems, np.ones(len(self.stems), dtype=np.int64), stems) > 0]] |= INSULT
        stops = np.cumsum(np.isin(texts.data, list(b".!?;\n")))
        owner = texts.owners()
        clause = stops[texts.starts] + owner  # stops never fall, texts rise: distinct for each pair
        some = np.flatnonzero(role)
        if not len(some):
            return owner[:0], role[:0]
        first = np.flatnonzero(np.diff(clause[some], prepend=-1) != 0)
        sizes = np.diff(np.append(first, len(some)))
        attacks = np.where(role[some] & (INSULT | THREAT) > 0, np.arange(len(some)), len(some))
        late = np.arange(len(some)) > np.repeat(np.minimum.reduceat(attacks, first), sizes)
        held = np.bitwise_or.reduceat(np.where(late, role[some] & ~(NEGATION | REPORT), role[some]), first)
        match = (held & INSULT > 0) | (held & (THREAT | TARGET) == THREAT | TARGET)
        return owner[some[first[match]]], held[match]

    def score(self, texts: Texts) -> np.ndarray:
        """How surely at least one clause of each text is toxic."""
        owner, held = self.clauses(texts)
        doubt = np.zeros(len(texts.counts))
        np.add.at(doubt, owner, np.log1p(-self.sure[held]))
        return 1 - np.exp(doubt)


def _prior() -> np.ndarray:
    held = np.arange(32)
    sure = np.where(held & TARGET > 0, SURE, UNTARGETED)
    sure[held & REPORT > 0] = np.minimum(sure, REPORTED)[held & REPORT > 0]
    sure[held & NEGATION > 0] = NEGATED
    return sure


def fit_grammar(labelled: DataFrame, sample: int = SAMPLE) -> Grammar:
    """Learn insulting stems, and what each kind of clause is worth, from (``text``, ``toxic``).

    At most ``sample`` rows are used, those with the least hashes of their text.
    """
    spark = labelled.sparkSession
    rows = labelled.filter("toxic is not null and text is not null").select("text", F.col("toxic").cast("long"), F.xxhash64("text").alias("h"))
    total = rows.count()
    if total > sample:  # hashes are even, so this share of their range holds about as many rows
        rows = rows.filter(F.col("h") < F.lit(int(-(2**63) + 2**64 * sample / total)))
    rows = stored(rows.dropDuplicates(["h"]).drop("h"))
    support = max(MIN_TOXIC, MIN_SUPPORT * rows.filter("toxic > 0").count())

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch["text"], ALPHANUMERIC, lower=True)
            toxic, owner = batch["toxic"].to_numpy() > 0, texts.owners()
            for length in STEMS:
                words, stems = _stems(texts, length)
                pairs = np.unique(np.stack([stems, owner[words].astype(np.uint64)]), axis=1)
                found, back = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(back, toxic[pairs[1].astype(np.int64)], minlength=len(found)).astype(np.int64)
                every = np.bincount(back, minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(every)], names=["stem", "bad", "n"])

    stems = (
        rows.mapInArrow(count_stems, "stem long, bad long, n long")
        .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        .filter((F.col("bad") >= support) & (F.col("bad") >= MIN_SHARE * F.col("n")))
        .select("stem").toArrow()
    )
    grammar = Grammar(np.sort(stems["stem"].to_numpy().view(np.uint64)), _prior())
    shipped = spark.sparkContext.broadcast(grammar)

    def count_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, held = shipped.value.clauses(Texts(batch["text"], ALPHANUMERIC, lower=True))
            bad = batch["toxic"].to_numpy()[owner] > 0
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int64)), pa.array(bad.astype(np.int64))], names=["held", "bad"])

    counts = rows.mapInArrow(count_clauses, "held long, bad long").groupBy("held").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
    sure = _prior()
    for r in counts:
        sure[r.held] = (r.bad + PRIOR * sure[r.held]) / (r.n + PRIOR)
    return Grammar(grammar.stems, np.minimum(sure, 0.999))


def score_toxicity(docs: DataFrame, grammar: Grammar, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, from 0 to 1.

    Null and empty texts score 0, as does any text without a matched clause.
    """
    keep = keep or docs.columns
    shipped = docs.sparkSession.sparkContext.broadcast(grammar)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"score": pa.array(shipped.value.score(Texts(batch["text"], ALPHANUMERIC, lower=True)))}

    return add_columns(docs.select(*dict.fromkeys([*keep, "text"])), run, "score double", keep)


def document_toxicity(spark: SparkSession, input_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a grammar fitted on three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~held_out)
    grammar = fit_grammar(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    scored = score_toxicity(docs, grammar, ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
