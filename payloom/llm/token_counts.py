"""Token counts per document, encoding each distinct text once and remembering its count."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import shared_folder

CACHE_SCHEMA = "content binary, n_tokens long"
#: Word counts that a Python worker remembers before it starts afresh (about 100 MB).
REMEMBERED_WORDS = 600_000


class WordCounts(dict):
    """Tokens of each white-space separated word, encoded when first asked for."""

    def __init__(self, count):
        self.count = count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = self.count(word.decode("utf-8", "replace"))
        return n


@lru_cache(maxsize=2)
def _counter(kind: str, model: bytes, by_word: bool):
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)

        def count(text: str) -> int:
            return len(processor.encode(text))

    if not by_word:
        return lambda text: count(text.decode("utf-8", "replace"))
    words = WordCounts(count)
    return lambda text: sum(map(words.__getitem__, text.split()))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None, by_word: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row's whole text.

    Texts are joined by content digest to the counts stored under ``cache_dir`` for this very
    tokenizer file and library version. Only distinct texts without a stored count are encoded,
    and their counts are appended, so the next run over a grown corpus encodes the new texts
    alone. Without ``cache_dir`` the cache is a new folder for this run.

    ``by_word`` may be set for tokenizers that drop white space and never join text across it:
    a text then has the tokens of its words, and each word is encoded once per Python worker.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows each get their row.
    """
    spark = docs.sparkSession
    model, kind = Path(tokenizer_file).read_bytes(), Path(tokenizer_file).suffix
    library = "tokenizers" if kind == ".json" else "sentencepiece"
    key = hashlib.sha256(model + f"{library} {version(library)}".encode()).hexdigest()
    cache = f"{cache_dir or shared_folder(spark)}/tokenizer={key[:32]}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    misses = texts.join(known, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    _encode(misses, model, kind, by_word).write.mode("append").parquet(cache)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(counts, "content")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def _encode(texts: DataFrame, model: bytes, kind: str, by_word: bool) -> DataFrame:
    shipped = texts.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        count = _counter(kind, shipped.value, by_word)
        return {"n_tokens": pa.array([count(t) for t in batch["text"].cast(pa.large_binary()).to_pylist()], pa.int64())}

    return add_columns(texts, encode, "n_tokens long", ["content"])


def token_counts(spark: SparkSession, input_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document under the word-level BPE vocabulary, and whether they exceed ``limit``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{input_dir}/documents.parquet"), path, by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
