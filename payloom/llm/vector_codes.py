"""Compress vectors to short codes: each part of a vector becomes its nearest codebook entry.

The nearest entry is found by comparing component sums first. If the sums of two parts of d
components differ by g, their squared distance is at least g * g / d, so a search that goes outward
from a part's own sum ends once that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.llm.shared import stored


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; of equally near ones the first.

    Takes whole numbers, one row per part and per entry.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own, width = entries.sum(axis=1)[order], parts.sum(axis=1), parts.shape[1]
    right = np.searchsorted(sums, own)
    left = right - 1
    best, least = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max // (2 * width))
    rows = np.arange(len(parts))
    edge = 2**40  # farther than any sum
    padded = np.concatenate([sums, [edge, -edge]])  # so that a search stops where the entries end
    while len(rows):
        below, above = own[rows] - padded[left[rows]], padded[right[rows]] - own[rows]
        gap, down = np.minimum(below, above), below <= above
        open_ = (gap < edge // 2) & (gap * gap <= least[rows] * width)
        rows, down = rows[open_], down[open_]
        entry = order[np.where(down, left[rows], right[rows])]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < least[rows]) | (distance == least[rows]) & (entry < best[rows])
        best[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
        left[rows] -= down
        right[rows] += ~down
    return best, least


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def whole_vectors(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Rows whose vector can be coded, with each component x as the whole number floor(scale * x).

    Vectors that are null, empty or hold null or non-finite components are dropped, and so are those
    whose length isn't a multiple of ``parts``. Components are held within the range in which
    squared distances stay exact: 2**27 after scaling for parts of up to 8 components.
    """
    unit = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0)).filter(finite)
    most = F.floor(F.lit(2**30) / F.greatest(F.size(vector) / parts, F.lit(8)))
    return usable.withColumn(vector, F.transform(unit, lambda x: F.greatest(F.least(x, most), -most).cast("int")))


def first_codebooks(vectors: DataFrame, id_column: str, vector: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by part, entry and position."""
    first = vectors.orderBy(id_column, vector).limit(entries).select(vector).toArrow()[vector].combine_chunks()
    return _matrix(first).reshape(len(first), parts, -1).swapaxes(0, 1)


def improve_codebooks(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts that are nearest to it.

    Tasks send sums and counts for each entry only. Entries that no part is nearest to stay.
    """
    parts, _, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros_like(codebooks)
        for batch in batches:
            whole = _matrix(batch[vector]) if len(batch) else np.zeros((0, parts * width), dtype=np.int64)
            for i in range(parts):
                part = whole[:, i * width : (i + 1) * width]
                nearest, _ = nearest_entries(part, codebooks[i])
                np.add.at(sums[i], nearest, part)
                np.add.at(counts[i], nearest, 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells], "n": counts.ravel()[cells]})

    found = vectors.select(vector).mapInArrow(add_up, "cell long, total long, n long")
    found = found.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()  # a row for each component of the codebooks
    better = codebooks.copy()
    better.ravel()[found["cell"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
    return better


def encode_vectors(vectors: DataFrame, vector: str, codebooks: np.ndarray, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``code``, two hex digits for each part, and ``error``, the squared distance."""
    width = codebooks.shape[2]
    schema = StructType([f for f in vectors.select(keep).schema if f.name not in ("code", "error")]).add("code", "string").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whole = _matrix(batch[vector])
            found = [nearest_entries(whole[:, i * width : (i + 1) * width], book) for i, book in enumerate(codebooks)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            made = {"code": pa.array([c.tobytes().hex() for c in codes]), "error": pa.array(sum(distance for _, distance in found))}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in schema.names], names=schema.names)

    return vectors.select(*keep, vector).mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame, keep: list[str], id_column: str = "vec_id", vector: str = "embedding",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors that ``whole_vectors`` keeps, and the codebooks that they refer to.

    Codebooks start from the vectors with the smallest ids, so with fewer than ``entries`` vectors
    they have fewer entries. Vectors of another length than that of the smallest id are dropped.
    Repeated rows count as often as they come. An empty table gives no rows and empty codebooks.
    ``keep`` may not name the vector; kept columns called ``code`` or ``error`` are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number has two hex digits, so a codebook holds 1 to 256 entries")
    rows = stored(whole_vectors(vectors.select(*keep, *{id_column, vector} - set(keep)), vector, parts, scale))
    first = rows.orderBy(id_column, vector).select(F.size(vector).alias("size")).first()
    if first is None:
        return encode_vectors(rows, vector, np.zeros((parts, 0, 1), dtype=np.int64), keep), np.zeros((parts, 0, 1), dtype=np.int64)
    rows = rows.filter(F.size(vector) == first["size"])
    codebooks = first_codebooks(rows, id_column, vector, parts, entries)
    for _ in range(rounds):
        codebooks = improve_codebooks(rows, vector, codebooks)
    return encode_vectors(rows, vector, codebooks, keep), codebooks


def vector_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Codes of all embeddings, with the total error of their label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"), ["vec_id", "label"])
    coded = stored(coded)
    totals = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    found = coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
