"""Vector codes against a plain search of all codebook entries."""

import math
import random

import numpy as np

from payloom.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    """Code, error and codebooks by comparing every part with every entry."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for entry, m in zip(book, members)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return sorted((kept[i][0], "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in enumerate(found)), books


def test_codes_equal_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) * draw.choice([0.01, 1, 30]) for _ in range(12)]) for i in range(200, 0, -1)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(60)] + [(7, rows[0][1]), (7, rows[0][1])]
    rows += [(0, None), (-1, []), (-2, [None] + [0.0] * 11), (-3, [math.nan] * 12), (-4, [math.inf] + [0.0] * 11)]
    vectors = spark.createDataFrame([(i, v, "mine", 1) for i, v in rows], "vec_id long, embedding array<double>, code string, total int")
    found, books = compress_vectors(vectors.repartition(5), ["vec_id", "code", "total"], parts=4, entries=9, rounds=3, scale=64)
    expected, expected_books = plain_codes(rows, 4, 9, 3, 64)
    assert found.columns == ["vec_id", "total", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == expected
    assert books.tolist() == expected_books


def test_ties_and_far_sums():
    entries = np.array([[5, -5], [0, 0], [0, 0], [-5, 5], [100, 100]])
    parts = np.array([[0, 0], [3, -3], [1000, 1000], [-1000, -1000], [5, 5]])
    nearest, distance = nearest_entries(parts, entries)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert nearest.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    found, books = compress_vectors(spark.createDataFrame([], schema), ["vec_id"])
    assert found.collect() == [] and books.size == 0
    found, _ = compress_vectors(spark.createDataFrame([(1, [1.0] * 8), (None, [1e30] * 8), (2, [1.0] * 16), (3, [0.5] * 7)], schema), ["vec_id"])
    assert sorted((r.vec_id or 0, r.code) for r in found.collect())[1] == (1, "01" * 8)
