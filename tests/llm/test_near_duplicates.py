"""Near duplicates against all pairs of shingle sets."""

import random
from collections import Counter

import pytest

from payloom.llm import groups
from payloom.llm.near_duplicates import join_near_duplicates
from tests.llm.test_text_measures import letters


def expected(rows):
    sets = []
    for _, text in rows:
        words = letters(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 10 * len(a & b) >= 8 * len(a | b):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return Counter((doc_id, least.get(find(i)), links[i]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("block", [groups.BLOCK, 7])
def test_made_copies(spark, monkeypatch, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    pick = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    rows = [(None, None), (0, ""), (1, ""), (2, "one two"), (3, "One, two!"), (4, "one two three"), (None, "alone without id"), (5, "...")]
    for size in (1, 2, 3, 40):
        base = pick.choices(words, k=pick.randrange(80, 300))
        for _ in range(size):
            text = list(base)
            for _ in range(pick.randrange(4)):
                text[pick.randrange(len(text))] = pick.choice(words)
            rows += [(len(rows), " ".join(text))] * pick.choice([1, 1, 2])
    assert expected(rows) == Counter(map(tuple, join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()))


def test_given_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert want == Counter(map(tuple, join_near_duplicates(docs).collect()))


def test_no_documents(spark):
    assert join_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_are_one_class(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (300, 200)]
    found = {r.item: r.root for r in groups.connected(spark.createDataFrame(links, "item long, root long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {200: 100, 300: 100}
