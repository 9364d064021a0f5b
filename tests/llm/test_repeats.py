"""Repeated passages against a plain search over all windows."""

import random
from collections import Counter
from hashlib import sha256

from payloom.llm.repeats import remove_repeats
from payloom.llm.shared import group_count


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - 12 if i is not None else 0):
            w = tuple(words[k : k + 13])
            first[w] = min(i, first.get(w, i))
    out = Counter()
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 12 if i is not None else 0) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        out[i, len(words), len(gone), sha256(b" ".join(kept)).hexdigest()] += 1
    return out


def found(df):
    return Counter(map(tuple, remove_repeats(df).collect()))


def test_made_rows(spark):
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passages = [pick.choices(words, k=n) for n in (12, 13, 14, 20, 60)]
    rows = [(None, None), (0, ""), (1, None), (2, " \n"), (None, " ".join(passages[4]))]
    for i in range(3, 90):
        text = pick.choices(words, k=pick.randrange(40))
        for p in pick.sample(passages, pick.randrange(4)):
            at = pick.randrange(len(text) + 1)
            text[at:at] = p
        rows.append((pick.choice([i, 7]), pick.choice([" ", "\n", " \t"]).join(text)))
    rows += [(-5, rows[-1][1]), (1000, rows[-1][1]), (1000, rows[-1][1]), (1001, "the same words " * 30), (1002, "the same words " * 9)]
    assert expected(rows) == found(spark.createDataFrame(rows, "doc_id long, text string"))


def test_given_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = expected([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(k[2] > 0 for k in want) > 5
    assert want == found(docs)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_messages_between_groups_grow_with_the_data(spark):
    df, before = spark.range(1), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "211")
    try:
        for total in (0, 10**4, 10**8, 10**10, 10**12):
            assert 1 <= group_count(df, total) ** 2 <= max(1, total / 4096)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
