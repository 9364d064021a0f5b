"""Quality scores on held-out labels and on odd rows."""

import numpy as np

from payloom.llm.quality_classifier import feature_values, hashed_ngrams, score_quality, train


def test_held_out_documents(spark, sf0001):
    folder = sf0001.replace("sf0.001", "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    weights = train(docs, labels.filter("doc_id % 5 <> 0"))
    scored = score_quality(docs.filter("doc_id % 5 = 0"), weights).join(labels, "doc_id").filter("quality is not null").collect()
    good = [r.score >= 0.3 for r in scored if r.quality]
    bad = [r.score >= 0.3 for r in scored if not r.quality]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_odd_rows(spark):
    texts = ["fine words here", "fine words too", "fine words again", "BAD!! WORDS!!", "BAD!! THINGS!!", "", None, "fine words here"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 3)) for i in range(8)] + [(0, None), (None, 1), (99, 1)], "doc_id long, quality int")
    weights = train(docs, labels)
    assert np.array_equal(weights, train(docs.repartition(3), labels))
    found = {r.doc_id: r.score for r in score_quality(docs, weights).collect()}
    assert len(found) == 8 and found[5] == found[6] and found[0] == found[7]
    assert min(found[0], found[1], found[2]) > 0.6 > 0.4 > max(found[3], found[4])
    untrained = train(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untrained, ["doc_id"]).collect()} == {0.5}
    assert score_quality(docs.limit(0), weights).collect() == []


def test_ngrams_of_a_text_do_not_depend_on_its_neighbours():
    import pyarrow as pa

    texts = ["a b", "", "b!!a", None, "A1 ÄÖ\n\nx", "a b"]
    first, features, counts = hashed_ngrams(pa.array(texts))
    values = feature_values(first, counts)
    for i, text in enumerate(texts):
        start, alone, count = hashed_ngrams(pa.array([text], pa.string()))
        assert features[first[i] : first[i + 1]].tolist() == alone.tolist()
        assert np.allclose(values[first[i] : first[i + 1]], feature_values(start, count))
