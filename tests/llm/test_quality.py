"""Quality scores of unseen documents. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from spanscope.llm import quality
from spanscope.llm.words import Texts


def document(rnd, good):
    words = ["".join(rnd.choices(["ba", "lo", "mi", "é", "tur"], k=rnd.randint(1, 4))) for _ in range(rnd.randint(20, 60))]
    if not good:
        junk = rnd.choice([lambda w: w + "%%", str.upper, lambda w: f"{w} {w} {w}"])
        words = [junk(word) for word in words]
    return " ".join(words)


def test_unseen_documents(spark):
    rnd = random.Random(5)
    rows = [(k, document(rnd, k % 5 > 0), int(k % 5 > 0)) for k in range(500)]
    docs = spark.createDataFrame([(k, text, 0.5) for k, text, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows if k < 350] + [(3, 1), (1000, 1), (None, 1), (7, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    odd = [(600, None), (601, ""), (602, " \n"), (603, "balo mi " * 40_000), (603, "🙂"), (None, "balo")]
    scores = quality.score(docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string")), model).collect()
    found = {r.doc_id: r.score for r in scores}
    right = sum((found[k] >= 0.5) == bool(label) for k, _, label in rows[350:])
    assert right >= 147 and len(scores) == 506
    assert all(0 <= r.score <= 1 for r in scores) and found[600] == found[601]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5, 0.5]
    assert quality.score(docs.limit(0), model).count() == 0


def test_score_of_a_document_is_the_softmax_of_its_mean_vector():
    bags = [(np.array([0, 5, 9]), np.array([1, 2, 1]), 1), (np.array([0, 7]), np.array([1, 3]), 0)]
    model = quality.fit(bags, steps=200)
    for buckets, counts, label in bags:
        odds = model.layer @ (counts @ model.vectors[buckets] / counts.sum())
        chance = np.exp(odds[1]) / np.exp(odds).sum()
        pull = (model.pulls()[buckets] * counts).sum() / counts.sum()
        assert abs(chance - 1 / (1 + np.exp(-pull))) < 1e-6 and (chance > 0.5) == bool(label)
    texts = Texts(pa.array(["ab ab", "é"]))
    kinds = [list(zip(text.tolist(), bucket.tolist())) for text, bucket in quality.features(texts)]
    # Both texts, three words, one repetition, and the sequences " ab", "ab " and " ab " (twice each) and " é ".
    assert [len(kind) for kind in kinds] == [2, 3, 1, 5, 2, 0]
