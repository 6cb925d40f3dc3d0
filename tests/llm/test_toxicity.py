"""The toxic word chain against all label sequences, and its offsets. All texts are made up for these tests."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airshed.llm import toxicity


def test_marginals_equal_all_label_sequences():
    chance = np.random.default_rng(2)
    moves, scores = chance.normal(size=(2, 2)), chance.normal(size=12)
    bounds = [0, 1, 5, 12]
    begins = np.isin(np.arange(12), bounds)
    got = toxicity.forward_backward(scores, begins, moves)[2]
    for a, b in zip(bounds, bounds[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(scores[a + i] * x for i, x in enumerate(labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            total += weight
            toxic += weight * np.array(labels)
        np.testing.assert_allclose(got[a:b], toxic / total, atol=1e-9)


def test_spans_and_slices(spark, monkeypatch):
    chance = np.random.default_rng(3)
    words = ["".join(chance.choice(list("abcdefgh"), 5)) for _ in range(300)]

    def text(bad):
        return " ".join([*chance.choice(words, 30), *["vilething"] * bad, "é", *chance.choice(words, 5)])

    labels = np.arange(300) % 3 == 0
    texts = [text(int(b)) for b in labels]
    model = toxicity.fit(texts, labels)
    monkeypatch.setattr(toxicity, "slices", lambda column, real=toxicity.slices: real(column, 4000))
    in_slices = toxicity.fit(texts, labels)
    np.testing.assert_allclose(in_slices.weights, model.weights, atol=1e-6)
    monkeypatch.undo()
    new = [text(1), text(0), "vilething", None, ""]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    at = new[0].encode().index(b"vilething")
    assert rows[0].toxic_spans == [[at, at + 9]] and rows[2].toxic_spans == [[0, 9]]
    assert rows[1].toxic_spans == rows[3].toxic_spans == rows[4].toxic_spans == []
    assert rows[0].toxicity > 0.7 > max(rows[i].toxicity for i in (1, 3, 4)) and rows[3].toxicity == rows[4].toxicity


def test_columns_named_like_results(spark):
    model = toxicity.fit([], np.zeros(0))
    docs = spark.createDataFrame([(1, "a", 5, "x")], "doc_id long, text string, toxicity int, toxic_spans string")
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "toxicity", "toxic_spans"] and scored.select(F.max("toxicity")).first()[0] < 1
