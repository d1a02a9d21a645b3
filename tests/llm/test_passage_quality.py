import random

import numpy as np

from gristmill.llm import passage_quality as pq
from tests.llm.corpus import ODD_TEXTS, words


def noisy(rng, n):
    """Made-up low quality: words with marks, in capitals, or each one twice."""
    w = words(rng, n)
    return [[x + "###" for x in w], [x.upper() + "!" for x in w], [x for x in w for _ in (0, 1)]][rng.randrange(3)]


def sample(rng, n):
    """Texts and labels; a bad text is clean but for one passage."""
    texts, labels = [], []
    for i in range(n):
        w = words(rng, rng.randint(60, 300))
        if i % 3 == 0:
            at = rng.randrange(len(w))
            w[at:at] = noisy(rng, 60)
        texts.append(" ".join(w))
        labels.append(int(i % 3 > 0))
    return texts, labels


def test_held_out_texts_with_one_bad_passage(spark):
    rng = random.Random(7)
    texts, labels = sample(rng, 900)
    docs = spark.createDataFrame([(i, t, "x", 0.1) for i, t in enumerate(texts)], "doc_id long, text string, quality string, label double")
    marks = spark.createDataFrame([*enumerate(labels[:600]), (601, None), (None, 1), (9999, 1)], "doc_id long, quality int")
    model = pq.fit(docs, marks)
    rows = {r.doc_id: r for r in pq.score_quality(docs, model).collect()}
    assert len(rows) == 900 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    assert np.mean([rows[i].predicted == labels[i] for i in range(600, 900)]) >= 0.95


def test_attention_falls_on_the_passage_that_matters():
    rng = random.Random(8)
    texts, labels = sample(rng, 600)
    x, sizes = pq.encode_passages(texts)
    weights = pq.train(x.astype(float), sizes, np.array(labels, float))
    text = words(rng, 400)
    text[200:200] = [w + "###" for w in words(rng, 50)]        # the fifth passage
    x, sizes = pq.encode_passages([" ".join(text)])
    assert pq._attend(weights, x, np.array([0]), sizes)["a"].argmax() == 4


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    sizes, first, label = np.array([1, 3, 2]), np.array([0, 1, 4]), np.array([1.0, 0, 1])
    x = rng.normal(size=(6, 5))
    shapes = {"encode": (5, 4), "encode_bias": (4,), "value": (4, 3), "gate": (4, 3), "attend": (3,), "score": (4,), "score_bias": ()}
    weights = {k: np.asarray(rng.normal(0, 0.5, s)) for k, s in shapes.items()}

    def loss(w):
        p = pq._attend(w, x, first, sizes)["p"]
        return -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()

    for name, slope in pq._gradients(weights, x, first, sizes, label).items():
        for at in np.ndindex(shapes[name]):
            step = np.zeros(shapes[name])
            step[at] = 1e-5
            change = loss(weights | {name: weights[name] + step}) - loss(weights | {name: weights[name] - step})
            assert abs(change / 2e-5 - np.asarray(slope)[at]) < 1e-6


def test_passages_do_not_depend_on_the_other_texts():
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + [" ".join(words(rng, n)) for n in (1, 49, 50, 51, 500)] + ["  a  a\n\n b "]
    together, sizes = pq.encode_passages(texts)
    apart = [pq.encode_passages([t]) for t in texts]
    assert sizes.tolist() == [s[0] for _, s in apart]
    assert np.allclose(together, np.concatenate([x for x, _ in apart]))
    assert sizes[-6:].tolist() == [1, 1, 1, 2, 10, 1]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (None, "a b"), (None, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert pq.fit(docs, nothing) is None
    assert {r.score for r in pq.score_quality(docs, None).collect()} == {0.5}
    model = pq.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(len(ODD_TEXTS))], "doc_id long, quality int"))
    rows = pq.score_quality(docs, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in rows)
    assert pq.score_quality(docs.limit(0), model).count() == 0
