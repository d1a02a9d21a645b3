import random

import numpy as np
import pytest

from gristmill.llm import ngram_join
from gristmill.llm.components import components
from tests.llm.corpus import ODD_TEXTS, words


def grams(text):
    w = bytes(text or "", "utf-8").translate(ngram_join.LETTERS).split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(docs):
    sets = {i: grams(t) for i, t in docs}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(links[i]), min(seen) == i)
    return out


def near_copies(seed=7):
    rng = random.Random(seed)
    docs = []
    for _ in range(12):
        base = words(rng, rng.choice([4, 9, 60, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 50))):
                copy[rng.randrange(len(copy))] = "edited"
            docs.append(" ".join(copy))
    docs += docs[:9] + [docs[0].upper().replace(" ", ", ")] + ODD_TEXTS
    rng.shuffle(docs)
    return [(3 * i + 1, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("most", [2048, 4])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", most)
    docs = near_copies()
    frame = spark.createDataFrame([(i, t, 0, "b") for i, t in docs], "doc_id long, text string, id int, weight string")
    rows = ngram_join.near_duplicates(frame).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.class_id, r.n_links, r.kept) for r in rows} == brute_force(docs)


@pytest.mark.parametrize("sketch", [256, 100])
def test_classes_by_expressions_equal_brute_force(spark, monkeypatch, sketch):
    monkeypatch.setattr(ngram_join, "SKETCH", sketch)
    docs = near_copies()
    rng = random.Random(3)
    chain = [words(rng, 200)]
    for k in range(6):      # each text is similar to the next, but not to the one after that
        chain.append(chain[-1][:30 * k] + words(rng, 14) + chain[-1][30 * k + 14:])
    docs += [(1000 + i, " ".join(chain[k])) for i, k in enumerate([3, 0, 5, 1, 6, 4, 2])]
    expected = {i: c for i, (c, _, _) in brute_force(docs).items() if grams(dict(docs)[i])}
    assert {expected[i] for i in range(1000, 1007)} == {1000}
    rows = ngram_join.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(expected)
    assert {r.doc_id: r.class_id for r in rows} == expected


def test_runs_reach_the_recall_at_the_similarity():
    # chances that the n-grams looked at so far end in 0, 1, ... shared ones, without a whole run among them
    ends_in = [1.0] + [0.0] * (ngram_join.RUN - 1)
    for _ in range(ngram_join.RUNS + ngram_join.RUN - 1):
        ends_in = [sum(ends_in) * (1 - ngram_join.SIMILARITY), *(p * ngram_join.SIMILARITY for p in ends_in[:-1])]
    assert 1 - sum(ends_in) >= ngram_join.RECALL


def test_no_rows_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_join.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = ngram_join.near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], schema)).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, True)]


def test_classes_of_no_rows_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_join.near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0
    docs = [(2, "a b"), (2, "a b"), (2, "c"), (None, "a b"), (3, "A, b"), (4, None), (5, "?")]
    rows = ngram_join.near_duplicate_classes(spark.createDataFrame(docs, schema)).collect()
    assert sorted(tuple(r) for r in rows) == [(2, 2), (3, 2)]


def test_bands_reach_the_recall_at_the_similarity():
    bands, rows = ngram_join.band_shape(0.8, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99
    rng = np.random.default_rng(1)
    pairs, found = 600, 0
    for _ in range(pairs):
        x = rng.integers(0, 2**63, 110, dtype=np.uint64) * np.uint64(2)
        a, b = np.sort(x[:99]), np.sort(x[11:])   # 88 of 110 shared: similarity 0.8
        h = ngram_join.band_hashes(np.concatenate([a, b]), np.array([99, 99]), bands, rows)
        found += (h[0] == h[1]).any()
    assert found / pairs > 0.975


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    edges = [*random.Random(3).sample(path, len(path)), *((100, k) for k in range(101, 150)), (200, 200), (60, 59)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 150)} | {59: 59, 60: 59}
