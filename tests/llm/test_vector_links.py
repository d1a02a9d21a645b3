import math

import numpy as np
import pytest

from gristmill.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, id string, weight int"


def brute_force(rows, cosine=0.9):
    x = {}
    for i, v in rows:
        good = v is not None and len(v) and all(c is not None and math.isfinite(c) for c in v) and any(v)
        x[i] = np.array(v, np.float32).astype(float) if good else None
    ids = sorted(x)
    links = {i: {j for j in ids if j != i and x[i] is not None and x[j] is not None and len(x[i]) == len(x[j])
                 and x[i] @ x[j] / np.linalg.norm(x[i]) / np.linalg.norm(x[j]) >= cosine} for i in ids}
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


@pytest.mark.parametrize("most", [1024, 20])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(vector_links, "GROUP_ROWS", most)
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(300, 32)))
    for size in (2, 5, 60):
        centre = rng.normal(size=32)
        vectors += [centre * rng.uniform(0.5, 3) + rng.normal(size=32) * 0.12 for _ in range(size)]
    vectors += [vectors[0]] * 4 + [-vectors[1], vectors[2][:7], vectors[2][:7] * 2]
    rows = [(5 * i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(1, None), (2, []), (3, [0.0] * 32), (4, [math.nan] + [1.0] * 31), (6, [None] + [1.0] * 31),
             (7, [math.inf] + [1.0] * 31), (8, [0.0, -0.0, 1.0]), (9, [0.0, 0.0, 1.0]), (11, [5.0]), (12, [2.0])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in [*rows, rows[0]]] + [(None, [1.0], "y", 2)], SCHEMA)
    found = vector_links.near_vectors(frame).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_no_rows(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("parts", [8, 100, 500, 5000])   # up to a hundred million vectors
def test_recall_at_the_cosine_itself(parts):
    lists, window, enough = vector_links.calibrate(64, parts, 0.9, 0.99)
    projections = vector_links.Projections(64, parts, lists)
    rng = np.random.default_rng(9)
    u, w = (vector_links._unit(rng.normal(size=(3000, 64))) for _ in range(2))
    w = vector_links._unit(w - (w * u).sum(axis=1, keepdims=True) * u)
    found = vector_links.collisions(*projections.furthest(u), *projections.furthest(0.9 * u + 0.19 ** 0.5 * w), window)[0]
    assert (found >= enough).mean() > 0.98
