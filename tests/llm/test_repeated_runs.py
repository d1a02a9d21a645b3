import random
import re

import numpy as np

from gristmill.llm import repeated_runs as rr
from tests.llm.corpus import ODD_TEXTS, words


def expected(w, min_words):
    """Every maximal stretch of each period, the least period first."""
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(min_words, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((start, q, length) for (start, length), q in found.items())


def periodic(rng, n, kinds):
    """Made-up words, often with an end that repeats a passage."""
    w = [str(rng.randrange(kinds)) for _ in range(n)]
    if n and rng.random() < 0.6:
        a, p = rng.randrange(n), rng.randint(1, max(1, n // 3))
        w = [w[i] if i < a else w[a + (i - a) % p] for i in range(n)]
    return w


def test_finds_the_runs_of_a_plain_search():
    rng = random.Random(1)
    for min_words in (2, 3, 5, 12):
        for _ in range(300):
            texts = [periodic(rng, rng.randint(0, 60), rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 4))]
            codes = np.array([int(x) for w in texts for x in w], np.int64)
            found = rr.find_runs(codes, np.array([len(w) for w in texts]), min_words)
            got = [[] for _ in texts]
            for text, start, length, period in zip(*(x.tolist() for x in found)):
                got[text].append((start, period, length))
            assert got == [expected(w, min_words) for w in texts]


def test_tries_in_small_parts(monkeypatch):
    monkeypatch.setattr(rr, "TRIED_AT_ONCE", 3)
    codes = np.array([0, 1, 2, 3, 4] * 9 + [7] * 30 + [1, 2] * 8)
    start, length, period = (x.tolist() for x in rr.find_runs(codes, np.array([len(codes)]))[1:])
    assert list(zip(start, length, period)) == [(0, 45, 5), (45, 30, 1), (75, 16, 2)]


def test_whole_texts_odd_rows_and_clashing_columns(spark):
    rng = random.Random(2)
    passage = words(rng, 40)
    texts = [*ODD_TEXTS, "  go on " * 30, "\n".join(passage * 4) + " end", " ".join(words(rng, 60_000)), "a\xa0b\x1c " * 12]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "ha " * 12, "x")] * 2,
                                 "doc_id long, text string, runs string")
    rows = rr.repeated_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        t = "ha " * 12 if r.doc_id is None else texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = [] if len(w) > 10_000 else expected(w, 12)
        assert (r.n_words, [(x.start, x.period, x.length) for x in r.runs]) == (len(w), runs)
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert rr.repeated_runs(docs.limit(0)).count() == 0
