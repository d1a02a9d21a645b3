import random
import re

import pyarrow as pa

from gristmill.llm import trie_counts
from tests.llm.corpus import ODD_TEXTS, text


def best_count(word, pieces):
    """Plain dynamic programming over one word."""
    word = trie_counts.WORD_START + word
    best = [(0.0, 0)]
    for i in range(1, len(word) + 1):
        size = len(word[i - 1].encode())
        options = [(best[k][0] + pieces[word[k:i]], best[k][1] + 1) for k in range(max(0, i - 40), i) if word[k:i] in pieces]
        options.append((best[i - 1][0] + trie_counts.UNKNOWN_BYTE * size, best[i - 1][1] + size))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_equals_plain_segmentation(spark):
    pieces = trie_counts.read_pieces()
    rng = random.Random(3)
    texts = [text(rng, 150) for _ in range(5)] + [t if t is None or len(t) < 5000 else t[:300] for t in ODD_TEXTS]
    texts += ["international internationally internationalisation Inter", "a" * 400]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = {r.doc_id: r for r in trie_counts.token_counts(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        words = [w for w in re.split(r"[ \t\n\r\f\v]+", t or "") if w]
        assert rows[i].n_words == len(words)
        assert rows[i].n_tokens == sum(best_count(w, pieces) for w in words), t


def test_shared_prefixes_and_no_rows(spark):
    counter = trie_counts.TrieCounter({"▁": -1.0, "ab": -1.0, "abc": -1.5, "c": -3.0, "▁ab": -1.1})
    tokens, words = counter.count(pa.array(["abc ab", "", "abcc abx"]))
    assert tokens.tolist() == [2 + 1, 0, 3 + 2] and words.tolist() == [2, 0, 2]
    assert trie_counts.token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
