import random
import struct

import numpy as np
from tokenizers import Tokenizer

from gristmill.llm import token_files
from gristmill.llm.word_codes import default_tokenizer
from tests.llm.corpus import ODD_TEXTS, text


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    phrase = rng.integers(0, 500, 300)
    for ids in (rng.integers(0, 40, 5000), np.tile(phrase, 40), np.zeros(3000, int), np.array([7]), np.zeros(0, int),
                np.arange(500)):
        sequence, rules = token_files.compress(ids, 500)
        lengths = token_files.expansion_lengths(rules, 500)
        assert token_files.expand(sequence, rules, lengths, 500).tolist() == ids.tolist()
        block = {"first_symbol": 500} | {k: v.astype("<u4").tobytes() for k, v in
                                         (("sequence", sequence), ("rules", rules), ("lengths", lengths))}
        for _ in range(20):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
            assert token_files.read_range(block, a, b).tolist() == ids[a:b].tolist()
    sequence, rules = token_files.compress(np.tile(phrase, 40), 500)
    assert len(sequence) + 2 * len(rules) < 40 * 300 / 4


def test_no_pair_that_pays_is_left():
    rng = np.random.default_rng(6)
    phrases = [rng.integers(0, 300, n) for n in (2, 3, 5, 9, 40)]
    for ids in (rng.integers(0, 30, 9000), np.concatenate([phrases[i] for i in rng.integers(0, 5, 3000)]),
                np.repeat(rng.integers(0, 9, 700), rng.integers(1, 9, 700)), np.tile([1, 2, 3, 2], 500)):
        sequence, _ = token_files.compress(ids, 300)
        ends: dict[tuple[int, int], list[int]] = {}
        for i, pair in enumerate(zip(sequence.tolist(), sequence[1:].tolist())):
            places = ends.setdefault(pair, [])
            if not places or places[-1] < i:
                places.append(i + 1)
        assert max(map(len, ends.values()), default=0) < token_files.MIN_USES


def test_files_hold_every_document_in_order(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_CHARS", 3000)
    rng = random.Random(5)
    texts = [text(rng, rng.randint(1, 300)) for _ in range(40)] + ODD_TEXTS
    keys = rng.sample(range(-50, 1000), len(texts))
    docs = spark.createDataFrame([(k, t, 1) for k, t in zip(keys, texts)], "doc_id long, text string, part int")
    token_files.write_tokens(docs.repartition(5), f"{tmp_dir}/tokens")
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_dir}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for k, t in sorted(zip(keys, texts), key=lambda kt: kt[0]):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert rows[k].start == start
        assert list(struct.unpack(f"<{len(ids)}I", rows[k].ids)) == ids
        start += len(ids)
    assert len(rows) == len(texts)


def test_no_rows_and_repeated_or_missing_ids(spark, tmp_dir):
    schema = "doc_id long, text string"
    token_files.write_tokens(spark.createDataFrame([], schema), f"{tmp_dir}/none")
    assert token_files.read_tokens(spark, f"{tmp_dir}/none").count() == 0
    token_files.write_tokens(spark.createDataFrame([(2, "b"), (2, "a a"), (None, "c")], schema), f"{tmp_dir}/some")
    rows = token_files.read_tokens(spark, f"{tmp_dir}/some").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (2, 2), (2, 5)]
