import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from gristmill.llm import bpe_chunks, word_codes
from tests.llm.corpus import ODD_TEXTS, text


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(word_codes.default_tokenizer())
    t.no_padding()
    t.no_truncation()
    return t


def expected(tokenizer, t):
    ids = tokenizer.encode(t or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_equals_the_library_on_shared_passages_and_odd_texts(spark, tokenizer):
    rng = random.Random(1)
    passage = text(rng, 900)
    texts = [text(rng, 40) + passage[k:] + text(rng, 30) for k in range(0, 40, 3)] + ODD_TEXTS + [passage * 5]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded int")
    rows = {r.doc_id: r for r in bpe_chunks.encode_documents(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids, decoded = expected(tokenizer, t)
        assert list(struct.unpack(f"<{len(rows[i].ids) // 4}I", rows[i].ids)) == ids, t
        assert rows[i].decoded == decoded


def test_chunks_of_a_shared_passage_are_encoded_once(tokenizer):
    rng = random.Random(2)
    passage = text(rng, 3000)
    encoder = bpe_chunks.ChunkEncoder(word_codes.read_tokenizer(word_codes.default_tokenizer()))
    encoder.encode(["ab cd " + passage])
    before = len(encoder.known)
    encoder.encode(["quite another beginning " + passage])
    assert len(encoder.known) - before <= 4


def test_forgotten_chunks_and_words_are_encoded_again(monkeypatch, tokenizer):
    monkeypatch.setattr(bpe_chunks, "MAX_CACHED_IDS", 10)
    monkeypatch.setattr(word_codes, "MAX_KNOWN_WORDS", 10)
    encoder = bpe_chunks.ChunkEncoder(word_codes.read_tokenizer(word_codes.default_tokenizer()))
    rng = random.Random(3)
    for _ in range(4):
        t = text(rng, 200)
        assert encoder.encode([t, t])[0].tolist() == expected(tokenizer, t)[0] * 2


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert bpe_chunks.encode_documents(spark.createDataFrame([], schema)).count() == 0
    twice = bpe_chunks.encode_documents(spark.createDataFrame([(1, "ab"), (1, "ab"), (None, "ab")], schema)).collect()
    assert len(twice) == 3 and len({bytes(r.ids) for r in twice}) == 1


def test_refuses_a_tokenizer_that_keeps_white_space():
    with pytest.raises(ValueError, match="white space"):
        word_codes.WordEncoder(word_codes.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
