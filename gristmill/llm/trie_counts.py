"""Token counts under a unigram vocabulary, with scores shared along a trie.

The distinct words a task meets are put into a trie. The best segmentation of a
prefix is worked out once for all words that share it, level by level with array
operations, and each word's number of tokens is stored at its last node.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.word_codes import per_worker

WORD_START = "▁"
UNKNOWN_BYTE = -30.0      # score of a byte of a character that no piece covers
MAX_KNOWN_WORDS = 2_000_000
PRIME = np.uint64(0x100000001B3)


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Pieces of a SentencePiece model with a log probability each.

    A unigram model has its own. Merge-based models only rank their pieces; the
    probability is then taken to fall with the rank, as word frequencies do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(s == int(s) for s in scores.values()):   # negative ranks
        return {piece: -math.log(10 - s) for piece, s in scores.items()}
    return scores


class TrieCounter:
    """Counts tokens of texts; the counts of words already met are remembered."""

    def __init__(self, pieces: dict[str, float]):
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.scores = np.append(np.array(list(pieces.values()), float)[order], -np.inf)
        self.known: dict[str, int] = {}

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(PRIME) + ord(c) + 1) % 2**64
        return h

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, which starts with a word-start mark of its own."""
        marked = [WORD_START + w for w in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        result = np.zeros(len(words), np.int64)
        node, live = np.zeros(len(words), np.int64), np.arange(len(words))
        # per node: hashes of its last characters, and scores and counts of the nodes above it
        hashes = np.zeros((1, 0), np.uint64)
        scores, counts = np.zeros((1, 1)), np.zeros((1, 1), np.int64)
        for depth in range(int(sizes.max(initial=0))):
            edges, node = np.unique(node << 21 | codes[starts[live] + depth], return_inverse=True)
            above, char = edges >> 21, edges & (1 << 21) - 1
            code = char.astype(np.uint64)[:, None] + np.uint64(1)
            hashes = np.concatenate([code, (hashes[above] * PRIME + code)], axis=1)[:, :self.longest]
            at = np.searchsorted(self.keys, hashes)
            piece = np.where(self.keys[at] == hashes, self.scores[at], -np.inf)
            scores, counts = scores[above], counts[above]
            total = scores + piece[:, :scores.shape[1]]
            best = total.argmax(axis=1)
            rows = np.arange(len(edges))
            value, tokens = total[rows, best], counts[rows, best] + 1
            width = 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
            spelt = scores[:, 0] + UNKNOWN_BYTE * width
            tokens = np.where(spelt > value, counts[:, 0] + width, tokens)
            value = np.maximum(value, spelt)
            scores = np.concatenate([value[:, None], scores], axis=1)[:, :self.longest]
            counts = np.concatenate([tokens[:, None], counts], axis=1)[:, :self.longest]
            ends = sizes[live] == depth + 1
            result[live[ends]] = tokens[node[ends]]
            live, node = live[~ends], node[~ends]
        return result

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and words of each text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {}
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()   # far quicker than to_pylist
        new = [w for w in distinct if w and w not in self.known]
        self.known.update(zip(new, self.count_words(new).tolist()))
        self.known[""] = 0
        tokens = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        filled = np.fromiter((w != "" for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        bounds = words.offsets.to_numpy().astype(np.int64)
        return tuple(np.diff(np.concatenate([[0], np.cumsum(x)])[bounds - bounds[0]]) for x in (tokens, filled))


def token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Number of tokens of every whole text under the most probable segmentation of its words.

    Returns a row per input row: ``doc_id``, ``n_tokens`` and ``n_words``. Words
    are separated by ASCII white space. A character that no piece covers counts
    a token for each of its UTF-8 bytes. A null or empty text counts 0. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": read_pieces(model_path)})

    def run(batches):
        counter = per_worker(shared.value, TrieCounter)
        for batch in batches:
            for block in blocks(batch, "text"):
                tokens, words = counter.count(pc.fill_null(block.column("text"), ""))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(tokens), pa.array(words)],
                                                 names=["doc_id", "n_tokens", "n_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, n_words long")
