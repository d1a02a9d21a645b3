"""BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last characters decides where a text is cut, so equal
passages are cut alike wherever they stand. Each distinct chunk is
encoded once while its worker remembers it. A cut may fall inside a word; that word is taken out of both
chunks and encoded anew over the joined text, from white space to white space,
where the encodings of both sides agree exactly with that of the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.word_codes import WordEncoder, default_tokenizer, gather, per_worker, read_tokenizer

WINDOW = 8                    # characters the rolling hash covers
MEAN_CHUNK = 512              # characters between cuts, on average; a power of two
BLOCK_CHARS = 2_000_000       # characters handled at a time
MAX_CACHED_IDS = 5_000_000    # ids of remembered chunks, before they are forgotten


def cut_points(codes: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last ``WINDOW`` characters cuts."""
    if len(codes) < WINDOW:
        return np.zeros(0, np.int64)
    h = np.zeros(len(codes) - WINDOW + 1, np.uint32)
    for k in range(WINDOW):
        h *= np.uint32(0x01000193)
        h += codes[k:len(codes) - WINDOW + 1 + k]
    h *= np.uint32(0x9E3779B1)
    return np.flatnonzero(h >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1) == 0) + WINDOW


def segments(text: str, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Cut ``text``, documents one after another from ``starts``, into chunks and joint words.

    Returns the pieces in order and the number of pieces before each document.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    cuts = cut_points(codes)
    spaces = np.flatnonzero((codes == 32) | (codes == 10))
    # the word around each cut: from the white space before it to the one after it
    k = np.searchsorted(spaces, cuts)
    ends = np.concatenate([spaces, [len(codes)]])[k]
    begins = np.concatenate([[-1], spaces])[k] + 1
    marks = np.unique(np.concatenate([starts, begins, ends, [len(codes)]]))
    bounds = marks.tolist()
    return ([text[a:b] for a, b in zip(bounds, bounds[1:])], np.searchsorted(marks, starts))


class ChunkEncoder:
    """Encodes blocks of documents, each distinct chunk once while it is remembered."""

    def __init__(self, tokenizer_json: str):
        self.words = WordEncoder(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        if len(self.ids) > MAX_CACHED_IDS:
            self.forget()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        pieces, first = segments("".join(texts), np.cumsum(sizes) - sizes)
        known = self.known
        new = list(dict.fromkeys(p for p in pieces if p not in known))
        ids, lengths = self.words.encode(new)
        known.update(zip(new, range(len(self.starts), len(self.starts) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        index = np.fromiter((known[p] for p in pieces), np.int64, len(pieces))
        lengths = self.lengths[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([first, [len(pieces)]])]
        # an empty text starts where the next one does, so it gets no pieces
        return self.ids[gather(self.starts[index], lengths)], np.diff(ends)


class Decoder:
    """Decodes ids as the tokenizer's ``decode(ids, skip_special_tokens=False)``."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        if tokenizer.decoder is None:  # then decoding joins the ids' strings with spaces
            tokens = [(tokenizer.id_to_token(i) or "").encode() + b" "
                      for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
            self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            self.starts = np.cumsum(self.lengths) - self.lengths
            self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str | bytes]:
        ends = np.concatenate([[0], np.cumsum(counts)])
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode_batch([ids[a:b].tolist() for a, b in zip(ends, ends[1:])],
                                               skip_special_tokens=False)
        lengths = self.lengths[ids]
        text = self.bytes[gather(self.starts[ids], lengths)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(lengths)])[ends].tolist()
        return [text[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_CHARS):
    """Slices of the batch whose texts hold about ``most`` bytes at most, at least a row each."""
    size = batch.column(column).nbytes
    rows = max(1, int(batch.num_rows * most / max(size, 1)))
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded`` (string). One row per input row, repeated and null keys
    included; a null or empty text has no ids and decodes to the empty text.
    Other columns are ignored. The tokenizer must drop white space. No row is
    shuffled, so one hot source or group of copies costs no more than others.
    """
    spec = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_tokenizer(tokenizer_path or default_tokenizer())})

    def run(batches):
        encoder = per_worker(spec.value, ChunkEncoder)
        decoder = Decoder(encoder.words.tokenizer)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids, counts = encoder.encode([t or "" for t in block.column("text").to_pylist()])
                data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                yield pa.RecordBatch.from_arrays([
                    block.column("key"),
                    pa.array([data[a:b] for a, b in zip([0, *ends], ends)], pa.binary()),
                    pa.array(decoder.decode(ids, counts), pa.string())], names=["key", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
