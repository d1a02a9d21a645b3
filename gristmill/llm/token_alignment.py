"""Alignment of two tokenizers: where their tokens end together, and which tokens meet there.

Both token sequences of a text are cut at the byte offsets where a token of each
ends. All texts of a block are merged in lockstep: two arrays hold each text's
place in its A and B tokens, every step compares the ends of all texts at once,
marks a cut where they are equal and moves the place that lies behind (or both);
texts that are through leave the arrays.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.storage import stored
from gristmill.llm.word_codes import gather, read_tokenizer

BLOCK_CHARS = 2_000_000        # characters encoded at a time; a longer text is handled alone
BLOCK_IDS = 1_000_000          # bytes of ids counted or listed at a time
SPACE_MARK = "\u2581"          # stands for a space in the pieces of tokenizer B
LATIN = 0xC9                   # least first byte in UTF-8 of characters from U+0240 on
# How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_of_char() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes, in order,
    for the characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairEncoder:
    """Encodes texts with tokenizers A and B, a space before each text.

    Tokenizer A is run by a faster library from the ranks of its tokens. Merging by
    rank gives the tokenizer's own ids if each token, taken alone, is merged to itself
    from its bytes, which is checked. Texts with characters beyond ``LATIN`` go to the
    tokenizer itself, as the libraries may know different versions of Unicode.
    """

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_json)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        split = json.loads(a_json)["pre_tokenizer"]
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or self.a.normalizer:
            raise ValueError("tokenizer A must be a byte-level BPE with the usual split into words")
        byte = byte_of_char()
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        self.a_bytes = [special[i] if i in special else bytes(byte[c] for c in t) for i, t in enumerate(names)]
        self.ranked = None
        if all(i in special or [t.id for t in self.a.model.tokenize(name)] == [i] for i, name in enumerate(names)):
            ranks = {t: i for i, t in enumerate(self.a_bytes) if i not in special}
            self.ranked = Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size = np.fromiter(map(len, self.a_bytes), np.int64, len(self.a_bytes))
        self.b_size = np.fromiter(map(len, self.b_bytes), np.int64, len(self.b_bytes))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, all ids of the texts one after another and the number of ids of each text.

        A text that B does not give back byte for byte has none; A works on the bytes themselves.
        """
        found = [], []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            a, spaced = (), f" {text or ''}"
            data = spaced.encode()
            if not text or b"".join([self.b_bytes[i] for i in b]) != data:
                b = ()
            elif self.ranked and np.frombuffer(data, np.uint8).max() < LATIN:
                a = self.ranked.encode_to_numpy(spaced)
            else:
                a = self.a.encode(spaced, add_special_tokens=False).ids
            found[0].append(np.asarray(a, np.uint32))
            found[1].append(np.array(b, np.uint32))
        return [(np.concatenate([np.zeros(0, np.uint32), *side]), np.fromiter(map(len, side), np.int64, len(side)))
                for side in found]


def cuts(a_ends: np.ndarray, a_sizes: np.ndarray, b_ends: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each A token, and each B token, ends where a token of the other side ends.

    ``ends`` are byte offsets after each token, over all texts; both sides of a
    text cover the same bytes, so its last tokens always end together.
    """
    stop = np.cumsum(a_sizes)
    a, b = stop - a_sizes, np.cumsum(b_sizes) - b_sizes
    live = a_sizes > 0
    a, b, stop = a[live], b[live], stop[live]
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(a):
        x, y = a_ends[a], b_ends[b]
        both = x == y
        a_cut[a[both]] = True
        b_cut[b[both]] = True
        a = a + (x <= y)
        b = b + (y <= x)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return a_cut, b_cut


def _digits(n: int) -> np.ndarray:
    """Decimal digits of 0..n-1 as bytes, right-aligned with zero bytes before them."""
    width = len(str(max(n - 1, 0)))
    return np.array([str(i).rjust(width, "\0").encode() + b"\1" for i in range(n)]).view(np.uint8).reshape(n, width + 1)


def group_lists(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, last: np.ndarray,
                digits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3`` and the number of bytes of each group with its separator.

    ``last`` tells which groups end a text; no separator follows them.
    """
    a_count, b_count = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
    a_place = np.arange(len(a)) + np.repeat(np.cumsum(b_count) - b_count, a_count)
    b_place = np.arange(len(b)) + np.repeat(np.cumsum(a_count), b_count)
    chars = np.empty((len(a) + len(b), digits.shape[1]), np.uint8)
    chars[a_place], chars[b_place] = digits[a], digits[b]
    chars[:, -1] = ord(",")
    chars[a_place[a_cut], -1] = ord("|")
    chars[b_place[b_cut], -1] = np.where(last, 0, ord(";"))
    sizes = np.count_nonzero(chars, axis=1)
    total = np.concatenate([[0], np.cumsum(sizes)])[b_place[b_cut] + 1]
    chars = chars.ravel()
    return chars[chars != 0].tobytes(), np.diff(total, prepend=0)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary value for each text: the bytes of ``data`` up to its end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pack(ids: np.ndarray, flags: np.ndarray, sizes: np.ndarray, kind: str) -> tuple[pa.Array, pa.Array]:
    """Ids and flags of each text as binary values, a bit for each flag."""
    octets = -(-sizes // 8)
    bits = np.zeros(8 * octets.sum(), bool)
    bits[gather(8 * (np.cumsum(octets) - octets), sizes)] = flags
    values = ids.astype(kind)
    return _binary(values, np.cumsum(sizes) * values.itemsize), _binary(np.packbits(bits), np.cumsum(octets))


def unpack(ids: pa.Array, flags: pa.Array, sizes: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and the places of those with a flag."""
    octets = -(-sizes // 8)
    bits = np.unpackbits(np.frombuffer(b"".join(flags.to_pylist()), np.uint8))
    return (np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int64),
            np.flatnonzero(bits[gather(8 * (np.cumsum(octets) - octets), sizes)]))


def align_tokens(docs: DataFrame, tokenizers: tuple[str, str] | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align the tokens of every whole text under tokenizers A and B.

    ``tokenizers`` are the paths of a byte-level BPE (JSON) and of a sentencepiece
    BPE model that puts a space before a text, as is done for A here; strings of
    special tokens are plain text. Returns per input row ``key`` and

    * ``n_a``, ``n_b``: tokens of each side;
    * ``n_groups``: stretches between offsets where tokens of both sides end;
    * ``n_links``: pairs of tokens that end together, one for each such offset;
    * ``count_sum``: how often the linked id pairs are linked in all texts, summed;
    * ``n_best``: links whose pair is the most frequent one of its B id, ties included;
    * ``groups``: ids of the groups, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those a tokenizer changes, have no tokens: zeros and
    an empty string. Repeated and null keys stay; other columns are ignored.

    Tokens of linked pairs end alike, so one is the end of the other, and there are at
    most as many pairs as the vocabularies have bytes: the table of counts sent to
    all tasks stays under a few megabytes however many texts there are.
    """
    a_path, b_path = tokenizers or default_tokenizers()
    a_json = read_tokenizer(a_path)
    with open(b_path, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast({"a": a_json, "b": f.read()})
    probe = PairEncoder(a_json, spec.value["b"])
    a_kind, b_kind = ("<u2" if len(x) <= 1 << 16 else "<u4" for x in (probe.a_bytes, probe.b_bytes))
    n_ids = max(len(probe.a_bytes), len(probe.b_bytes))

    def encode(batches):
        shared = spec.value
        if "encoder" not in shared:                  # kept for all tasks of a worker process
            shared["encoder"] = PairEncoder(shared["a"], shared["b"])
        encoder = shared["encoder"]
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_CHARS):
                (a, a_sizes), (b, b_sizes) = encoder.encode(block.column("text").to_pylist())
                a_cut, b_cut = cuts(np.cumsum(encoder.a_size[a]), a_sizes, np.cumsum(encoder.b_size[b]), b_sizes)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(a_sizes), pa.array(b_sizes),
                     *pack(a, a_cut, a_sizes, a_kind), *pack(b, b_cut, b_sizes, b_kind)],
                    names=["key", "n_a", "n_b", "a", "a_cuts", "b", "b_cuts"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    aligned = stored(rows.mapInArrow(encode, f"key {kind}, n_a long, n_b long, a binary, a_cuts binary, b binary, "
                                             "b_cuts binary"), "aligned-tokens")

    def tokens(block):
        return [x for side, kind in (("a", a_kind), ("b", b_kind)) for x in unpack(
            block.column(side), block.column(f"{side}_cuts"), block.column(f"n_{side}").to_numpy(), kind)]

    def count(batches):
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for block in blocks(batch, "a", BLOCK_IDS):
                a, a_cut, b, b_cut = tokens(block)
                new, n = np.unique(b[b_cut] << 32 | a[a_cut], return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    totals = (aligned.drop("key").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow())
    pairs, n = totals.column("pair").to_numpy(), totals.column("n").to_numpy()
    first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    most = np.maximum.reduceat(n, first).repeat(np.diff(first, append=len(n))) if len(n) else n
    table = docs.sparkSession.sparkContext.broadcast((pairs, n, n == most))

    def finish(batches):
        pairs, n, best = table.value
        digits = _digits(n_ids)
        for batch in batches:
            for block in blocks(batch, "a", BLOCK_IDS):
                a, a_cut, b, b_cut = tokens(block)
                at = np.searchsorted(pairs, b[b_cut] << 32 | a[a_cut])
                ends = np.searchsorted(a_cut, np.concatenate([[0], np.cumsum(block.column("n_a").to_numpy())]))
                groups = np.diff(ends)
                last = np.zeros(len(a_cut), bool)
                last[ends[1:][groups > 0] - 1] = True
                data, lengths = group_lists(a, b, a_cut, b_cut, last, digits)
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends]) for x in (best, n)]
                texts = np.concatenate([[0], np.cumsum(lengths)])[ends[1:]]
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), block.column("n_a"), block.column("n_b"),
                     *(pa.array(x, pa.int64()) for x in (groups, groups, *sums)), _binary(data, texts).cast(pa.string())],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(finish, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                      "count_sum long, groups string").withColumnRenamed("key", key)
