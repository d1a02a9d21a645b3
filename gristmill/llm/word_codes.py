"""Fast exact encoding for tokenizers that drop white space.

Such a tokenizer encodes each white-space-separated word on its own, so every
distinct word needs encoding only once per task; texts are then assembled from
the words' ids with array operations.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATOR = "\x00"      # stands between words encoded in one call; words holding it go alone
WORDS_PER_CALL = 2000
MAX_KNOWN_WORDS = 1_000_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, read once where the job is planned and sent with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def per_worker(shared: dict, make: Callable[[str], object]) -> object:
    """The encoder a worker process keeps for all its tasks.

    A broadcast value outlives the task that first reads it, so what one task
    has encoded is known to the next. ``shared`` is such a value and holds the
    tokenizer's JSON.
    """
    if "encoder" not in shared:
        shared["encoder"] = make(shared["tokenizer"])
    return shared["encoder"]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the concatenated ranges [start, start + length)."""
    lengths = lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts.astype(np.int64) - (ends - lengths), lengths) + np.arange(total)


class WordEncoder:
    """Encodes texts as the tokenizer would, remembering the ids of each word.

    Memory is bounded: past ``MAX_KNOWN_WORDS`` the remembered words are
    forgotten and encoded again when they return.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(tokenizer_json)
        if self._ids("a b") != self._ids("a") + self._ids("b") or len(self._ids(SEPARATOR)) != 1:
            raise ValueError("this encoder needs a tokenizer that drops white space")
        self.separator_id = self._ids(SEPARATOR)[0]
        # A lower-case word of letters passes these normalizers unchanged and is one
        # unit of the tokenizer, whose last id alone is marked as the end of a word.
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        suffix = spec["model"].get("end_of_word_suffix")
        self.plain, self.marks = None, ""
        if suffix and "Lowercase" in steps and set(steps) <= {"NFC", "Lowercase", "Replace"}:
            spec["normalizer"] = None
            self.plain = Tokenizer.from_str(json.dumps(spec))
            self.plain.no_padding()
            self.plain.no_truncation()
            self.ends_word = np.zeros(self.plain.get_vocab_size(with_added_tokens=True), bool)
            self.ends_word[[i for t, i in self.plain.get_vocab().items() if t.endswith(suffix)]] = True
            self.marks = "".join(m for m in ",." if self._ids("ab" + m) == self._ids("ab") + self._ids(m))
        self.forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _store(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        if len(lengths) != len(words):
            raise ValueError("the tokenizer did not keep words apart")
        base = len(self.starts)
        self.known.update(zip(words, range(base, base + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _call(self, tokenizer, words: list[str], between: str) -> np.ndarray:
        texts = [between.join(words[i:i + WORDS_PER_CALL]) + between for i in range(0, len(words), WORDS_PER_CALL)]
        found = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found) if found else np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: letters alone, letters and a comma or stop, and all others."""
        stems, marked, other = {}, [], []
        for w in words:
            stem = w[:-1] if w[-1:] in self.marks else w
            low = stem.lower()
            if self.plain and low.isalpha() and (low.isascii() or low == stem and unicodedata.is_normalized("NFC", w)):
                stems[low] = None
                if low != w:
                    marked.append((w, low))
            else:
                other.append(w)
        stems = [w for w in stems if w not in self.known]
        if stems:
            ids = self._call(self.plain, stems, " ")
            self._store(stems, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        if marked:
            index = np.fromiter((self.known[low] for _, low in marked), np.int64, len(marked))
            lengths = self.lengths[index]
            ids = self.ids[gather(self.starts[index], lengths)]
            code = {m: self._ids(m)[0] for m in self.marks}
            last = np.array([code.get(w[-1], -1) for w, _ in marked], np.int32)
            has = last >= 0
            self._store([w for w, _ in marked], np.insert(ids, np.cumsum(lengths)[has], last[has]), lengths + has)
        joined = [w for w in other if SEPARATOR not in w]
        if joined:
            ids = self._call(self.tokenizer, joined, f" {SEPARATOR} ")
            stops = np.flatnonzero(ids == self.separator_id)
            self._store(joined, np.delete(ids, stops), np.diff(stops, prepend=-1) - 1)
        for w in (w for w in other if SEPARATOR in w):
            ids = np.array(self._ids(w), np.int32)
            self._store([w], ids, np.array([len(ids)]))

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        array = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        if not len(array):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.known) > MAX_KNOWN_WORDS:
            self.forget()
        words = pc.ascii_split_whitespace(array)
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)   # far quicker than to_pylist
        index = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = distinct[index < 0].tolist()
        if new:
            self._learn(new)
            index[index < 0] = np.fromiter(map(self.known.get, new), np.int64, len(new))
        index = index[coded.indices.to_numpy()]
        lengths = self.lengths[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = bounds - bounds[0]
        return self.ids[gather(self.starts[index], lengths)], ends[bounds[1:]] - ends[bounds[:-1]]
