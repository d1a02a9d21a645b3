"""Runs of periodically repeated words, found with an enhanced suffix array.

A text that repeats a passage back to back holds squares: a stretch of words
followed by itself. At the right end of every run stands a square whose two
halves are followed by different words. Its halves are two suffixes of the text
that share exactly the length of a half, so they part at one boundary of the
suffix array. Each boundary splits an interval of suffixes with a common prefix;
only the suffixes of its smaller side are tried, by looking up whether the suffix
one prefix length further on, or back, stands on the other side. Squares are then
rotated to the left as far as the repetition holds, and equal results merged.

All texts of a block are sorted together, but no suffix equals one of another text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.word_codes import gather

MIN_WORDS = 12           # words in the shortest run reported
BLOCK_CHARS = 2_000_000  # characters handled at a time; a longer text is handled alone
TRIED_AT_ONCE = 4_000_000


class Suffixes:
    """Classes of suffixes that share their first 1, 2, 4, ... words, and the sorted suffixes.

    ``levels[k][i]`` names the class of position ``i`` by its first 2^k words.
    Classes are numbered by their place in the suffix array, which is sorted by
    repeated doubling; suffixes alone in their class are not sorted any further.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        order = np.argsort(words, kind="stable")
        at = words[order]
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if n else np.zeros(0, np.int64)
        sizes = np.diff(first, append=n)
        rank = np.empty(n, np.int32)
        rank[order] = np.repeat(first, sizes)
        self.levels = [rank]
        self.shared = [order[np.repeat(sizes, sizes) > 1]]   # positions not alone in their class
        while len(self.shared[-1]):
            rank, open_ = self.levels[-1], self.shared[-1]
            key = rank[open_].astype(np.int64) * n + rank[open_ + (1 << len(self.levels) - 1)]
            sort = np.argsort(key, kind="stable")
            key, open_ = key[sort], open_[sort]
            old = key // n
            new_class = np.concatenate([[True], key[1:] != key[:-1]])
            first = np.flatnonzero(new_class)
            new_old = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
            inside = np.repeat(first, np.diff(first, append=len(key))) \
                - np.repeat(new_old, np.diff(new_old, append=len(key)))
            rank = rank.copy()
            rank[open_] = old + inside
            alone = new_class & np.append(new_class[1:], True)
            self.levels.append(rank)
            self.shared.append(open_[~alone])

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that the suffixes at ``a`` and ``b`` share; ``a`` and ``b`` differ."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            rank = self.levels[k]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << k
        return length

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that stand right before ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            rank, step = self.levels[k], 1 << k
            x, y = a - length - step, b - length - step
            fits = (x >= 0) & (y >= 0)
            length += (fits & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)])).astype(np.int64) << k
        return length


def boundaries(lcp: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Boundaries with a common prefix of ``least`` words or more, and the suffixes each one splits.

    Boundary ``k`` parts the sorted suffixes ``low..k-1`` from ``k..high-1``.
    """
    splits, low, high = [], [], []
    stack: list[tuple[int, int]] = []       # boundaries still open, with their place in the result
    floor = 0                               # the last boundary below ``least``
    depth = lcp.tolist()
    for k, d in enumerate(depth + [0]):
        while stack and depth[stack[-1][0]] > d:
            high[stack.pop()[1]] = k
        if d < least:
            floor = k
        else:
            low.append(stack[-1][0] if stack else floor)
            stack.append((k, len(splits)))
            splits.append(k)
            high.append(0)
    return tuple(np.array(x, np.int64) for x in (splits, low, high))


def find_runs(codes: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Text, start, length and smallest period of every run, by text, start and period.

    ``codes`` holds the words of all texts one after another as numbers, ``sizes``
    the number of words of each text. A run is as long as its period allows, at
    least ``min_words`` and two periods. A run of L words holds a square at its
    end whose halves have over L / 4 words, so shorter common prefixes are skipped.
    """
    least = max(1, min_words // 4 + 1)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    words = np.full(len(text), -1, np.int64)
    place = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)
    kinds = int(codes.max(initial=0)) + 2
    words[place] = codes
    words += 1 + text * kinds             # each text has words, and an end, of its own
    suffixes = Suffixes(words)
    level = least.bit_length() - 1
    nothing = tuple(np.zeros(0, np.int64) for _ in range(4))
    if len(suffixes.shared) <= level or not len(suffixes.shared[level]):
        return nothing
    some = suffixes.shared[level]
    some = some[np.argsort(suffixes.levels[-1][some])]
    rank = suffixes.levels[level][some]
    lcp = np.zeros(len(some), np.int64)
    near = np.flatnonzero(rank[1:] == rank[:-1]) + 1
    lcp[near] = suffixes.common_prefix(some[near - 1], some[near])
    spot = np.full(len(words), -1, np.int64)
    spot[some] = np.arange(len(some))

    splits, low, high = boundaries(lcp, least)
    left = splits - low <= high - splits                      # the smaller side of each boundary
    begin, size = np.where(left, low, splits), np.where(left, splits - low, high - splits)
    other, other_end = np.where(left, splits, low), np.where(left, high, splits)
    squares = []
    parts = np.searchsorted(np.cumsum(size), np.arange(TRIED_AT_ONCE, size.sum() + TRIED_AT_ONCE, TRIED_AT_ONCE))
    for a, b in zip([0, *(parts + 1)], parts + 1):
        here = slice(a, b)
        of = np.repeat(np.arange(len(splits))[here], size[here])
        suffix, half = some[gather(begin[here], size[here])], lcp[splits[of]]
        for ahead in (half, -half):
            mate = suffix + ahead
            inside = (mate >= 0) & (mate < len(words))
            at = np.where(inside, spot[np.where(inside, mate, 0)], -1)
            hit = (at >= other[of]) & (at < other_end[of])
            squares.append(np.stack([np.minimum(suffix, mate)[hit], half[hit]]))
    start, half = np.concatenate(squares, axis=1)
    if not len(start):
        return nothing
    end = start + 2 * half
    start = start - suffixes.common_suffix(start, start + half)

    order = np.lexsort([half, end, start])
    start, end, period = start[order], end[order], half[order]
    once = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])
    start, end, period = start[once], end[once], period[once]
    for q in range(least, 0, -1):                              # periods below the prefixes looked at
        repeats = suffixes.common_prefix(start, np.minimum(start + q, end)) >= end - start - q
        period = np.where(repeats, np.minimum(period, q), period)
    long = end - start >= np.maximum(min_words, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort([period, start])
    start, end, period = start[order], end[order], period[order]
    owner = text[start]
    return owner, start - (ends - sizes + np.arange(len(sizes)))[owner], end - start, period


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of all texts in order, and the words of each text."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = found.offsets.to_numpy().astype(np.int64)
    coded = found.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, "").as_py()             # stands before leading white space
    real = codes != empty
    before = np.concatenate([[0], np.cumsum(real)])
    return coded.dictionary, codes[real], np.diff(before[offsets - offsets[0]])


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of repeated words in every whole text, and the text with each run cut to its first period.

    Words are parted by ASCII white space and numbered from 0. Returns ``key``,
    ``n_words``, ``runs`` (array of ``start``, ``length`` and ``period`` in words,
    by start and period) and ``collapsed`` (the words left, joined by single
    spaces). One row per input row, repeated and null keys included; null, empty
    and blank texts have no words and no runs. Other columns are ignored. No row
    is shuffled; memory grows with the longest text.
    """
    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_CHARS):
                words, codes, sizes = _words(block.column("text"))
                owner, start, length, period = find_runs(codes, sizes, min_words)
                first = np.concatenate([[0], np.cumsum(sizes)])
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, first[owner] + start + period, 1)
                np.add.at(change, first[owner] + start + length, -1)
                kept = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(kept)])[first]
                lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.take(pa.array(codes[kept])))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)],
                                                  names=["start", "length", "period"])
                bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pc.binary_join(lists, " ")],
                    names=["key", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                "collapsed string").withColumnRenamed("key", key)
