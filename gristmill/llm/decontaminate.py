"""Finding benchmark passages in documents with one Aho-Corasick automaton.

The windows of all benchmark items (questions and answers alike) go into one
automaton. Each document's words are normalised into one string, which the
automaton reads once; matches are mapped back to word numbers and, on request,
to places in the original text.
"""

from __future__ import annotations

import math
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.ngram_join import LETTERS
from gristmill.llm.storage import stored

WINDOW = 13                   # words
WINDOW_ROWS = 10_000          # windows of an item made at a time
MAX_WINDOW_CHARS = 8_000_000  # about what one automaton holds; more takes more passes
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")   # the same words in the text as it was


def normalised(text: str | None) -> tuple[str, int]:
    """Words of a text between single spaces, a character for each byte, and their number."""
    words = (text or "").encode().translate(LETTERS).split(b" ")
    words = [w for w in words if w]
    return (b" " + b" ".join(words) + b" ").decode("latin-1"), len(words)


def windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each distinct ``window`` of the items (``item``, ``text``), its number of words ``n`` and the ``items`` that hold it."""

    def run(batches):
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = [w for w in normalised(text)[0].split(" ") if w]
                n = max(1, len(words) - size + 1) if words else 0
                for k in range(0, n, WINDOW_ROWS):
                    parts = [words[i:i + size] for i in range(k, min(k + WINDOW_ROWS, n))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(parts), pa.string()), pa.array([f" {' '.join(p)} " for p in parts]),
                         pa.array(map(len, parts), pa.int32())], names=["item", "window", "n"])

    return (benchmark.select("item", "text").mapInArrow(run, "item string, window string, n int")
            .groupBy("window").agg(F.first("n").alias("n"), F.collect_set("item").alias("items")))


def _scan(docs: DataFrame, share: DataFrame, with_spans: bool) -> DataFrame:
    """Where the windows of a share that fits in memory occur in each document."""
    patterns = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in share.select("window", "n", "items").collect()])

    def run(batches):
        import ahocorasick

        table = patterns.value
        automaton = ahocorasick.Automaton()
        for i, (window, n, _) in enumerate(table):
            automaton.add_word(window, (i, n))
        if table:
            automaton.make_automaton()
        for batch in batches:
            for block in blocks(batch, "text"):
                counts, hits, items, spans = [], [], [], []
                for text in block.column("text").to_pylist():
                    flat, n_words = normalised(text)
                    ends = list(automaton.iter(flat)) if table and n_words else []
                    ranges: list[tuple[int, int]] = []
                    if ends:
                        gaps = np.flatnonzero(np.frombuffer(flat.encode("latin-1"), np.uint8) == 32)
                        last = np.searchsorted(gaps, [e for e, _ in ends])
                        for a, b in sorted((int(k) - n, int(k)) for k, (_, (_, n)) in zip(last, ends)):
                            if ranges and a <= ranges[-1][1]:
                                ranges[-1] = (ranges[-1][0], max(b, ranges[-1][1]))
                            else:
                                ranges.append((a, b))
                    counts.append(n_words)
                    hits.append([{"start": a, "end": b} for a, b in ranges])
                    items.append(sorted({item for i in {i for _, (i, _) in ends} for item in table[i][2]}))
                    spans.append(_places(text, ranges) if with_spans and ranges else [])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string())),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "n_words", "hits", "items", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pair = "array<struct<start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, hits {pair}, items array<string>, spans {pair}")


def _places(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as character ranges of the original text."""
    at = [m.span() for m in WORD.finditer(text)]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, with_spans: bool = True,
                   most_chars: int = MAX_WINDOW_CHARS) -> DataFrame:
    """Benchmark passages in every whole document.

    Words are runs of ASCII letters and digits (letters in lower case) and
    non-ASCII characters. A window is 13 words in a row of an item; an item with
    fewer words is one window. Returns a row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``items``
    (sorted ids, as strings, of the items with a window there), ``spans`` (hit
    places, from ``start`` to before ``end``, in characters of the original text)
    and ``contaminated`` (a hit, and at least one word in twenty hit).

    A null or empty text has no words and no hits. Items with the same id are
    one item; an item without an id counts under the id ``null``. An empty
    benchmark leaves all documents clean. Windows beyond about ``most_chars``
    characters are matched in several passes over the documents, each with its own
    share of them.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    found = stored(windows(items), "benchmark-windows")
    chars = found.agg(F.sum(F.length("window") + F.length(F.array_join("items", ",")))).first()[0] or 0
    passes = math.ceil(chars / most_chars)
    if passes <= 1:
        hits = _scan(docs, found, with_spans)
    else:
        # A number of its own tells rows with equal ids apart.
        rows = stored(docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc_id"), "text"),
                      "documents-to-scan")
        share = F.pmod(F.xxhash64("window"), F.lit(passes))
        hits = reduce(DataFrame.union, [stored(_scan(rows, found.where(share == k), with_spans), f"hits-{k}")
                                        for k in range(passes)])
        hits = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            *(F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "spans")))
        hits = hits.select("doc_id.doc_id", "n_words", _joined("hits").alias("hits"),
                           F.array_distinct("items").alias("items"), _joined("spans").alias("spans"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda s, h: s + h["end"] - h["start"])
    return (hits.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", "items", "spans",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated")))


def _joined(ranges):
    """Sorted ranges with overlapping and touching ones joined."""
    def add(done, r):
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (r["start"] <= last["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1),
                               F.array(F.struct(last["start"].alias("start"),
                                                F.greatest(last["end"], r["end"]).alias("end"))))
                      ).otherwise(F.concat(done, F.array(r)))
    return F.aggregate(ranges, F.slice(ranges, 1, 1), add)
