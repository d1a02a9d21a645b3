"""Token ids stored as grammar-compressed blocks that can be read at any place.

Each block is compressed by Re-Pair: pairs of ids that occur often are replaced
by new symbols, round after round, until no pair pays. A block's rules are
stored beside its sequence with the length every symbol expands to, so a reader
finds and expands any range of ids without decoding what lies before it.

A token folder is a Parquet table. Its files in name order, and the blocks of a
file by ``block``, give the documents in ascending order of their keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.word_codes import WordEncoder, default_tokenizer, gather, per_worker, read_tokenizer

BLOCK_CHARS = 4_000_000   # characters of text in a block, or one longer document
MIN_USES = 4              # occurrences that make a rule pay
SLOT_BITS = 19            # size of the table that counts pairs, as a power of two
END = 1                   # id after each document


def _every_second(joined: np.ndarray) -> np.ndarray:
    """The first, third, fifth... item of each run; ``joined`` tells which items continue the run before them."""
    starts = np.flatnonzero(np.append(True, ~joined))
    n = len(joined) + 1
    return (np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))) % 2 == 0


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs that occur ``MIN_USES`` times or more by symbols from ``first_symbol`` on.

    Returns the sequence and the rules, a row of two symbols for each new one.
    A round replaces many pairs at once, taking overlapping ones from left to
    right. Replacing pairs never makes another pair of old symbols more
    frequent, so a pair found too rare is not looked at again.
    """
    sequence = ids.astype(np.int64)
    waits = np.ones(len(sequence), bool)   # places whose pair may still pay
    waits[-1:] = False
    rules = [np.zeros((0, 2), np.int64)]
    top = first_symbol
    while len(at := np.flatnonzero(waits)) >= MIN_USES:
        pairs = sequence[at] * top + sequence[at + 1]
        # Each slot of a hash table counts one pair; pairs that lose theirs wait for a later round.
        bits = min(SLOT_BITS, len(at).bit_length() + 1)
        slot = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
        owner = np.zeros(1 << bits, np.int64)
        owner[slot] = pairs
        counted = owner[slot] == pairs
        uses = np.bincount(slot[counted], minlength=len(owner))[slot]
        often = counted & (uses >= MIN_USES)
        waits[at[counted & ~often]] = False
        at, slot, uses = at[often], slot[often], uses[often]
        if not len(at):
            continue
        touches = np.diff(at) == 1
        chosen = _every_second(touches)
        pays = np.bincount(slot[chosen], minlength=len(owner)) >= MIN_USES
        if not pays.any():
            # Overlapping pairs stood in each other's way, so the more frequent one goes first.
            # In a run of one id its pair overlaps itself, and may be rarer than it seemed.
            alone = _every_second(touches & (slot[1:] == slot[:-1]))
            rare = np.bincount(slot[alone], minlength=len(owner)) < MIN_USES
            waits[at[rare[slot]]] = False
            rank = np.where(alone & ~rare[slot], (uses << SLOT_BITS) + slot, -1)
            chosen = rank >= 0
            chosen[1:] &= ~(touches & (rank[:-1] > rank[1:]))
            chosen[:-1] &= ~(touches & (rank[1:] > rank[:-1]))
            pays = np.bincount(slot[chosen], minlength=len(owner)) >= MIN_USES
        chosen &= pays[slot]
        at, slot = at[chosen], slot[chosen]
        if not len(at):
            continue
        sequence[at] = (top - 1 + np.cumsum(pays))[slot]
        waits[at] = True
        waits[at[at > 0] - 1] = True
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, waits = sequence[keep], waits[keep]
        waits[-1] = False
        rules.append(np.stack([owner[pays] // top, owner[pays] % top], axis=1))
        top += len(rules[-1])
    return sequence, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each new symbol stands for. Rules only use symbols made before them."""
    lengths = np.ones(len(rules), np.int64)
    done = 0
    while done < len(rules):
        # all rules made of symbols already measured, up to the first that is not
        waits = np.flatnonzero(rules[done:].max(axis=1) >= first_symbol + done)
        until = done + int(waits[0]) if len(waits) else len(rules)
        part = rules[done:until]
        known = np.where(part >= first_symbol, lengths[np.maximum(part - first_symbol, 0)], 1)
        lengths[done:until] = known.sum(axis=1)
        done = until
    return lengths


def expand(sequence: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids a sequence of symbols stands for. Each distinct symbol is expanded once and then copied."""
    made = sequence >= first_symbol
    used = np.zeros(len(rules), bool)
    used[sequence[made] - first_symbol] = True
    pool = np.flatnonzero(used) + first_symbol
    starts = np.cumsum(np.where(used, lengths, 0)) - lengths
    while len(pool) and pool.max() >= first_symbol:
        split = pool >= first_symbol
        place = np.arange(len(pool)) + np.cumsum(split) - split
        out = np.empty(len(pool) + int(split.sum()), np.int64)
        pair = rules[pool[split] - first_symbol]
        out[place[~split]] = pool[~split]
        out[place[split]], out[place[split] + 1] = pair[:, 0], pair[:, 1]
        pool = out
    sizes, source = np.ones(len(sequence), np.int64), len(pool) + np.arange(len(sequence))
    sizes[made], source[made] = lengths[sequence[made] - first_symbol], starts[sequence[made] - first_symbol]
    return np.concatenate([pool, sequence])[gather(source, sizes)]


def read_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    sequence = np.frombuffer(block["sequence"], np.uint32).astype(np.int64)
    rules = np.frombuffer(block["rules"], np.uint32).astype(np.int64).reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], np.uint32).astype(np.int64)
    first = block["first_symbol"]
    sizes = np.ones(len(sequence), np.int64)
    made = sequence >= first
    sizes[made] = lengths[sequence[made] - first]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(sequence[a:b], rules, lengths, first)[start - skipped:stop - skipped]


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode every whole text and write the ids, an end id after each document, to ``path``.

    Documents are ordered by ``doc_id``, missing ids first, and by text where
    ids repeat. A null or empty text has only its end id. Each task writes a
    range of keys block by block, so memory stays bounded and a lost task is
    simply run again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_tokenizer(tokenizer_path or default_tokenizer())})

    def run(batches):
        encoder = per_worker(shared.value, WordEncoder)
        first = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_CHARS):
                ids, counts = encoder.encode(block.column("text").fill_null("").cast(pa.large_string()))
                ids = np.insert(ids, np.cumsum(counts), END)
                sequence, rules = compress(ids, first)
                parts = (sequence, rules, expansion_lengths(rules, first))
                yield pa.RecordBatch.from_pydict({
                    "part": [part], "block": [number], "first_symbol": [first], "before": [before], "n_ids": [len(ids)],
                    "doc_ids": [block.column("doc_id")], "counts": [counts + 1],
                    **{k: [v.astype("<u4").tobytes()] for k, v in zip(("sequence", "rules", "lengths"), parts)}},
                    schema=schema)
                number, before = number + 1, before + len(ids)

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("first_symbol", pa.int64()), ("before", pa.int64()),
                        ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                        ("sequence", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(run, "part int, block long, first_symbol long, before long, n_ids long, doc_ids array<long>, "
                            "counts array<long>, sequence binary, rules binary, lengths binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (binary: little-endian unsigned 32-bit integers, the end id included).
    """
    table = spark.read.parquet(path)
    # One row per file, so this is small enough to broadcast however many ids there are.
    starts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"])
                data = read_range(row, 0, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["part_start"] + row["before"] + ends - counts),
                    pa.array([data[4 * (e - c):4 * e] for e, c in zip(ends.tolist(), counts.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return table.join(F.broadcast(starts), "part").mapInArrow(run, "doc_id long, start long, ids binary")
