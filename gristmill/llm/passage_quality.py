"""Document quality by multiple-instance learning with gated attention.

A document is a bag of passages; only the whole document has a label. Every passage
is encoded by a small network, attention weights tell which passages speak for
the document's quality, and the weighted mean of the passages is scored. So a page
of noise inside a long clean text can decide its score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.storage import stored

MAX_TRAINING_ROWS = 6000     # labelled documents used for training
PASSAGE_WORDS = 50
LETTERS, SHAPES = 256, 256   # hashed features: trigrams of letters, and of kinds of characters
FEATURES = LETTERS + SHAPES + 3
HIDDEN, GATES = 32, 16
BLOCK_CHARS = 2_000_000
THRESHOLD = 0.7              # score from which a document counts as good


# Kind of each character below U+0250: a small or capital letter, a digit, white space or itself.
KIND = np.array([ord("a") if chr(c).islower() else ord("A") if chr(c).isalpha() else ord("0") if chr(c).isdigit()
                 else 32 if chr(c).isspace() else c for c in range(0x250)] + [ord("a")], np.uint32)


def _hashed(x: np.ndarray, y: np.ndarray, z: np.ndarray, buckets: int) -> np.ndarray:
    h = (x * np.uint32(0x9E3779B1)) ^ (y * np.uint32(0x85EBCA6B)) ^ (z * np.uint32(0xC2B2AE35))
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(33 - buckets.bit_length())


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least).

    A passage holds ``PASSAGE_WORDS`` words. Its features are the roots of the
    relative frequencies of hashed trigrams, the share of capitals among its
    characters, that of words equal to the one before, and that of words that
    occurred earlier in the passage.
    """
    if not texts:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64)
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le"), np.uint32)
    kind = KIND[np.minimum(codes, len(KIND) - 1)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.cumsum(sizes) - sizes
    space = kind == 32
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    first = np.searchsorted(starts, np.append(begins, len(codes)))
    words = np.diff(first)
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    total, offset = int(counts.sum()), np.cumsum(counts) - counts
    of_word = np.repeat(offset, words) + (np.arange(len(starts)) - np.repeat(first[:-1], words)) // PASSAGE_WORDS
    # each character belongs to the passage of the last word that began, or to its text's first one
    marks = np.concatenate([begins, starts])
    order = np.argsort(marks, kind="stable")
    owner = np.concatenate([offset, of_word])[order].repeat(np.diff(marks[order], append=len(codes)))

    low = codes | np.where(kind == ord("A"), np.uint32(32), np.uint32(0))
    letter = (kind == ord("a")) | (kind == ord("A"))
    inside = owner[:-2] == owner[2:]
    table = np.zeros((total, FEATURES), np.float32)
    for grams, use, at, buckets in (
            (_hashed(low[:-2], low[1:-1], low[2:], LETTERS), inside & letter[:-2] & letter[1:-1] & letter[2:], 0, LETTERS),
            (_hashed(kind[:-2], kind[1:-1], kind[2:], SHAPES), inside, LETTERS, SHAPES)):
        found = np.bincount(owner[1:-1][use] * buckets + grams[use], minlength=total * buckets).reshape(total, buckets)
        table[:, at:at + buckets] = np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))
    chars = np.bincount(owner, minlength=total)
    table[:, -3] = np.bincount(owner[kind == ord("A")], minlength=total) / chars
    if len(starts):
        mixed = np.where(space, np.uint64(0), (low.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        begin = np.zeros(len(codes), np.int64)
        begin[starts] = starts
        place = np.arange(len(codes)) - np.maximum.accumulate(begin)
        mixed ^= mixed >> np.uint64(29)
        word = np.add.reduceat(mixed * (2 * place.astype(np.uint64) + np.uint64(1)), starts)
        held = np.maximum(np.bincount(of_word, minlength=total), 1)
        same = (word[1:] == word[:-1]) & (of_word[1:] == of_word[:-1])
        table[:, -2] = np.bincount(of_word[1:][same], minlength=total) / held
        order = np.lexsort([word, of_word])
        again = (word[order][1:] == word[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
        table[:, -1] = np.bincount(of_word[order][1:][again], minlength=total) / held
    return table, counts


def _attend(weights: dict, x: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> dict:
    """Forward pass over bags of passages; ``first`` is the first passage of each bag."""
    h = np.tanh(x @ weights["encode"] + weights["encode_bias"])
    t = np.tanh(h @ weights["value"])
    g = 1 / (1 + np.exp(-h @ weights["gate"]))
    e = (t * g) @ weights["attend"]
    e = np.exp(e - np.maximum.reduceat(e, first).repeat(sizes))
    a = e / np.add.reduceat(e, first).repeat(sizes)
    z = np.add.reduceat(a[:, None] * h, first)
    logit = z @ weights["score"] + weights["score_bias"]
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}


def _gradients(weights: dict, x: np.ndarray, first: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy."""
    s = _attend(weights, x, first, sizes)
    h, t, g, a = s["h"], s["t"], s["g"], s["a"]
    d = (s["p"] - label) / len(label)
    dz = np.outer(d, weights["score"]).repeat(sizes, axis=0)
    da = (dz * h).sum(axis=1)
    de = a * (da - np.add.reduceat(a * da, first).repeat(sizes))
    dt = np.outer(de, weights["attend"]) * g * (1 - t * t)
    dg = np.outer(de, weights["attend"]) * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ weights["value"].T + dg @ weights["gate"].T) * (1 - h * h)
    return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ de, "score": s["z"].T @ d, "score_bias": d.sum()}


def train(x: np.ndarray, sizes: np.ndarray, label: np.ndarray, epochs: int = 60, batch: int = 64, rate: float = 3e-3,
          decay: float = 1e-4) -> dict:
    """Weights learned with Adam from the passages of all documents and one label each."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "attend": (GATES,), "score": (HIDDEN,), "score_bias": ()}
    weights = {k: np.asarray(rng.normal(0, 0.1, s) * (not k.endswith("bias"))) for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    starts, step = np.cumsum(sizes) - sizes, 0
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        order = rng.permutation(len(sizes))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            n = sizes[rows]
            ends = np.cumsum(n)
            passages = np.repeat(starts[rows] - (ends - n), n) + np.arange(ends[-1])
            step += 1
            for name, slope in _gradients(weights, x[passages], ends - n, n, label[rows]).items():
                slope = slope + decay * weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope * slope
                weights[name] = weights[name] - pace * mean[name] / (1 - 0.9 ** step) / (
                    np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        most_rows: int = MAX_TRAINING_ROWS) -> dict | None:
    """Train on ``text`` of ``docs`` and the 0/1 ``label`` of ``labels``, matched by ``key``.

    About ``most_rows`` labelled documents are used, chosen by a hash of their key.
    Rows without a text or label are left out; None if nothing is left. Training runs
    in one task, on that bounded sample alone.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.where("text is not null").select(F.col(key).alias("key"), "text").join(F.broadcast(chosen), "key")
    sample = stored(rows, "quality-sample")

    def learn(batches):
        found = [(*encode_passages(block.column("text").to_pylist()), block.column("key").to_pylist(),
                  block.column("label").to_numpy()) for batch in batches for block in blocks(batch, "text", BLOCK_CHARS)]
        if found:
            x, sizes, keys, target = (np.concatenate(part) for part in zip(*found))
            weights = train(x.astype(np.float64), sizes, target)
            yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array([w.ravel().tolist() for w in weights.values()])],
                                             names=["name", "weights"])

    learned = {r["name"]: np.array(r["weights"], np.float32)
               for r in sample.coalesce(1).mapInArrow(learn, "name string, weights array<double>").collect()}
    if not learned:
        return None
    return {k: w.reshape({"encode": (FEATURES, -1), "value": (HIDDEN, -1), "gate": (HIDDEN, -1)}.get(k, w.shape))
            for k, w in learned.items()}


def predict(model: dict | None, texts: list[str | None]) -> np.ndarray:
    """Score of each text."""
    if model is None or not texts:
        return np.full(len(texts), 0.5)
    x, sizes = encode_passages([t or "" for t in texts])
    return _attend(model, x, np.cumsum(sizes) - sizes, sizes)["p"].astype(np.float64)


def score_quality(docs: DataFrame, model: dict | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text; returns ``key``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on, else 0).

    One row per input row, repeated and null keys included. A null or empty text is
    scored as a single passage without a word; without a model every score is 0.5.
    Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(predict(held.value, block.column("text").to_pylist()), pa.float64())],
                    names=["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").select(
        F.col("key").alias(key), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
