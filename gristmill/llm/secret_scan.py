"""Secrets in documents: known forms, and strings that pass as random.

Fixed patterns find assignments, access keys and hexadecimal strings. Other long
strings go through a battery of randomness tests for
the encoding their characters suggest. Real secrets pass these tests with evenly
spread p-values, other strings crowd near zero. From the counts over the whole
corpus this gives, for each encoding and length, the p-value from which on the
share of false discoveries stays small. Lengths with few random strings are counted
together with their neighbours; an encoding with few in all gets a fixed limit.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.storage import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ALPHABETS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
BINS = 20                  # bins of p-values counted over the corpus
FALSE_DISCOVERIES = 0.05   # accepted share of strings that are not random
MIN_COUNT = 20             # strings with a p-value of one half or more that an estimate needs
DEFAULT_LIMIT = 0.05       # least p-value where there are fewer: finds over nine in ten random strings
CLASSES = (str.isupper, str.islower, str.isdigit)


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(text: str) -> tuple[str, float] | None:
    """The encoding a string suggests and the p-value of being uniformly random in it.

    Combines by Fisher's method a chi-squared test of the alphabet's uniformity,
    a test of the number of runs above and below the alphabet's middle, one of the
    correlation between neighbouring characters, and one of the shares of capitals,
    small letters and digits. None if no encoding fits.
    """
    body = text.rstrip("=")
    name = next((n for n, a in ALPHABETS.items() if set(body) <= set(a)), None)
    if name is None or len(body) < 8:
        return None
    alphabet = ALPHABETS[name]
    x = np.array([alphabet.index(c) for c in body], float)
    n, k = len(x), len(alphabet)
    chi = ((np.bincount(x.astype(int), minlength=k) - n / k) ** 2).sum() * k / n
    # moments of the statistic for small counts, then a cube-root normal approximation
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    free = 2 * (k - 1) ** 2 / spread ** 2
    root = (max(0.0, free + (chi - (k - 1)) * free / (k - 1)) / free) ** (1 / 3)
    p_chi = _upper_tail((root - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = x >= k / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    p_runs = 2 * _upper_tail(abs(runs - 1 - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    steps = (x - (k - 1) / 2) / math.sqrt((k * k - 1) / 12)
    p_serial = 2 * _upper_tail(abs((steps[1:] * steps[:-1]).sum()) / math.sqrt(n - 1))
    shares = [(sum(map(of, body)), n * sum(map(of, alphabet)) / k) for of in CLASSES]
    shares = [(seen, due) for seen, due in shares if due]
    off = sum((seen - due) ** 2 / due for seen, due in shares)
    p_class = math.exp(-off / 2) if len(shares) == 3 else math.erfc(math.sqrt(off / 2))
    half = -sum(math.log(max(p, 1e-300)) for p in (p_chi, p_runs, p_serial, p_class))
    # chi-squared tail with 8 degrees of freedom
    return name, math.exp(-half) * (1 + half + half ** 2 / 2 + half ** 3 / 6)


def find_spans(text: str) -> list[tuple[int, int, int, str | None, float | None]]:
    """(start, end, kind, stratum, p-value) of base matches and of candidate strings outside them."""
    spans = [(m.start(), m.end(), 0, None, None) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), m.end(), 1, None, None) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2, None, None) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: s[0])
    starts, reach = [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))
    for m in CANDIDATE.finditer(text):
        s = m[0]
        before = bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        tested = randomness(s)
        if tested:
            spans.append((m.start(), m.end(), 3, f"{tested[0]}/{int(math.log2(len(s)) * 2)}", tested[1]))
    return sorted(spans, key=lambda s: s[:3])


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("stratum", pa.string()),
                  ("p", pa.float64())])


def limits(found: DataFrame) -> dict[str, float]:
    """Per encoding and length the least p-value that counts as random.

    Random strings spread evenly, so those above one half, doubled, estimate
    how many there are. The limit is the lowest at which the accepted strings
    exceed the random ones expected there by no more than ``FALSE_DISCOVERIES``.
    Where fewer than ``MIN_COUNT`` lie above one half, the nearest lengths of the
    same encoding count as well; if all are too few, ``DEFAULT_LIMIT`` holds.
    """
    p = F.col("span.p")
    rows = (found.select(F.explode("spans").alias("span")).where(p.isNotNull())
            .groupBy("span.stratum", F.least(F.floor(p * BINS), F.lit(BINS - 1)).cast("int").alias("bin"))
            .count().collect())
    counts: dict[str, np.ndarray] = {}
    for r in rows:
        counts.setdefault(r.stratum, np.zeros(BINS))[r.bin] = r["count"]
    found_limits = {}
    for stratum in counts:
        encoding, length = stratum.split("/")
        near = sorted((abs(int(at) - int(length)), other) for other in counts
                      for name, at in [other.split("/")] if name == encoding)
        c = np.zeros(BINS)
        for _, other in near:
            c += counts[other]
            if c[BINS // 2:].sum() >= MIN_COUNT:
                break
        else:
            found_limits[stratum] = DEFAULT_LIMIT
            continue
        random = 2 * c[BINS // 2:].sum()
        accepted = np.cumsum(c[::-1])[::-1]
        expected = random * (BINS - np.arange(BINS)) / BINS
        found_limits[stratum] = float(np.argmax(accepted - expected <= FALSE_DISCOVERIES * accepted) / BINS)
    return found_limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text.

    Returns a row per input row: ``doc_id`` and ``spans``, an array of ``start``,
    ``kind`` (a number, see ``KINDS``) and ``end`` (exclusive), in characters,
    sorted by start and kind. A null or empty text has none. Other columns are
    ignored. The tests' limits come from counts over all rows, at most
    ``BINS`` for each encoding and length.
    """

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                spans = [[dict(zip(("start", "end", "kind", "stratum", "p"), s)) for s in find_spans(t or "")]
                         for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(spans, pa.list_(SPAN))],
                                                 names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<start: bigint, kind: int, end: bigint, stratum: string, p: double>>"),
        "secret-spans")
    least = limits(found)
    table = F.create_map(*(F.lit(x) for kv in least.items() for x in kv)) if least else F.lit(None).cast("map<string,double>")
    kept = F.filter("spans", lambda s: s["p"].isNull() | (s["p"] >= table[s["stratum"]]))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(s["start"], s["kind"], s["end"])).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
