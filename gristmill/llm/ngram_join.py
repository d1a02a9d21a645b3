"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash banding finds the candidates: band and row counts follow from the wanted
recall at the similarity sought, and only band hashes are shuffled. Texts that
share a band are gathered into groups, and every pair of a group is then
verified on the full n-gram sets.

Who needs only the classes, not the number of links, finds them with
``near_duplicate_classes``, which runs as DataFrame expressions alone.
"""

from __future__ import annotations

import hashlib
import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.components import components
from gristmill.llm.grouped_blocks import compare_groups
from gristmill.llm.storage import stored

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999        # of pairs at exactly SIMILARITY; higher above it
MAX_HASHES = 128       # MinHash values computed for a text
GROUP_ROWS = 512       # texts compared with each other in one task at a time
RUN = 4                # neighbours in a sorted n-gram set that two texts must share to be compared
RUNS = 44              # runs taken of each text, enough for RECALL at SIMILARITY
SKETCH = 256           # least n-gram hashes that stand for a larger set until a pair is verified

# Lower-cases ASCII letters and turns other ASCII characters but digits into spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32
                for c in range(256))


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective shape within ``most`` hashes that reaches ``recall``."""
    best = None
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > most:
            break
        best = (bands, rows)
    if not best:
        raise ValueError("more hashes are needed for this recall")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: list[str], n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct n-grams of each text, sorted, and their number per text.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII
    letters in lower case. A text of fewer than ``n`` words, but not none, has
    one n-gram: all its words.
    """
    data = np.frombuffer(b"".join(t.encode().translate(LETTERS) + b" " for t in texts), np.uint8)
    inside = data != 32
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sizes = np.fromiter((len(t.encode()) + 1 for t in texts), np.int64, len(texts))
    words_before = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # a polynomial hash of each word's bytes
    length = int((ends - starts).max())
    powers = np.cumprod(np.concatenate([[1], np.full(length, 0x100000001B3, np.uint64)]).astype(np.uint64))
    letters = np.flatnonzero(inside)
    offset = letters - np.repeat(starts, ends - starts)
    values = (data[letters].astype(np.uint64) + np.uint64(1)) * powers[offset]
    first = np.cumsum(ends - starts) - (ends - starts)
    words = _mixed(np.add.reduceat(values, first))
    sets, counts = [], np.zeros(len(texts), np.int64)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        part = words[k:]
        grams[:len(part)] = _mixed(grams[:len(part)] + part + np.uint64(k))
    bounds = words_before.tolist()
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b - a >= n:
            own = np.unique(grams[a:b - n + 1])
        elif b > a:
            h = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    h = _mixed(np.array([h + w], np.uint64))[0]
            own = np.array([h], np.uint64)
        else:
            continue
        counts[i] = len(own)
        sets.append(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), counts


def band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band hashes of non-empty n-gram sets, a row for each set."""
    random = np.random.default_rng(20240229)
    factors = random.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum(counts) - counts
    out = np.zeros((len(counts), bands), np.uint64)
    for b in range(bands):
        for r in range(rows):
            k = b * rows + r
            least = np.minimum.reduceat(grams * factors[k], starts)
            out[:, b] = _mixed(out[:, b] + least + np.uint64(k))
    return out


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document the key of its n-gram set (null without words) and its band hashes."""

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text", 1_500_000):
                texts = [t or "" for t in block.column("text").to_pylist()]
                grams, counts = ngram_sets(texts)
                some = counts > 0
                hashes = band_hashes(grams, counts[some], bands, rows).view(np.int64) if some.any() else \
                    np.zeros((0, bands), np.int64)
                ends = np.cumsum(counts)
                keys = [hash_of_set(grams[e - c:e]) if c else None for e, c in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    block.column("doc_id"), pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * bands)]), pa.int32()),
                                             pa.array(hashes.ravel()))], names=["doc_id", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, set_key binary, bands array<long>")


def hash_of_set(grams: np.ndarray) -> bytes:
    """128 bits that identify a sorted n-gram set."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _similar(similarity: float):
    def linked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows whose n-gram sets reach the similarity, by exact set sizes."""
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        used = np.bincount(place) > 1                      # an n-gram of one text alone is in no intersection
        column = (np.cumsum(used) - 1)[place]
        owner, column = owner[used[place]], column[used[place]]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = max(1, 8_000_000 // len(sets))
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(used.sum()), width):
            a, b = np.searchsorted(column, [start, start + width])
            member = np.zeros((len(sets), width), np.float32)
            member[owner[a:b], column[a:b] - start] = 1
            common += member @ member.T
        both = sizes[:, None] + sizes[None, :] - common
        return np.nonzero(np.triu(common >= similarity * both - 1e-6, 1))

    return linked


def _with_grams(rows: DataFrame) -> DataFrame:
    """``rows`` with the text replaced by its n-gram set as bytes."""
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                grams, counts = ngram_sets([t or "" for t in block.column("text").to_pylist()])
                ends = (np.cumsum(counts) * 8).tolist()
                data = grams.tobytes()
                others = [n for n in block.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays(
                    [block.column(n) for n in others]
                    + [pa.array([data[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                    names=[*others, "grams"])

    return rows.mapInArrow(run, f"{kinds}, grams binary")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Documents linked by n-gram sets of Jaccard similarity ``similarity`` or more.

    Returns a row per document: ``doc_id`` (long), ``class_id`` (least id
    reachable over links, itself included), ``n_links`` (other documents linked
    directly) and ``kept`` (``doc_id = class_id``). Texts with equal n-gram sets
    are compared once and counted for each copy. A null text, or one without
    words, links with nothing. Rows without an id are left out, and repeated
    rows count once. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    bands, rows = band_shape(similarity, recall)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    members = stored(signatures(texts, bands, rows).distinct(), "signatures")
    sets = stored(members.where("set_key is not null").groupBy("set_key")
                  .agg(F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("bands").alias("bands")),
                  "ngram-sets")
    in_bands = sets.select("id", F.posexplode("bands").alias("band", "hash"))
    shared = (in_bands.groupBy("band", "hash").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least < most").drop("most"))
    groups = components(in_bands.join(shared, ["band", "hash"]).select(F.col("id").alias("a"), F.col("least").alias("b")))
    candidates = (groups.withColumnRenamed("component", "group")
                  .join(sets.select(F.col("id").alias("node"), "set_key", "weight"), "node"))
    compared = _with_grams(candidates.join(texts.withColumnRenamed("doc_id", "node"), "node")
                           .select(F.col("node").alias("id"), "group", "weight", "text"))
    compared = stored(compared, "compared-sets")
    found = stored(compare_groups(compared, "group", "id", GROUP_ROWS, _similar(similarity)), "ngram-links")
    classes = components(found.select(F.col("member").alias("a"), F.col("least").alias("b")))
    links = found.groupBy(F.col("member").alias("id")).agg(F.sum("links").alias("links"))
    of_sets = (sets.select("set_key", "id", "weight").join(links, "id", "left")
               .join(classes.withColumnRenamed("node", "id"), "id", "left")
               .select("set_key", F.coalesce("component", "id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return (members.select("doc_id", "set_key").join(of_sets, "set_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    (F.coalesce("class_id", "doc_id") == F.col("doc_id")).alias("kept")))


def _sorted_grams(text: str) -> Column:
    """64-bit hashes of the distinct n-grams of a text, sorted; words and n-grams are those of ``ngram_sets``."""
    only_ascii = F.octet_length(text) == F.length(text)     # for such texts the quicker function does the same
    lower = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")

    def grams(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - NGRAM, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(NGRAM))))

    # a lambda's argument is computed once, however often it is used
    found = F.get(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, grams(w))), F.lit(0))
    return F.sort_array(F.array_distinct(found))


def _runs(grams: str) -> Column:
    """Hashes of the first ``RUNS`` runs of ``RUN`` neighbours in a sorted n-gram set, taken as a ring; null without any."""
    starts = F.sequence(F.lit(0), F.least(F.size(grams), F.lit(RUNS)) - 1)
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get(grams, (i + k) % F.size(grams)) for k in range(RUN))))
    return F.when(F.size(grams) > 0, runs)


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose n-gram sets reach the similarity."""
    of_a, of_b = (sets.select(F.col("id").alias(side), F.col("grams").alias(f"grams_{side}")) for side in "ab")
    both = F.size("grams_a") + F.size("grams_b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(of_a, "a").join(of_b, "b").where(common * (1 + similarity) >= similarity * both - 1e-6)
            .select("a", "b"))


def _may_be_similar() -> Column:
    """Whether two n-gram sets can reach ``SIMILARITY``, by sizes and sketches; exact for sets of up to ``SKETCH``."""
    least, most = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    common = F.size(F.array_intersect("sketch_a", "sketch_b"))
    # similar texts share eight in nine hashes of their sketches on average, hardly ever under seven in ten
    enough = F.when(most <= SKETCH, common * (1 + SIMILARITY) >= SIMILARITY * (least + most) - 1e-6).otherwise(
        common >= 0.7 * F.least(least, F.lit(SKETCH)))
    return F.when(least >= SIMILARITY * most - 1e-6, enough).otherwise(False)


def _pairs_across_classes(in_runs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of texts in different classes that share a run and may be similar.

    Pairs are judged while they are joined, so only the promising ones take up
    memory or disk, however many texts share a run.
    """
    placed = (in_runs.where("id <> least").join(classes, F.col("id") == F.col("node"), "left")
              .select("run", "place", "id", F.coalesce("component", "id").alias("class")))
    mixed = (placed.groupBy("run")
             .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.mode("class").alias("main"))
             .where("low < high").select("run", "main"))
    placed = stored(placed.join(mixed, "run"), "runs-of-several-classes")
    sketches = sets.select("id", F.size("grams").alias("size"),
                           F.transform(F.slice("grams", 1, SKETCH), lambda g: F.hash(g)).alias("sketch"))
    # texts that share the run before as well have met there already
    before = F.lag("run").over(Window.partitionBy("id").orderBy("place", "run")).alias("before")
    placed = placed.select("run", "id", "class", "main", before).join(sketches, "id")
    # every pair of two classes has a text outside the run's largest class
    a, b = (placed.select(*(F.col(c).alias(f"{c}_{side}") for c in placed.columns)) for side in "ab")
    new_pair = F.expr("(class_b = main_b or class_a < class_b) and not coalesce(before_a = before_b, false)")
    found = a.where("class_a <> main_a").hint("merge").join(
        b, F.expr("run_a = run_b") & F.when(new_pair, _may_be_similar()))
    return found.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of each document with words, as in ``near_duplicates``, by DataFrame expressions alone.

    Sets of n-grams that are similar share a run of neighbours when sorted by
    hash. Of the texts with a run in common, each is compared with the one of
    the least id. Only those that this leaves in different classes are then
    compared with each other, so large groups of copies need no comparison of
    all pairs. The time for texts that have a long passage in common, but are
    no copies, still grows with the square of their number; memory and disk do not.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    members = (texts.select("doc_id", _sorted_grams("text").alias("grams"))
               .select("doc_id", F.xxhash64("grams").alias("set_key"), F.hash("grams").alias("set_check"),
                       _runs("grams").alias("runs")))
    members = stored(members, "ngram-runs").where("runs is not null")
    sets = stored(members.groupBy("set_key", "set_check").agg(F.min("doc_id").alias("id")), "ngram-sets")
    in_runs = (members.join(sets.select("id").distinct(), F.col("doc_id") == F.col("id"))
               .select("id", F.posexplode("runs").alias("place", "run")))
    shared = (in_runs.groupBy("run").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least < most").drop("most"))
    in_runs = stored(in_runs.join(shared, "run"), "shared-runs")

    pairs = stored(in_runs.where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct(),
                   "first-pairs")
    compared = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    grams = stored(texts.join(compared, F.col("doc_id") == F.col("id")).select("id", _sorted_grams("text").alias("grams")),
                   "compared-sets")
    similar = stored(_similar_pairs(pairs, grams, SIMILARITY), "similar-pairs")

    classes = stored(components(similar), "classes")
    pairs = stored(_pairs_across_classes(in_runs, classes, grams), "pairs-across-classes")
    similar = similar.union(_similar_pairs(pairs, grams, SIMILARITY))

    classes = components(similar)
    return (members.select("doc_id", "set_key", "set_check").join(sets, ["set_key", "set_check"])
            .join(classes, F.col("id") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("class_id")))
