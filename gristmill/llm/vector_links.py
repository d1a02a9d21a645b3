"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many directions. Two vectors that are close rank
high on the same directions, so each vector enters the sorted lists of the few
directions on which it reaches furthest; there it collides with the vectors in a
window around its own projection. Pairs with enough collisions are verified by
their cosine. How many are enough follows from a simulation of pairs exactly at
the wanted cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.components import components
from gristmill.llm.grouped_blocks import compare_groups
from gristmill.llm.storage import stored

COSINE = 0.9
RECALL = 0.99         # of pairs exactly at COSINE; higher above it
LISTS = 24            # lists a vector enters at least
BLOCK_VALUES = 4_000_000   # projections held at a time
GROUP_ROWS = 1024     # vectors of one list compared in one task at a time


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Projections:
    """Directions made of a part from each of two random sets, and their negatives.

    ``parts`` grows with the square root of the number of vectors, which keeps
    the lists equally long at every size while a vector needs only ``2 * parts``
    products.
    """

    def __init__(self, dimensions: int, parts: int, lists: int = LISTS):
        rng = np.random.default_rng(dimensions)
        self.first, self.second = (_unit(rng.normal(size=(parts, dimensions))) for _ in range(2))
        self.lists = min(lists, 4 * parts * parts)

    def furthest(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists each unit vector enters, and its projections there."""
        step = max(1, BLOCK_VALUES // max(4 * len(self.first), self.lists ** 2))
        found = [self._furthest(unit[k:k + step]) for k in range(0, len(unit), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _furthest(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tops = []
        for part in (self.first, self.second):
            p = unit @ part.T
            p = np.concatenate([p, -p], axis=1)
            m = min(self.lists, p.shape[1])
            at = np.argpartition(-p, m - 1, axis=1)[:, :m]
            tops.append((at, np.take_along_axis(p, at, 1)))
        (i, a), (j, b) = tops
        both = (a[:, :, None] + b[:, None, :]).reshape(len(unit), -1)
        best = np.argpartition(-both, self.lists - 1, axis=1)[:, :self.lists]
        names = np.take_along_axis(i, best // j.shape[1], 1) * (2 * len(self.second)) \
            + np.take_along_axis(j, best % j.shape[1], 1)
        return names.astype(np.int64), np.take_along_axis(both, best, 1).astype(np.float32)


def collisions(lists_a, values_a, lists_b, values_b, window: float) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of rows: in how many lists their projections lie within the window, and the least such list."""
    hit = (lists_a[:, :, None] == lists_b[:, None, :]) & \
        (np.abs(values_a[:, :, None] - values_b[:, None, :]) <= window)
    shared = np.where(hit.any(axis=2), lists_a, np.iinfo(np.int64).max)
    return hit.sum(axis=(1, 2)), shared.min(axis=1)


def calibrate(dimensions: int, parts: int, cosine: float, recall: float,
              pairs: int = 4000) -> tuple[int, float, int]:
    """Number of lists to enter, window width and collision count that find simulated pairs at ``cosine`` with ``recall``.

    The more directions there are, the fewer of their furthest ones two vectors
    share. So the vectors enter more lists until enough pairs meet at all.
    """
    projections = Projections(dimensions, parts)
    if dimensions < 2:
        return projections.lists, math.inf, 1
    rng = np.random.default_rng(1)
    u, other = _unit(rng.normal(size=(pairs, dimensions))), rng.normal(size=(pairs, dimensions))
    other = _unit(other - (other * u).sum(axis=1, keepdims=True) * u)
    v = cosine * u + math.sqrt(1 - cosine ** 2) * other
    while True:
        (la, va), (lb, vb) = projections.furthest(u), projections.furthest(v)
        step = max(1, BLOCK_VALUES // projections.lists ** 2)
        blocks = [slice(k, k + step) for k in range(0, pairs, step)]
        apart = np.concatenate([np.abs(va[k][:, :, None] - vb[k][:, None, :])[la[k][:, :, None] == lb[k][:, None, :]]
                                for k in blocks])
        window = float(np.quantile(apart, 0.9999)) if len(apart) else math.inf
        counts = np.concatenate([collisions(la[k], va[k], lb[k], vb[k], window)[0] for k in blocks])
        enough = int(np.quantile(counts, 1 - recall, method="lower"))
        if enough or projections.lists == 4 * parts * parts:
            return projections.lists, window, max(1, enough)
        projections = Projections(dimensions, parts, math.ceil(1.25 * projections.lists))


def _enter_lists(vectors: DataFrame, parts: int, calibrated: dict[int, tuple[int, float, int]]) -> DataFrame:
    """Per vector its lists (tagged with the number of dimensions) and projections."""

    def run(batches):
        made: dict[int, Projections] = {}
        for batch in batches:
            rows = [np.frombuffer(x) for x in batch.column("vector").to_pylist()]
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            for d in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == d)
                if d not in made:
                    made[d] = Projections(d, parts, calibrated[d][0])
                lists, values = made[d].furthest(_unit(np.stack([rows[i] for i in at])))
                lists += d << 40
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(lists), pa.list_(pa.int64())),
                     pa.array(list(values), pa.list_(pa.float32()))], names=[*part.schema.names, "lists", "values"])

    return vectors.mapInArrow(run, "id long, weight long, vector binary, lists array<long>, values array<float>")


def _linked(cosine: float, calibrated: dict[int, tuple[int, float, int]]):
    def linked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows in one list that collide often enough, are close, and meet in no earlier list."""
        x = _unit(np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()]))
        _, window, enough = calibrated[x.shape[1]]
        name = table.column("group")[0].as_py()
        here = table.column("value").to_numpy()
        order = np.argsort(here, kind="stable")
        until = np.searchsorted(here[order], here[order] + np.float32(window), side="right")
        close = np.triu((x[order] @ x[order].T) >= cosine, 1)
        close &= np.arange(len(x))[None, :] < until[:, None]
        a, b = np.nonzero(close)
        a, b = order[a], order[b]
        lists = np.stack(table.column("lists").to_numpy())
        values = np.stack(table.column("values").to_numpy())
        keep = np.zeros(len(a), bool)
        for k in range(0, len(a), 50_000):
            p, q = a[k:k + 50_000], b[k:k + 50_000]
            count, first = collisions(lists[p], values[p], lists[q], values[q], window)
            keep[k:k + 50_000] = (count >= enough) & (first == name)
        return a[keep], b[keep]

    return linked


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Links between all vectors (``vec_id``, ``embedding``) with a cosine of ``cosine`` or more.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (least ``vec_id`` reachable over links, itself
    included) and ``kept`` (``vec_id = component_id``). Cosines are computed in
    double precision. Equal vectors are compared once and counted for each copy.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different length. Rows without an id
    are left out, repeated rows count once, and other columns are ignored.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"),
                                                      F.col("embedding").cast("array<double>").alias("x")).distinct()
    fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("x", lambda v: v != 0)
    rows = rows.withColumn("x", F.when(fine, F.transform("x", lambda v: v + F.lit(0.0))))

    def as_bytes(batches):
        for batch in batches:
            x = [None if v is None else v.tobytes() for v in batch.column("x").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(x, pa.binary())], names=["id", "vector"])

    rows = stored(rows.mapInArrow(as_bytes, "id long, vector binary"), "vectors")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"),
                                                                       F.count("*").alias("weight"))
    distinct = stored(distinct.select("id", "weight", "vector"), "distinct-vectors")
    parts = max(8, math.ceil(math.sqrt(distinct.count()) / 2))
    dimensions = distinct.select((F.octet_length("vector") / 8).cast("int")).distinct().collect()
    calibrated = {d: calibrate(d, parts, cosine, recall) for d, in dimensions}
    placed = stored(_enter_lists(distinct, parts, calibrated), "projections")
    in_lists = placed.select("*", F.explode(F.arrays_zip("lists", "values")).alias("at")).select(
        "id", "weight", "vector", "lists", "values", F.col("at.lists").alias("group"), F.col("at.values").alias("value"))
    found = stored(compare_groups(in_lists, "group", "id", GROUP_ROWS, _linked(cosine, calibrated)), "vector-links")
    links = found.groupBy(F.col("member").alias("id")).agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("member").alias("a"), F.col("least").alias("b")))
    of_vectors = (distinct.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
                  .select("vector", F.coalesce("component", "id").alias("component_id"),
                          (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return (rows.join(of_vectors, "vector", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    (F.coalesce("component_id", "id") == F.col("id")).alias("kept")))
