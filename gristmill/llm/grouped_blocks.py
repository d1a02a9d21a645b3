"""Comparing all members of a group, however large, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import stored


def pair_blocks(rows: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Deal the rows of each group into pairs of blocks, ``cell``, that together hold every pair.

    A group of up to ``most`` rows is one cell. A larger one is cut into blocks
    by a hash of ``member``, and each two blocks meet in a cell of their own,
    with ``side`` telling the blocks apart (0 and 1; both 0 within a block), so
    no task ever holds more than about twice ``most`` rows of a group. ``rows``
    is read twice, once to count the groups.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("n_blocks"))
    sizes = stored(sizes.where("n_blocks > 1"), "large-groups")
    n = F.coalesce("n_blocks", F.lit(1))
    mine = F.pmod(F.xxhash64(member), n).cast("int")
    return (rows.join(sizes, group, "left").withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("cell", F.struct(F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))
            .withColumn("side", (F.col("mine") > F.col("other")).cast("int"))
            .drop("n_blocks", "mine", "other"))


def each_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a partition sorted by ``keys``, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        change[0] = last is not None and first != last
        starts = np.flatnonzero(change).tolist()
        for a, b in zip([0, *starts], [*starts, batch.num_rows]):
            if b > a:
                if a in starts and held:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def least_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least id each row reaches over the pairs of rows (a, b)."""
    least = ids.copy()
    while True:
        lower = np.minimum(least[a], least[b])
        if (lower == least[a]).all() and (lower == least[b]).all():
            return least
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)


def compare_groups(rows: DataFrame, group: str, member: str, most: int,
                   linked: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links within groups: per member and cell the weight of its partners and the least id it reaches.

    ``linked`` gets a cell's rows and returns the linked pairs as two arrays of
    row numbers. The rows carry ``weight``, how many items a member stands for.
    A row stands for a member in one cell, not for a pair, so the result grows
    with the rows compared and not with the pairs found.
    """
    cells = pair_blocks(rows, group, member, most)
    cells = (cells.select("*", F.col("cell.i").alias("cell_i"), F.col("cell.j").alias("cell_j")).drop("cell")
             .repartition(group, "cell_i", "cell_j")
             .sortWithinPartitions(group, "cell_i", "cell_j"))

    def run(batches):
        for table in each_group(batches, [group, "cell_i", "cell_j"]):
            if table.num_rows < 2:
                continue
            a, b = linked(table)
            side = table.column("side").to_numpy()
            if table.column("cell_i")[0].as_py() != table.column("cell_j")[0].as_py():
                across = side[a] != side[b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            ids, weight = table.column(member).to_numpy(), table.column("weight").to_numpy()
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            some = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(links[some]), pa.array(least_reachable(ids, a, b)[some])],
                names=["member", "links", "least"])

    return cells.mapInArrow(run, "member long, links long, least long")
