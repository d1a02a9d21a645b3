"""Text files as line tables.

Spark's text source splits lines at LF, CRLF or CR, decodes gzip, bzip2,
zlib (``.deflate``) and snappy by file extension and reads any other name as
plain text. What it lacks is the line number within a file; :func:`read_lines`
adds it without shuffling the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.session import work_dir
from gristmill.sources.paths import qualified, relative_to

# Splits whose counts are broadcast: some 200 bytes each, and 128 MB of text behind most.
BROADCAST_SPLITS = 500_000


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(path).select(*scan_columns())


def read_text(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``(file, line)`` for every line of every file under ``path``; ``file`` is relative to ``root``.

    Several small files share one task (``spark.sql.files.maxPartitionBytes``
    and ``spark.sql.files.openCostInBytes`` control the packing). Invalid UTF-8
    bytes become U+FFFD.
    """
    base = qualified(spark, root or path)
    return _scan(spark, path).select(relative_to(F.col("_path"), base).alias("file"), "line")


def _per_split(splits: DataFrame) -> DataFrame:
    """A table of one short row per split, ready to join to the lines of the splits.

    It is written to the shared folder and counted. Up to ``BROADCAST_SPLITS``
    rows it is broadcast, so the lines are not shuffled; beyond, the join
    shuffles both sides.
    """
    spark = splits.sparkSession
    path = work_dir(spark, "splits")
    splits.write.parquet(path)
    stored = spark.read.schema(splits.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_SPLITS else stored


def number_lines(lines: DataFrame, scan: DataFrame | None = None, store_splits: bool = True) -> DataFrame:
    """Add ``line_no`` to scanned lines carrying ``_path``, ``_blk`` (split start) and ``_id``
    (a monotonically increasing id taken at the scan).

    ``lines`` may be a part of the lines of a ``scan``, which then tells their numbers.

    Lines of one split are read in order by one task, so their ids are
    consecutive. A small aggregate gives each split its first id and line count;
    a running sum over the splits of a file gives the lines before it. That
    per-split table is stored, counted and joined back (see :func:`_per_split`).
    Where ``lines`` are few, ``store_splits=False`` saves these two jobs and leaves the join to the planner.
    """
    blocks = (lines if scan is None else scan).groupBy("_path", "_blk").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_blk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_path", "_blk", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return (lines.join(_per_split(blocks) if store_splits else blocks, ["_path", "_blk"])
            .withColumn("line_no", F.col("_before") + F.col("_id") - F.col("_first") + 1)
            .drop("_before", "_first"))


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``(file, line_no, line)`` with line numbers from 1 within each file (see :func:`number_lines`)."""
    base = qualified(spark, root or path)
    return number_lines(_scan(spark, path)).select(
        relative_to(F.col("_path"), base).alias("file"), "line_no", "line")


def scan_text(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines with ``file`` and the columns from which :func:`number_lines` can tell their numbers later."""
    base = qualified(spark, root or path)
    return _scan(spark, path).withColumn("file", relative_to(F.col("_path"), base))


def scan_columns() -> list:
    """The columns :func:`number_lines` needs, for a text scan (batch or streaming)."""
    return [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_blk"),
            F.monotonically_increasing_id().alias("_id"), F.make_valid_utf8(F.col("value")).alias("line")]


def _in_split_offsets(batches):
    """Arrow batches of one task, in scan order, gain ``_within``: the bytes of the
    earlier lines of the same split (each line's UTF-8 bytes plus its LF).

    A split's lines are contiguous in the task, so an exclusive running sum that
    restarts where (file, split) changes gives the offset inside the split; the
    running total carries over batch boundaries.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    last_key, carry = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            yield batch.append_column("_within", pa.array([], pa.int64()))
            continue
        path, blk = batch.column("_path"), batch.column("_blk")
        nbytes = pc.add(pc.binary_length(pc.cast(batch.column("value"), pa.binary())), 1)
        nbytes = nbytes.to_numpy(zero_copy_only=False).astype(np.int64)
        changed = np.ones(n, dtype=bool)
        if n > 1:
            diff = pc.or_(pc.not_equal(path.slice(1), path.slice(0, n - 1)),
                          pc.not_equal(blk.slice(1), blk.slice(0, n - 1)))
            changed[1:] = diff.to_numpy(zero_copy_only=False)
        changed[0] = (path[0].as_py(), blk[0].as_py()) != last_key
        before = np.cumsum(nbytes) - nbytes
        start = np.maximum.accumulate(np.where(changed, np.arange(n), 0))
        within = before - before[start]
        if not changed[0]:
            within[start == 0] += carry
        carry = int(within[-1] + nbytes[-1])
        last_key = (path[n - 1].as_py(), blk[n - 1].as_py())
        yield batch.append_column("_within", pa.array(within, pa.int64()))


def read_text_offsets(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """``(file, offset, line)``: each line with the byte offset where it starts in its file.

    Files are split at LF only, so a CR before the LF stays in the raw line and
    counts towards later offsets; the returned line has it removed. Lines tile
    their file, so a line's offset is the byte total of the earlier splits of
    the file plus the bytes before it in its own split. The in-split part is a
    running sum inside each task (Arrow batches, no shuffle); the per-split
    totals are a small aggregate joined back like the line numbers.
    """
    base = qualified(spark, root or path)
    scan = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_blk"), F.col("value")))
    lines = scan.mapInArrow(_in_split_offsets, "_path string, _blk bigint, value string, _within bigint")
    splits = scan.groupBy("_path", "_blk").agg(F.sum(F.octet_length("value") + 1).alias("_b"))
    before = F.sum("_b").over(Window.partitionBy("_path").orderBy("_blk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("_path", "_blk", F.coalesce(before, F.lit(0)).alias("_before"))
    raw = F.col("value")
    line = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    return (lines.join(_per_split(splits), ["_path", "_blk"])
            .select(relative_to(F.col("_path"), base).alias("file"),
                    (F.col("_before") + F.col("_within")).cast("bigint").alias("offset"),
                    F.make_valid_utf8(line).alias("line")))


def write_text(df: DataFrame, path: str, compression: str = "none", mode: str = "errorifexists") -> None:
    """Write a single string column as text lines, each ended by LF, with a Hadoop codec."""
    df.write.mode(mode).option("compression", compression).text(path)


def write_key_values(df: DataFrame, key: str, value: str, path: str, compression: str = "none",
                     mode: str = "errorifexists", sort_within: bool = True) -> None:
    """Write ``key<TAB>value`` lines, unquoted; a null side is left out with its tab.

    With ``sort_within`` each output file is sorted by key.
    """
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    line = F.when(k.isNull(), v).when(v.isNull(), k).otherwise(F.concat(k, F.lit("\t"), v))
    out = df.sortWithinPartitions(key) if sort_within else df
    write_text(out.select(line.alias("value")), path, compression, mode)
