"""Exactly-once publication of micro-batch results.

``foreachBatch`` may run a batch again after a failure. Each batch's rows are
written to a pending folder and then renamed to ``batch_id=<id>`` in one
directory rename; a batch whose folder already exists is not written again.
Readers only see complete batches, and a rerun never duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gristmill.sources.paths import qualified
from gristmill.sources.renames import rename

PARTITIONS = "spark.sql.shuffle.partitions"
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def start_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a stream with settings that keep each micro-batch cheap.

    Shuffles and state get no more partitions than the cluster has cores: every
    partition costs a task and a state file in every micro-batch, however few rows
    it gets, and adaptive execution does not merge them in a stream. A restarted
    stream keeps the number in its checkpoint.

    A ``checkpoint`` in a folder of the file system is written through Hadoop's
    FileSystem. Spark's first choice, FileContext, starts a process for every
    file it looks up there, which takes longer than writing it; both put a
    finished file in place by the same rename. A file manager set in the session stays.
    """
    partitions = min(int(spark.conf.get(PARTITIONS)), max(2, spark.sparkContext.defaultParallelism))
    settings = {PARTITIONS: str(partitions)}
    if spark.conf.get(FILE_MANAGER, None) is None and qualified(spark, checkpoint).startswith("file:"):
        settings[FILE_MANAGER] = PLAIN_FILE_MANAGER
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_published(spark: SparkSession, table: str, batch_id: int) -> bool:
    p, fs = _fs(spark, f"{table.rstrip('/')}/batch_id={batch_id}")
    return fs.exists(p)


def publish_batch(df: DataFrame, table: str, batch_id: int) -> bool:
    """Publish a batch's rows as ``table/batch_id=<id>``; False if it was already published.

    A failed rename raises, so the stream does not move on without the batch.
    """
    spark = df.sparkSession
    final, fs = _fs(spark, f"{table.rstrip('/')}/batch_id={batch_id}")
    if fs.exists(final):
        return False
    pending = f"{table.rstrip('/')}/_pending/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(pending)
    pend, _ = _fs(spark, pending)
    rename(fs, pend, final)
    return True


def read_published(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All published rows with their ``batch_id``; only batches below ``before`` if given."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        fs.mkdirs(p)
    df = spark.read.schema(full).parquet(table)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest_by_key(published: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values of the latest batch that updated it."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return published.groupBy(*keys).agg(latest).select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def _covering(spark: SparkSession, table: str, first: int = 0, last: int | None = None) -> tuple[list[str], list[str]]:
    """The fewest folders that hold batches ``first`` to ``last``: merged ranges, then single batches."""
    root, fs = _fs(spark, table)
    ranges_root, _ = _fs(spark, f"{table}/_merged")
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    batches = sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
    ranges: dict[int, int] = {}
    if fs.exists(ranges_root):
        for name in (s.getPath().getName() for s in fs.listStatus(ranges_root)):
            if not name.startswith("_"):
                a, b = map(int, name.split("-"))
                if last is None or b <= last:
                    ranges[a] = max(b, ranges.get(a, -1))
    merged, single, next_ = [], [], first
    for batch in batches:
        if batch >= next_ and (last is None or batch <= last):
            if batch in ranges:
                merged.append(f"{table}/_merged/{batch}-{ranges[batch]}")
                next_ = ranges[batch] + 1
            else:
                single.append(f"{table}/batch_id={batch}")
                next_ = batch + 1
    return merged, single


def read_latest(spark: SparkSession, table: str, schema: StructType, keys: list[str], first: int = 0,
                last: int | None = None, with_batch: bool = False) -> DataFrame:
    """For each key, the row of the latest batch that updated it, read from as few folders as possible."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    merged, single = _covering(spark, table.rstrip("/"), first, last)
    parts = [spark.read.schema(full).parquet(*merged)] if merged else []
    if single:
        parts.append(spark.read.schema(full).option("basePath", table).parquet(*single))
    rows = parts[0] if parts else spark.createDataFrame([], full)
    for more in parts[1:]:
        rows = rows.unionByName(more)
    values = [f.name for f in schema.fields if f.name not in keys]
    return latest_by_key(rows.withColumn("_batch", F.col("batch_id")), keys,
                         [*values, "_batch"]).withColumnRenamed("_batch", "batch_id").select(
        *schema.names, *(["batch_id"] if with_batch else []))


def merge_batches(spark: SparkSession, table: str, schema: StructType, keys: list[str], batch_id: int,
                  fan: int = 10) -> None:
    """Merge the batches up to ``batch_id`` wherever it completes a range of ``fan``, ``fan``^2, ... batches.

    A merged range keeps each key's latest row. Whatever the number of batches,
    they are covered by fewer than ``fan`` folders per power of ``fan``. The batches
    themselves stay for readers at work on them. Running again changes nothing.
    """
    size = fan
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        final, fs = _fs(spark, f"{table.rstrip('/')}/_merged/{first}-{batch_id}")
        if not fs.exists(final):
            pending, _ = _fs(spark, f"{table.rstrip('/')}/_merged/_{uuid.uuid4().hex[:12]}")
            read_latest(spark, table, schema, keys, first, batch_id, with_batch=True).write.parquet(pending.toString())
            rename(fs, pending, final)
        size *= fan


def latest_batch(published: DataFrame) -> DataFrame:
    """Rows of the most recent published batch."""
    last = published.agg(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == last).drop("batch_id")
