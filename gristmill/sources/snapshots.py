"""Parquet tables whose current files are named by a manifest.

A table folder holds ``_manifests/<version>``, small text files with a line for each
partition value and its folder, and data folders ``_run-<id>/part=<value>``. A change
writes new folders for the partitions it touches and then publishes the next
manifest by one rename, which fails if another writer was first. So readers see
all of a change or none of it, at any moment, and no change is lost. Files of
earlier versions stay as they are, for readers still at work on them.

The manifest passes through the driver: partition values are meant to number
thousands at most, like years or hash buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class Overtaken(Exception):
    """Another writer published the next version first."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table: str) -> int:
    """Number of the newest version; -1 if the table has no manifest yet."""
    _, folder, fs = _hadoop(spark, f"{table}/_manifests")
    if not fs.exists(folder):
        return -1
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=-1)


def partitions(spark: SparkSession, table: str, version: int) -> dict[str, str]:
    """Folder of each partition value in a version, relative to the table."""
    if version < 0:
        return {}
    jvm, path, fs = _hadoop(spark, f"{table}/_manifests/{version}")
    stream = fs.open(path)
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return dict(line.split("\t") for line in text.splitlines())


def read_snapshot(spark: SparkSession, table: str, schema: StructType | str, values: list[str] | None = None,
                  version: int | None = None) -> DataFrame:
    """Rows of the newest version, or of ``version``; only partitions with one of ``values`` if given.

    A table without a manifest has no rows.
    """
    current = partitions(spark, table, current_version(spark, table) if version is None else version)
    folders = [f"{table}/{folder}" for value, folder in current.items() if values is None or value in values]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, table: str, partition: Column, after: int) -> int:
    """Write ``df`` in place of the partitions it has rows for, one file each, as the version next to ``after``.

    Returns the new version. Raises :class:`Overtaken`, with nothing changed, if that version exists.
    """
    spark, run = df.sparkSession, f"_run-{uuid.uuid4().hex[:12]}"
    df.withColumn("part", partition).repartition("part").write.option("compression", "snappy").partitionBy(
        "part").parquet(f"{table}/{run}")
    _, written, fs = _hadoop(spark, f"{table}/{run}")
    names = [s.getPath().getName() for s in fs.listStatus(written) if s.isDirectory()]
    current = partitions(spark, table, after) | {n.removeprefix("part="): f"{run}/{n}" for n in names}
    publish(spark, table, current, after + 1)
    return after + 1


def publish(spark: SparkSession, table: str, current: dict[str, str], version: int) -> None:
    """Make ``current`` the manifest of ``version``, unless that exists."""
    jvm, fresh, fs = _hadoop(spark, f"{table}/_manifests/_{uuid.uuid4().hex[:12]}")
    stream = fs.create(fresh, False)
    stream.write("".join(f"{value}\t{folder}\n" for value, folder in sorted(current.items())).encode())
    stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fresh, jvm.org.apache.hadoop.fs.Path(f"{table}/_manifests/{version}"), keep)
    except Exception as refused:
        if current_version(spark, table) >= version:
            raise Overtaken(f"{table} already has a version {version}") from refused
        raise
