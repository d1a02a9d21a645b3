"""Output layout: routed, sharded, clustered and partitioned writes, and reading
back where each row landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.session import stored
from gristmill.sources.text import write_key_values


def part_number() -> Column:
    """The task number in the name of the output file a row was read from."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")


def write_routed(df: DataFrame, route: str, key: str, value: str, output: str, partitions: int | None = None,
                 compression: str = "none") -> None:
    """Write ``key<TAB>value`` lines into one output directory per ``route`` value.

    Rows are range-partitioned by (route, key) over ``partitions`` ranges (by
    default the session's shuffle partitions) and sorted within each, so every
    route's files, taken in name order, hold its keys in ascending order and
    are written by many tasks at once.
    """
    ranged = (df.repartitionByRange(partitions, route, key) if partitions
              else df.repartitionByRange(route, key))
    ordered = ranged.sortWithinPartitions(route, key)
    k, v = F.col(key).cast("string"), F.col(value).cast("string")
    (ordered.select(route, F.concat(k, F.lit("\t"), v).alias("value"))
     .write.mode("errorifexists").option("compression", compression).partitionBy(route).text(output))


def write_sharded_text(df: DataFrame, key: str, value: str, output: str, shards: int = 2,
                       compression: str = "none") -> None:
    """Write ``key<TAB>value`` lines into ``shards`` files by key hash; each file sorted by key."""
    write_key_values(df.repartition(shards, key), key, value, output, compression=compression)


def read_key_values(spark: SparkSession, output: str, value_type: str = "bigint") -> DataFrame:
    """``(key, value, part, route)`` of ``key<TAB>value`` text output, with the file's part number
    and, for routed output, the route directory value (null otherwise)."""
    raw = spark.read.option("recursiveFileLookup", "true").text(output)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(parts[0].alias("key"), parts[1].cast(value_type).alias("value"),
                      part_number().alias("part"),
                      F.regexp_extract(F.col("_metadata.file_path"), r"/[^/=]+=([^/]*)/[^/]*$", 1).alias("route"))


def _pack(batches):
    """Sorted rows with ``_file`` and ``_task`` to compressed pieces, numbered in order within the task."""
    import pyarrow as pa
    import pyarrow.compute as pc

    number = 0
    for batch in batches:
        rows = batch.drop_columns(["_file", "_task"])
        for file in pc.unique(batch.column("_file")):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(rows.filter(pc.equal(batch.column("_file"), file)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([file.as_py()], pa.int32()), batch.column("_task").slice(0, 1), pa.array([number], pa.int64()),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["_file", "_task", "_number", "_rows"])
            number += 1


def _unpack(batches):
    import pyarrow as pa

    for batch in batches:
        for piece in batch.column("_rows"):
            yield from pa.ipc.open_stream(piece.as_buffer())


def sorted_pieces(df: DataFrame, files: int, cluster: str, order: list[str]) -> DataFrame:
    """The rows of ``df`` in compressed pieces; ``_file``, then ``_task`` and ``_number``, give their sorted order.

    Tasks sort ranges of about equal size: rows with equal ``order`` are split by
    their hash, so a large cluster is shared out too. The rows are stored first, as
    finding the ranges takes a pass of its own.
    """
    file = F.pmod(F.hash(cluster), F.lit(files)).cast("int")
    ranged = (stored(df, "unsorted").withColumn("_file", file).withColumn("_tie", F.xxhash64(*df.columns))
              .repartitionByRange("_file", *order, "_tie").drop("_tie").sortWithinPartitions("_file", *order))
    return ranged.withColumn("_task", F.spark_partition_id()).mapInArrow(
        _pack, "_file int, _task int, _number bigint, _rows binary")


def write_clustered(df: DataFrame, output: str, files: int, cluster: str, order: list[str]) -> None:
    """Parquet in ``files`` files; all rows of a ``cluster`` value in one file, sorted by ``order`` within it.

    Many tasks sort the rows; the one that writes a file only puts their
    compressed pieces in order, so it reads and holds a fraction of the rows' size.
    """
    (sorted_pieces(df, files, cluster, order)
     .repartitionById(files, F.col("_file")).sortWithinPartitions("_task", "_number").select("_rows")
     .mapInArrow(_unpack, df.schema)
     .write.mode("errorifexists").option("compression", "snappy").parquet(output))


def read_placement(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Rows of Parquet output with ``part`` (file number) and ``position`` (1-based row in its file)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(output)
    return df.select("*", part_number().alias("part"),
                     (F.col("_metadata.row_index") + 1).alias("position"))


def write_partitioned(df: DataFrame, output: str, column: str) -> None:
    """Parquet with one ``column=value`` directory per value.

    Rows are rebalanced on the column first: small values share a task and large
    ones are split over several, so the number of files follows the data and not
    tasks times values.
    """
    df.hint("rebalance", column).write.mode("errorifexists").option("compression", "snappy").partitionBy(column).parquet(output)
