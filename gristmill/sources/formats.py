"""Avro and Parquet readers and writers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The Avro data source by class name: it ships with Spark's jars but its short
# name is only registered when the spark-avro package is added.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, avro_schema: str, mode: str = "errorifexists",
               compression: str = "snappy") -> None:
    """Write Avro container files that embed ``avro_schema`` (JSON)."""
    (df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", avro_schema)
     .option("compression", compression).save(path))


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Read Avro files with their embedded schema, or resolve them to ``reader_schema``.

    Under a reader schema, fields it drops are not read and fields it adds
    take their declared defaults.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read Parquet with a declared schema (never inferred when one is given).

    Unannotated binary columns declared as strings read as strings, and
    partition columns take the declared type rather than an inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def preview(spark: SparkSession, path: str, n: int = 1, schema: StructType | str | None = None) -> DataFrame:
    """The first ``n`` records of a stored Parquet file in stored order, with ``position`` 1..n.

    ``take`` reads the first split and goes on to further ones only while records
    are missing, so the rest of the file is not read. The ``n`` records pass
    through the planning process.
    """
    df = read_parquet(spark, path, schema)
    cols = df.columns
    first = df.select((F.col("_metadata.row_index") + 1).cast("int").alias("position"), *cols)
    return spark.createDataFrame(sorted(first.take(n), key=lambda r: r.position), first.schema)
