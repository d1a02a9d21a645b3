"""File-format and output-layout jobs over a folder of tables.

Each writes its output under a fresh folder of the session's shared work
folder (see :func:`gristmill.session.work_dir`) and returns what it reads back,
so the result shows what a later job would see in the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from gristmill.operators import files as fo
from gristmill.operators import layout, received
from gristmill.operators import text as t
from gristmill.plans.tables import read_table
from gristmill.plans.weather_tables import enriched
from gristmill.schemas import (ENRICHED_AVRO_SCHEMA, ENRICHED_COLUMNS, ENRICHED_SCHEMA, PERSON_AVRO_SCHEMA,
                               PERSON_SCHEMA)
from gristmill.session import work_dir
from gristmill.sources import formats, sequence
from gristmill.sources.text import write_key_values

PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people").select(*PERSON_COLUMNS)


def avro_people_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "people-avro")
    formats.write_avro(_people(spark, tables_dir), out, PERSON_AVRO_SCHEMA)
    return formats.read_avro(spark, out).select(*PERSON_COLUMNS)


def parquet_people_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "people-parquet")
    formats.write_parquet(_people(spark, tables_dir), out, compression="snappy")
    return formats.read_parquet(spark, out, PERSON_SCHEMA)


def sequence_long_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "long-pairs")
    lines = read_table(spark, tables_dir, "word_lines")
    sequence.write_sequence(lines, out, "line_no", "line", "long", "text")
    return sequence.read_sequence(spark, out, "key bigint, value string")


def sequence_int_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "int-pairs")
    people = _people(spark, tables_dir).filter(F.col("favorite_number").isNotNull())
    sequence.write_sequence(people, out, "favorite_number", "name", "int", "text")
    return sequence.read_sequence(spark, out, "key int, value string")


def write_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a second write to an existing Parquet output does in each save mode."""
    people = _people(spark, tables_dir)
    results = []
    for mode in ("overwrite", "error"):
        out = work_dir(spark, f"modes-{mode}")
        formats.write_parquet(people, out)
        try:
            formats.write_parquet(people, out, mode=mode)
            ok = True
        except AnalysisException:
            ok = False
        results.append((mode, ok, formats.read_parquet(spark, out, PERSON_SCHEMA).count()))
    schema = StructType([StructField("mode", StringType()), StructField("succeeded", BooleanType()),
                         StructField("rows_after", LongType())])
    return spark.createDataFrame(results, schema)


def enriched_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "enriched-avro")
    formats.write_avro(enriched(spark, tables_dir), out, ENRICHED_AVRO_SCHEMA)
    return formats.read_avro(spark, out).select(*ENRICHED_COLUMNS)


def write_partitioned_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "enriched-by-year")
    layout.write_partitioned(enriched(spark, tables_dir), out, "year")
    back = formats.read_parquet(spark, out, ENRICHED_SCHEMA)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def sort_observations_by_station_day(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    out = work_dir(spark, "enriched-sorted")
    layout.write_clustered(enriched(spark, tables_dir), out, files, "stationId", ["stationId", "day"])
    return layout.read_placement(spark, out, ENRICHED_SCHEMA).select("stationId", "day", "part", "position")


def shard_by_station(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    out = work_dir(spark, "enriched-sharded")
    layout.write_clustered(enriched(spark, tables_dir), out, shards, "stationId", ["stationId"])
    back = layout.read_placement(spark, out, ENRICHED_SCHEMA)
    return back.groupBy("stationId", F.col("part").alias("shard")).agg(F.count(F.lit(1)).alias("rows"))


def _word_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "word_lines")


def word_count_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "words-routed")
    layout.write_routed(t.word_count_routed(_word_lines(spark, tables_dir)), "bucket", "word", "count", out)
    back = layout.read_key_values(spark, out)
    return back.select(F.col("key").alias("word"), F.col("value").alias("count"),
                       F.col("route").cast("int").alias("bucket"))


def word_count_sharded(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    out = work_dir(spark, "words-sharded")
    layout.write_sharded_text(t.word_count(_word_lines(spark, tables_dir)), "word", "count", out, shards)
    back = layout.read_key_values(spark, out)
    return back.select(F.col("key").alias("word"), F.col("value").alias("count"), F.col("part").alias("shard"))


def word_count_gzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "words-gzip")
    write_key_values(t.word_count(_word_lines(spark, tables_dir)), "word", "count", out, compression="gzip")
    back = layout.read_key_values(spark, out)
    return back.select(F.col("key").alias("word"), F.col("value").alias("count"))


def _small_files(spark, tables_dir):
    return read_table(spark, tables_dir, "small_files")


def file_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.file_size_report(_small_files(spark, tables_dir))


def codec_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.codec_inventory(_small_files(spark, tables_dir))


def _ingested(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    """One of the tables written by ingesting the received files."""
    out = work_dir(spark, "received")
    received.ingest_files(read_table(spark, tables_dir, "received_files"), out)
    return spark.read.parquet(f"{out}/{part}")


def compressed_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives left out of the ingest, with the reason; all other files are ingested."""
    return _ingested(spark, tables_dir, "rejected")


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files left out of the ingest because an earlier one brought their text."""
    return _ingested(spark, tables_dir, "resent")


def ingest_received_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the received files, each text once, damaged archives left out."""
    return _ingested(spark, tables_dir, "lines")
