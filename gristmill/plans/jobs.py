"""Path-to-path batch jobs over raw files.

Each job reads its input files, runs the operators and writes its outputs.
Outputs are written to a fresh folder and then put in place by renames, so a
rerun replaces the previous output and readers never see a part of one (for the
moment between the two renames they see none); earlier output is moved aside into ``_replaced-<run>`` next to it,
never deleted.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import climate, ingest
from gristmill.operators import files as fo
from gristmill.operators import layout, received
from gristmill.operators import text as t
from gristmill.operators import weather as w
from gristmill.schemas import ENRICHED_SCHEMA
from gristmill.session import stored
from gristmill.sources import formats, snapshots
from gristmill.sources.renames import swap_in
from gristmill.sources.text import read_lines, read_text, scan_text, write_key_values, write_text

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def replace_output(spark: SparkSession, output: str, write) -> None:
    """Run ``write(path)`` into a fresh sibling folder, then rename it to ``output``.

    An existing ``output`` is first renamed into ``<parent>/_replaced-<run>/``.
    """
    run = uuid.uuid4().hex[:12]
    jvm, target, fs = _fs(spark, output.rstrip("/"))
    parent = target.getParent().toString()
    fresh = f"{parent}/_writing-{run}-{target.getName()}"
    write(fresh)
    aside = jvm.org.apache.hadoop.fs.Path(f"{parent}/_replaced-{run}")
    if fs.exists(target):
        fs.mkdirs(aside)
    swap_in(fs, jvm.org.apache.hadoop.fs.Path(fresh), target, jvm.org.apache.hadoop.fs.Path(aside, target.getName()))


def replace_tables(spark: SparkSession, output: str, write) -> dict[str, str]:
    """Run ``write(path)`` into a fresh folder and put each table it wrote in place under ``output``.

    Nothing is replaced if ``write`` fails. Earlier tables move into ``output/_replaced-<run>``.
    """
    run, out = uuid.uuid4().hex[:12], output.rstrip("/")
    fresh, aside = f"{out}/_writing-{run}", f"{out}/_replaced-{run}"
    write(fresh)
    jvm, path, fs = _fs(spark, fresh)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(aside))
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    for name in names:
        swap_in(fs, *(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}") for folder in (fresh, out, aside)))
    return {name: f"{out}/{name}" for name in names}


def weather_pipeline(spark: SparkSession, observations: str, stations: str, output: str,
                     on_orphan: str = "drop") -> dict[str, str]:
    """Raw daily-summary and station files to enriched Parquet and a yearly report.

    Writes under ``output``: ``enriched`` (Snappy Parquet, 40 fields in order),
    ``quarantine`` (malformed observation lines with file, line and reason),
    ``station_quarantine`` (station lines left out, with reason),
    ``join_violations``, ``reconciliation`` (what became of every file's lines) and
    ``yearly_report`` (computed from the written Parquet, as
    ``year<TAB>observations<TAB>max_temp<TAB>mean_temp``).

    The observation files are read once. If the rows written do not add up to the
    lines read, the job fails and the earlier output stays in place.
    """
    def write(folder: str) -> None:
        station_lines = read_lines(spark, stations)
        account = ingest.write_observations(scan_text(spark, observations), station_lines, folder, on_orphan)
        log.info("weather_pipeline: %s", account)
        formats.write_parquet(w.quarantine_station_lines(station_lines), f"{folder}/station_quarantine")
        report = w.yearly_report(formats.read_parquet(spark, f"{folder}/enriched", ENRICHED_SCHEMA))
        line = F.concat_ws("\t", "year", F.col("observations").cast("string"), F.col("max_temp").cast("string"),
                           F.col("mean_temp").cast("string"))
        write_text(report.orderBy("year").select(line.alias("value")).coalesce(1), f"{folder}/yearly_report")

    return replace_tables(spark, output, write)


YEARLY_STATS = {
    "max_temp_by_year": (w.max_temp_by_year, "max_temp"),
    "min_temp_by_year": (w.min_temp_by_year, "min_temp"),
    "avg_temp_by_year": (w.avg_temp_by_year, "mean_temp"),
    "avg_temp_max_reported": (w.avg_temp_max_reported, "mean_temp"),
}


def yearly_stat(spark: SparkSession, enriched: str, output: str, stat: str = "max_temp_by_year") -> None:
    """One yearly statistic over enriched Parquet, written as ``year<TAB>value`` lines by year."""
    fn, col = YEARLY_STATS[stat]
    result = fn(formats.read_parquet(spark, enriched, ENRICHED_SCHEMA)).orderBy("year")
    write_key_values(result, "year", col, output)


def word_count(spark: SparkSession, source: str, output: str, compression: str = "none") -> None:
    """``word<TAB>count`` lines, sorted by word within each file."""
    write_key_values(t.word_count(read_text(spark, source)), "word", "count", output, compression=compression)


def word_count_routed(spark: SparkSession, source: str, output: str) -> None:
    """Word counts of many small files into ``bucket=0`` (words with a lowercase s) and ``bucket=1``."""
    layout.write_routed(t.word_count_routed(read_text(spark, source)), "bucket", "word", "count", output)


def word_count_sharded(spark: SparkSession, source: str, output: str, shards: int = 2) -> None:
    layout.write_sharded_text(t.word_count(read_text(spark, source)), "word", "count", output, shards)


def word_count_by_directory(spark: SparkSession, source: str, output: str) -> None:
    """One output directory per source directory, ``word<TAB>count`` lines sorted by word in each file.

    The counts stay partitioned by (directory, word), so a large directory is
    written by many tasks, each adding one sorted file to it.
    """
    counts = t.word_count_by_directory(read_text(spark, source))
    line = F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"))
    (counts.sortWithinPartitions("directory", "word")
     .select("directory", line.alias("value")).write.mode("errorifexists").partitionBy("directory").text(output))


def line_count(spark: SparkSession, source: str, output: str) -> None:
    """``count<TAB>n`` for all lines, blank ones included."""
    counts = t.line_count(read_text(spark, source)).select(F.lit("count").alias("k"), F.col("lines").alias("v"))
    write_key_values(counts, "k", "v", output)


def dedup_lines(spark: SparkSession, source: str, output: str) -> None:
    """Distinct lines, totally ordered across the output files (range-partitioned sort)."""
    distinct = t.dedup_lines(read_text(spark, source).select("file", F.lit(0).alias("line_no"), "line"))
    write_text(distinct.orderBy("line").select(F.col("line").alias("value")), output)


def top_n_scores(spark: SparkSession, source: str, output: str, n: int = 2) -> int:
    """``name<TAB>score`` of the ``n`` highest distinct scores, ascending; returns rejected lines."""
    lines = read_lines(spark, source)
    write_key_values(t.top_n_scores(lines, n).coalesce(1), "name", "score", output, sort_within=False)
    rejected = t.score_rejects(lines).count()
    log.info("top_n_scores: %d lines skipped or rejected", rejected)
    return rejected


def ingest_received_files(spark: SparkSession, inbox: str, output: str) -> dict[str, int]:
    """Lines of the files in an inbox: damaged archives are passed over, each text is taken once.

    Writes ``lines``, ``ingested``, ``rejected`` and ``resent`` under ``output`` (see
    :func:`gristmill.operators.received.ingest_files`). A file counts as received when it was last modified.
    Returns the number of rows of each.
    """
    from gristmill.sources.files import read_whole_files

    files = read_whole_files(spark, inbox).withColumnRenamed("modified_at", "received_at")
    replace_output(spark, output, lambda p: received.ingest_files(files, p))
    return {part: spark.read.parquet(f"{output}/{part}").count() for part in ("lines", "ingested", "rejected", "resent")}


def pack_small_files(spark: SparkSession, source: str, output: str, output_files: int = 1) -> None:
    from gristmill.sources.files import read_whole_files
    fo.pack_files(read_whole_files(spark, source), output, output_files)


def unpack_packed_files(spark: SparkSession, packed: str, output: str) -> tuple[int, int]:
    return fo.unpack_files(spark, packed, output)


def recompress_text(spark: SparkSession, source: str, output: str, codec: str = "gzip") -> None:
    fo.recompress(spark, source, output, codec)


def merge_year_files(spark: SparkSession, source: str, output: str, shards_per_directory: int = 1) -> None:
    fo.merge_directories(read_lines(spark, source), output, shards_per_directory)


def compact_parquet_files(spark: SparkSession, table: str, column: str = "year") -> int:
    return fo.compact_partitions(spark, table, column, ENRICHED_SCHEMA)


STATION_BUCKETS = 64


def merge_station_days(spark: SparkSession, delivery: str, table: str, received_at: str) -> dict[str, int]:
    """Merge a delivery of raw observation files into a stored table of the latest line per station-day.

    ``received_at`` (``yyyy-MM-dd HH:mm:ss``) ranks the delivery: an older one
    never replaces a newer line, and merging one again changes nothing. The table
    is bucketed by station, and only buckets of stations in the delivery are
    rewritten. If another merge publishes in between, this one merges again with
    the newer version, so neither is lost. Readers (:func:`stored_station_days`)
    see the table before or after a merge.
    """
    arrived = F.to_timestamp_ntz(F.lit(received_at))
    lines = read_lines(spark, delivery).withColumn("received_at", arrived)
    offers = stored(climate.latest_station_days(w.parse_observations(lines, keep=("file", "line_no", "received_at"))),
                    "delivery")
    bucket = F.pmod(F.xxhash64("stationId"), F.lit(STATION_BUCKETS)).cast("string")
    touched = [r[0] for r in offers.select(bucket).distinct().collect()]
    version = snapshots.current_version(spark, table)
    while touched:
        current = snapshots.read_snapshot(spark, table, offers.schema, touched, version)
        try:
            version = snapshots.replace_partitions(climate.merge_latest(current, offers), table, bucket, version)
            break
        except snapshots.Overtaken:
            version = snapshots.current_version(spark, table)
    return {"version": version, "buckets": len(touched), "station_days": offers.count()}


def stored_station_days(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest version of a table kept by :func:`merge_station_days`."""
    return snapshots.read_snapshot(spark, table, schema)


def write_partitioned_by_year(spark: SparkSession, enriched: str, output: str) -> None:
    layout.write_partitioned(formats.read_parquet(spark, enriched, ENRICHED_SCHEMA), output, "year")


def enriched_to_avro(spark: SparkSession, enriched: str, output: str) -> None:
    from gristmill.schemas import ENRICHED_AVRO_SCHEMA
    formats.write_avro(formats.read_parquet(spark, enriched, ENRICHED_SCHEMA), output, ENRICHED_AVRO_SCHEMA)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return formats.read_parquet(spark, path, ENRICHED_SCHEMA)
