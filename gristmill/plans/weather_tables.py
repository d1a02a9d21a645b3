"""Weather jobs over a folder holding the ``gsod_lines`` and ``station_lines`` tables.

Each function takes ``(spark, tables_dir)`` and returns the job's result as a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristmill.operators import ingest, learn
from gristmill.operators import sketches as sk
from gristmill.operators import weather as w
from gristmill.plans.tables import read_table
from gristmill.session import work_dir


def _lines(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "gsod_lines"), read_table(spark, tables_dir, "station_lines")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    gsod, stations = _lines(spark, tables_dir)
    return w.enrich_lines(gsod, stations)


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.parse_observations(read_table(spark, tables_dir, "gsod_lines"))


def parse_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.parse_stations(read_table(spark, tables_dir, "station_lines"))


def quarantine_observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.quarantine_observation_lines(read_table(spark, tables_dir, "gsod_lines"))


def quarantine_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.quarantine_station_lines(read_table(spark, tables_dir, "station_lines"))


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir)


def enrich_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    gsod, stations = _lines(spark, tables_dir)
    return w.enrich_by_period(w.parse_observations(gsod, keep=()), w.parse_stations(stations))


def join_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    gsod, stations = _lines(spark, tables_dir)
    return w.join_violations(w.parse_observations(gsod, keep=()), w.parse_stations(stations, keep=()))


def max_temp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.max_temp_by_year(enriched(spark, tables_dir))


def min_temp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.min_temp_by_year(enriched(spark, tables_dir))


def avg_temp_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.avg_temp_by_year(enriched(spark, tables_dir))


def avg_temp_max_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.avg_temp_max_reported(enriched(spark, tables_dir))


def weather_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.yearly_report(enriched(spark, tables_dir))


def station_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.station_yearly_summary(enriched(spark, tables_dir))


def yearly_stats_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return w.yearly_stats_by_country(enriched(spark, tables_dir))


def approx_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_temp_quantiles(enriched(spark, tables_dir))


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.station_climate_clusters(enriched(spark, tables_dir))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file's lines, held against the rows that an ingest wrote."""
    gsod, stations = _lines(spark, tables_dir)
    out = work_dir(spark, "observations")
    ingest.write_observations(gsod.select("file", "line_no", "line"), stations, out)
    return spark.read.parquet(f"{out}/reconciliation")
