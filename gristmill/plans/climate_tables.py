"""Climate analyses over a folder holding the ``gsod_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristmill.operators import climate as c
from gristmill.operators import deliveries
from gristmill.operators import learn, network
from gristmill.operators import sketches as sk
from gristmill.operators.weather import parse_observations, parse_stations
from gristmill.plans.tables import read_table


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid observation lines with file, line number and delivery time."""
    return parse_observations(read_table(spark, tables_dir, "gsod_lines"),
                              keep=("file", "line_no", "received_at"))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.latest_station_days(observations(spark, tables_dir))


def latest_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest(spark, tables_dir)


def daily_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.daily_temperature_anomalies(latest(spark, tables_dir))


def precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.precipitation_totals(latest(spark, tables_dir))


def rolling_week_mean_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.rolling_week_mean_temp(latest(spark, tables_dir))


def station_longest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.station_longest_gap(observations(spark, tables_dir))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.late_revisions(observations(spark, tables_dir))


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.late_delivery_report(read_table(spark, tables_dir, "gsod_lines"))


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.station_coverage(observations(spark, tables_dir))


def monthly_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.monthly_station_means(observations(spark, tables_dir))


def hottest_days_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.hottest_days_per_station(observations(spark, tables_dir))


def field_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.field_missing_rates(observations(spark, tables_dir))


def weather_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return c.weather_event_days(observations(spark, tables_dir))


def approx_distinct_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_station_days(observations(spark, tables_dir))


def rain_day_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.rain_day_classifier(observations(spark, tables_dir))


def mean_temp_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.mean_temp_imputation(observations(spark, tables_dir))


def merge_station_day_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.delivery_report(read_table(spark, tables_dir, "gsod_lines"), observations(spark, tables_dir))


def station_day_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.station_day_history(observations(spark, tables_dir))


def yearly_temperature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.yearly_temperature_index(latest(spark, tables_dir),
                                            parse_stations(read_table(spark, tables_dir, "station_lines")))


def fill_missing_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.fill_missing_from_neighbours(latest(spark, tables_dir),
                                                parse_stations(read_table(spark, tables_dir, "station_lines")))
