"""Jobs over the Parquet tables, compared with their reference SQL run in DuckDB."""

import glob
import os

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gristmill.operators import climate_sql, text_sql, weather_sql
from gristmill.plans import climate_tables, format_sql, format_tables, text_tables, weather_tables
from tests.conftest import data_dir

CASES = [(weather_tables, weather_sql, n) for n in (
    "parse_observations", "parse_stations", "quarantine_observation_lines", "quarantine_station_lines",
    "enrich_observations", "enrich_by_period",
    "join_violations", "max_temp_by_year", "min_temp_by_year", "avg_temp_by_year", "avg_temp_max_reported",
    "weather_yearly_report", "yearly_stats_by_country", "station_yearly_summary")] + [(climate_tables, climate_sql, n) for n in (
        "latest_station_days", "daily_temperature_anomalies", "precipitation_totals", "rolling_week_mean_temp",
        "station_longest_gap", "late_delivery_report", "late_revisions", "station_coverage", "monthly_station_means",
        "hottest_days_per_station", "field_missing_rates", "weather_event_days",
        "yearly_temperature_index", "fill_missing_from_neighbours")] + [
    (text_tables, text_sql, n) for n in (
        "word_count", "word_count_by_directory", "word_document_frequency", "top_words", "line_count",
        "dedup_lines", "address_counts", "score_rejects", "best_score_per_name", "top_n_scores")] + [
    (format_tables, format_sql, n) for n in (
        "avro_people_roundtrip", "parquet_people_roundtrip", "sequence_long_pairs", "sequence_int_pairs",
        "write_modes", "enriched_to_avro", "write_partitioned_by_year", "word_count_routed", "word_count_gzip",
        "file_size_report")]


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else (bytes(v) if isinstance(v, (bytes, bytearray))
                                                                     else v) for v in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder, duck(folder)


@pytest.mark.parametrize("plans,sqls,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, tables, plans, sqls, name):
    folder, con = tables
    df = getattr(plans, name)(spark, folder)
    exp = con.sql(getattr(sqls, name.upper()))
    assert df.columns == exp.columns
    assert _norm(df.collect()) == _norm(exp.fetchall())


def test_placement_laws(spark):
    folder = data_dir("sf0.01")
    rows = format_tables.sort_observations_by_station_day(spark, folder).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.stationId, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    by_part = {}
    for r in sorted(rows, key=lambda r: (r.part, r.position)):
        by_part.setdefault(r.part, []).append((r.stationId, r.day))
    assert all(v == sorted(v) for v in by_part.values())
    shards = format_tables.shard_by_station(spark, folder).collect()
    assert len({r.stationId for r in shards}) == len(shards)
    assert sum(r.rows for r in shards) == len(rows)
    sharded = format_tables.word_count_sharded(spark, folder).collect()
    assert len({r.word for r in sharded}) == len(sharded)


def test_models_meet_quality_on_held_out_years(spark):
    folder = data_dir("sf0.01")
    obs = climate_tables.observations(spark, folder)
    scored = climate_tables.rain_day_classifier(spark, folder).join(
        obs.select("file", "line_no", F.col("hasRain").cast("double").alias("label")), ["file", "line_no"])
    least, most = scored.agg(F.min("p_rain"), F.max("p_rain")).first()
    assert 0 <= least < most <= 1
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_rain", labelCol="label").evaluate(scored)
    assert auc >= 0.80
    est = climate_tables.mean_temp_imputation(spark, folder).join(
        obs.select("file", "line_no", "meanTemp"), ["file", "line_no"]).filter("meanTemp != 9999.9")
    assert est.agg(F.avg(F.abs(F.col("mean_temp_pred") - F.col("meanTemp")))).first()[0] <= 3.0
    clusters = weather_tables.station_climate_clusters(spark, folder).collect()
    assert len({r.stationId for r in clusters}) == len(clusters) and all(r.cluster >= 0 for r in clusters)


def test_sketches_on_tables(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    exact_words = con.sql(
        r"SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) w "
        "FROM word_lines)").fetchall()[0][0]
    est = text_tables.approx_distinct_words(spark, folder).first().distinct_words
    assert abs(est - exact_words) <= 0.03 * exact_words
    exact_days = dict(con.sql(f"WITH {weather_sql.OBSERVATIONS_CTE} SELECT year, count(DISTINCT (stationId, day)) "
                              "FROM obs GROUP BY year").fetchall())
    for r in climate_tables.approx_distinct_station_days(spark, folder).collect():
        assert abs(r.station_days - exact_days[r.year]) <= 0.05 * exact_days[r.year]
