"""Parsing, quarantine, station CSV, the join and the yearly statistics."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gristmill.operators import weather as w
from gristmill.schemas import ENRICHED_COLUMNS
from tests.conftest import lines_df
from tests.helpers import HEADER, STATION_HEADER, obs_line, station_line


def test_parse_fields_and_flags(spark):
    line = obs_line(frshtt="010020", tmax_flag=" ", tmin_flag="*", prcp_flag=" ")
    row = w.parse_observations(lines_df(spark, [line])).first()
    assert row.stationId == "100001-99999"
    assert (row.year, row.month, row.day) == ("2020", "202001", "20200105")
    assert row.meanTemp == 41.5 and row.meanTempCount == 24
    assert row.meanSeaLevelPressure == 1013.2 and row.meanSeaLevelPressureCount == 24
    assert row.maxGustWindSpeed == 999.9 and row.snowDepth == 999.9
    assert row.maxTempFlag == "" and row.minTempFlag == "*" and row.totalPrecipitationFlag == " "
    # any indicator other than '0' is true, including '2'
    assert [row.hasFog, row.hasRain, row.hasSnow, row.hasHail, row.hasThunder, row.hasTornado] == \
        [False, True, False, False, True, False]


def test_headers_blank_lines_and_cr(spark):
    good = obs_line()
    df = lines_df(spark, [HEADER, good + "\r", "", HEADER, good])
    rows = w.parse_observations(df).collect()
    assert [r.line_no for r in rows] == [2, 5]
    assert w.quarantine_observation_lines(df).count() == 0


def test_quarantine_reasons(spark):
    good = obs_line(mean=-12.5, stp=999.9)
    # made-up lines, deliberately cut short or corrupted with a letter O in a number
    bad_number = good[:26] + "O" + good[27:]
    df = lines_df(spark, [good, good[:137], good[:90], bad_number, "   "])
    q = {r.line_no: r.reason for r in w.quarantine_observation_lines(df).collect()}
    assert q == {2: "short", 3: "short", 4: "bad_number", 5: "short"}
    row = w.parse_observations(df).first()
    assert row.meanTemp == -12.5 and row.meanStationPressure == 999.9


def test_malformed_error_mode(spark):
    df = lines_df(spark, [obs_line()[:100]])
    with pytest.raises(PySparkException):
        w.parse_observations(df, on_malformed="error").collect()


@settings(max_examples=25, deadline=None)
@given(mean=st.integers(-999, 9999), tmax=st.integers(-999, 9999), prcp=st.integers(0, 9999),
       count=st.integers(0, 99))
def test_parse_inverts_render(spark, mean, tmax, prcp, count):
    line = obs_line(mean=mean / 10, mean_n=count, tmax=tmax / 10, prcp=prcp / 100)
    row = w.parse_observations(lines_df(spark, [line])).first()
    assert (row.meanTemp, row.meanTempCount, row.maxTemp, row.totalPrecipitation) == \
        (mean / 10, count, tmax / 10, prcp / 100)


def test_stations_csv(spark):
    # made-up station rows, including deliberately broken ones (10 and 12 fields)
    rows = [
        STATION_HEADER,
        station_line(usaf="010001", name="A, B AND C"),
        "USAF,WBAN,STATION NAME,CTRY,STATE,ICAO,LAT,LON,ELEV(M),BEGIN,END",
        station_line(usaf="010002", name='SAY "HI"') + "\r",
        '"010003","99999","TEN","ZZ","","","+1","+2","+3","19900101"',
        station_line(usaf="010004") + ',"EXTRA"',
    ]
    out = {r.stationId: r for r in w.parse_stations(lines_df(spark, rows)).collect()}
    assert sorted(out) == ["010001-99999", "010002-99999"]
    assert out["010001-99999"].stationName == "A, B AND C"
    assert out["010002-99999"].stationName == 'SAY "HI"'
    assert out["010001-99999"].stationState == "" and out["010001-99999"].stationICAO == ""
    assert out["010001-99999"].stationCity == "ZZ"
    rejected = {r.line_no: r.reason for r in w.quarantine_station_lines(lines_df(spark, rows)).collect()}
    assert rejected == {1: "header", 3: "header", 5: "field_count", 6: "field_count"}


def _fixture(spark):
    obs = [obs_line(usaf=100001, slp=1009.5), obs_line(usaf=100001, slp=1009.5),
           obs_line(usaf=100002), obs_line(usaf=100003)]
    stations = [station_line(usaf="100001"), station_line(usaf="100003", end="20001231"),
                station_line(usaf="100003"), station_line(usaf="100009")]
    return lines_df(spark, obs, "o.op"), lines_df(spark, stations, "s.csv")


def test_enrich_keeps_duplicates_drops_orphans(spark):
    obs, stations = _fixture(spark)
    out = w.enrich_lines(obs, stations)
    assert out.columns == ENRICHED_COLUMNS
    rows = out.collect()
    assert len(rows) == 2 and {r.stationId for r in rows} == {"100001-99999"}
    assert rows[0].meanSeaLevelPressure == 1009.5 and rows[0].meanSeaLevelPressureCount == 24
    assert rows[0].stationName == "NORTH RIDGE"


def test_enrich_shuffle_path_matches_broadcast(spark):
    obs, stations = _fixture(spark)
    a = w.enrich_lines(obs, stations).collect()
    b = w.enrich_lines(obs, stations, broadcast_max_bytes=0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_enrich_orphan_error(spark):
    obs, stations = _fixture(spark)
    with pytest.raises(PySparkException):
        w.enrich_lines(obs, stations, on_orphan="error").collect()


def test_join_violations(spark):
    obs, stations = _fixture(spark)
    v = {r.stationId: tuple(r)[1:] for r in w.join_violations(
        w.parse_observations(obs, keep=()), w.parse_stations(stations, keep=())).collect()}
    assert v == {"100002-99999": ("orphan", 0, 1), "100003-99999": ("duplicate", 2, 1)}


def _enriched(spark, rows):
    base = {c: "x" for c in ENRICHED_COLUMNS[:10]}
    data = [dict(base, year=y, maxTemp=mx, meanTemp=mn, minTemp=mi) for y, mx, mn, mi in rows]
    return spark.createDataFrame(data, "stationId string, stationName string, stationCity string, "
                                       "stationState string, stationICAO string, stationLatitude string, "
                                       "stationLongitude string, stationElev string, stationBeginTime string, "
                                       "stationEndTime string, year string, maxTemp double, meanTemp double, "
                                       "minTemp double")


def test_yearly_statistics_sentinels(spark):
    df = _enriched(spark, [("2001", 50.0, 9999.9, -5.0), ("2001", 9999.9, 30.0, 9999.9),
                           ("2001", 60.0, 20.0, -20.5), ("2002", 9999.9, 9999.9, 9999.9)])
    assert {r.year: r.max_temp for r in w.max_temp_by_year(df).collect()} == {"2001": 60.0}
    assert {r.year: r.min_temp for r in w.min_temp_by_year(df).collect()} == {"2001": -20.5}
    assert {r.year: r.mean_temp for r in w.avg_temp_by_year(df).collect()} == {"2001": 25.0}
    # the max-reported variant averages meanTemp as it stands, sentinel included
    assert {r.year: r.mean_temp for r in w.avg_temp_max_reported(df).collect()} == \
        {"2001": (9999.9 + 20.0) / 2}
    report = {r.year: tuple(r)[1:] for r in w.yearly_report(df).collect()}
    assert report == {"2001": (3, 60.0, 25.0), "2002": (1, None, None)}


def test_mean_does_not_depend_on_partitions(spark):
    rows = [("2001", 1.0, v, 0.0) for v in (10.0, 20.0, 30.0, 100.0)]
    one = w.avg_temp_by_year(_enriched(spark, rows).coalesce(1)).first().mean_temp
    many = w.avg_temp_by_year(_enriched(spark, rows).repartition(4)).first().mean_temp
    assert one == many == 40.0


def test_country_stats(spark):
    df = _enriched(spark, [("2001", 50.0, 10.0, 1.0)]).withColumn("stationCity", F.lit(""))
    r = w.yearly_stats_by_country(df).first()
    assert (r.country, r.stations, r.max_temp, r.min_temp, r.mean_temp) == ("", 1, 50.0, 1.0, 10.0)


def test_enrich_by_period_matches_the_row_in_force(spark):
    stations = [station_line(usaf="100001", name="OLD", begin="19900101", end="20051231"),
                station_line(usaf="100001", name="NEW", begin="20050101", end="20201231"),
                station_line(usaf="100002", name="OPEN", begin="", end="")]
    obs = [obs_line(usaf=100001, day=d) for d in ("19891231", "20040601", "20050601", "20201231", "20210101")]
    obs.append(obs_line(usaf=100002, day="20200105"))
    out = w.enrich_by_period(w.parse_observations(lines_df(spark, obs), keep=()),
                             w.parse_stations(lines_df(spark, stations, "s.csv")))
    got = sorted((r.stationId, r.day, r.stationName) for r in out.collect())
    assert got == [("100001-99999", "20040601", "OLD"), ("100001-99999", "20050601", "NEW"),
                   ("100001-99999", "20201231", "NEW"), ("100002-99999", "20200105", "OPEN")]
    assert out.columns == ENRICHED_COLUMNS


_text = st.text(alphabet=st.sampled_from(list('AZaz09 ,"-+.éΩ')), max_size=12)


@settings(max_examples=40, deadline=None)
@given(rows=st.lists(st.lists(_text, min_size=10, max_size=12), min_size=1, max_size=6),
       long_name=st.booleans())
def test_station_csv_matches_csv_module(spark, rows, long_name):
    import csv
    import io

    lines = []
    for fields in rows:
        if long_name and len(fields) > 2:
            fields = [fields[0], fields[1], "N" * 3000 + fields[2]] + fields[3:]
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(), fields))
    df = lines_df(spark, [line for line, _ in lines])
    got = {r.line_no: tuple(r)[2:] for r in w.parse_stations(df).collect()}
    expect = {}
    for i, (line, fields) in enumerate(lines):
        parsed = next(csv.reader([line]))
        assert parsed == fields
        if len(parsed) == 11 and parsed[0] != "USAF":
            expect[i + 1] = (parsed[0] + "-" + parsed[1], *parsed[2:])
    assert got == expect
