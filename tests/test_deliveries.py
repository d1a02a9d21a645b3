"""Deliveries: merges, history, accounting, damaged and resent files."""

import bz2
import gzip
import os
import zlib

import pytest
from pyspark.sql import functions as F

from gristmill.operators import climate, deliveries, ingest
from gristmill.operators import text as t
from gristmill.operators import weather as w
from gristmill.plans import climate_tables, jobs
from gristmill.sources import formats, snapshots
from tests.conftest import data_dir, lines_df
from tests.helpers import HEADER, STATION_HEADER, obs_line, station_line


@pytest.fixture(scope="module")
def observed(spark):
    return climate_tables.observations(spark, data_dir("sf0.001")).cache()


def test_delivery_report_equals_merging_one_by_one(spark, observed):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/gsod_lines.parquet")
    table, expected = {}, {}
    best = {}
    for r in observed.select("file", "stationId", "day", "received_at", "line_no").collect():
        offers = best.setdefault(r.file, {})
        offers[r.stationId, r.day] = max(offers.get((r.stationId, r.day), ()), (r.received_at, r.file, r.line_no))
    for file in sorted({r.file for r in lines.select("file").distinct().collect()}):
        n = {"inserted": 0, "replaced": 0, "kept": 0}
        for key, offer in best.get(file, {}).items():
            fate = "inserted" if key not in table else "replaced" if offer > table[key] else "kept"
            n[fate] += 1
            table[key] = max(table.get(key, ()), offer)
        expected[file] = (len(best.get(file, {})), *n.values())
    got = {r.file: tuple(r)[1:] for r in deliveries.delivery_report(lines, observed).collect()}
    assert got == expected


def test_history_replays_the_latest_table(spark, observed):
    history = deliveries.station_day_history(observed).cache()
    for at in [r[0] for r in observed.select("received_at").distinct().orderBy("received_at").collect()][::40]:
        then = history.filter((F.col("valid_from") <= F.lit(at))
                              & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        latest = climate.latest_station_days(observed.filter(F.col("received_at") <= F.lit(at)))
        columns = ["stationId", "day", *deliveries.MEASURES]
        assert then.select(columns).exceptAll(latest.select(columns)).count() == 0
        assert then.count() == latest.count()


def test_every_line_is_accounted_for(spark):
    lines = lines_df(spark, [HEADER, "", "\r", obs_line(), obs_line(), obs_line()[:90],
                             obs_line()[:26] + "O" + obs_line()[27:]])
    none = w.parse_stations(lines_df(spark, [STATION_HEADER]))
    one = w.parse_stations(lines_df(spark, [STATION_HEADER, station_line(usaf="100001")]))
    two = one.union(one)
    for stations, fate in ((none, "orphan"), (one, "enriched"), (two, "ambiguous")):
        r = w.account_for(ingest.classify_lines(lines), stations).first()
        assert r.lines == 7 == r.headers + r.blank + r.short + r.bad_number + r[fate]
        assert (r.headers, r.blank, r.short, r.bad_number, r[fate]) == (1, 2, 1, 1, 2)


def test_ingest_that_loses_rows_fails_and_keeps_the_earlier_output(spark, tmp_dir, monkeypatch):
    for folder, text in (("gsod", [HEADER, obs_line(), "", obs_line(day="20200106"), obs_line()[:50], obs_line(usaf=7)]),
                         ("meta", [STATION_HEADER, station_line()])):
        os.makedirs(f"{tmp_dir}/{folder}")
        with open(f"{tmp_dir}/{folder}/a.txt", "w") as f:
            f.write("\n".join(text) + "\n")

    def run():
        return jobs.weather_pipeline(spark, f"{tmp_dir}/gsod", f"{tmp_dir}/meta", f"{tmp_dir}/out")

    account = spark.read.parquet(run()["reconciliation"]).collect()
    assert [tuple(r) for r in account] == [("a.txt", 6, 1, 1, 1, 0, 1, 0, 2)]
    write = formats.write_parquet
    for table in ("enriched", "quarantine"):
        monkeypatch.setattr(formats, "write_parquet", lambda df, path, *a, table=table, **k: write(
            df.limit(df.count() - 1) if path.endswith(f"/{table}") else df, path, *a, **k))
        with pytest.raises(ingest.LostRows, match=table):
            run()
        assert spark.read.parquet(f"{tmp_dir}/out/enriched").count() == 2


def test_merging_deliveries_into_a_stored_table(spark, tmp_dir, monkeypatch):
    def land(name, *lines):
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/a.op", "w") as f:
            f.write("\n".join([HEADER, *lines]) + "\n")
        return f"{tmp_dir}/{name}"

    def temps():
        schema = climate.latest_station_days(w.parse_observations(
            lines_df(spark, []).withColumn("received_at", F.lit(None).cast("timestamp_ntz")),
            keep=("file", "line_no", "received_at"))).schema
        return {r.day: r.maxTemp for r in jobs.stored_station_days(spark, f"{tmp_dir}/table", schema).collect()}

    new = land("new", obs_line(day="20200101", tmax=50.0), obs_line(day="20200102", tmax=51.0))
    old = land("old", obs_line(day="20200101", tmax=10.0), obs_line(day="20200103", tmax=12.0))
    jobs.merge_station_days(spark, new, f"{tmp_dir}/table", "2021-05-01 00:00:00")
    jobs.merge_station_days(spark, old, f"{tmp_dir}/table", "2021-02-01 00:00:00")
    merged = {"20200101": 50.0, "20200102": 51.0, "20200103": 12.0}
    assert temps() == merged
    jobs.merge_station_days(spark, old, f"{tmp_dir}/table", "2021-02-01 00:00:00")
    assert temps() == merged

    # a delivery of one other station leaves the first one's files alone
    before = snapshots.partitions(spark, f"{tmp_dir}/table", 2)
    other = land("other", obs_line(usaf=100002, day="20200104", tmax=9.0))
    assert jobs.merge_station_days(spark, other, f"{tmp_dir}/table", "2021-02-01 00:00:00")["buckets"] == 1
    after = snapshots.partitions(spark, f"{tmp_dir}/table", 3)
    assert len(after) == 2 and before.items() <= after.items()

    # another merge publishes while this one is at work: both are kept
    replace, late = snapshots.replace_partitions, land("late", obs_line(day="20200105", tmax=1.0))

    def overtaken(*args):
        monkeypatch.setattr(snapshots, "replace_partitions", replace)
        jobs.merge_station_days(spark, late, f"{tmp_dir}/table", "2021-06-01 00:00:00")
        return replace(*args)

    monkeypatch.setattr(snapshots, "replace_partitions", overtaken)
    last = land("last", obs_line(day="20200106", tmax=2.0))
    assert jobs.merge_station_days(spark, last, f"{tmp_dir}/table", "2021-06-02 00:00:00")["version"] == 5
    assert temps() == merged | {"20200104": 9.0, "20200105": 1.0, "20200106": 2.0}


def test_ingest_passes_over_damaged_archives_and_takes_each_text_once(spark, tmp_dir):
    long = "".join(f"line {i}\r\n" for i in range(150_000)).encode()
    good = {"a/1.txt.gz": gzip.compress(b"one\n") + gzip.compress(b"two"), "a/2.txt.bz2": bz2.compress(b"caf\xe9\r\n\n"),
            "b/3.deflate": zlib.compress(long), "b/4.txt": b"plain\rtext", "b/5.txt.gz": b"", "b/6.txt": b""}
    # made-up damage: cut short, a changed byte, plain text under an archive's name
    bad = {"a/7.txt.gz": gzip.compress(long)[:-900], "a/8.txt.bz2": b"BZh9" + bz2.compress(long)[5:], "a/9.txt.gz": b"not packed\n"}
    for path, content in (good | bad).items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/in/{path}"), exist_ok=True)
        with open(f"{tmp_dir}/in/{path}", "wb") as f:
            f.write(content)
        os.utime(f"{tmp_dir}/in/{path}", (1_600_000_000, 1_600_000_000))
    with open(f"{tmp_dir}/in/0.txt", "wb") as f:      # sent again later, in the clear
        f.write(b"one\ntwo")
    counts = jobs.ingest_received_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert counts == {"lines": 150_006, "ingested": 6, "rejected": 3, "resent": 1}
    lines = spark.read.parquet(f"{tmp_dir}/out/lines")
    short = {(r.path, r.line_no): r.line for r in lines.filter("path != 'b/3.deflate'").collect()}
    assert short == {("a/1.txt.gz", 1): "one", ("a/1.txt.gz", 2): "two", ("a/2.txt.bz2", 1): "caf\ufffd",
                     ("a/2.txt.bz2", 2): "", ("b/4.txt", 1): "plain", ("b/4.txt", 2): "text"}
    assert lines.filter("path = 'b/3.deflate' and line = concat('line ', line_no - 1)").count() == 150_000
    assert {tuple(r)[::3] for r in spark.read.parquet(f"{tmp_dir}/out/rejected").collect()} == {
        ("a/7.txt.gz", "truncated"), ("a/8.txt.bz2", "damaged"), ("a/9.txt.gz", "damaged")}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out/resent").collect()] == [("0.txt", "a/1.txt.gz", 7)]


def test_word_index(spark, tmp_dir):
    index = t.word_index(lines_df(spark, ["a b a", "b", "a"], "f").union(lines_df(spark, ["b c"], "g")))
    t.write_word_index(index, f"{tmp_dir}/index")
    stored = spark.read.parquet(f"{tmp_dir}/index")
    assert {(r.word, r.file, r["count"], tuple(r.lines)) for r in stored.collect()} == {
        ("a", "f", 3, (1, 3)), ("b", "f", 2, (1, 2)), ("b", "g", 1, (1,)), ("c", "g", 1, (1,))}
    assert [r.file for r in t.files_with_words(stored, ["b", "c"]).collect()] == ["g"]


def test_preview_reads_in_stored_order(spark, tmp_dir):
    spark.range(50_000).coalesce(1).write.parquet(f"{tmp_dir}/one")
    rows = formats.preview(spark, f"{tmp_dir}/one", 3).collect()
    assert [(r.position, r.id) for r in rows] == [(1, 0), (2, 1), (3, 2)]


def test_impossible_dates_stop_no_job(spark):
    rows = [obs_line(day=d) for d in ("20200101", "20201399", "20200103", "2O200104")]
    observations = w.parse_observations(lines_df(spark, rows).withColumn(
        "received_at", F.lit("2020-02-01").cast("timestamp_ntz")), keep=("file", "line_no", "received_at"))
    latest = climate.latest_station_days(observations)
    assert [r.gap_days for r in climate.station_longest_gap(observations).collect()] == [1]
    assert {r.day: r.days for r in climate.rolling_week_mean_temp(latest).collect()} == {"20200101": 1, "20200103": 2}
    assert climate.late_revisions(observations).count() == 0
