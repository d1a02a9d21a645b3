"""Physical plans: no Python in the relational operators, pruning and pushdown at
the scan, the ordered limit for top-N, and the command-line weather job."""

import glob
import os
import subprocess
import sys

from gristmill.operators import text as t
from gristmill.operators import weather as w
from gristmill.plans import jobs
from gristmill.schemas import ENRICHED_SCHEMA
from tests.helpers import HEADER, STATION_HEADER, obs_line, station_line


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.collect()
    return _plan(df)


def _lines(spark, tmp_dir, name, rows):
    path = f"{tmp_dir}/{name}"
    spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(rows)],
                          "file string, line_no bigint, line string").write.parquet(path)
    return spark.read.parquet(path)


def test_weather_and_text_plans_stay_in_the_jvm(spark, tmp_dir):
    obs = _lines(spark, tmp_dir, "obs", [HEADER, obs_line()])
    st = _lines(spark, tmp_dir, "st", [STATION_HEADER, station_line()])
    for df in (w.yearly_report(w.enrich_lines(obs, st)), t.word_count(obs), t.top_n_scores(obs),
               w.join_violations(w.parse_observations(obs), w.parse_stations(st))):
        plan = _final_plan(df)
        assert "Python" not in plan
        assert "*(" in plan


def test_yearly_max_prunes_and_pushes_down(spark, tmp_dir):
    obs = _lines(spark, tmp_dir, "obs", [HEADER, obs_line()])
    st = _lines(spark, tmp_dir, "st", [STATION_HEADER, station_line()])
    out = f"{tmp_dir}/enriched"
    w.enrich_lines(obs, st).write.parquet(out)
    df = w.max_temp_by_year(spark.read.schema(ENRICHED_SCHEMA).parquet(out))
    plan = _plan(df)
    assert "ReadSchema: struct<year:string,maxTemp:double>" in plan
    assert "PushedFilters: [IsNotNull(maxTemp), Not(EqualTo(maxTemp,9999.9))]" in plan


def test_top_n_uses_ordered_limit(spark, tmp_dir):
    scores = _lines(spark, tmp_dir, "s", ["a\t1", "b\t2", "c\t3"])
    assert "TakeOrderedAndProject" in _plan(t.top_n_scores(scores, 2))


def test_small_station_side_is_broadcast(spark, tmp_dir):
    obs = _lines(spark, tmp_dir, "obs", [obs_line()])
    st = _lines(spark, tmp_dir, "st", [station_line()])
    assert "BroadcastHashJoin" in _plan(w.enrich_lines(obs, st))


def test_weather_job_from_files(spark, tmp_dir):
    gsod, meta, out = f"{tmp_dir}/gsod/2020", f"{tmp_dir}/meta", f"{tmp_dir}/out"
    os.makedirs(gsod)
    os.makedirs(meta)
    with open(f"{gsod}/100001-99999-2020.op", "w") as f:
        f.write("\n".join([HEADER, obs_line(), obs_line(day="20200106", tmax=70.1), obs_line()[:50]]) + "\n")
    with open(f"{meta}/isd-history.csv", "w") as f:
        f.write("\n".join([STATION_HEADER, station_line()]) + "\n")
    paths = jobs.weather_pipeline(spark, f"{tmp_dir}/gsod", meta, out)
    report = open(glob.glob(f"{paths['yearly_report']}/part-*")[0]).read().splitlines()
    assert report == ["2020\t2\t70.1\t41.5"]
    q = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r.file, r.line_no, r.reason) for r in q] == [("2020/100001-99999-2020.op", 4, "short")]
    # rerunning replaces the output and keeps the earlier one aside
    jobs.weather_pipeline(spark, f"{tmp_dir}/gsod", meta, out)
    assert spark.read.parquet(paths["enriched"]).count() == 2
    assert glob.glob(f"{out}/_replaced-*/enriched")


def test_cli_help():
    r = subprocess.run([sys.executable, "-m", "gristmill.plans.cli", "--help"], capture_output=True, text=True,
                       cwd=os.path.dirname(os.path.dirname(__file__)), timeout=120)
    assert r.returncode == 0 and "weather" in r.stdout
