"""Path-to-path jobs: the files they write."""

import glob
import gzip
import os

from gristmill.plans import jobs
from gristmill.sources.text import write_key_values


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def _lines(pattern):
    out = []
    for p in sorted(glob.glob(pattern)):
        opener = gzip.open if p.endswith(".gz") else open
        with opener(p, "rt", newline="") as f:
            text = f.read()
        out.append(text.split("\n")[:-1] if text else [])
    return out


def _text_tree(root):
    _write(root, "a/1.txt", "is this\tthis\r\n\nSam sat\n")
    _write(root, "a/2.txt", "zed is\n")
    _write(root, "b/3.txt", "this  a\x0bb\n")


def test_word_count_jobs(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    _text_tree(src)
    expect = {"is": 2, "this": 3, "Sam": 1, "sat": 1, "zed": 1, "a\x0bb": 1}
    jobs.word_count(spark, src, f"{tmp_dir}/plain")
    files = _lines(f"{tmp_dir}/plain/part-*")
    for f in files:
        assert [line.split("\t")[0] for line in f] == sorted(line.split("\t")[0] for line in f)
    assert {k: int(v) for f in files for k, v in (line.split("\t") for line in f)} == expect
    jobs.word_count(spark, src, f"{tmp_dir}/gz", compression="gzip")
    assert all(p.endswith(".txt.gz") for p in glob.glob(f"{tmp_dir}/gz/part-*"))
    assert {k: int(v) for f in _lines(f"{tmp_dir}/gz/part-*") for k, v in (x.split("\t") for x in f)} == expect
    jobs.word_count_routed(spark, src, f"{tmp_dir}/routed")
    b0 = [x.split("\t")[0] for f in _lines(f"{tmp_dir}/routed/bucket=0/part-*") for x in f]
    b1 = [x.split("\t")[0] for f in _lines(f"{tmp_dir}/routed/bucket=1/part-*") for x in f]
    assert b0 == sorted(["is", "this", "sat"]) and b1 == sorted(["Sam", "zed", "a\x0bb"])
    jobs.word_count_sharded(spark, src, f"{tmp_dir}/sharded", 2)
    shards = [[x.split("\t")[0] for x in f] for f in _lines(f"{tmp_dir}/sharded/part-*")]
    assert len(shards) <= 2 and sorted(w for s in shards for w in s) == sorted(expect)
    jobs.word_count_by_directory(spark, src, f"{tmp_dir}/bydir")
    assert sorted(d for d in os.listdir(f"{tmp_dir}/bydir") if d.startswith("directory=")) == ["directory=a", "directory=b"]


def test_line_count_dedup_and_top_n_jobs(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    _text_tree(src)
    jobs.line_count(spark, src, f"{tmp_dir}/count")
    assert [x for f in _lines(f"{tmp_dir}/count/part-*") for x in f] == ["count\t5"]
    ips = f"{tmp_dir}/ips"
    _write(ips, "l/1.txt", "10.0.0.2\n10.0.0.1\n10.0.0.2\n 10.0.0.1\n")
    jobs.dedup_lines(spark, ips, f"{tmp_dir}/dedup")
    assert [x for f in _lines(f"{tmp_dir}/dedup/part-*") for x in f] == [" 10.0.0.1", "10.0.0.1", "10.0.0.2"]
    scores = f"{tmp_dir}/scores"
    # made-up score lines, one of them malformed
    _write(scores, "s/1.tsv", "a\t5\nb\t9\nc\t9\nbad\n")
    rejected = jobs.top_n_scores(spark, scores, f"{tmp_dir}/top", 2)
    assert rejected == 1
    assert [x for f in _lines(f"{tmp_dir}/top/part-*") for x in f] == ["a\t5", "c\t9"]


def test_key_value_writer_leaves_out_null_side(spark, tmp_dir):
    df = spark.createDataFrame([("k", "v"), ("k2", None), (None, "v3")], "k string, v string")
    write_key_values(df, "k", "v", f"{tmp_dir}/kv")
    assert sorted(x for f in _lines(f"{tmp_dir}/kv/part-*") for x in f) == ["k\tv", "k2", "v3"]
