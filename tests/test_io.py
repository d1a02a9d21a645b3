"""Readers and writers: round trips, headers, codecs, empty files and save modes."""

import bz2
import glob
import gzip
import hashlib
import os
import threading
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from gristmill.operators import layout
from gristmill.schemas import PERSON_AVRO_SCHEMA, PERSON_SCHEMA, PERSON_V2_AVRO_SCHEMA
from gristmill.sources import formats, snapshots
from gristmill.sources.text import read_lines, read_text_offsets

PEOPLE = [("Alyssa", 30, None, "red"), ("Ben", None, -2147483648, None), ("Ω" * 300, 7, 2147483647, " Blue")]


def _people(spark):
    return spark.createDataFrame(PEOPLE, PERSON_SCHEMA)


def _write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_avro_round_trip_and_reader_schema(spark, tmp_dir):
    out = f"{tmp_dir}/avro"
    formats.write_avro(_people(spark), out, PERSON_AVRO_SCHEMA)
    assert sorted(map(tuple, formats.read_avro(spark, out).collect()), key=repr) == sorted(PEOPLE, key=repr)
    v2 = formats.read_avro(spark, out, PERSON_V2_AVRO_SCHEMA)
    assert v2.columns == ["name", "age", "favorite_color", "country"]
    assert {r.country for r in v2.collect()} == {"unknown"}
    assert open(glob.glob(f"{out}/*.avro")[0], "rb").read(4) == b"Obj\x01"


def test_parquet_round_trip_declared_schema(spark, tmp_dir):
    out = f"{tmp_dir}/pq"
    formats.write_parquet(_people(spark), out, compression="snappy")
    back = formats.read_parquet(spark, out, PERSON_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(PEOPLE, key=repr)
    assert all(".snappy." in p for p in glob.glob(f"{out}/part-*"))


def test_parquet_binary_name_reads_as_string(spark, tmp_dir):
    out = f"{tmp_dir}/bin"
    spark.createDataFrame([(b"Alyssa", 1)], "name binary, age int").write.parquet(out)
    assert formats.read_parquet(spark, out, "name string, age int").first().name == "Alyssa"


def test_preview_reads_first_records_in_order(spark, tmp_dir):
    out = f"{tmp_dir}/one"
    _people(spark).coalesce(1).write.parquet(out)
    rows = formats.preview(spark, out, 2, PERSON_SCHEMA).collect()
    assert [(r.position, r.name) for r in rows] == [(1, "Alyssa"), (2, "Ben")]


def test_write_modes(spark, tmp_dir):
    out = f"{tmp_dir}/m"
    formats.write_parquet(_people(spark), out)
    with pytest.raises(AnalysisException):
        formats.write_parquet(_people(spark), out)
    assert formats.read_parquet(spark, out).count() == 3
    formats.write_parquet(_people(spark), out, mode="overwrite")
    assert formats.read_parquet(spark, out).count() == 3


def test_text_lines_offsets_and_codecs(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    _write(root, "a/x.txt", b"l1\r\nl2\n\nl\xc3\xa94")
    _write(root, "a/b/y.txt.gz", gzip.compress(b"g1\ng2\n"))
    _write(root, "c/z.txt.bz2", bz2.compress(b"b1\rb2\n"))
    _write(root, "c/w.deflate", zlib.compress(b"d1\n"))
    _write(root, "c/latin.dat", b"caf\xe9\n")
    _write(root, "c/empty.txt", b"")
    lines = {(r.file, r.line_no): r.line for r in read_lines(spark, root).collect()}
    assert lines == {("a/x.txt", 1): "l1", ("a/x.txt", 2): "l2", ("a/x.txt", 3): "", ("a/x.txt", 4): "lé4",
                     ("a/b/y.txt.gz", 1): "g1", ("a/b/y.txt.gz", 2): "g2", ("c/z.txt.bz2", 1): "b1",
                     ("c/z.txt.bz2", 2): "b2", ("c/w.deflate", 1): "d1", ("c/latin.dat", 1): "caf�"}
    offsets = {(r.file, r.offset): r.line for r in read_text_offsets(spark, f"{root}/a/x.txt", root).collect()}
    assert offsets == {("a/x.txt", 0): "l1", ("a/x.txt", 4): "l2", ("a/x.txt", 7): "", ("a/x.txt", 8): "lé4"}


def test_line_numbers_do_not_depend_on_split_size(spark, tmp_dir):
    root = f"{tmp_dir}/big"
    rows = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    _write(root, "f.txt", ("\n".join(rows) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = read_lines(spark, root).orderBy("line_no").collect()
        offsets = read_text_offsets(spark, root).orderBy("offset").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.line for r in got] == rows and [r.line_no for r in got] == list(range(1, 3001))
    expect, pos = [], 0
    for r in rows:
        expect.append(pos)
        pos += len(r.encode()) + 1
    assert [r.offset for r in offsets] == expect


def test_only_one_writer_publishes_a_version(spark, tmp_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, k string")
    assert snapshots.replace_partitions(rows, tmp_dir, F.col("k"), -1) == 0
    assert snapshots.replace_partitions(rows.filter("n = 2").withColumn("n", F.lit(3)), tmp_dir, F.col("k"), 0) == 1
    with pytest.raises(snapshots.Overtaken):
        snapshots.replace_partitions(rows, tmp_dir, F.col("k"), 0)
    assert {r.n for r in snapshots.read_snapshot(spark, tmp_dir, rows.schema).collect()} == {1, 3}
    assert {r.n for r in snapshots.read_snapshot(spark, tmp_dir, rows.schema, version=0).collect()} == {1, 2}
    assert {r.n for r in snapshots.read_snapshot(spark, tmp_dir, rows.schema, ["b"]).collect()} == {3}


def test_routed_and_sharded_layout(spark, tmp_dir):
    counts = spark.createDataFrame([("is", 3), ("Sam", 1), ("this", 2), ("a", 5), ("zed", 1)],
                                   "word string, count bigint").withColumn(
        "bucket", F.when(F.col("word").contains("s"), 0).otherwise(1))
    routed = f"{tmp_dir}/routed"
    layout.write_routed(counts, "bucket", "word", "count", routed)
    b0 = open(glob.glob(f"{routed}/bucket=0/part-*")[0]).read().splitlines()
    assert b0 == ["is\t3", "this\t2"]
    sharded = f"{tmp_dir}/sharded"
    layout.write_sharded_text(counts.drop("bucket"), "word", "count", sharded, 2)
    back = layout.read_key_values(spark, sharded).collect()
    assert sorted(r.key for r in back) == sorted(["is", "Sam", "this", "a", "zed"])
    for p in glob.glob(f"{sharded}/part-*"):
        keys = [line.split("\t")[0] for line in open(p).read().splitlines()]
        assert keys == sorted(keys)


def test_task_functions_need_no_installed_package(tmp_dir):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    _write(tmp_dir, "in/f.txt.gz", gzip.compress(b"a\nbb\n"))
    code = (f"import sys; sys.path.insert(0, {repo!r})\n"
            "from gristmill.session import build_session\n"
            "from gristmill.sources.text import read_text_offsets\n"
            "from gristmill.sources.files import read_whole_files\n"
            "s = build_session(master='local[2]')\n"
            f"print(sorted(tuple(r) for r in read_text_offsets(s, {tmp_dir + '/in'!r}).collect()))\n"
            f"print(read_whole_files(s, {tmp_dir + '/in'!r}).count())\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    r = subprocess.run([sys.executable, "-c", code], cwd=tmp_dir, env=env, capture_output=True, text=True,
                       timeout=300)
    assert r.returncode == 0, r.stderr[-2000:]
    assert r.stdout.splitlines() == ["[('f.txt.gz', 0, 'a'), ('f.txt.gz', 2, 'bb')]", "1"]
