import gzip
import os

import pytest

from gristmill.llm import archive_audit


def record(i, body):
    # An invented archive record, of either version of the format.
    return (b"WARC/1.%d\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:test:%d>\r\nContent-Length: %d\r\n\r\n" % (i % 2, i, len(body))
            + body + b"\r\n\r\n")


def write(folder, archives, packed=False):
    for name, records in archives.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with (gzip.open(f"{folder}/{name}.gz", "wb") if packed else open(f"{folder}/{name}", "wb")) as f:
            f.write(b"".join(record(i, b) for i, b in records))


def bodies(n):
    return [(i, b"page %d \xff\xe9 " % i * (40 + i % 7 * 30)) for i in range(n)]


@pytest.mark.parametrize("packed", [False, True])
def test_finds_exactly_the_damage(spark, tmp_dir, monkeypatch, packed):
    monkeypatch.setattr(archive_audit, "RANGE_BYTES", 4096)
    good = {"a/one.warc": bodies(900), "a/two.warc": bodies(300), "b/three.warc": bodies(50), "gone.warc": bodies(2)}
    bad = {k: list(v) for k, v in good.items()}
    bad["a/one.warc"][700] = (700, good["a/one.warc"][700][1][:-1] + b"!")      # a changed byte
    del bad["a/two.warc"][298]                                                   # a lost record
    bad["b/three.warc"].append((50, b"not in the original"))
    del bad["gone.warc"]
    write(f"{tmp_dir}/x", good, packed)
    write(f"{tmp_dir}/y", bad, packed)
    rows = archive_audit.audit(spark, f"{tmp_dir}/x", f"{tmp_dir}/y").collect()
    end = ".gz" if packed else ""
    assert sorted((r.archive, r.record_id, r.finding) for r in rows) == sorted([
        (f"a/one.warc{end}", "<urn:test:700>", "changed"), (f"a/two.warc{end}", "<urn:test:298>", "missing"),
        (f"a/two.warc{end}", "<urn:test:299>", "moved"), (f"b/three.warc{end}", "<urn:test:50>", "extra"),
        (f"gone.warc{end}", "<urn:test:0>", "missing"), (f"gone.warc{end}", "<urn:test:1>", "missing")])
    start = next(r.start for r in rows if r.finding == "changed")
    assert start == sum(len(record(*x)) for x in good["a/one.warc"][:700])
    assert archive_audit.audit(spark, f"{tmp_dir}/x", f"{tmp_dir}/x").count() == 0


def test_offsets_across_splits(spark, tmp_dir):
    write(tmp_dir, {"one.warc": bodies(400)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = archive_audit.read_records(spark, tmp_dir).orderBy("start").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    sizes = [len(record(*x)) for x in bodies(400)]
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(400)]
    assert [r.record_id for r in rows] == [f"<urn:test:{i}>" for i in range(400)]


def test_no_archives(spark, tmp_dir):
    for side in "ab":
        os.makedirs(f"{tmp_dir}/{side}")
    assert archive_audit.audit(spark, f"{tmp_dir}/a", f"{tmp_dir}/b").count() == 0
