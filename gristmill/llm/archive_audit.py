"""Fixity audit of replicated web archives with Merkle trees.

The records of each WARC archive are hashed, and ordered ranges of offsets are
hashed into a tree above them. Two replicas are compared at the roots; only the
branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.storage import stored
from gristmill.sources.paths import qualified, relative_to

RECORD_START = "WARC/1."    # begins the version line of each record, 1.0 or 1.1
RANGE_BYTES = 65_536    # offsets covered by a leaf
FAN_OUT = 16            # children of a node


def _header(value: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(F.substring_index(value, "\r\n\r\n", 1), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1),
                    F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Place and digest of every record of the WARC files under ``path``, plain or compressed.

    Returns ``archive`` (path below ``path``; part files of one folder are one
    archive, in name order), ``start`` and ``length`` in bytes of the
    decompressed archive (format version 1.0 or 1.1), ``digest`` (SHA-256) and ``record_id``. A payload that
    itself holds a WARC version line is hashed in several pieces, the later ones
    usually without an id. Bytes that are not valid text are hashed as they are.
    """
    value = F.col("value")
    name = relative_to(F.col("_metadata.file_path"), qualified(spark, path))
    pieces = (spark.read.option("recursiveFileLookup", "true").option("lineSep", RECORD_START).text(path)
              .select(name.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("place"),
                      (F.octet_length(value.cast("binary")) + len(RECORD_START)).cast("long").alias("length"),
                      F.sha2(value.cast("binary"), 256).alias("digest"),
                      _header(value, "WARC-Record-ID").alias("record_id")))
    order = Window.partitionBy("archive").orderBy("file", "block", "place")
    return (pieces.withColumn("archive", F.regexp_replace("file", r"/?part-[^/]*$", ""))
            .withColumn("start", F.sum("length").over(order) - F.col("length") - len(RECORD_START))
            .where(f"length > {len(RECORD_START)}")
            .select("archive", "start", "length", "digest", "record_id"))


def tree(records: DataFrame, depth: int) -> list[DataFrame]:
    """Hashes per archive and offset range, leaves first, up to one root for each archive."""
    leaf = F.floor(F.col("start") / RANGE_BYTES).cast("long")
    levels = [_level(records.select("archive", leaf.alias("range"), F.struct(
        F.col("start").alias("a"), F.col("length").alias("b"), F.col("digest").alias("c")).alias("part")))]
    for _ in range(depth):
        levels.append(_level(levels[-1].select("archive", _parent("range").alias("range"), F.struct(
            F.col("range").alias("a"), F.lit(0).alias("b"), F.col("hash").alias("c")).alias("part"))))
    return levels


def _parent(name: str) -> Column:
    return F.floor(F.col(name) / FAN_OUT).cast("long")


def _level(parts: DataFrame) -> DataFrame:
    """A hash over the ordered parts of each range; a range holds few parts."""
    text = F.transform(F.array_sort(F.collect_list("part")), lambda p: F.concat_ws(":", p["a"], p["b"], p["c"]))
    return parts.groupBy("archive", "range").agg(F.sha2(F.array_join(text, ",").cast("binary"), 256).alias("hash"))


def audit(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Records that differ between two replicas of the same archives.

    Returns ``archive``, ``start``, ``length``, ``record_id`` and ``finding``:
    ``changed`` (other bytes at the same place), ``missing`` (only in the
    original), ``extra`` (only in the replica) or ``moved`` (the same bytes at
    another place, as after a lost record; listed at the replica's place). An
    archive that one side lacks has all its records missing or extra. Equal
    replicas, also empty ones, give no rows.
    """
    sides = [stored(read_records(spark, path), "archive-records") for path in (original, replica)]
    ends = [side.agg(F.max("start")).first()[0] or 0 for side in sides]
    depth, ranges = 0, max(ends) // RANGE_BYTES + 1
    while ranges > 1:
        depth, ranges = depth + 1, -(-ranges // FAN_OUT)
    trees = [tree(side, depth) for side in sides]
    differing = None
    for level in range(depth, -1, -1):
        a, b = (t[level] for t in trees)
        if differing is not None:   # only below branches that differ
            a, b = (x.withColumn("parent", _parent("range")).join(differing, ["archive", "parent"], "left_semi")
                    .drop("parent") for x in (a, b))
        both = a.join(b.withColumnRenamed("hash", "other"), ["archive", "range"], "full")
        differing = stored(both.where(~F.col("hash").eqNullSafe(F.col("other")))
                           .select("archive", F.col("range").alias("parent")), "differing-ranges")
    leaf = F.floor(F.col("start") / RANGE_BYTES).cast("long")
    a, b = (side.withColumn("parent", leaf).join(differing, ["archive", "parent"], "left_semi").drop("parent")
            for side in sides)
    a, b = (x.select("archive", "start", F.struct("length", "digest", "record_id").alias(n))
            for x, n in ((a, "old"), (b, "new")))
    pairs = a.join(b, ["archive", "start"], "full").where(~F.col("old.digest").eqNullSafe(F.col("new.digest")))
    # bytes that turn up at another place of the archive have only moved
    digests = pairs.select("archive", F.explode(F.array(
        F.struct(F.col("old.digest").alias("digest"), F.lit(1).alias("old"), F.lit(0).alias("new")),
        F.struct(F.col("new.digest").alias("digest"), F.lit(0).alias("old"), F.lit(1).alias("new")))).alias("d"))
    moved = (digests.where("d.digest is not null").groupBy("archive", F.col("d.digest").alias("digest"))
             .agg(F.max("d.old").alias("old"), F.max("d.new").alias("new")).where("old = 1 and new = 1")
             .select("archive", "digest", F.lit(True).alias("elsewhere")))
    marked = (pairs.withColumn("digest", F.col("old.digest")).join(
                  moved.withColumnRenamed("elsewhere", "old_elsewhere"), ["archive", "digest"], "left").drop("digest")
              .withColumn("digest", F.col("new.digest")).join(
                  moved.withColumnRenamed("elsewhere", "new_elsewhere"), ["archive", "digest"], "left"))
    old_here, new_here = F.col("old").isNotNull(), F.col("new").isNotNull()
    old_gone = old_here & F.col("old_elsewhere").isNull()
    new_only = new_here & F.col("new_elsewhere").isNull()
    findings = F.array_compact(F.array(
        F.when(old_gone & new_only, F.struct(F.lit("changed").alias("finding"), F.col("new").alias("record"))),
        F.when(old_gone & ~new_only, F.struct(F.lit("missing").alias("finding"), F.col("old").alias("record"))),
        F.when(new_only & ~old_gone, F.struct(F.lit("extra").alias("finding"), F.col("new").alias("record"))),
        F.when(new_here & F.col("new_elsewhere").isNotNull(),
               F.struct(F.lit("moved").alias("finding"), F.col("new").alias("record")))))
    return (marked.select("archive", "start", F.explode(findings).alias("f"))
            .select("archive", "start", "f.record.length", "f.record.record_id", "f.finding"))
