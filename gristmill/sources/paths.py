"""Path helpers: qualifying a root and making scan paths relative to it."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _norm(uri: str) -> str:
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


def qualified(spark: SparkSession, path: str, encoded: bool = True) -> str:
    """``path`` fully qualified: as a percent-encoded URI (the form of
    ``_metadata.file_path`` and ``inputFiles()``), or as a raw Hadoop path string
    (the form of the ``binaryFile`` source's ``path`` column)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    q = fs.makeQualified(p)
    return _norm(q.toUri().toString() if encoded else q.toString()).rstrip("/")


def percent_decode(text: Column) -> Column:
    """Undo %XX escapes (a '+' stays a '+', unlike form decoding)."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def relative_to(path: Column, base: str, encoded: bool = True) -> Column:
    """The part of a file path below ``base`` (no leading '/').

    ``encoded`` paths are percent-encoded URIs and are decoded; raw Hadoop path
    strings are taken as they are, against a raw ``base``.
    """
    norm = F.regexp_replace(path, "^file:///", "file:/")
    prefix = _norm(base) + "/"
    rel = F.when(norm.startswith(prefix), norm.substr(len(prefix) + 1, 1 << 30)).otherwise(path)
    return percent_decode(rel) if encoded else rel
