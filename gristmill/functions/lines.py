"""Expressions over raw text lines and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """True when every character of the line is at most U+0020 (or it is empty)."""
    return ~line.rlike(r"[^\x00-\x20]")


def directory_of(path: Column) -> Column:
    """The path up to (not including) the last '/'; '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)

