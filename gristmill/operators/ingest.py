"""Ingest of raw observation lines that proves it lost none.

Every line is read and parsed once, into a table that keeps its kind beside the
parsed fields. Enriched rows, quarantined lines, join violations and the account of
every file all come from that table, and the account is held against the
number of lines read and against the rows found in the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gristmill.functions import observations as obs
from gristmill.functions.lines import strip_cr
from gristmill.operators import weather as w
from gristmill.schemas import ENRICHED_SCHEMA
from gristmill.session import stored
from gristmill.sources import formats
from gristmill.sources.text import number_lines

MALFORMED = ("short", "bad_number")


class LostRows(Exception):
    """Rows written do not add up to the lines read."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind`` and, by kind, its text or its fields.

    Kinds are ``headers``, ``blank``, ``short``, ``bad_number`` and ``valid``. Malformed
    lines keep their text as ``line``; valid ones have the observation fields. Other
    columns than ``line`` pass through. Each field is cast once (see
    :func:`gristmill.operators.weather.parse_observations`).
    """
    line = F.col("line")
    kind = (F.when(obs.is_header(line), "headers").when(strip_cr(line) == "", "blank")
            .when(obs.is_short(line), "short").when(~line.rlike(obs.NUMERIC_CHARSET_PATTERN), "bad_number"))
    row = F.struct(*(F.col(c) for c in lines.columns), kind.alias("_kind"), *obs.parsed_columns(line))
    parsed = lines.select(F.explode(F.array(row)).alias("_p"))
    numbers = None
    for name, *_ in obs.NUMERIC_FIELDS:
        there = F.col(f"_p.{name}").isNotNull()
        numbers = there if numbers is None else numbers & there
    found = F.coalesce(F.col("_p._kind"), F.when(numbers, "valid").otherwise("bad_number"))
    kept = parsed.select(found.alias("kind"), "_p")
    return kept.select(
        *(F.col(f"_p.{c}") for c in lines.columns if c != "line"), "kind",
        F.when(F.col("kind").isin(*MALFORMED), strip_cr(F.col("_p.line"))).alias("line"),
        *(F.when(F.col("kind") == "valid", F.col(f"_p.{c}")).alias(c) for c in ("stationId", *obs.OBSERVATION_FIELDS)))


def write_observations(lines: DataFrame, station_lines: DataFrame, output: str, on_orphan: str = "drop") -> dict[str, int]:
    """Write the tables of an ingest under ``output`` and return its account.

    ``lines`` come from a scan (see :func:`gristmill.sources.text.scan_columns`, and
    ``file``) or carry their ``line_no``. The tables are

    * ``enriched``: observations of stations listed exactly once, 40 fields;
    * ``quarantine``: malformed lines with file, line number and reason;
    * ``join_violations``: station ids with no station row or several;
    * ``reconciliation``: per file the lines of each class, which sum to its lines.

    Raises :class:`LostRows` if the lines read, those accounted for and the rows in
    the written files differ.
    """
    spark = lines.sparkSession
    read = Observation()
    staged = stored(classify_lines(lines.observe(read, F.count(F.lit(1)).alias("lines"))), "classified-lines")
    valid = staged.filter("kind = 'valid'")
    stations = w.parse_stations(station_lines, keep=())

    enriched = w.enrich_observations(valid, stations, on_orphan=on_orphan)
    formats.write_parquet(enriched.select(*(F.col(f.name).cast(f.dataType) for f in ENRICHED_SCHEMA.fields)),
                          f"{output}/enriched", compression="snappy")
    malformed = staged.filter(F.col("kind").isin(*MALFORMED))
    if "line_no" not in lines.columns:
        malformed = number_lines(malformed, staged)
    formats.write_parquet(malformed.select("file", "line_no", "line", F.col("kind").alias("reason")), f"{output}/quarantine")
    formats.write_parquet(w.join_violations(valid, stations), f"{output}/join_violations")
    formats.write_parquet(w.account_for(staged, stations), f"{output}/reconciliation")
    return check_account(spark, output, read.get["lines"])


def check_account(spark: SparkSession, output: str, lines_read: int) -> dict[str, int]:
    """Sum the account of all files and compare it with the rows in the written files."""
    account = spark.read.parquet(f"{output}/reconciliation")
    sums = account.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in account.columns if c != "file")).first().asDict()
    written = {t: spark.read.parquet(f"{output}/{t}").count() for t in ("enriched", "quarantine")}
    expected = {"lines": (lines_read, sums["lines"]), "enriched": (sums["enriched"], written["enriched"]),
                "quarantine": (sums["short"] + sums["bad_number"], written["quarantine"])}
    wrong = {k: v for k, v in expected.items() if v[0] != v[1]}
    if wrong or sum(n for c, n in sums.items() if c != "lines") != sums["lines"]:
        raise LostRows(f"rows expected and found under {output}: {wrong}; by class: {sums}")
    return sums
