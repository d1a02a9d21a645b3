"""Approximate aggregates: distinct counts, quantiles and frequent items.

Each is a mergeable summary (HyperLogLog++, the Greenwald-Khanna quantile
summary) that Spark builds per task and merges after one small shuffle, so
memory per task is fixed by the accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.functions.lines import directory_of
from gristmill.operators.text import addresses, word_count, words

# Relative standard deviation asked of HyperLogLog++. Reported errors are kept
# at several standard deviations inside each job's stated bound.
DISTINCT_RSD = 0.005


def approx_distinct_words(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct tokens."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def approx_distinct_addresses(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct addresses per log directory, and overall under directory '*'.

    One pass: a rollup over the directory gives the per-directory sketches and
    the grand total from the same scan.
    """
    addr = addresses(lines).select(directory_of(F.col("file")).alias("directory"), "address")
    out = addr.rollup("directory").agg(F.approx_count_distinct("address", rsd).cast("bigint").alias("addresses"),
                                       F.grouping_id().alias("_g"))
    return out.select(F.when(F.col("_g") == 1, F.lit("*")).otherwise(F.col("directory")).alias("directory"),
                      "addresses")


def approx_distinct_station_days(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (stationId, day) pairs per year."""
    key = F.concat_ws("|", "stationId", "day")
    return observations.groupBy("year").agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("station_days"))


def approx_temp_quantiles(enriched: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per year: exact count of reported meanTemp and approximate median and 90th percentile.

    ``percentile_approx`` returns observed values with rank error at most
    1/accuracy of the count (0.1% by default).
    """
    vals = enriched.filter(F.col("meanTemp") != 9999.9)
    q = F.percentile_approx("meanTemp", [0.5, 0.9], accuracy)
    return (vals.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("year", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_hitter_words(lines: DataFrame, support: float = 0.005) -> DataFrame:
    """Words making up at least ``support`` of all token occurrences.

    Counts come from the partial-then-final word count, so they are exact and
    every bound of the approximate form holds with zero error; the total is a
    scalar subquery over the same counts.
    """
    counts = word_count(lines)
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(support)).select("word", "count")
