"""How deliveries of observation files change the latest line of each station-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["meanTemp", "maxTemp", "minTemp", "totalPrecipitation"]


def delivery_report(lines: DataFrame, observations: DataFrame) -> DataFrame:
    """What merging each file into the latest-per-day table changes, files taken in path order.

    A file offers its highest-ranked valid line per station-day (rank: receipt,
    then path, then line number). The offer is ``inserted`` if the table has no
    such day, ``replaced`` if it outranks the stored line, otherwise ``kept``
    leaves that in place. One row per file of ``lines``, also without offers.

    The stored line is the best earlier offer, so a window over each
    station-day's few files answers for all merges at once.
    """
    offers = observations.groupBy("stationId", "day", "file").agg(
        F.max(F.struct("received_at", "file", "line_no")).alias("offer"))
    earlier = Window.partitionBy("stationId", "day").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.max("offer").over(earlier)
    fate = F.when(stored.isNull(), "inserted").when(F.col("offer") > stored, "replaced").otherwise("kept")
    fates = offers.select("file", fate.alias("fate")).groupBy("file").agg(
        F.count(F.lit(1)).alias("station_days"),
        *(F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in ("inserted", "replaced", "kept")))
    return lines.select("file").distinct().join(fates, "file", "left").na.fill(0)


def station_day_history(observations: DataFrame) -> DataFrame:
    """Every version of each station-day with the time it was in force.

    Of lines received together the one with the greatest path, then line
    number, counts. Lines in force one after another with equal measures are one
    version; ``valid_to`` is null for the last.
    """
    in_force = (observations.groupBy("stationId", "day", "received_at")
                .agg(F.max(F.struct("file", "line_no", *MEASURES)).alias("w"))
                .select("stationId", "day", F.col("received_at").alias("valid_from"),
                        F.struct(*(F.col(f"w.{m}").alias(m) for m in MEASURES)).alias("m")))
    day = Window.partitionBy("stationId", "day").orderBy("valid_from")
    versions = in_force.withColumn("before", F.lag("m").over(day)).filter(~F.col("m").eqNullSafe(F.col("before")))
    return versions.select("stationId", "day", "valid_from", F.lead("valid_from").over(day).alias("valid_to"), "m.*")
