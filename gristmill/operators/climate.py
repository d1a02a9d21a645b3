"""Station-level climate analyses over parsed observations.

Inputs are parsed observations (see :func:`gristmill.operators.weather.parse_observations`)
carrying ``file``, ``line_no`` and, where a job needs delivery order, ``received_at``.

Skew: one station may hold a large share of all lines. Every job here
therefore groups by (station, day) or (station, month) keys, or first reduces to
distinct (station, day) pairs, whose number per station is bounded by the
calendar; nothing groups all of a station's raw lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions.observations import INDICATORS, SENTINELS
from gristmill.functions.stats import exact_mean

MISSING_TEMP = SENTINELS["meanTemp"]
MISSING_PRECIP = SENTINELS["totalPrecipitation"]

# Columns kept for each (stationId, day) winner.
LATEST_COLUMNS = ["stationId", "day", "file", "line_no", "received_at",
                  "meanTemp", "maxTemp", "minTemp", "totalPrecipitation"]


def _date(day: str):
    """The date a ``yyyyMMdd`` column names, null if there is no such day."""
    return F.try_to_date(F.col(day), "yyyyMMdd")


def latest_station_days(observations: DataFrame) -> DataFrame:
    """One row per (stationId, day): the line of the latest delivered file.

    Order of preference: later ``received_at``, then greater file path, then
    greater ``line_no``. A single ``max`` over a struct picks the winner, so the
    reduction is associative and combines map-side before the shuffle.
    """
    payload = [c for c in LATEST_COLUMNS if c not in ("stationId", "day", "received_at", "file", "line_no")]
    best = F.max(F.struct("received_at", "file", "line_no", *payload)).alias("_w")
    return (observations.groupBy("stationId", "day").agg(best)
            .select("stationId", "day", *[F.col("_w")[c].alias(c) for c in
                                          ("file", "line_no", "received_at", *payload)]))


def merge_latest(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery of parsed observations into a latest-per-day table.

    An older delivery never replaces a newer row and merging the same delivery
    twice changes nothing, because the winner is a maximum.
    """
    return latest_station_days(current.select(*LATEST_COLUMNS).unionByName(delivery.select(*LATEST_COLUMNS)))


def _counted_temps(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("meanTemp") != MISSING_TEMP)


def with_normals(latest: DataFrame) -> DataFrame:
    """``latest`` with ``normal``, the station's mean temperature in that calendar month over all years.

    A window holds one station's days of one calendar month, so it stays small,
    and the observations are read only once. Null where the month has no value.
    """
    month = Window.partitionBy("stationId", F.col("day").substr(5, 2))
    reported = F.when(F.col("meanTemp") != MISSING_TEMP, F.round(F.col("meanTemp") * 100.0).cast("bigint"))
    return latest.withColumn("normal", F.try_divide(F.sum(reported).over(month).cast("double"),
                                                    F.count(reported).over(month).cast("double") * 100.0))


def daily_temperature_anomalies(latest: DataFrame) -> DataFrame:
    """Each counted day's meanTemp against the station's mean for that calendar month."""
    return (_counted_temps(with_normals(latest))
            .select("stationId", "day", F.col("meanTemp").alias("mean_temp"), "normal",
                    (F.col("meanTemp") - F.col("normal")).alias("anomaly")))


def precipitation_totals(latest: DataFrame) -> DataFrame:
    """Per station and year: reported days, total precipitation and wet days."""
    p = F.col("totalPrecipitation")
    reported = F.when(p != MISSING_PRECIP, p)
    total = F.sum(F.round(reported * 100.0).cast("bigint")).cast("double") / 100.0
    return (latest.groupBy("stationId", F.col("day").substr(1, 4).alias("year")).agg(
        F.count(reported).alias("reported"),
        F.coalesce(total, F.lit(0.0)).alias("total_precipitation"),
        F.count(F.when(reported > 0, F.lit(1))).alias("wet_days")))


def rolling_week_mean_temp(latest: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of meanTemp for every counted station-day.

    A range window per station over one row per calendar day, so even a station
    with very many lines has a small partition. Days that are no dates are left out.
    """
    counted = _counted_temps(latest).select(
        "stationId", "day", F.unix_date(_date("day")).alias("_d"),
        F.round(F.col("meanTemp") * 100.0).cast("bigint").alias("_t")).filter("_d is not null")
    week = Window.partitionBy("stationId").orderBy("_d").rangeBetween(1 - days, 0)
    n = F.count(F.lit(1)).over(week).cast("int")
    return counted.select("stationId", "day", n.alias("days"),
                          (F.sum("_t").over(week).cast("double") / (n.cast("double") * 100.0)).alias("mean_7d"))


def station_longest_gap(observations: DataFrame) -> DataFrame:
    """Longest run of calendar days without a valid line between two reported days.

    The window runs over distinct reported days of one station, at most one row
    per calendar day, so its partitions stay small however many lines repeat.
    Days that are no dates are left out.
    """
    days = observations.select("stationId", _date("day").alias("_d")).filter("_d is not null").distinct()
    nxt = F.lead("_d").over(Window.partitionBy("stationId").orderBy("_d"))
    gaps = days.select("stationId", "_d", (F.datediff(nxt, F.col("_d")) - 1).alias("_gap"))
    best = gaps.groupBy("stationId").agg(
        F.max(F.struct(F.coalesce(F.col("_gap"), F.lit(0)).alias("g"), (-F.unix_date("_d")).alias("neg")))
        .alias("_b"))
    gap = F.col("_b.g").cast("bigint")
    start = F.date_format(F.date_add(F.date_from_unix_date(-F.col("_b.neg")), F.lit(1)), "yyyyMMdd")
    return best.select("stationId", gap.alias("gap_days"), F.when(gap > 0, start).alias("gap_start"))


def late_delivery_report(lines: DataFrame) -> DataFrame:
    """Per year directory: files, files received after 31 January of the next year, latest arrival."""
    files = lines.groupBy("file").agg(F.max("received_at").alias("received_at"))
    year = F.regexp_extract("file", r"gsod/([^/]+)/", 1)
    deadline = F.make_timestamp_ntz(year.try_cast("int") + 1, F.lit(1), F.lit(31), F.lit(23), F.lit(59), F.lit(59))
    return (files.select(year.alias("year"), "received_at", (F.col("received_at") > deadline).alias("_late"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("files"),
                                 F.count(F.when(F.col("_late"), F.lit(1))).alias("late_files"),
                                 F.max("received_at").alias("latest_received")))


def late_revisions(observations: DataFrame) -> DataFrame:
    """Station-days whose latest version came in a late file and replaced an on-time one.

    A line is on time when its file was received by 31 January, 23:59:59, of
    the year after the day's year. One aggregate keeps, for each (stationId,
    day), the winner over all lines and the winner over on-time lines (same
    preference as :func:`latest_station_days`); rows where they differ are
    reported with both versions. Days without a valid year count as late.
    """
    deadline = F.make_timestamp_ntz(F.col("day").substr(1, 4).try_cast("int") + 1, F.lit(1), F.lit(31),
                                    F.lit(23), F.lit(59), F.lit(59))
    version = F.struct("received_at", "file", "line_no", "meanTemp")
    both = observations.groupBy("stationId", "day").agg(
        F.max(version).alias("late"), F.max(F.when(F.col("received_at") <= deadline, version)).alias("on_time"))
    changed = (F.col("late.file") != F.col("on_time.file")) | (F.col("late.line_no") != F.col("on_time.line_no"))
    return both.filter(changed).select(
        "stationId", "day", F.col("on_time.file").alias("on_time_file"),
        F.col("on_time.meanTemp").alias("on_time_mean_temp"), F.col("late.file").alias("late_file"),
        F.col("late.received_at").alias("late_received_at"), F.col("late.meanTemp").alias("late_mean_temp"))


def station_coverage(observations: DataFrame) -> DataFrame:
    """Per station: first and last day, distinct days, lines, files and lines missing meanTemp."""
    return observations.groupBy("stationId").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("observations"),
        F.count_distinct("file").alias("files"),
        F.count(F.when(F.col("meanTemp") == MISSING_TEMP, F.lit(1))).alias("temp_missing"))


def monthly_station_means(observations: DataFrame) -> DataFrame:
    """Per station and month (yyyyMM): lines, lines with meanTemp, and their mean."""
    reported = F.when(F.col("meanTemp") != MISSING_TEMP, F.col("meanTemp"))
    return observations.groupBy("stationId", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count(reported).alias("reported"),
        exact_mean(reported).alias("mean_temp"))


def hottest_days_per_station(observations: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` days of each station by maxTemp, ties to the earlier day."""
    daily = (observations.filter(F.col("maxTemp") != MISSING_TEMP)
             .groupBy("stationId", "day").agg(F.max("maxTemp").alias("max_temp")))
    rank = F.row_number().over(Window.partitionBy("stationId").orderBy(F.desc("max_temp"), F.asc("day")))
    return (daily.select("stationId", rank.alias("rank"), "day", "max_temp")
            .filter(F.col("rank") <= top))


# Measured fields whose missing rate is reported, in report order.
MISSING_RATE_FIELDS = ["meanTemp", "meanDewPointTemp", "meanSeaLevelPressure", "meanStationPressure",
                       "maxTemp", "minTemp", "meanVisibility", "meanWindSpeed", "maxSustainedWindSpeed",
                       "maxGustWindSpeed", "snowDepth", "totalPrecipitation"]


def field_missing_rates(observations: DataFrame) -> DataFrame:
    """Per year and measured field: valid lines and lines holding that field's own sentinel."""
    counts = observations.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(f) == SENTINELS[f], F.lit(1))).alias(f) for f in MISSING_RATE_FIELDS])
    return (counts.unpivot(["year", "rows"], MISSING_RATE_FIELDS, "field", "missing")
            .select("year", "field", "rows", "missing"))


def weather_event_days(observations: DataFrame) -> DataFrame:
    """Per station and year: distinct days, and distinct days with each weather indicator."""
    names = [n[3:].lower() for n in INDICATORS]
    per_day = observations.groupBy("stationId", "day").agg(
        *[F.bool_or(F.col(ind)).alias(n) for ind, n in zip(INDICATORS, names)])
    return per_day.groupBy("stationId", F.col("day").substr(1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count(F.when(F.col(n), F.lit(1))).alias(f"{n}_days") for n in names])
