"""Weather ingest: daily-summary lines and station history to enriched rows.

Inputs are line tables ``(file, line_no, line[, received_at])``: one row per
line of a file, as produced by :func:`gristmill.sources.text.read_lines` or
stored as a table. Every transform is a column expression or a built-in
aggregate, so parsing runs inside whole-stage codegen and the filters sit
directly above the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions import observations as obs
from gristmill.functions import stations as st
from gristmill.functions.lines import strip_cr
from gristmill.functions.stats import exact_mean
from gristmill.schemas import ENRICHED_COLUMNS
from gristmill.session import stored

log = logging.getLogger(__name__)

MISSING_TEMP = 9999.9

# Stations are broadcast to the observation scan only up to this size; above it
# the join shuffles both sides and adaptive execution splits the partitions of
# hot stations.
BROADCAST_STATION_BYTES = 75_000_000


def record_lines(lines: DataFrame) -> DataFrame:
    """Daily-summary lines other than headers and empty lines, as read (a trailing CR
    does not affect any field)."""
    return lines.filter(obs.is_record(F.col("line")))


def parse_observations(lines: DataFrame, on_malformed: str = "drop",
                       keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Typed observation rows, one per valid record line, sentinels kept.

    ``on_malformed="drop"`` leaves malformed lines out (see
    :func:`quarantine_observation_lines`); ``"error"`` fails the job on the first one.
    ``keep`` names input columns carried through (file, line_no, received_at...).

    Cheap checks (length, allowed characters) filter at the scan. Each field is
    then cast once: the parsed row is produced by a one-element ``explode``, so
    the optimizer cannot copy the casts into the not-null filter that follows.
    """
    line = F.col("line")
    recs = record_lines(lines)
    if on_malformed == "error":
        recs = recs.filter(F.when(obs.is_valid(line), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed observation line "), F.col("file"),
                                   F.lit(":"), F.col("line_no").cast("string")))))
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'error'")
    recs = recs.filter(~obs.is_short(line) & line.rlike(obs.NUMERIC_CHARSET_PATTERN))
    row = F.struct(*[F.col(c) for c in keep], *obs.parsed_columns(line))
    parsed = recs.select(F.explode(F.array(row)).alias("_p"))
    complete = None
    for name, *_ in obs.NUMERIC_FIELDS:
        c = F.col(f"_p.{name}").isNotNull()
        complete = c if complete is None else complete & c
    return parsed.filter(complete).select("_p.*")


def quarantine_observation_lines(lines: DataFrame) -> DataFrame:
    """Every malformed record line with its reason ('short' or 'bad_number')."""
    recs = record_lines(lines)
    return (recs.select("file", "line_no", "line", obs.malformed_reason(F.col("line")).alias("reason"))
            .filter(F.col("reason").isNotNull())
            .select("file", "line_no", strip_cr(F.col("line")).alias("line"), "reason"))


def parse_stations(station_lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """The ten station fields of every valid station row.

    A row is valid when it splits into exactly 11 CSV fields and its first field
    is not the header name USAF (quoted or not, wherever the header occurs).
    Empty fields are '' and nothing is trimmed.
    """
    raw = station_lines.select(*keep, st.csv_fields(strip_cr(F.col("line"))).alias("_f"))
    fields = F.transform(F.col("_f"), st.unquote)
    return (raw.filter(F.size("_f") == 11)
            .select(*keep, fields.alias("_f"))
            .filter(F.col("_f").getItem(0) != "USAF")
            .select(*keep, *st.station_columns(F.col("_f"))))


def quarantine_station_lines(station_lines: DataFrame) -> DataFrame:
    """Station lines left out of the station table, with the reason.

    'header' for a header row (first field USAF, quoted or not), 'field_count'
    for a row that does not split into exactly 11 CSV fields. Lines keep their
    text with one trailing CR removed.
    """
    line = strip_cr(F.col("line"))
    fields = st.csv_fields(line)
    reason = (F.when(F.size(fields) != 11, F.lit("field_count"))
              .when(st.unquote(fields.getItem(0)) == "USAF", F.lit("header")))
    return (station_lines.select("file", "line_no", line.alias("line"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def unique_stations(stations: DataFrame) -> DataFrame:
    """Stations whose id has exactly one valid row (duplicated ids are left out)."""
    fields = [c for c in st.STATION_FIELDS if c != "stationId"]
    return (stations.groupBy("stationId")
            .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*fields)).alias("_s"))
            .filter(F.col("_rows") == 1)
            .select("stationId", *[F.col("_s")[c].alias(c) for c in fields]))


def _checked_broadcast(stations: DataFrame, max_bytes: int) -> DataFrame:
    """Hint a broadcast only after measuring the station side: its text and 16 bytes a field."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in stations.columns), F.lit(0))
    size = stations.agg(F.sum(row.cast("long"))).first()[0] or 0
    if size <= max_bytes:
        return F.broadcast(stations)
    log.info("station side has %d bytes; joining by shuffle", size)
    return stations


def joinable_stations(stations: DataFrame, broadcast_max_bytes: int | None = BROADCAST_STATION_BYTES) -> DataFrame:
    """Stations listed exactly once, with a broadcast hint if they measure up to ``broadcast_max_bytes``."""
    uniq = unique_stations(stations)
    return uniq if broadcast_max_bytes is None else _checked_broadcast(uniq, broadcast_max_bytes)


def stored_stations(stations: DataFrame) -> DataFrame:
    """:func:`joinable_stations`, worked out once and stored, for jobs that join them again and again."""
    return _checked_broadcast(stored(unique_stations(stations), "stations"), BROADCAST_STATION_BYTES)


def enrich_observations(observations: DataFrame, stations: DataFrame, on_orphan: str = "drop",
                        broadcast_max_bytes: int | None = BROADCAST_STATION_BYTES) -> DataFrame:
    """Join parsed observations to stations listed exactly once: 40 columns.

    Repeated observation lines give repeated rows. Orphan observations (and
    those of duplicated station ids) are dropped, or fail the job with
    ``on_orphan="error"``. ``broadcast_max_bytes=None`` leaves the join strategy
    entirely to the planner.
    """
    return join_stations(observations, joinable_stations(stations, broadcast_max_bytes), on_orphan)


def join_stations(observations: DataFrame, uniq: DataFrame, on_orphan: str = "drop") -> DataFrame:
    """:func:`enrich_observations` with stations from :func:`joinable_stations` or :func:`stored_stations`."""
    obs_cols = [c for c in ENRICHED_COLUMNS if c not in st.STATION_FIELDS]
    if on_orphan == "drop":
        joined = observations.join(uniq, "stationId", "inner")
    elif on_orphan == "error":
        joined = observations.join(uniq.withColumn("_hit", F.lit(True)), "stationId", "left").filter(
            F.when(F.col("_hit"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit("observation of station without exactly one station row: "), F.col("stationId")))))
    else:
        raise ValueError("on_orphan must be 'drop' or 'error'")
    return joined.select(*st.STATION_FIELDS, *obs_cols)


def station_periods(stations: DataFrame) -> DataFrame:
    """Valid station rows with the period each one is in force.

    A row covers the days from its BEGIN to its END (an empty BEGIN or END is
    open). Where an id is listed more than once, a row's period ends before the
    next row of that id by (BEGIN, END, file, line_no) begins, so every
    (station, day) falls under at most one row. The window runs over the
    station table only.
    """
    order = Window.partitionBy("stationId").orderBy("stationBeginTime", "stationEndTime", "_file", "_line")
    begin = F.when(F.col("stationBeginTime") == "", F.lit("00000000")).otherwise(F.col("stationBeginTime"))
    end = F.when(F.col("stationEndTime") == "", F.lit("99999999")).otherwise(F.col("stationEndTime"))
    return (stations.withColumnRenamed("file", "_file").withColumnRenamed("line_no", "_line")
            .withColumn("_from", begin).withColumn("_to", end)
            .withColumn("_next", F.lead(begin).over(order))
            .drop("_file", "_line"))


def enrich_by_period(observations: DataFrame, stations: DataFrame,
                     broadcast_max_bytes: int | None = BROADCAST_STATION_BYTES) -> DataFrame:
    """Join each observation to the station row in force on its day: 40 columns.

    Unlike :func:`enrich_observations`, an id listed several times (a station
    re-listed with another END) keeps its observations, each matched to the
    row whose period covers the day; days outside every period give no row.
    ``stations`` are parsed station rows with ``file`` and ``line_no``.
    """
    periods = station_periods(stations)
    if broadcast_max_bytes is not None:
        periods = _checked_broadcast(periods, broadcast_max_bytes)
    obs_cols = [c for c in ENRICHED_COLUMNS if c not in st.STATION_FIELDS]
    o, p = observations.alias("o"), periods.alias("p")
    cond = ((F.col("o.stationId") == F.col("p.stationId")) & (F.col("o.day") >= F.col("p._from"))
            & (F.col("o.day") <= F.col("p._to")) & (F.col("p._next").isNull() | (F.col("o.day") < F.col("p._next"))))
    return o.join(p, cond, "inner").select(*[F.col(f"p.{c}") for c in st.STATION_FIELDS],
                                            *[F.col(f"o.{c}") for c in obs_cols])


def enrich_lines(gsod_lines: DataFrame, station_lines: DataFrame, **kwargs) -> DataFrame:
    """Raw observation and station lines straight to enriched rows."""
    return enrich_observations(parse_observations(gsod_lines, keep=()), parse_stations(station_lines, keep=()),
                               **kwargs)


def join_violations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids that break the one-station-row rule of the join.

    'orphan': observed, no station row. 'duplicate': two or more station rows,
    observed or not. Both sides are aggregated to one row per id before the
    (outer) join, so the hot station costs one partial-aggregate row per task.
    """
    obs_counts = observations.groupBy("stationId").agg(F.count(F.lit(1)).alias("observation_rows"))
    st_counts = stations.groupBy("stationId").agg(F.count(F.lit(1)).alias("station_rows"))
    both = obs_counts.join(st_counts, "stationId", "full")
    srows = F.coalesce(F.col("station_rows"), F.lit(0)).cast("bigint")
    orows = F.coalesce(F.col("observation_rows"), F.lit(0)).cast("bigint")
    kind = F.when(srows >= 2, F.lit("duplicate")).when((srows == 0) & (orows > 0), F.lit("orphan"))
    return (both.select("stationId", kind.alias("kind"), srows.alias("station_rows"),
                        orows.alias("observation_rows"))
            .filter(F.col("kind").isNotNull()))


def _present(col: str) -> Column:
    return F.col(col) != F.lit(MISSING_TEMP)


def max_temp_by_year(enriched: DataFrame) -> DataFrame:
    """Highest maxTemp per year, sentinel excluded; years with none give no row."""
    return (enriched.filter(_present("maxTemp")).groupBy("year")
            .agg(F.max("maxTemp").alias("max_temp")))


def min_temp_by_year(enriched: DataFrame) -> DataFrame:
    """Lowest minTemp per year, sentinel excluded."""
    return (enriched.filter(_present("minTemp")).groupBy("year")
            .agg(F.min("minTemp").alias("min_temp")))


def avg_temp_by_year(enriched: DataFrame, required: tuple[str, ...] = ("meanTemp",)) -> DataFrame:
    """Mean of meanTemp per year over rows where every ``required`` field is present.

    The default averages reported mean temperatures. ``required=("maxTemp",)``
    gives the variant that filters on the maximum and averages meanTemp as it
    stands. The mean is exact (fixed-point sum), so it does not depend on how
    the input is split.
    """
    cond = None
    for c in required:
        cond = _present(c) if cond is None else cond & _present(c)
    return enriched.filter(cond).groupBy("year").agg(exact_mean(F.col("meanTemp")).alias("mean_temp"))


def avg_temp_max_reported(enriched: DataFrame) -> DataFrame:
    """Mean meanTemp per year over rows whose maxTemp is reported."""
    return avg_temp_by_year(enriched, required=("maxTemp",))


def yearly_report(enriched: DataFrame) -> DataFrame:
    """Per year: joined rows, highest maxTemp and mean meanTemp (nulls when none)."""
    return enriched.groupBy("year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(F.when(_present("maxTemp"), F.col("maxTemp"))).alias("max_temp"),
        exact_mean(F.when(_present("meanTemp"), F.col("meanTemp"))).alias("mean_temp"),
    )


def station_yearly_summary(enriched: DataFrame) -> DataFrame:
    """Per station and year: joined rows, temperature extremes and exact mean (nulls when none)."""
    return enriched.groupBy("stationId", "year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max(F.when(_present("maxTemp"), F.col("maxTemp"))).alias("max_temp"),
        F.min(F.when(_present("minTemp"), F.col("minTemp"))).alias("min_temp"),
        exact_mean(F.when(_present("meanTemp"), F.col("meanTemp"))).alias("mean_temp"),
    )


def yearly_stats_by_country(enriched: DataFrame) -> DataFrame:
    """Per country code (stationCity holds CTRY) and year: stations and temperature extremes."""
    return (enriched.groupBy(F.col("stationCity").alias("country"), "year").agg(
        F.count_distinct("stationId").alias("stations"),
        F.max(F.when(_present("maxTemp"), F.col("maxTemp"))).alias("max_temp"),
        F.min(F.when(_present("minTemp"), F.col("minTemp"))).alias("min_temp"),
        exact_mean(F.when(_present("meanTemp"), F.col("meanTemp"))).alias("mean_temp"),
    ))


def account_for(classified: DataFrame, stations: DataFrame) -> DataFrame:
    """Per file, how many of its lines fell into each class on the way to the enriched rows.

    ``classified`` lines have ``file``, ``kind`` and, if valid, ``stationId``. The classes are
    ``headers``, ``blank``, ``short``, ``bad_number``, and for valid lines
    ``orphan``, ``ambiguous`` or ``enriched``, by whether their station has no row,
    several or exactly one. They sum to ``lines``. Lines are counted per file and
    station before the stations are joined.
    """
    counted = classified.groupBy("file", "kind", "stationId").agg(F.count(F.lit(1)).alias("n"))
    known = stations.groupBy("stationId").agg(F.count(F.lit(1)).alias("rows"))
    fate = F.when(F.col("kind") != "valid", F.col("kind")).when(F.col("rows").isNull(), "orphan").when(
        F.col("rows") > 1, "ambiguous").otherwise("enriched")
    classes = ("headers", "blank", "short", "bad_number", "orphan", "ambiguous", "enriched")
    return (counted.join(known, "stationId", "left").withColumn("fate", fate).groupBy("file")
            .agg(F.sum("n").alias("lines"),
                 *(F.coalesce(F.sum(F.when(F.col("fate") == c, F.col("n"))), F.lit(0)).alias(c) for c in classes)))
