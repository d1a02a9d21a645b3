"""Station history CSV lines (eleven double-quoted fields)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV header names of the station history file, in order.
CSV_FIELDS = ["USAF", "WBAN", "STATION NAME", "CTRY", "STATE", "ICAO", "LAT", "LON",
              "ELEV(M)", "BEGIN", "END"]

# Station columns of the enriched record, in order. stationCity holds the CTRY field.
STATION_FIELDS = [
    "stationId", "stationName", "stationCity", "stationState", "stationICAO",
    "stationLatitude", "stationLongitude", "stationElev", "stationBeginTime", "stationEndTime",
]

# One CSV field after a separating comma: a double-quoted field ("" escapes a quote)
# or a run of non-commas. Possessive quantifiers keep very long names from
# recursing in the regex engine.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """array<string> of raw (still quoted) CSV fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes of a quoted field and undo "" escapes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def station_columns(fields: Column) -> list[Column]:
    """The ten station columns from an 11-element array of unquoted fields."""
    f = [fields.getItem(i) for i in range(11)]
    return [
        F.concat(f[0], F.lit("-"), f[1]).alias("stationId"),
        f[2].alias("stationName"),
        f[3].alias("stationCity"),
        f[4].alias("stationState"),
        f[5].alias("stationICAO"),
        f[6].alias("stationLatitude"),
        f[7].alias("stationLongitude"),
        f[8].alias("stationElev"),
        f[9].alias("stationBeginTime"),
        f[10].alias("stationEndTime"),
    ]
