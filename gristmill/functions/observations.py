"""Fixed-width daily-summary (GSOD) records.

A record is 138 characters. The layout below lists, for every measured field,
its 1-based start position and width, the Spark type it is read as and the
value that marks it missing. Sentinels are per field: 999.9 is missing for
wind but an ordinary pressure, so they are never replaced table-wide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_LENGTH = 138
HEADER_PREFIX = "STN"

# Numeric fields of the daily-summary layout: (name, 1-based start, width, type, missing value).
NUMERIC_FIELDS = [
    ("meanTemp", 25, 6, "double", 9999.9),
    ("meanTempCount", 32, 2, "int", None),
    ("meanDewPointTemp", 36, 6, "double", 9999.9),
    ("meanDewPointTempCount", 43, 2, "int", None),
    ("meanSeaLevelPressure", 47, 6, "double", 9999.9),
    ("meanSeaLevelPressureCount", 54, 2, "int", None),
    ("meanStationPressure", 58, 6, "double", 9999.9),
    ("meanStationPressureCount", 65, 2, "int", None),
    ("meanVisibility", 69, 5, "double", 999.9),
    ("meanVisibilityCount", 75, 2, "int", None),
    ("meanWindSpeed", 79, 5, "double", 999.9),
    ("meanWindSpeedCount", 85, 2, "int", None),
    ("maxSustainedWindSpeed", 89, 5, "double", 999.9),
    ("maxGustWindSpeed", 96, 5, "double", 999.9),
    ("maxTemp", 103, 6, "double", 9999.9),
    ("minTemp", 111, 6, "double", 9999.9),
    ("totalPrecipitation", 119, 5, "double", 99.99),
    ("snowDepth", 126, 5, "double", 999.9),
]

# Missing-value marker of each measured (double) field.
SENTINELS = {name: missing for name, _, _, kind, missing in NUMERIC_FIELDS if kind == "double"}

# Weather indicator characters, positions 133 to 138 (FRSHTT).
INDICATORS = ["hasFog", "hasRain", "hasSnow", "hasHail", "hasThunder", "hasTornado"]
INDICATOR_START = 133

# Output order of the parsed observation (30 fields after stationId).
OBSERVATION_FIELDS = [
    "year", "month", "day",
    "meanTemp", "meanTempCount", "meanDewPointTemp", "meanDewPointTempCount",
    "meanSeaLevelPressure", "meanSeaLevelPressureCount",
    "meanStationPressure", "meanStationPressureCount",
    "meanVisibility", "meanVisibilityCount", "meanWindSpeed", "meanWindSpeedCount",
    "maxSustainedWindSpeed", "maxGustWindSpeed",
    "maxTemp", "maxTempFlag", "minTemp", "minTempFlag",
    "totalPrecipitation", "totalPrecipitationFlag", "snowDepth",
] + INDICATORS

def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def record_length(line: Column) -> Column:
    """Length of the line without one trailing CR.

    Fields lie at positions up to 138, so a CR after them never changes a
    field; parsing works on the raw line and only this length discounts it.
    """
    return F.length(line) - line.endswith("\r").cast("int")


def is_record(line: Column) -> Column:
    """Neither a header line nor an empty line (after removing one trailing CR)."""
    return (line != F.lit("")) & (line != F.lit("\r")) & ~is_header(line)


def is_short(line: Column) -> Column:
    return record_length(line) < RECORD_LENGTH


def _numeric_charset_pattern() -> str:
    """Anchored fixed-width pattern: every numeric column holds only digits,
    spaces, '.', '+' or '-'; other columns may hold anything."""
    numeric = set()
    for _, start, width, _, _ in NUMERIC_FIELDS:
        numeric.update(range(start, start + width))
    parts, pos, last = ["^"], 1, max(numeric)
    while pos <= last:
        kind = pos in numeric
        run = pos
        while run <= last and (run in numeric) == kind:
            run += 1
        parts.append(("[0-9 .+-]" if kind else ".") + f"{{{run - pos}}}")
        pos = run
    return "".join(parts)


NUMERIC_CHARSET_PATTERN = _numeric_charset_pattern()


def numeric_values(line: Column) -> list[Column]:
    """Each numeric field cast to its type; null when it does not parse."""
    return [line.substr(start, width).try_cast(kind).alias(name) for name, start, width, kind, _ in NUMERIC_FIELDS]


def numbers_parse(line: Column) -> Column:
    """True when every numeric field, trimmed of spaces, is a decimal number.

    A field limited to digits, spaces, '.', '+' and '-' casts successfully
    exactly when its trimmed text is such a number (exponents, NaN and
    Infinity are ruled out by the character check).
    """
    out = line.rlike(NUMERIC_CHARSET_PATTERN)
    for v in numeric_values(line):
        out = out & v.isNotNull()
    return out


def malformed_reason(line: Column) -> Column:
    """'short', 'bad_number' or null for a non-header, non-empty record line."""
    return (F.when(is_short(line), F.lit("short"))
            .when(~numbers_parse(line), F.lit("bad_number")))


def is_valid(line: Column) -> Column:
    return ~is_short(line) & numbers_parse(line)


def station_id(line: Column) -> Column:
    """USAF and WBAN joined by '-', leading zeros kept."""
    return F.concat(line.substr(1, 6), F.lit("-"), line.substr(8, 5))


def parsed_columns(line: Column) -> list[Column]:
    """stationId and the 30 observation fields of a valid record line."""
    cols = [
        station_id(line).alias("stationId"),
        line.substr(15, 4).alias("year"),
        line.substr(15, 6).alias("month"),
        line.substr(15, 8).alias("day"),
    ]
    numeric = {name: value for (name, *_), value in zip(NUMERIC_FIELDS, numeric_values(line))}
    flags = {
        "maxTempFlag": F.trim(line.substr(109, 1)).alias("maxTempFlag"),
        "minTempFlag": line.substr(117, 1).alias("minTempFlag"),
        "totalPrecipitationFlag": line.substr(124, 1).alias("totalPrecipitationFlag"),
    }
    for i, name in enumerate(INDICATORS):
        flags[name] = (line.substr(INDICATOR_START + i, 1) != F.lit("0")).alias(name)
    for name in OBSERVATION_FIELDS[3:]:
        cols.append(numeric[name] if name in numeric else flags[name])
    return cols
