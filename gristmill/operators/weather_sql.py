"""Reference SQL (DuckDB dialect) for the weather jobs, over tables registered as
views ``gsod_lines`` and ``station_lines``. Tests run these next to the Spark
jobs and compare results; they restate the rules directly in SQL."""

from __future__ import annotations

from gristmill.functions.observations import INDICATOR_START, INDICATORS, NUMERIC_FIELDS, OBSERVATION_FIELDS

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_INT = r"[+-]?[0-9]+"

_number_checks = " AND ".join(
    f"regexp_full_match(trim(substr(line, {s}, {w})), '{_DEC if k == 'double' else _INT}')"
    for _, s, w, k, _ in NUMERIC_FIELDS)
_exprs = {n: f"CAST(trim(substr(line, {s}, {w})) AS {'DOUBLE' if k == 'double' else 'INTEGER'})"
          for n, s, w, k, _ in NUMERIC_FIELDS}
_exprs.update({
    "maxTempFlag": "trim(substr(line, 109, 1))",
    "minTempFlag": "substr(line, 117, 1)",
    "totalPrecipitationFlag": "substr(line, 124, 1)",
})
_exprs.update({n: f"substr(line, {INDICATOR_START + i}, 1) <> '0'" for i, n in enumerate(INDICATORS)})
_values = ",\n    ".join(f"{_exprs[n]} AS {n}" for n in OBSERVATION_FIELDS[3:])

# Valid observation lines parsed into typed columns (all 31 fields), keyed by file and line_no.
OBSERVATIONS_CTE = f"""
rec AS (
  SELECT file, line_no, received_at,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
  FROM gsod_lines),
rec2 AS (SELECT * FROM rec WHERE line <> '' AND NOT starts_with(line, 'STN')),
obs AS (
  SELECT file, line_no, received_at,
    substr(line, 1, 6) || '-' || substr(line, 8, 5) AS stationId,
    substr(line, 15, 4) AS year, substr(line, 15, 6) AS month, substr(line, 15, 8) AS day,
    {_values}
  FROM rec2
  WHERE length(line) >= 138 AND {_number_checks})"""

# Valid station rows: exactly 11 CSV fields, first field not USAF.
STATIONS_CTE = r"""
sraw AS (
  SELECT file, line_no,
    list_transform(
      regexp_extract_all(',' || CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
                         ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM station_lines),
stations AS (
  SELECT file, line_no, f[1] || '-' || f[2] AS stationId, f[3] AS stationName, f[4] AS stationCity,
         f[5] AS stationState, f[6] AS stationICAO, f[7] AS stationLatitude, f[8] AS stationLongitude,
         f[9] AS stationElev, f[10] AS stationBeginTime, f[11] AS stationEndTime
  FROM sraw WHERE len(f) = 11 AND f[1] <> 'USAF'),
ustations AS (
  SELECT * EXCLUDE (file, line_no) FROM stations
  WHERE stationId IN (SELECT stationId FROM stations GROUP BY stationId HAVING count(*) = 1))"""

ENRICHED_CTE = OBSERVATIONS_CTE + "," + STATIONS_CTE + """,
enriched AS (
  SELECT s.*, o.* EXCLUDE (file, line_no, received_at, stationId)
  FROM obs o JOIN ustations s USING (stationId))"""


def _mean(x: str) -> str:
    return f"CAST(sum(CAST(round(({x}) * 100.0) AS BIGINT)) AS DOUBLE) / (CAST(count({x}) AS DOUBLE) * 100.0)"


PARSE_OBSERVATIONS = "WITH " + OBSERVATIONS_CTE + "\nSELECT * EXCLUDE (received_at) FROM obs"

PARSE_STATIONS = "WITH " + STATIONS_CTE + "\nSELECT * FROM stations"

QUARANTINE_OBSERVATION_LINES = "WITH " + OBSERVATIONS_CTE + """
SELECT file, line_no, line, CASE WHEN length(line) < 138 THEN 'short' ELSE 'bad_number' END AS reason
FROM rec2 WHERE (file, line_no) NOT IN (SELECT (file, line_no) FROM obs)"""

ENRICH_OBSERVATIONS = "WITH " + ENRICHED_CTE + "\nSELECT * FROM enriched"

JOIN_VIOLATIONS = "WITH " + OBSERVATIONS_CTE + "," + STATIONS_CTE + """,
oc AS (SELECT stationId, count(*) AS n FROM obs GROUP BY stationId),
sc AS (SELECT stationId, count(*) AS n FROM stations GROUP BY stationId)
SELECT coalesce(oc.stationId, sc.stationId) AS stationId,
       CASE WHEN coalesce(sc.n, 0) >= 2 THEN 'duplicate' ELSE 'orphan' END AS kind,
       CAST(coalesce(sc.n, 0) AS BIGINT) AS station_rows, CAST(coalesce(oc.n, 0) AS BIGINT) AS observation_rows
FROM oc FULL JOIN sc ON oc.stationId = sc.stationId
WHERE coalesce(sc.n, 0) >= 2 OR (coalesce(sc.n, 0) = 0 AND coalesce(oc.n, 0) > 0)"""

MAX_TEMP_BY_YEAR = "WITH " + ENRICHED_CTE + """
SELECT year, max(maxTemp) AS max_temp FROM enriched WHERE maxTemp <> 9999.9 GROUP BY year"""

MIN_TEMP_BY_YEAR = "WITH " + ENRICHED_CTE + """
SELECT year, min(minTemp) AS min_temp FROM enriched WHERE minTemp <> 9999.9 GROUP BY year"""

AVG_TEMP_BY_YEAR = "WITH " + ENRICHED_CTE + f"""
SELECT year, {_mean('meanTemp')} AS mean_temp FROM enriched WHERE meanTemp <> 9999.9 GROUP BY year"""

AVG_TEMP_MAX_REPORTED = "WITH " + ENRICHED_CTE + f"""
SELECT year, {_mean('meanTemp')} AS mean_temp FROM enriched WHERE maxTemp <> 9999.9 GROUP BY year"""

WEATHER_YEARLY_REPORT = "WITH " + ENRICHED_CTE + f"""
SELECT year, count(*) AS observations,
       max(CASE WHEN maxTemp <> 9999.9 THEN maxTemp END) AS max_temp,
       {_mean("CASE WHEN meanTemp <> 9999.9 THEN meanTemp END")} AS mean_temp
FROM enriched GROUP BY year"""

YEARLY_STATS_BY_COUNTRY = "WITH " + ENRICHED_CTE + f"""
SELECT stationCity AS country, year, count(DISTINCT stationId) AS stations,
       max(CASE WHEN maxTemp <> 9999.9 THEN maxTemp END) AS max_temp,
       min(CASE WHEN minTemp <> 9999.9 THEN minTemp END) AS min_temp,
       {_mean("CASE WHEN meanTemp <> 9999.9 THEN meanTemp END")} AS mean_temp
FROM enriched GROUP BY stationCity, year"""

QUARANTINE_STATION_LINES = "WITH " + STATIONS_CTE + """
SELECT s.file, s.line_no,
       CASE WHEN suffix(s.line, chr(13)) THEN substr(s.line, 1, length(s.line) - 1) ELSE s.line END AS line,
       CASE WHEN len(r.f) <> 11 THEN 'field_count' ELSE 'header' END AS reason
FROM station_lines s JOIN sraw r USING (file, line_no)
WHERE len(r.f) <> 11 OR r.f[1] = 'USAF'"""

STATION_YEARLY_SUMMARY = "WITH " + ENRICHED_CTE + f"""
SELECT stationId, year, count(*) AS observations,
       max(CASE WHEN maxTemp <> 9999.9 THEN maxTemp END) AS max_temp,
       min(CASE WHEN minTemp <> 9999.9 THEN minTemp END) AS min_temp,
       {_mean("CASE WHEN meanTemp <> 9999.9 THEN meanTemp END")} AS mean_temp
FROM enriched GROUP BY stationId, year"""

ENRICH_BY_PERIOD = "WITH " + OBSERVATIONS_CTE + "," + STATIONS_CTE + """,
periods AS (
  SELECT *, CASE WHEN stationBeginTime = '' THEN '00000000' ELSE stationBeginTime END AS p_from,
            CASE WHEN stationEndTime = '' THEN '99999999' ELSE stationEndTime END AS p_to,
            lead(CASE WHEN stationBeginTime = '' THEN '00000000' ELSE stationBeginTime END)
              OVER (PARTITION BY stationId ORDER BY stationBeginTime, stationEndTime, file, line_no) AS p_next
  FROM stations)
SELECT p.stationId, p.stationName, p.stationCity, p.stationState, p.stationICAO, p.stationLatitude,
       p.stationLongitude, p.stationElev, p.stationBeginTime, p.stationEndTime,
       o.* EXCLUDE (file, line_no, received_at, stationId)
FROM obs o JOIN periods p ON o.stationId = p.stationId AND o.day >= p.p_from AND o.day <= p.p_to
  AND (p.p_next IS NULL OR o.day < p.p_next)"""
