"""Reference SQL (DuckDB dialect) for the climate analyses, over the view ``gsod_lines``."""

from __future__ import annotations

from gristmill.operators.weather_sql import OBSERVATIONS_CTE, STATIONS_CTE

LATEST_CTE = OBSERVATIONS_CTE + """,
latest AS (
  SELECT stationId, day, file, line_no, received_at, meanTemp, maxTemp, minTemp, totalPrecipitation
  FROM (SELECT *, row_number() OVER (PARTITION BY stationId, day
                                     ORDER BY received_at DESC, file DESC, line_no DESC) AS rn FROM obs)
  WHERE rn = 1)"""


def _mean(x: str) -> str:
    return f"CAST(sum(CAST(round(({x}) * 100.0) AS BIGINT)) AS DOUBLE) / (CAST(count({x}) AS DOUBLE) * 100.0)"


LATEST_STATION_DAYS = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"

DAILY_TEMPERATURE_ANOMALIES = "WITH " + LATEST_CTE + f""",
counted AS (SELECT *, substr(day, 5, 2) AS mm FROM latest WHERE meanTemp <> 9999.9),
normals AS (SELECT stationId, mm, {_mean('meanTemp')} AS normal FROM counted GROUP BY stationId, mm)
SELECT c.stationId, c.day, c.meanTemp AS mean_temp, n.normal, c.meanTemp - n.normal AS anomaly
FROM counted c JOIN normals n USING (stationId, mm)"""

PRECIPITATION_TOTALS = "WITH " + LATEST_CTE + """
SELECT stationId, substr(day, 1, 4) AS year,
  count(*) FILTER (WHERE totalPrecipitation <> 99.99) AS reported,
  coalesce(CAST(sum(CAST(round(totalPrecipitation * 100.0) AS BIGINT))
                FILTER (WHERE totalPrecipitation <> 99.99) AS DOUBLE) / 100.0, 0.0) AS total_precipitation,
  count(*) FILTER (WHERE totalPrecipitation <> 99.99 AND totalPrecipitation > 0) AS wet_days
FROM latest GROUP BY stationId, substr(day, 1, 4)"""

ROLLING_WEEK_MEAN_TEMP = "WITH " + LATEST_CTE + """,
counted AS (SELECT stationId, day, strptime(day, '%Y%m%d')::DATE AS d,
                   CAST(round(meanTemp * 100.0) AS BIGINT) AS t FROM latest WHERE meanTemp <> 9999.9)
SELECT a.stationId, a.day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(b.t) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 100.0) AS mean_7d
FROM counted a JOIN counted b ON a.stationId = b.stationId AND b.d BETWEEN a.d - 6 AND a.d
GROUP BY a.stationId, a.day"""

STATION_LONGEST_GAP = "WITH " + OBSERVATIONS_CTE + """,
days AS (SELECT DISTINCT stationId, strptime(day, '%Y%m%d')::DATE AS d FROM obs),
gaps AS (SELECT stationId, d, coalesce(lead(d) OVER (PARTITION BY stationId ORDER BY d) - d - 1, 0) AS g FROM days),
best AS (SELECT stationId, g, d, row_number() OVER (PARTITION BY stationId ORDER BY g DESC, d ASC) AS rn FROM gaps)
SELECT stationId, CAST(g AS BIGINT) AS gap_days,
       CASE WHEN g > 0 THEN strftime(d + 1, '%Y%m%d') END AS gap_start
FROM best WHERE rn = 1"""

LATE_DELIVERY_REPORT = """
WITH files AS (SELECT file, max(received_at) AS received_at FROM gsod_lines GROUP BY file),
y AS (SELECT regexp_extract(file, 'gsod/([^/]+)/', 1) AS year, received_at FROM files)
SELECT year, count(*) AS files,
  count(*) FILTER (WHERE received_at > make_timestamp(CAST(year AS INTEGER) + 1, 1, 31, 23, 59, 59)) AS late_files,
  max(received_at) AS latest_received
FROM y GROUP BY year"""

STATION_COVERAGE = "WITH " + OBSERVATIONS_CTE + """
SELECT stationId, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days,
       count(*) AS observations, count(DISTINCT file) AS files,
       count(*) FILTER (WHERE meanTemp = 9999.9) AS temp_missing
FROM obs GROUP BY stationId"""

MONTHLY_STATION_MEANS = "WITH " + OBSERVATIONS_CTE + f"""
SELECT stationId, month, count(*) AS rows, count(*) FILTER (WHERE meanTemp <> 9999.9) AS reported,
       {_mean("CASE WHEN meanTemp <> 9999.9 THEN meanTemp END")} AS mean_temp
FROM obs GROUP BY stationId, month"""

HOTTEST_DAYS_PER_STATION = "WITH " + OBSERVATIONS_CTE + """,
daily AS (SELECT stationId, day, max(maxTemp) AS max_temp FROM obs WHERE maxTemp <> 9999.9 GROUP BY stationId, day),
ranked AS (SELECT stationId, CAST(row_number() OVER (PARTITION BY stationId ORDER BY max_temp DESC, day ASC) AS INTEGER)
                  AS rank, day, max_temp FROM daily)
SELECT * FROM ranked WHERE rank <= 3"""

_FIELDS = [("meanTemp", "9999.9"), ("meanDewPointTemp", "9999.9"), ("meanSeaLevelPressure", "9999.9"),
           ("meanStationPressure", "9999.9"), ("maxTemp", "9999.9"), ("minTemp", "9999.9"),
           ("meanVisibility", "999.9"), ("meanWindSpeed", "999.9"), ("maxSustainedWindSpeed", "999.9"),
           ("maxGustWindSpeed", "999.9"), ("snowDepth", "999.9"), ("totalPrecipitation", "99.99")]

FIELD_MISSING_RATES = "WITH " + OBSERVATIONS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT year, '{f}' AS field, count(*) AS rows, count(*) FILTER (WHERE {f} = {v}) AS missing "
    f"FROM obs GROUP BY year" for f, v in _FIELDS)

WEATHER_EVENT_DAYS = "WITH " + OBSERVATIONS_CTE + """,
per_day AS (SELECT stationId, day, bool_or(hasFog) AS fog, bool_or(hasRain) AS rain, bool_or(hasSnow) AS snow,
                   bool_or(hasHail) AS hail, bool_or(hasThunder) AS thunder, bool_or(hasTornado) AS tornado
            FROM obs GROUP BY stationId, day)
SELECT stationId, substr(day, 1, 4) AS year, count(*) AS days,
  count(*) FILTER (WHERE fog) AS fog_days, count(*) FILTER (WHERE rain) AS rain_days,
  count(*) FILTER (WHERE snow) AS snow_days, count(*) FILTER (WHERE hail) AS hail_days,
  count(*) FILTER (WHERE thunder) AS thunder_days, count(*) FILTER (WHERE tornado) AS tornado_days
FROM per_day GROUP BY stationId, substr(day, 1, 4)"""

LATE_REVISIONS = "WITH " + LATEST_CTE + """,
on_time AS (
  SELECT stationId, day, file, line_no, meanTemp
  FROM (SELECT *, row_number() OVER (PARTITION BY stationId, day
                                     ORDER BY received_at DESC, file DESC, line_no DESC) AS rn
        FROM obs WHERE received_at <= make_timestamp(CAST(substr(day, 1, 4) AS INTEGER) + 1, 1, 31, 23, 59, 59))
  WHERE rn = 1)
SELECT l.stationId, l.day, o.file AS on_time_file, o.meanTemp AS on_time_mean_temp, l.file AS late_file,
       l.received_at AS late_received_at, l.meanTemp AS late_mean_temp
FROM latest l JOIN on_time o USING (stationId, day)
WHERE l.file <> o.file OR l.line_no <> o.line_no"""

# Stations at a usable place, and each of their days with the departure from normal.
LOCATED_CTE = LATEST_CTE + "," + STATIONS_CTE + f""",
located AS (
  SELECT * FROM (SELECT stationId, TRY_CAST(stationLatitude AS DOUBLE) AS lat, TRY_CAST(stationLongitude AS DOUBLE) AS lon
                 FROM ustations)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
normals AS (SELECT stationId, substr(day, 5, 2) AS mm, {_mean('meanTemp')} AS normal FROM latest
            WHERE meanTemp <> 9999.9 GROUP BY ALL),
days AS (SELECT l.stationId, day, lat, lon, normal, CASE WHEN meanTemp <> 9999.9 THEN meanTemp - normal END AS anomaly,
                meanTemp = 9999.9 AS missing
         FROM latest l JOIN located USING (stationId)
         LEFT JOIN normals n ON n.stationId = l.stationId AND n.mm = substr(day, 5, 2))"""

YEARLY_TEMPERATURE_INDEX = "WITH " + LOCATED_CTE + """,
yearly AS (SELECT stationId, substr(day, 1, 4) AS year, least(floor(lat / 5), 17) AS i,
                  CASE WHEN lon = 180 THEN -36 ELSE floor(lon / 5) END AS j, avg(anomaly) AS v
           FROM days WHERE NOT missing GROUP BY ALL),
cells AS (SELECT year, i, j, count(*) AS n, avg(v) AS v FROM yearly GROUP BY ALL)
SELECT year, CAST(sum(n) AS BIGINT) AS stations, count(*) AS cells,
       sum(v * cos(radians(5 * i + 2.5))) / sum(cos(radians(5 * i + 2.5))) AS anomaly
FROM cells GROUP BY year"""

FILL_MISSING_FROM_NEIGHBOURS = "WITH " + LOCATED_CTE + """,
near AS (SELECT a.stationId, b.stationId AS other FROM located a JOIN located b ON a.stationId <> b.stationId
         WHERE 6371 * acos(greatest(-1, least(1, sin(radians(a.lat)) * sin(radians(b.lat))
               + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))))) <= 1200)
SELECT m.stationId, m.day, count(o.anomaly) AS neighbours, any_value(m.normal) + avg(o.anomaly) AS mean_temp
FROM days m LEFT JOIN near n ON n.stationId = m.stationId
LEFT JOIN days o ON o.stationId = n.other AND o.day = m.day
WHERE m.missing GROUP BY m.stationId, m.day"""
