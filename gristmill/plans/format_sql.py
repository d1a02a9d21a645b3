"""Reference SQL (DuckDB dialect) for the file-format and layout jobs: what the
files must give back, stated directly over the source tables."""

from __future__ import annotations

from gristmill.operators.text_sql import WORD_COUNT
from gristmill.operators.weather_sql import ENRICH_OBSERVATIONS, ENRICHED_CTE

PEOPLE = "SELECT name, age, favorite_number, favorite_color FROM people"

AVRO_PEOPLE_ROUNDTRIP = PEOPLE
PARQUET_PEOPLE_ROUNDTRIP = PEOPLE

SEQUENCE_LONG_PAIRS = "SELECT line_no AS key, line AS value FROM word_lines"

SEQUENCE_INT_PAIRS = "SELECT favorite_number AS key, name AS value FROM people WHERE favorite_number IS NOT NULL"

WRITE_MODES = """
SELECT 'overwrite' AS mode, true AS succeeded, count(*) AS rows_after FROM people
UNION ALL SELECT 'error', false, count(*) FROM people"""

ENRICHED_TO_AVRO = ENRICH_OBSERVATIONS

WRITE_PARTITIONED_BY_YEAR = "WITH " + ENRICHED_CTE + "\nSELECT year, count(*) AS rows FROM enriched GROUP BY year"

WORD_COUNT_ROUTED = f"""
SELECT word, count, CAST(CASE WHEN contains(word, 's') THEN 0 ELSE 1 END AS INTEGER) AS bucket
FROM ({WORD_COUNT})"""

WORD_COUNT_GZIP = WORD_COUNT

FILE_SIZE_REPORT = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS files,
       count(*) FILTER (WHERE octet_length(content) = 0) AS empty_files,
       sum(octet_length(content)) AS total_bytes, max(octet_length(content)) AS largest_bytes
FROM small_files GROUP BY 1"""
