"""Reference SQL (DuckDB dialect) for the text jobs, over the views
``word_lines``, ``ip_lines`` and ``score_lines``."""

from __future__ import annotations

_TOKENS = r"unnest(regexp_extract_all(line, '[^ \t\n\r\f]+'))"
_DIR = "regexp_extract(file, '^(.*)/[^/]*$', 1)"
_STRIP_CR = "CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END"
_ADDRESS = r"lower(regexp_replace(line, '^[ \r\x{00A0}]+|[ \r\x{00A0}]+$', '', 'g'))"

WORD_COUNT = f"SELECT word, count(*) AS count FROM (SELECT {_TOKENS} AS word FROM word_lines) GROUP BY word"

WORD_COUNT_BY_DIRECTORY = f"""
SELECT directory, word, count(*) AS count
FROM (SELECT {_DIR} AS directory, {_TOKENS} AS word FROM word_lines) GROUP BY directory, word"""

WORD_DOCUMENT_FREQUENCY = f"""
SELECT word, count(DISTINCT file) AS files, count(*) AS count
FROM (SELECT file, {_TOKENS} AS word FROM word_lines) GROUP BY word"""

TOP_WORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT}) ORDER BY count DESC, word ASC LIMIT 20"""

LINE_COUNT = "SELECT count(*) AS lines FROM word_lines"

DEDUP_LINES = f"SELECT DISTINCT {_STRIP_CR} AS line FROM ip_lines"

ADDRESS_COUNTS = f"""
SELECT address, count(*) AS count, count(DISTINCT file) AS files
FROM (SELECT file, {_ADDRESS} AS address FROM ip_lines) WHERE address <> '' GROUP BY address"""

# Score lines with their reject reason (NULL when accepted) and parsed name and score.
SCORES_CTE = rf"""
sl AS (SELECT file, line_no, {_STRIP_CR} AS line FROM score_lines),
sp AS (SELECT *, split_part(line, chr(9), 1) AS name,
              trim(substr(line, strpos(line, chr(9)) + 1)) AS rest FROM sl),
sv AS (SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS wide FROM sp),
scored AS (
  SELECT file, line_no, line, name,
    CASE WHEN wide BETWEEN -2147483648 AND 2147483647 THEN CAST(wide AS INTEGER) END AS score,
    CASE WHEN NOT regexp_matches(line, '[^\x01-\x20]') THEN 'blank'
         WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
         WHEN wide IS NULL OR wide NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_score' END AS reason
  FROM sv)"""

SCORE_REJECTS = "WITH " + SCORES_CTE + "\nSELECT file, line_no, line, reason FROM scored WHERE reason IS NOT NULL"

BEST_SCORE_PER_NAME = "WITH " + SCORES_CTE + """
SELECT name, max(score) AS best_score, count(*) AS lines FROM scored WHERE reason IS NULL GROUP BY name"""

TOP_N_SCORES = "WITH " + SCORES_CTE + """
SELECT name, score FROM (
  SELECT max(name) AS name, score FROM scored WHERE reason IS NULL GROUP BY score ORDER BY score DESC LIMIT 2)"""
