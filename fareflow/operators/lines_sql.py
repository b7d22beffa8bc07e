"""Reference SQL (DuckDB dialect) for the line-parsing queries.

Each constant states in plain SQL what the Spark job of the same name returns,
over a view ``trip_lines`` (and ``trip_files`` where used). The test suite runs
both and compares them row for row.
"""

from __future__ import annotations

# Integer field: optional sign and ASCII digits.
INTEGER_PATTERN = "[+-]?[0-9]+"
# Time field: exactly yyyy-MM-dd HH:mm:ss with an in-range clock.
TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def ny_epoch_sql(col: str) -> str:
    """SQL for the Unix seconds of New York clock time ``col``.

    Uses the US rule in force since 2007: daylight time from the second Sunday
    of March at 03:00 (clock times in the 02:00 gap count as standard time, so
    they move forward) to the first Sunday of November at 02:00 (the repeated
    hour counts as daylight time, the earlier instant).
    """
    march = f"make_date(year({col}), 3, 1)"
    november = f"make_date(year({col}), 11, 1)"
    dst_start = f"(CAST({march} + CAST((7 - dayofweek({march})) % 7 + 7 AS INTEGER) AS TIMESTAMP) + INTERVAL 3 HOUR)"
    dst_end = f"(CAST({november} + CAST((7 - dayofweek({november})) % 7 AS INTEGER) AS TIMESTAMP) + INTERVAL 2 HOUR)"
    return (f"(CAST(epoch({col}) AS BIGINT) + CASE WHEN {col} >= {dst_start} AND {col} < {dst_end} "
            f"THEN 14400 ELSE 18000 END)")


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_PATTERN}') THEN TRY_CAST({expr} AS BIGINT) END"


def _time(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{TIME_PATTERN}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


# Common table expressions: every trip line typed and classified (view ``classified``).
PARSED_TRIP_LINES_CTES = f"""
_text AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM trip_lines
), _split AS (
  SELECT line_id, file_name, line_no, text, string_split(text, ',') AS p FROM _text
), _typed AS (
  SELECT line_id, file_name, line_no, text, len(p) AS n_fields,
         {_int('p[1]')} AS vendor_id,
         {_time('p[2]')} AS pickup,
         {_time('p[3]')} AS dropoff,
         {_int('p[4]')} AS passenger_count,
         p[6] AS rate_code
  FROM _split
), classified AS (
  SELECT *,
         CASE WHEN n_fields < 3 THEN 'too_few_fields'
              WHEN vendor_id IS NULL THEN 'bad_vendor'
              WHEN pickup IS NULL THEN 'bad_pickup'
              WHEN dropoff IS NULL THEN 'bad_dropoff' END AS reason
  FROM _typed
)"""

INGEST_TRIP_LINES_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT line_id AS seq, vendor_id, pickup, dropoff, passenger_count, rate_code
FROM classified WHERE reason IS NULL
"""

TRIP_LINE_REJECTS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT line_id, file_name, line_no, reason FROM classified WHERE reason IS NOT NULL
"""

TRIP_LINE_REJECTS_BY_FILE_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT file_name, reason, COUNT(*) AS rejected_lines,
       MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM classified WHERE reason IS NOT NULL
GROUP BY file_name, reason
"""

TIMED_TRIPS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT line_id, vendor_id, pickup, dropoff,
       CAST(date_diff('second', pickup, dropoff) AS BIGINT) AS duration_s,
       {ny_epoch_sql('pickup')} AS event_s,
       strftime(pickup, '%Y-%m-%d') AS pickup_day
FROM classified WHERE reason IS NULL
"""

FILTER_AIRPORT_LINES_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT line_id, vendor_id, pickup, dropoff, passenger_count
FROM classified
WHERE reason IS NULL AND n_fields >= 6 AND rate_code = '2' AND passenger_count >= 2
"""

FILTER_LONG_TRIP_LINES_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}
SELECT line_id, vendor_id, pickup, dropoff, CAST(date_diff('second', pickup, dropoff) AS BIGINT) AS duration_s
FROM classified
WHERE reason IS NULL AND date_diff('second', pickup, dropoff) >= 1200
"""

TRIP_FILE_STATS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES},
per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE text = '') AS blank_lines,
         count(*) FILTER (WHERE reason IS NULL) AS trips
  FROM classified GROUP BY file_name
)
SELECT f.file_name, f.batch_no, f.uploader,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(coalesce(p.trips, 0) AS BIGINT) AS trips,
       CAST(coalesce(p.lines, 0) - coalesce(p.trips, 0) AS BIGINT) AS rejects
FROM trip_files f LEFT JOIN per_file p ON f.file_name = p.file_name
"""

TRIP_LINE_REPEATS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES},
trips AS (SELECT line_id, file_name, text FROM classified WHERE reason IS NULL),
firsts AS (SELECT text, min(line_id) AS first_line_id FROM trips GROUP BY text)
SELECT t.line_id, t.file_name, f.first_line_id
FROM trips t JOIN firsts f ON t.text = f.text
WHERE t.line_id > f.first_line_id
"""

SCAN_TRIP_FILES_SQL = """
SELECT file_name, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line,
       count(*) AS copies
FROM trip_lines GROUP BY 1, 2
"""
