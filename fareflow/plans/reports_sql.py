"""Reference SQL (DuckDB dialect) for the two reports and their window summaries.

Over raw lines the views are ``trip_lines``; over the typed feed, ``trip_records``.
The test suite compares each Spark report with the constant of the same name.
"""

from __future__ import annotations

from fareflow.operators.lines_sql import PARSED_TRIP_LINES_CTES, ny_epoch_sql

AIRPORT_ALARMS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES},
counted AS (
  SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM classified
  WHERE reason IS NULL AND n_fields >= 6 AND rate_code = '2' AND passenger_count >= 2
)
SELECT vendor_id, arg_min(pickup, line_id) AS first_pickup, arg_max(dropoff, line_id) AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM counted GROUP BY vendor_id, event_s // 3600
"""

LARGE_TRIPS_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES},
kept AS (
  SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM classified
  WHERE reason IS NULL AND date_diff('second', pickup, dropoff) >= 1200
)
SELECT vendor_id, strftime(arg_min(pickup, line_id), '%Y-%m-%d') AS pickup_day, count(*) AS trip_count,
       arg_min(pickup, line_id) AS first_pickup, arg_max(dropoff, line_id) AS last_dropoff
FROM kept GROUP BY vendor_id, event_s // 10800 HAVING count(*) >= 5
"""

AIRPORT_ALARMS_CSV_SQL = f"""
WITH report AS ({AIRPORT_ALARMS_SQL})
SELECT DISTINCT concat_ws(',', CAST(vendor_id AS VARCHAR), strftime(first_pickup, '%Y-%m-%d %H:%M:%S'),
                          strftime(last_dropoff, '%Y-%m-%d %H:%M:%S'), CAST(passengers AS VARCHAR)) AS line
FROM report
"""

LARGE_TRIPS_CSV_SQL = f"""
WITH report AS ({LARGE_TRIPS_SQL})
SELECT DISTINCT concat_ws(',', CAST(vendor_id AS VARCHAR), pickup_day, CAST(trip_count AS VARCHAR),
                          strftime(first_pickup, '%Y-%m-%d %H:%M:%S'),
                          strftime(last_dropoff, '%Y-%m-%d %H:%M:%S')) AS line
FROM report
"""

_USABLE = "vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL"
_AIRPORT = f"{_USABLE} AND rate_code = '2' AND passenger_count >= 2"


def _airport_records_sql(table: str, ctes: str = "") -> str:
    return f"""
WITH {ctes}counted AS (SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM {table} WHERE {_AIRPORT})
SELECT vendor_id, arg_min(pickup, record_id) AS first_pickup, arg_max(dropoff, record_id) AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM counted GROUP BY vendor_id, event_s // 3600
"""


def _large_records_sql(table: str, ctes: str = "") -> str:
    return f"""
WITH {ctes}kept AS (
  SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM {table}
  WHERE {_USABLE} AND date_diff('second', pickup, dropoff) >= 1200
)
SELECT vendor_id, strftime(arg_min(pickup, record_id), '%Y-%m-%d') AS pickup_day, count(*) AS trip_count,
       arg_min(pickup, record_id) AS first_pickup, arg_max(dropoff, record_id) AS last_dropoff
FROM kept GROUP BY vendor_id, event_s // 10800 HAVING count(*) >= 5
"""


AIRPORT_ALARMS_RECORDS_SQL = _airport_records_sql("trip_records")
LARGE_TRIPS_RECORDS_SQL = _large_records_sql("trip_records")

# First-arrived copy of every distinct trip content.
FIRST_COPIES_SQL = """
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup, dropoff, passenger_count, trip_distance, rate_code, store_and_fwd,
                 pu_location, do_location, payment_type, fare_amount, tip_amount, tolls_amount,
                 total_amount, surcharges
    ORDER BY record_id) AS _rank
  FROM trip_records)
WHERE _rank = 1
"""

AIRPORT_ALARMS_DEDUP_SQL = _airport_records_sql("deduped", f"deduped AS ({FIRST_COPIES_SQL}), ")
LARGE_TRIPS_DEDUP_SQL = _large_records_sql("deduped", f"deduped AS ({FIRST_COPIES_SQL}), ")

AIRPORT_ALARMS_ALL_WINDOWS_SQL = f"""
WITH counted AS (SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM trip_records WHERE {_AIRPORT})
SELECT vendor_id, (event_s // 3600) * 3600 AS window_start_s, count(*) AS trips,
       arg_min(pickup, record_id) AS first_pickup, arg_max(dropoff, record_id) AS last_dropoff,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM counted GROUP BY vendor_id, event_s // 3600
"""

COUNT_TRIPS_3H_SQL = f"""
SELECT vendor_id, ({ny_epoch_sql('pickup')} // 10800) * 10800 AS window_start_s, count(*) AS trip_count
FROM trip_records WHERE {_USABLE} GROUP BY 1, 2
"""

HAVING_MIN_TRIPS_SQL = f"""
SELECT vendor_id, ({ny_epoch_sql('pickup')} // 10800) * 10800 AS window_start_s, count(*) AS trip_count
FROM trip_records WHERE {_USABLE} GROUP BY 1, 2 HAVING count(*) >= 5
"""

SUM_PASSENGERS_1H_SQL = f"""
SELECT vendor_id, ({ny_epoch_sql('pickup')} // 3600) * 3600 AS window_start_s, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM trip_records WHERE {_USABLE} GROUP BY 1, 2
"""

FIRST_PICKUP_LAST_DROPOFF_SQL = f"""
SELECT vendor_id, ({ny_epoch_sql('pickup')} // 3600) * 3600 AS window_start_s,
       arg_min(pickup, record_id) AS first_pickup, arg_max(dropoff, record_id) AS last_dropoff
FROM trip_records WHERE {_USABLE} GROUP BY 1, 2
"""

# Report lines that change when the files of one uploader are left out.
WITHDRAW_TRIP_FILES_SQL = f"""
WITH before AS (
  SELECT 'airport_alarms' AS report, line FROM ({AIRPORT_ALARMS_CSV_SQL}) UNION ALL SELECT 'large_trips', line FROM ({LARGE_TRIPS_CSV_SQL})
), after AS (
  WITH trip_lines AS (SELECT * FROM main.trip_lines WHERE file_name NOT IN (SELECT file_name FROM trip_files WHERE uploader = 'resend'))
  SELECT 'airport_alarms' AS report, line FROM ({AIRPORT_ALARMS_CSV_SQL}) UNION ALL SELECT 'large_trips', line FROM ({LARGE_TRIPS_CSV_SQL})
)
SELECT *, 'remove' AS change FROM (FROM before EXCEPT FROM after) UNION ALL SELECT *, 'add' FROM (FROM after EXCEPT FROM before)
"""
