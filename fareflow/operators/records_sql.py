"""Reference SQL (DuckDB dialect) for the queries over the typed feed ``trip_records``.

The test suite runs each constant next to the Spark job of the same name and
compares the rows.
"""

from __future__ import annotations

from fareflow.operators.lines_sql import ny_epoch_sql

_USABLE = "vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL"
_DURATION = "CAST(date_diff('second', pickup, dropoff) AS BIGINT)"
# Columns that describe a trip, as opposed to its delivery.
CONTENT_COLUMNS_SQL = ("vendor_id, pickup, dropoff, passenger_count, trip_distance, rate_code, store_and_fwd, "
                       "pu_location, do_location, payment_type, fare_amount, tip_amount, tolls_amount, "
                       "total_amount, surcharges")

FILTER_AIRPORT_TRIPS_SQL = f"""
SELECT record_id, vendor_id, pickup, dropoff, passenger_count FROM trip_records
WHERE {_USABLE} AND rate_code = '2' AND passenger_count >= 2
"""

PROJECT_TIMED_TRIPS_SQL = f"""
SELECT record_id, vendor_id, pickup, dropoff, {_DURATION} AS duration_s FROM trip_records WHERE {_USABLE}
"""

FILTER_LONG_TRIPS_SQL = f"""
SELECT record_id, vendor_id, pickup, dropoff, {_DURATION} AS duration_s FROM trip_records
WHERE {_USABLE} AND {_DURATION} >= 1200
"""

TRIP_RECORD_REJECTS_SQL = """
SELECT record_id, batch_no,
       CASE WHEN vendor_id IS NULL THEN 'no_vendor' WHEN pickup IS NULL THEN 'no_pickup' ELSE 'no_dropoff' END AS reason
FROM trip_records WHERE vendor_id IS NULL OR pickup IS NULL OR dropoff IS NULL
"""

ASSIGN_EVENT_TIME_SQL = f"""
SELECT record_id, {ny_epoch_sql('pickup')} AS event_s FROM trip_records WHERE pickup IS NOT NULL
"""


def _window_sql(size_s: int) -> str:
    start = f"({ny_epoch_sql('pickup')} // {size_s}) * {size_s}"
    return (f"SELECT record_id, {start} AS window_start_s, {start} + {size_s} AS window_end_s "
            f"FROM trip_records WHERE pickup IS NOT NULL")


TUMBLING_WINDOW_1H_SQL = _window_sql(3600)
TUMBLING_WINDOW_3H_SQL = _window_sql(10800)

PICKUP_DAY_SQL = """
SELECT record_id, strftime(pickup, '%Y-%m-%d') AS pickup_day FROM trip_records WHERE pickup IS NOT NULL
"""

DEDUP_TRIP_RECORDS_SQL = f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY {CONTENT_COLUMNS_SQL} ORDER BY record_id) AS _rank
  FROM trip_records)
WHERE _rank = 1
"""

TRIP_RECORD_REPEATS_SQL = f"""
SELECT record_id, batch_no, first_record_id, first_batch_no FROM (
  SELECT record_id, batch_no,
         first_value(record_id) OVER w AS first_record_id,
         first_value(batch_no) OVER w AS first_batch_no
  FROM trip_records
  WINDOW w AS (PARTITION BY {CONTENT_COLUMNS_SQL} ORDER BY record_id))
WHERE record_id > first_record_id
"""

RATE_CODE_VARIANTS_SQL = """
SELECT rate_code, count(*) AS records, coalesce(rate_code = '2', false) AS airport
FROM trip_records GROUP BY rate_code
"""

DURATION_ANOMALIES_SQL = f"""
SELECT vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE {_DURATION} < 0) AS negative,
       count(*) FILTER (WHERE {_DURATION} = 0) AS zero,
       count(*) FILTER (WHERE {_DURATION} >= 86400) AS day_long
FROM trip_records WHERE {_USABLE} GROUP BY vendor_id
"""

BATCH_ARRIVAL_PROFILE_SQL = """
SELECT batch_no, count(*) AS records, count(*) FILTER (WHERE pickup IS NULL) AS null_pickups,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trip_records GROUP BY batch_no
"""

ZONE_HOURLY_PICKUPS_SQL = """
SELECT pu_location, date_trunc('hour', pickup) AS hour_start, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
FROM trip_records WHERE pickup IS NOT NULL GROUP BY 1, 2
"""

VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT vendor_id, strftime(pickup, '%Y-%m-%d') AS pickup_day, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       count(*) FILTER (WHERE rate_code = '2' AND passenger_count >= 2) AS airport_trips,
       count(*) FILTER (WHERE {_DURATION} >= 1200) AS long_trips,
       coalesce(sum(total_amount), 0.0) AS revenue
FROM trip_records WHERE {_USABLE} GROUP BY 1, 2
"""

VENDOR_PEAK_TRIPS_SQL = f"""
WITH trips AS (SELECT vendor_id, pickup, dropoff FROM ({DEDUP_TRIP_RECORDS_SQL}) WHERE vendor_id IS NOT NULL AND dropoff > pickup),
counts AS (
  SELECT s.vendor_id, s.pickup, count(*) AS under_way
  FROM (SELECT DISTINCT vendor_id, pickup FROM trips) s
  JOIN trips t ON t.vendor_id = s.vendor_id AND t.pickup <= s.pickup AND t.dropoff > s.pickup
  GROUP BY ALL
)
SELECT vendor_id, strftime(pickup, '%Y-%m-%d') AS pickup_day, under_way AS peak_trips, pickup AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY vendor_id, strftime(pickup, '%Y-%m-%d') ORDER BY under_way DESC, pickup) = 1
"""
