"""Reference SQL (DuckDB dialect) for the jobs over keyed trip changes, over a view ``trip_updates``."""

from __future__ import annotations

from fareflow.operators.lines_sql import ny_epoch_sql

MERGE_TRIP_UPDATES_SQL = """
SELECT trip_key, version, update_id, vendor_id, pickup, dropoff, passenger_count, rate_code, total_amount
FROM (SELECT * FROM trip_updates WHERE trip_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY version DESC, update_id DESC) = 1)
WHERE action IS DISTINCT FROM 'cancel'
"""

AIRPORT_ALARM_CHANGES_SQL = f"""
WITH batches AS (SELECT DISTINCT batch_no FROM trip_updates),
trips AS (
  SELECT b.batch_no AS after_batch, u.* FROM batches b JOIN trip_updates u ON u.batch_no <= b.batch_no
  WHERE trip_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.batch_no, trip_key ORDER BY version DESC, update_id DESC) = 1
), totals AS (
  SELECT after_batch, vendor_id, {ny_epoch_sql('pickup')} // 3600 * 3600 AS window_start_s, sum(passenger_count) AS total
  FROM trips
  WHERE action IS DISTINCT FROM 'cancel' AND rate_code = '2' AND passenger_count >= 2
    AND vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL
  GROUP BY ALL
), windows AS (SELECT DISTINCT vendor_id, window_start_s FROM totals),
steps AS (
  SELECT b.batch_no, w.vendor_id, w.window_start_s, t.total AS now,
         lag(t.total) OVER (PARTITION BY w.vendor_id, w.window_start_s ORDER BY b.batch_no) AS before
  FROM batches b CROSS JOIN windows w
  LEFT JOIN totals t ON t.after_batch = b.batch_no AND t.vendor_id = w.vendor_id AND t.window_start_s = w.window_start_s
)
SELECT batch_no, vendor_id, window_start_s, CAST(before AS BIGINT) AS passengers_before, CAST(now AS BIGINT) AS passengers_after
FROM steps WHERE now IS DISTINCT FROM before
"""
