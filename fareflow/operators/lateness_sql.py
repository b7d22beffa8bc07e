"""Reference SQL (DuckDB dialect) for the lateness summaries, over the trip tables as views."""

from __future__ import annotations

from fareflow.operators.lines_sql import PARSED_TRIP_LINES_CTES, ny_epoch_sql

_LONG = "date_diff('second', pickup, dropoff) >= 1200"
_MARKS = """marks AS (
  SELECT b.report, b.batch_no, max(c.event_s) AS latest
  FROM (SELECT DISTINCT report, batch_no FROM counted) b
  LEFT JOIN (SELECT report, batch_no, max(event_s) AS event_s FROM counted GROUP BY ALL) c
    ON c.report = b.report AND c.batch_no < b.batch_no
  GROUP BY ALL
)"""

WATERMARK_DELAY_PROFILE_SQL = f"""
WITH usable AS (
  SELECT *, {ny_epoch_sql('pickup')} AS event_s FROM trip_records
  WHERE vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL
), counted AS (
  SELECT 'airport_alarms' AS report, batch_no, event_s, (event_s // 3600 + 1) * 3600 AS window_end_s
  FROM usable WHERE rate_code = '2' AND passenger_count >= 2
  UNION ALL
  SELECT 'large_trips', batch_no, event_s, (event_s // 10800 + 1) * 10800 FROM usable WHERE {_LONG}
), {_MARKS}
SELECT report, CASE WHEN latest >= window_end_s THEN (latest - window_end_s) // 3600 + 1 ELSE 0 END AS delay_h,
       count(*) AS records
FROM counted JOIN marks USING (report, batch_no) GROUP BY ALL
"""

LATE_ROWS_BY_BATCH_SQL = f"""
WITH {PARSED_TRIP_LINES_CTES}, valid AS (
  SELECT c.*, batch_no, uploader, {ny_epoch_sql('pickup')} AS event_s
  FROM classified c JOIN trip_files USING (file_name) WHERE reason IS NULL
), counted AS (
  SELECT 'airport_alarms' AS report, batch_no, uploader, event_s, (event_s // 3600 + 1) * 3600 AS window_end_s
  FROM valid WHERE n_fields >= 6 AND rate_code = '2' AND passenger_count >= 2
  UNION ALL
  SELECT 'large_trips', batch_no, uploader, event_s, (event_s // 10800 + 1) * 10800 FROM valid WHERE {_LONG}
), {_MARKS}, deliveries AS (
  SELECT DISTINCT report, batch_no, uploader FROM trip_files, (VALUES ('airport_alarms'), ('large_trips')) r(report)
)
SELECT d.report, d.batch_no, d.uploader, count(c.event_s) AS counted_rows,
       count(c.event_s) FILTER (WHERE window_end_s <= latest) AS late_rows
FROM deliveries d
LEFT JOIN counted c ON c.report = d.report AND c.batch_no = d.batch_no AND c.uploader IS NOT DISTINCT FROM d.uploader
LEFT JOIN marks m ON m.report = d.report AND m.batch_no = d.batch_no
GROUP BY ALL
"""
