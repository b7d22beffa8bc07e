"""Ready-made jobs over a folder of trip tables, each a function of ``(spark, root)``.

``root`` holds ``trip_lines.parquet``, ``trip_files.parquet``, ``trip_records.parquet`` and
``trip_updates.parquet``. Every function returns a lazy DataFrame that reads
those tables in full. Jobs whose purpose is to write output write to the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import approx, audits, dedup, lateness, lines, records
from fareflow.plans import jobs, repairs, reports, updates
from fareflow.session import shared_dir
from fareflow.sinks.csv import report_lines
from fareflow.sinks.publish import replace_table
from fareflow.sources.tables import read_trip_files, read_trip_lines, read_trip_records, read_trip_updates


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/fareflow/{name}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table and read back."""
    out = scratch_path(rows.sparkSession, name)
    replace_table(rows, out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


# Raw trip lines

def airport_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Hourly airport passenger totals per vendor from the raw lines."""
    return reports.airport_alarms(read_trip_lines(spark, root))


def large_trips(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour windows with five or more long trips per vendor from the raw lines."""
    return reports.large_trips(read_trip_lines(spark, root))


def airport_alarms_csv(spark: SparkSession, root: str) -> DataFrame:
    """The airport report as its CSV text lines."""
    return report_lines(reports.airport_alarms(read_trip_lines(spark, root)))


def large_trips_csv(spark: SparkSession, root: str) -> DataFrame:
    """The long-trip report as its CSV text lines."""
    return report_lines(reports.large_trips(read_trip_lines(spark, root)))


def ingest_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """The trips table written from the valid raw lines; rejected lines go to quarantine in the same pass."""
    out = scratch_path(spark, "ingested-trips")
    jobs.write_ingested_lines(read_trip_lines(spark, root), out)
    return jobs.read_ingested_lines(spark, out)[0]


def trip_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: raw lines that are no trips, with the first reason each fails."""
    return written(lines.trip_line_rejects(read_trip_lines(spark, root)), "rejected-lines")


def trip_line_rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine counts per file and reason, to spot a broken uploader."""
    return lines.trip_line_rejects_by_file(read_trip_lines(spark, root))


def timed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines with clock duration, event instant and pickup day."""
    return lines.timed_trip_lines(read_trip_lines(spark, root))


def filter_airport_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines the airport report counts."""
    return lines.airport_lines(read_trip_lines(spark, root))


def filter_long_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines the long-trip report keeps."""
    return lines.long_trip_lines(read_trip_lines(spark, root))


def trip_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, blanks, trips and rejects."""
    return audits.trip_file_stats(read_trip_lines(spark, root), read_trip_files(spark, root))


def trip_line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines repeating an earlier-read line, linked to the first copy."""
    return dedup.line_repeats(read_trip_lines(spark, root))


def trip_reports_one_pass(spark: SparkSession, root: str) -> DataFrame:
    """Both reports from one read of the raw lines, written to one folder each, read back."""
    out = scratch_path(spark, "trip_reports")
    jobs.write_both_reports(jobs.both_report_lines(read_trip_lines(spark, root)), out)
    return jobs.read_both_reports(spark, out)


def withdraw_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """Take all resent files back out of the trips table and both reports; the report lines that this changes."""
    all_lines, trips, out = read_trip_lines(spark, root), scratch_path(spark, "trips"), scratch_path(spark, "reports")
    jobs.write_ingested_lines(all_lines, trips)
    jobs.write_both_reports(jobs.both_report_lines(all_lines), out)
    return repairs.withdraw_files(all_lines, read_trip_files(spark, root).where("uploader = 'resend'"), trips, out)


# Typed trip feed

def airport_alarms_records(spark: SparkSession, root: str) -> DataFrame:
    """Hourly airport passenger totals per vendor from the typed feed."""
    return reports.airport_alarms_records(read_trip_records(spark, root))


def large_trips_records(spark: SparkSession, root: str) -> DataFrame:
    """Long-trip report from the typed feed."""
    return reports.large_trips_records(read_trip_records(spark, root))


def airport_alarms_all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Airport report with window start and trip count shown."""
    return reports.airport_alarms_all_windows(read_trip_records(spark, root))


def trip_reports_records_one_pass(spark: SparkSession, root: str) -> DataFrame:
    """Both reports from one read of the typed feed, written to one folder each, read back."""
    out = scratch_path(spark, "trip_reports_records")
    jobs.write_both_reports(jobs.both_record_report_lines(read_trip_records(spark, root)), out)
    return jobs.read_both_reports(spark, out)


def filter_airport_trips(spark: SparkSession, root: str) -> DataFrame:
    """Airport-rate trips with two or more passengers."""
    return records.filter_airport_trips(read_trip_records(spark, root))


def project_timed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Usable trips with clock duration."""
    return records.project_timed_trips(read_trip_records(spark, root))


def filter_long_trips(spark: SparkSession, root: str) -> DataFrame:
    """Usable trips of twenty minutes or longer."""
    return records.filter_long_trips(read_trip_records(spark, root))


def trip_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of records no report can use, with the first missing field."""
    return written(records.trip_record_rejects(read_trip_records(spark, root)), "rejected-records")


def assign_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event instant of every trip in Unix seconds."""
    return records.assign_event_time(read_trip_records(spark, root))


def tumbling_window_1h(spark: SparkSession, root: str) -> DataFrame:
    """One-hour event-time window of every trip."""
    return records.tumbling_window(read_trip_records(spark, root), 3600)


def tumbling_window_3h(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour event-time window of every trip."""
    return records.tumbling_window(read_trip_records(spark, root), 10800)


def pickup_day(spark: SparkSession, root: str) -> DataFrame:
    """Clock date of every pickup."""
    return records.pickup_day(read_trip_records(spark, root))


def count_trips_3h(spark: SparkSession, root: str) -> DataFrame:
    """Usable trips per vendor and three-hour window."""
    return reports.count_trips(read_trip_records(spark, root))


def sum_passengers_1h(spark: SparkSession, root: str) -> DataFrame:
    """Trips and passengers per vendor and one-hour window."""
    return reports.sum_passengers(read_trip_records(spark, root))


def first_pickup_last_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived pickup and last-arrived dropoff per vendor and hour."""
    return reports.first_pickup_last_dropoff(read_trip_records(spark, root))


def having_min_trips(spark: SparkSession, root: str) -> DataFrame:
    """Vendor three-hour windows with at least five usable trips."""
    return reports.having_min_trips(read_trip_records(spark, root))


def dedup_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """The trips table written from the feed with re-deliveries removed, first copy kept."""
    return written(dedup.first_copies(read_trip_records(spark, root)), "distinct-trips")


def trip_record_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered records linked to their first copy."""
    return dedup.record_repeats(read_trip_records(spark, root))


def airport_alarms_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Airport report after re-deliveries are removed."""
    return reports.airport_alarms_records(dedup.first_copies(read_trip_records(spark, root)))


def large_trips_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Long-trip report after re-deliveries are removed."""
    return reports.large_trips_records(dedup.first_copies(read_trip_records(spark, root)))


def rate_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Rate code spellings with counts and the airport flag."""
    return audits.rate_code_variants(read_trip_records(spark, root))


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Negative, zero and day-long durations per vendor."""
    return audits.duration_anomalies(read_trip_records(spark, root))


def batch_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records and pickup/arrival spans per delivery batch."""
    return audits.batch_arrival_profile(read_trip_records(spark, root))


def zone_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Trips and passengers per pickup zone and clock hour."""
    return audits.zone_hourly_pickups(read_trip_records(spark, root))


def vendor_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and day: trips, passengers, airport trips, long trips, revenue."""
    return audits.vendor_daily_summary(read_trip_records(spark, root))


def vendor_peak_trips(spark: SparkSession, root: str) -> DataFrame:
    """Most trips under way at once per vendor and day, to tell how many vehicles were needed."""
    return audits.vendor_peak_trips(dedup.first_copies(read_trip_records(spark, root)))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of duration per vendor."""
    return approx.approx_duration_quantiles(read_trip_records(spark, root))


def approx_distinct_dropoff_zones(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct dropoff zones per vendor and day."""
    return approx.approx_distinct_dropoff_zones(read_trip_records(spark, root))


def frequent_zone_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Zone pairs carrying at least one percent of all trips."""
    return approx.frequent_zone_pairs(read_trip_records(spark, root))


# Lateness

def watermark_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many records each whole-hour watermark delay would newly admit."""
    return lateness.watermark_delay_profile(read_trip_records(spark, root))


def late_rows_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Counted and late lines per report, delivery batch and uploader."""
    return lateness.late_rows_by_batch(read_trip_lines(spark, root), read_trip_files(spark, root))


# Keyed trip changes

def merge_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """The trips table after all corrections and cancellations, merged one batch at a time."""
    store, changes = scratch_path(spark, "trip-updates"), read_trip_updates(spark, root)
    while updates.merge_update_batches(spark, changes, store, max_batches=1):
        pass
    return updates.current_trips(spark, store)


def airport_alarm_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each batch of trip changes moved the hourly airport totals."""
    store = scratch_path(spark, "airport-changes")
    updates.log_airport_changes(spark, read_trip_updates(spark, root), store)
    return updates.airport_changes(spark, store)
