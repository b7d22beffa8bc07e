"""The two trip reports and the per-window summaries they are built from.

* Airport alarms: per vendor and one-hour event-time window, the passenger total
  of airport-rate trips with at least two passengers, with the pickup of the
  first trip to arrive and the dropoff of the last.
* Large trips: per vendor and three-hour window, trips of at least twenty clock
  minutes, reported when the window holds at least five, with the day of the
  first trip, the count, and the first pickup and last dropoff.

Each report is a filter followed by one grouped aggregation, and runs the same
over raw lines (arrival order ``line_id``), typed records (``record_id``) or any
other trips table with an arrival-order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timing import DEFAULT_ZONE, clock_duration_seconds, event_seconds, window_start
from fareflow.operators.lines import (
    AIRPORT_MIN_PASSENGERS,
    AIRPORT_RATE_CODE,
    LONG_TRIP_MIN_SECONDS,
    airport_line_predicate,
    parse_trip_lines,
    valid_lines,
)
from fareflow.operators.records import airport_predicate, usable
from fareflow.operators.windows import (
    ONE_HOUR_S,
    THREE_HOURS_S,
    airport_report,
    long_trip_report,
    window_summary,
)

LONG_TRIP_MIN_TRIPS = 5


def counted_airport_trips(trips: DataFrame, order_col: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Airport trips with their event time, ready to be windowed."""
    return trips.select(
        "vendor_id", "pickup", "dropoff", "passenger_count", order_col,
        event_seconds(F.col("pickup"), zone).alias("event_s"),
    )


def kept_long_trips(trips: DataFrame, order_col: str, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """Trips of at least ``min_duration_s`` clock seconds, with their event time."""
    return trips.where(clock_duration_seconds(F.col("pickup"), F.col("dropoff")) >= min_duration_s).select(
        "vendor_id", "pickup", "dropoff", order_col,
        event_seconds(F.col("pickup"), zone).alias("event_s"),
    )


def airport_alarms_from_trips(airport_trips: DataFrame, order_col: str, window_s: int = ONE_HOUR_S,
                              zone: str = DEFAULT_ZONE) -> DataFrame:
    """Airport report over trips already filtered to the airport rule."""
    counted = counted_airport_trips(airport_trips, order_col, zone)
    return airport_report(window_summary(counted, window_s, order_col))


def large_trips_from_trips(trips: DataFrame, order_col: str, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                           min_trips: int = LONG_TRIP_MIN_TRIPS, window_s: int = THREE_HOURS_S,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Long-trip report over usable trips."""
    kept = kept_long_trips(trips, order_col, min_duration_s, zone)
    return long_trip_report(window_summary(kept, window_s, order_col, with_passengers=False), min_trips)


def airport_alarms_from_parsed(parsed: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                               min_passengers: int = AIRPORT_MIN_PASSENGERS, window_s: int = ONE_HOUR_S,
                               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Airport report over parsed lines (see ``parse_trip_lines``), first and last by ``line_id``."""
    counted = valid_lines(parsed).where(airport_line_predicate(rate_code, min_passengers))
    return airport_alarms_from_trips(counted, "line_id", window_s, zone)


def large_trips_from_parsed(parsed: DataFrame, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                            min_trips: int = LONG_TRIP_MIN_TRIPS, window_s: int = THREE_HOURS_S,
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    """Long-trip report over parsed lines, first and last by ``line_id``."""
    return large_trips_from_trips(valid_lines(parsed), "line_id", min_duration_s, min_trips, window_s, zone)


def airport_alarms(lines: DataFrame, **options) -> DataFrame:
    """Airport report over raw trip lines, first and last by ``line_id``."""
    return airport_alarms_from_parsed(parse_trip_lines(lines), **options)


def large_trips(lines: DataFrame, **options) -> DataFrame:
    """Long-trip report over raw trip lines, first and last by ``line_id``."""
    return large_trips_from_parsed(parse_trip_lines(lines), **options)


def airport_alarms_records(records: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                           min_passengers: int = AIRPORT_MIN_PASSENGERS, window_s: int = ONE_HOUR_S,
                           zone: str = DEFAULT_ZONE) -> DataFrame:
    """Airport report over the typed feed, first and last by ``record_id``."""
    counted = records.where(airport_predicate(rate_code, min_passengers))
    return airport_alarms_from_trips(counted, "record_id", window_s, zone)


def large_trips_records(records: DataFrame, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                        min_trips: int = LONG_TRIP_MIN_TRIPS, window_s: int = THREE_HOURS_S,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """Long-trip report over the typed feed, first and last by ``record_id``."""
    return large_trips_from_trips(records.where(usable()), "record_id", min_duration_s, min_trips, window_s, zone)


def airport_alarms_all_windows(records: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                               min_passengers: int = AIRPORT_MIN_PASSENGERS, window_s: int = ONE_HOUR_S,
                               zone: str = DEFAULT_ZONE) -> DataFrame:
    """The airport report with each window's start and trip count shown."""
    counted = counted_airport_trips(records.where(airport_predicate(rate_code, min_passengers)), "record_id", zone)
    summary = window_summary(counted, window_s, "record_id")
    return summary.select(
        "vendor_id", "window_start_s", "trips", "first_pickup", "last_dropoff",
        F.col("passengers").cast("bigint").alias("passengers"),
    )


def _usable_windows(records: DataFrame, window_s: int, zone: str) -> DataFrame:
    return records.where(usable()).select(
        "vendor_id", "pickup", "dropoff", "passenger_count", "record_id",
        window_start(event_seconds(F.col("pickup"), zone), window_s).alias("window_start_s"),
    )


def count_trips(records: DataFrame, window_s: int = THREE_HOURS_S, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Usable trips per vendor and window, repeats included."""
    return (_usable_windows(records, window_s, zone)
            .groupBy("vendor_id", "window_start_s")
            .agg(F.count(F.lit(1)).alias("trip_count")))


def having_min_trips(records: DataFrame, k: int = LONG_TRIP_MIN_TRIPS, window_s: int = THREE_HOURS_S,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Vendor windows holding at least ``k`` usable trips; smaller groups give no row."""
    return count_trips(records, window_s, zone).where(F.col("trip_count") >= k)


def sum_passengers(records: DataFrame, window_s: int = ONE_HOUR_S, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Trips and passenger total per vendor and window over all usable trips.

    The total ignores null counts and is null only when every count is null.
    """
    return (_usable_windows(records, window_s, zone)
            .groupBy("vendor_id", "window_start_s")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")))


def first_pickup_last_dropoff(records: DataFrame, window_s: int = ONE_HOUR_S, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per vendor and window, pickup of the first-arrived trip and dropoff of the last."""
    return (_usable_windows(records, window_s, zone)
            .groupBy("vendor_id", "window_start_s")
            .agg(F.min_by("pickup", "record_id").alias("first_pickup"),
                 F.max_by("dropoff", "record_id").alias("last_dropoff")))
