"""Filters and projections over the typed trip feed.

A record is usable when vendor, pickup and dropoff are all present. Other nulls
(passenger count, rate code, surcharges) and odd durations do not disqualify
it. Every function is narrow, so the filters reach the Parquet scan as pushed
predicates and only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timing import DEFAULT_ZONE, clock_day, clock_duration_seconds, event_seconds, window_start
from fareflow.operators.lines import AIRPORT_MIN_PASSENGERS, AIRPORT_RATE_CODE, LONG_TRIP_MIN_SECONDS

# Quarantine reasons for trip records, in the order the checks run.
RECORD_REJECT_REASONS = ("no_vendor", "no_pickup", "no_dropoff")


def usable() -> Column:
    """True when vendor, pickup and dropoff are all present."""
    return F.col("vendor_id").isNotNull() & F.col("pickup").isNotNull() & F.col("dropoff").isNotNull()


def usable_records(records: DataFrame) -> DataFrame:
    """Records that every report can use."""
    return records.where(usable())


def airport_predicate(rate_code: str = AIRPORT_RATE_CODE, min_passengers: int = AIRPORT_MIN_PASSENGERS) -> Column:
    """True for a usable record that the airport report counts; the rate code is compared as text."""
    return usable() & (F.col("rate_code") == F.lit(rate_code)) & (F.col("passenger_count") >= F.lit(min_passengers))


def filter_airport_trips(records: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                         min_passengers: int = AIRPORT_MIN_PASSENGERS) -> DataFrame:
    """Airport-rate trips with enough passengers, reduced to the report's columns."""
    return records.where(airport_predicate(rate_code, min_passengers)).select(
        "record_id", "vendor_id", "pickup", "dropoff", "passenger_count",
    )


def project_timed_trips(records: DataFrame) -> DataFrame:
    """Every usable record with its clock duration in seconds (may be negative or zero)."""
    return usable_records(records).select(
        "record_id", "vendor_id", "pickup", "dropoff",
        clock_duration_seconds(F.col("pickup"), F.col("dropoff")).alias("duration_s"),
    )


def filter_long_trips(records: DataFrame, min_duration_s: int = LONG_TRIP_MIN_SECONDS) -> DataFrame:
    """Usable records lasting at least ``min_duration_s`` clock seconds, with no upper bound."""
    return project_timed_trips(records).where(F.col("duration_s") >= min_duration_s)


def trip_record_rejects(records: DataFrame) -> DataFrame:
    """Quarantine: records no report can use, with the first missing field."""
    reason = (
        F.when(F.col("vendor_id").isNull(), F.lit("no_vendor"))
        .when(F.col("pickup").isNull(), F.lit("no_pickup"))
        .when(F.col("dropoff").isNull(), F.lit("no_dropoff"))
    )
    return records.where(~usable()).select("record_id", "batch_no", reason.alias("reason"))


def assign_event_time(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """``record_id, event_s`` for every record with a pickup."""
    return records.where(F.col("pickup").isNotNull()).select(
        "record_id", event_seconds(F.col("pickup"), zone).alias("event_s"),
    )


def tumbling_window(records: DataFrame, size_s: int, zone: str = DEFAULT_ZONE) -> DataFrame:
    """``record_id, window_start_s, window_end_s`` of each record's epoch-aligned window."""
    start = window_start(event_seconds(F.col("pickup"), zone), size_s)
    return records.where(F.col("pickup").isNotNull()).select(
        "record_id", start.alias("window_start_s"), (start + F.lit(size_s)).alias("window_end_s"),
    )


def pickup_day(records: DataFrame) -> DataFrame:
    """``record_id, pickup_day``: the date of the pickup clock time, with no zone conversion."""
    return records.where(F.col("pickup").isNotNull()).select(
        "record_id", clock_day(F.col("pickup")).alias("pickup_day"),
    )
