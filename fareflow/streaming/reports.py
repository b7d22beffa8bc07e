"""The trip reports as Structured Streaming queries over delivery batches.

Event time is the pickup instant as a ``TIMESTAMP``. ``withWatermark`` sits after
the report's filter, so only counted trips move the watermark. Windows come from
``window()``, which aligns them to the Unix epoch in UTC. In append mode a
window is emitted once, when the watermark reaches its end. A row whose window
has already closed is dropped and counted as late. A row behind the watermark
still counts while its window is open.

The state per open window is constant-size (count, first, last, sum), so it
does not grow with the trips in the window. With zero delay, one pickup far in
the future closes every earlier window. The delay option must cover the
disorder of the feed.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.content import content_with_nulls
from fareflow.functions.timing import DEFAULT_ZONE, clock_duration_seconds, event_seconds, window_start
from fareflow.operators.lines import (
    AIRPORT_MIN_PASSENGERS,
    AIRPORT_RATE_CODE,
    LONG_TRIP_MIN_SECONDS,
    airport_line_predicate,
    parse_trip_lines,
)
from fareflow.operators.records import airport_predicate, usable
from fareflow.operators.windows import ONE_HOUR_S, THREE_HOURS_S, airport_report, long_trip_report
from fareflow.plans.reports import LONG_TRIP_MIN_TRIPS


def with_event_time(trips: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``event_s`` (Unix seconds) and ``event_time`` (the same instant as a timestamp)."""
    event = event_seconds(F.col("pickup"), zone)
    return trips.withColumn("event_s", event).withColumn("event_time", F.timestamp_seconds(F.col("event_s")))


def windowed_summary(trips: DataFrame, order_col: str, size_s: int, delay_s: int = 0,
                     with_passengers: bool = True, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Watermarked per-vendor tumbling summary of a trip stream.

    Returns ``vendor_id, window_start_s, trips, first_pickup, last_dropoff`` and,
    if ``with_passengers``, ``passengers``.
    """
    cols = ["vendor_id", "pickup", "dropoff", order_col] + (["passenger_count"] if with_passengers else [])
    timed = with_event_time(trips.select(*cols), zone).withWatermark("event_time", f"{delay_s} seconds")
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.min_by("pickup", order_col).alias("first_pickup"),
        F.max_by("dropoff", order_col).alias("last_dropoff"),
    ]
    if with_passengers:
        aggs.append(F.sum("passenger_count").alias("passengers"))
    summary = timed.groupBy("vendor_id", F.window("event_time", f"{size_s} seconds").alias("w")).agg(*aggs)
    return summary.select("vendor_id", F.unix_seconds(F.col("w.start")).alias("window_start_s"),
                          *[c for c in summary.columns if c not in ("vendor_id", "w")])


# Arrival-order column of each kind of trip source: raw lines, the typed feed,
# or any trips table that carries a ``seq`` column.
ORDER_COLUMNS = {"lines": "line_id", "records": "record_id", "trips": "seq"}


def airport_trips(source: DataFrame, kind: str, rate_code: str = AIRPORT_RATE_CODE,
                  min_passengers: int = AIRPORT_MIN_PASSENGERS) -> tuple[DataFrame, str]:
    """Trips the airport report counts, and their arrival-order column."""
    if kind == "lines":
        return parsed_with_batch(source).where(
            F.col("reason").isNull() & airport_line_predicate(rate_code, min_passengers)), "line_id"
    return source.where(airport_predicate(rate_code, min_passengers)), ORDER_COLUMNS[kind]


def long_trips(source: DataFrame, kind: str, min_duration_s: int = LONG_TRIP_MIN_SECONDS) -> tuple[DataFrame, str]:
    """Trips the long-trip report keeps, and their arrival-order column."""
    long_enough = clock_duration_seconds(F.col("pickup"), F.col("dropoff")) >= min_duration_s
    if kind == "lines":
        return parsed_with_batch(source).where(F.col("reason").isNull() & long_enough), "line_id"
    return source.where(usable() & long_enough), ORDER_COLUMNS[kind]


def parsed_with_batch(lines: DataFrame) -> DataFrame:
    """Parsed lines, carrying the delivery ``batch_no`` along when the stream has it."""
    return parse_trip_lines(lines, keep=("batch_no",) if "batch_no" in lines.columns else ())


def airport_alarms_stream(source: DataFrame, kind: str, delay_s: int = 0, window_s: int = ONE_HOUR_S,
                          zone: str = DEFAULT_ZONE, **predicate) -> DataFrame:
    """Streaming airport report (append mode): ``vendor_id, first_pickup, last_dropoff, passengers``."""
    trips, order_col = airport_trips(source, kind, **predicate)
    return airport_report(windowed_summary(trips, order_col, window_s, delay_s, True, zone))


def large_trips_stream(source: DataFrame, kind: str, delay_s: int = 0, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                       min_trips: int = LONG_TRIP_MIN_TRIPS, window_s: int = THREE_HOURS_S,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Streaming long-trip report (append mode), windows with at least ``min_trips`` kept trips."""
    trips, order_col = long_trips(source, kind, min_duration_s)
    return long_trip_report(windowed_summary(trips, order_col, window_s, delay_s, False, zone), min_trips)


def vendor_hourly_trips_stream(records: DataFrame, delay_s: int = 0, window_s: int = ONE_HOUR_S,
                               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Streaming count of usable trips per vendor and window: ``vendor_id, window_start_s, trips``."""
    timed = with_event_time(records.where(usable()).select("vendor_id", "pickup"), zone)
    counts = (timed.withWatermark("event_time", f"{delay_s} seconds")
              .groupBy("vendor_id", F.window("event_time", f"{window_s} seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return counts.select("vendor_id", F.unix_seconds(F.col("w.start")).alias("window_start_s"), "trips")


def approx_distinct_airport_trips(records: DataFrame, rsd: float = 0.01, window_s: int = ONE_HOUR_S,
                                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Estimated distinct airport trips per vendor and window, re-deliveries counted once.

    Two records are the same trip when their content (every column except the
    delivery columns) agrees. The HyperLogLog sketch per window takes a hash of
    that content. It lists the hashes of a small window one by one and stays at
    some kilobytes for a large one. ``rsd`` is the greatest relative standard
    deviation. Run it without a watermark, in update mode, so no record is dropped
    as late and each batch emits only the windows it touched.
    """
    registers = ceil(2 * log2(1.04 / rsd))  # as a power of two; a merged sketch deviates by 1.04 / sqrt(registers)
    counted = records.where(airport_predicate()).select(
        "vendor_id", window_start(event_seconds(F.col("pickup"), zone), window_s).alias("window_start_s"),
        F.xxhash64(content_with_nulls(records)).alias("_trip"),
    )
    return counted.groupBy("vendor_id", "window_start_s").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_trip", registers)).alias("trips"))


def window_end_s(event_s: Column, size_s: int) -> Column:
    """End, in Unix seconds, of the tumbling window holding ``event_s``."""
    return event_s - F.pmod(event_s, F.lit(size_s)) + F.lit(size_s)
