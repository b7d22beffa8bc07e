"""Keyed tumbling-window summaries, shared by every per-vendor report.

Each summary is one hash aggregation on ``(vendor_id, window_start_s)``.
Spark runs it as a partial aggregation before the shuffle and a final one
after, so a hot vendor or a burst of trips in one window collapses to one row
per task before any data moves. First and last use ``min_by``/``max_by`` over a
numeric arrival order, which keeps the aggregation hash-based. A struct or
string ordering would force a sort aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.timing import clock_day, window_start

ONE_HOUR_S = 3600
THREE_HOURS_S = 3 * 3600


def window_summary(trips: DataFrame, size_s: int, order_col: str, *, with_passengers: bool = True,
                   event_col: str = "event_s") -> DataFrame:
    """One row per vendor and window holding trips.

    Returns ``vendor_id, window_start_s, trips, first_pickup, last_dropoff`` and,
    when ``with_passengers`` is set, ``passengers``. First and last follow
    ``order_col`` (arrival order), not the times themselves.
    """
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.min_by("pickup", order_col).alias("first_pickup"),
        F.max_by("dropoff", order_col).alias("last_dropoff"),
    ]
    if with_passengers:
        aggs.append(F.sum("passenger_count").alias("passengers"))
    keyed = trips.select(
        "vendor_id", "pickup", "dropoff", order_col,
        *(["passenger_count"] if with_passengers else []),
        window_start(F.col(event_col), size_s).alias("window_start_s"),
    )
    return keyed.groupBy("vendor_id", "window_start_s").agg(*aggs)


def airport_report(summary: DataFrame) -> DataFrame:
    """Shape an hourly summary as the airport report."""
    return summary.select(
        "vendor_id", "first_pickup", "last_dropoff", F.col("passengers").cast("bigint").alias("passengers"),
    )


def long_trip_report(summary: DataFrame, min_trips: int) -> DataFrame:
    """Shape a three-hour summary as the long-trip report, dropping groups under ``min_trips``."""
    return summary.where(F.col("trips") >= min_trips).select(
        "vendor_id",
        clock_day(F.col("first_pickup")).alias("pickup_day"),
        F.col("trips").alias("trip_count"),
        "first_pickup",
        "last_dropoff",
    )
