"""Data-quality and operational summaries of the trip feed and the trip files.

Each summary is a single grouped aggregation with conditional counts
(``count_if``), so one scan answers every column and partial aggregation keeps
the shuffle to one row per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.timing import clock_day, clock_duration_seconds, clock_hour
from fareflow.operators.lines import AIRPORT_RATE_CODE, LONG_TRIP_MIN_SECONDS, parse_trip_lines
from fareflow.operators.records import airport_predicate, usable

DAY_S = 86400


def rate_code_variants(records: DataFrame, rate_code: str = AIRPORT_RATE_CODE) -> DataFrame:
    """Every rate code spelling, byte for byte, with its record count and whether it is the airport rate."""
    return records.groupBy("rate_code").agg(F.count(F.lit(1)).alias("records")).select(
        "rate_code", "records", F.coalesce(F.col("rate_code") == F.lit(rate_code), F.lit(False)).alias("airport"),
    )


def duration_anomalies(records: DataFrame) -> DataFrame:
    """Per vendor, usable trips with a negative, zero or day-long clock duration."""
    duration = clock_duration_seconds(F.col("pickup"), F.col("dropoff"))
    return (
        records.where(usable()).select("vendor_id", duration.alias("d"))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("trips"),
             F.count_if(F.col("d") < 0).alias("negative"),
             F.count_if(F.col("d") == 0).alias("zero"),
             F.count_if(F.col("d") >= DAY_S).alias("day_long"))
    )


def batch_arrival_profile(records: DataFrame) -> DataFrame:
    """Per delivery batch: records, missing pickups, pickup span and arrival span."""
    return records.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("pickup").isNull()).alias("null_pickups"),
        F.min("pickup").alias("first_pickup"),
        F.max("pickup").alias("last_pickup"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def trip_file_stats(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines, blank lines, lines that became trips and rejects.

    Files without lines get zeros. The file table has one row per file, so the
    join is small next to the line scan; adaptive execution broadcasts it after
    measuring it.
    """
    per_file = (
        parse_trip_lines(lines)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("text") == "").alias("blank_lines"),
             F.count_if(F.col("reason").isNull()).alias("trips"))
    )
    joined = files.select("file_name", "batch_no", "uploader").join(per_file, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_name", "batch_no", "uploader",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce("trips", zero).alias("trips"),
        (F.coalesce("lines", zero) - F.coalesce("trips", zero)).alias("rejects"),
    )


def zone_hourly_pickups(records: DataFrame) -> DataFrame:
    """Trips and passengers per pickup zone and pickup clock hour."""
    return (
        records.where(F.col("pickup").isNotNull())
        .select("pu_location", clock_hour(F.col("pickup")).alias("hour_start"), "passenger_count")
        .groupBy("pu_location", "hour_start")
        .agg(F.count(F.lit(1)).alias("trips"),
             F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"))
    )


def vendor_daily_summary(records: DataFrame, min_duration_s: int = LONG_TRIP_MIN_SECONDS) -> DataFrame:
    """Per vendor and pickup day: trips, passengers, airport trips, long trips and revenue."""
    duration = clock_duration_seconds(F.col("pickup"), F.col("dropoff"))
    return (
        records.where(usable())
        .select("vendor_id", clock_day(F.col("pickup")).alias("pickup_day"), "passenger_count", "total_amount",
                F.coalesce(airport_predicate(), F.lit(False)).alias("_airport"),
                (duration >= min_duration_s).alias("_long"))
        .groupBy("vendor_id", "pickup_day")
        .agg(F.count(F.lit(1)).alias("trips"),
             F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
             F.count_if("_airport").alias("airport_trips"),
             F.count_if("_long").alias("long_trips"),
             F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    )


def vendor_peak_trips(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup day: the most trips under way at one pickup, and the earliest pickup with that many.

    A trip is under way from its pickup up to, but not including, its dropoff. ``trips`` must hold each trip
    once; trips without a vendor or that do not end after they start are left out. Starts and ends are first
    summed per second, then each day is counted from zero, so a large vendor is spread over its days. The trips
    still under way from earlier days add the same number to every count of a day. So the day's peak stays at the
    same pickup, and they are added once, to the row of the day.
    """
    moves = trips.where("vendor_id IS NOT NULL AND dropoff > pickup").select("vendor_id", F.inline(F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")))))
    seconds = moves.groupBy("vendor_id", "at").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change")).withColumn(
        "pickup_day", clock_day(F.col("at")))
    within_day = Window.partitionBy("vendor_id", "pickup_day").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_pickup = F.when(F.col("starts") > 0, F.col("since_midnight"))
    days = (
        seconds.withColumn("since_midnight", F.sum("change").over(within_day))
        .groupBy("vendor_id", "pickup_day")
        .agg(F.sum("change").alias("change"),
             F.max(at_pickup).alias("peak"),
             F.min_by("at", F.when(F.col("starts") > 0, F.struct(-F.col("since_midnight"), "at"))).alias("peak_at"))
    )
    earlier_days = Window.partitionBy("vendor_id").orderBy("pickup_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier_days), F.lit(0))
    return days.withColumn("peak_trips", F.col("peak") + carried).where("peak IS NOT NULL").select(
        "vendor_id", "pickup_day", "peak_trips", "peak_at")
