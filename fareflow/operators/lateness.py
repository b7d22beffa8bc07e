"""How late the rows of the streaming reports arrive, worked out from the stored tables.

The streams take one delivery batch at a time. A row is late when its window ends at or before the latest
event time among the same report's rows of earlier batches, less the watermark delay. Rows are first
summed up per batch and window, so what is ordered by batch afterwards is small, whatever the number of
trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.timing import DEFAULT_ZONE, clock_duration_seconds, event_seconds, window_start
from fareflow.operators.lines import LONG_TRIP_MIN_SECONDS, airport_line_predicate, parse_trip_lines, valid_lines
from fareflow.operators.records import airport_predicate, usable_records
from fareflow.operators.windows import ONE_HOUR_S, THREE_HOURS_S

AIRPORT, LARGE = "airport_alarms", "large_trips"


def _report_windows(trips: DataFrame, airport: Column, keys: list[str], zone: str) -> DataFrame:
    """Rows and latest event time per report, ``keys`` and window end, from one pass over ``trips``."""
    long = clock_duration_seconds(F.col("pickup"), F.col("dropoff")) >= LONG_TRIP_MIN_SECONDS
    timed = trips.select(*keys, airport.alias("airport"), long.alias("long"), event_seconds(F.col("pickup"), zone).alias("event_s"))

    def entry(counts: str, report: str, size_s: int) -> Column:
        end = window_start(F.col("event_s"), size_s) + size_s
        return F.when(F.col(counts), F.struct(F.lit(report).alias("report"), end.alias("window_end_s")))

    entries = F.array_compact(F.array(entry("airport", AIRPORT, ONE_HOUR_S), entry("long", LARGE, THREE_HOURS_S)))
    return timed.select(*keys, "event_s", F.inline(entries)).groupBy("report", *keys, "window_end_s").agg(
        F.count(F.lit(1)).alias("records"), F.max("event_s").alias("last_event_s"))


def _latest_before() -> Column:
    """The latest event time of the same report's earlier batches, null for the first one."""
    earlier = Window.partitionBy("report").orderBy("batch_no").rangeBetween(Window.unboundedPreceding, -1)
    return F.max("last_event_s").over(earlier)


def watermark_delay_profile(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per report and whole-hour watermark delay, how many records that delay is the smallest to admit."""
    windows = _report_windows(usable_records(records), airport_predicate(), ["batch_no"], zone)
    behind = _latest_before() - F.col("window_end_s")
    delay = F.when(behind >= 0, F.floor(behind / 3600) + 1).otherwise(0).cast("bigint")
    return windows.select("report", delay.alias("delay_h"), "records").groupBy("report", "delay_h").agg(
        F.sum("records").alias("records"))


def late_rows_by_batch(lines: DataFrame, files: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per report, delivery batch and uploader: lines that count for the report and those that came too late."""
    windows = _report_windows(valid_lines(parse_trip_lines(lines)), airport_line_predicate(), ["file_name"], zone)
    placed = windows.join(files.select("file_name", "batch_no", "uploader"), "file_name")
    late = F.when(_latest_before() >= F.col("window_end_s"), F.col("records")).otherwise(0)
    counted = placed.select("report", "batch_no", "uploader", F.col("records").alias("counted_rows"), late.alias("late_rows"))
    deliveries = files.select(F.explode(F.array(F.lit(AIRPORT), F.lit(LARGE))).alias("report"), "batch_no", "uploader",
                              F.lit(0).alias("counted_rows"), F.lit(0).alias("late_rows"))
    return counted.union(deliveries).groupBy("report", "batch_no", "uploader").agg(
        F.sum("counted_rows").alias("counted_rows"), F.sum("late_rows").alias("late_rows"))
