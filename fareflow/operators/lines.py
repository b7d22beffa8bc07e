"""Raw trip lines to typed trips, with a reason for every line that is left out.

A trip line has 18 comma-separated fields. Only five are read: 0 vendor id,
1 pickup, 2 dropoff, 3 passenger count and 5 rate code (text, ``2`` being the
airport flat fare). A line becomes a trip when it has at least three fields, an
integer vendor and two valid times. Otherwise it goes to quarantine with the
first check it fails, in this order: ``too_few_fields``, ``bad_vendor``,
``bad_pickup``, ``bad_dropoff``.

All functions take and return DataFrames. Parsing is narrow (no shuffle), so
these steps pipeline into the scan of the lines table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.parsing import field, split_fields, strict_long, strict_time, strip_one_cr
from fareflow.functions.timing import DEFAULT_ZONE, clock_duration_seconds, event_seconds

# Quarantine reasons, in the order the checks run.
REJECT_REASONS = ("too_few_fields", "bad_vendor", "bad_pickup", "bad_dropoff")

# Fields 0 to 5 are read; a seventh piece holds the rest of the line.
MAX_FIELDS = 7

# Default thresholds of the two reports.
AIRPORT_RATE_CODE = "2"
AIRPORT_MIN_PASSENGERS = 2
LONG_TRIP_MIN_SECONDS = 1200


def parse_trip_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every line and classify it.

    Returns ``line_id, file_name, line_no, text, n_fields, vendor_id, pickup,
    dropoff, passenger_count, rate_code, reason`` with one row per input line.
    ``text`` is the line less one trailing carriage return. ``reason`` is null for
    a valid trip. ``passenger_count`` is null when field 3 is missing or not an
    integer. ``rate_code`` is the raw text of field 5, or null when the line has
    fewer than six fields. ``n_fields`` counts fields up to 7, which is all the
    checks need, so a long trailing remark is never split into pieces.

    The split and typed fields come out of one-row generators. Catalyst does not
    push filters through a generator, so each line is split and each field typed
    exactly once, however many later predicates refer to them. Without this, a
    pushed-down filter would repeat the split for every reference. Columns named
    in ``keep`` are carried through unchanged.
    """
    carried = ["line_id", "file_name", "line_no", *keep]
    texts = lines.select(*carried, strip_one_cr(F.col("line")).alias("text"))
    split = texts.select("*", F.explode(F.array(split_fields(F.col("text"), MAX_FIELDS))).alias("_fields"))
    fields = F.col("_fields")
    typed = split.select(
        *carried, "text",
        F.inline(F.array(F.struct(
            F.size(fields).alias("n_fields"),
            strict_long(field(fields, 0)).alias("vendor_id"),
            strict_time(field(fields, 1)).alias("pickup"),
            strict_time(field(fields, 2)).alias("dropoff"),
            strict_long(field(fields, 3)).alias("passenger_count"),
            field(fields, 5).alias("rate_code"),
        ))),
    )
    return typed.withColumn("reason", reject_reason())


def reject_reason() -> Column:
    """The first failed check of a parsed line, or null when it is a trip."""
    return (
        F.when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when(F.col("vendor_id").isNull(), F.lit("bad_vendor"))
        .when(F.col("pickup").isNull(), F.lit("bad_pickup"))
        .when(F.col("dropoff").isNull(), F.lit("bad_dropoff"))
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that became trips."""
    return parsed.where(F.col("reason").isNull())


def ingest_trip_lines(lines: DataFrame) -> DataFrame:
    """The typed trips table: one row per valid line, repeats kept.

    ``seq`` is the line id, the order in which lines were read, and it gives the
    reports their notion of first and last.
    """
    return valid_lines(parse_trip_lines(lines)).select(
        F.col("line_id").alias("seq"), "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code",
    )


def trip_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: every line that is not a trip, with the first reason it fails."""
    return parse_trip_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason",
    )


def trip_line_rejects_by_file(lines: DataFrame) -> DataFrame:
    """Quarantine counts per file and reason, with the first and last rejected line number.

    A file whose uploader broke shows up as one large row here. The count is a
    grouped aggregation, so each task combines its own rows before the shuffle.
    """
    return trip_line_rejects(lines).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def with_trip_times(trips: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``duration_s`` (clock seconds) and ``event_s`` (Unix seconds of the pickup in ``zone``)."""
    return trips.withColumns({
        "duration_s": clock_duration_seconds(F.col("pickup"), F.col("dropoff")),
        "event_s": event_seconds(F.col("pickup"), zone),
    })


def timed_trip_lines(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid lines with clock duration, event instant and pickup day."""
    valid = valid_lines(parse_trip_lines(lines))
    return with_trip_times(valid, zone).select(
        "line_id", "vendor_id", "pickup", "dropoff", "duration_s", "event_s",
        F.substring(F.col("pickup").cast("string"), 1, 10).alias("pickup_day"),
    )


def airport_line_predicate(rate_code: str = AIRPORT_RATE_CODE,
                           min_passengers: int = AIRPORT_MIN_PASSENGERS) -> Column:
    """True for a parsed valid line that the airport report counts.

    The rate code is compared as text, so ``02``, ``2.0`` and quoted or padded
    spellings do not count.
    """
    return (
        (F.col("n_fields") >= 6)
        & (F.col("rate_code") == F.lit(rate_code))
        & (F.col("passenger_count") >= F.lit(min_passengers))
    )


def airport_lines(lines: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                  min_passengers: int = AIRPORT_MIN_PASSENGERS) -> DataFrame:
    """Valid lines that the airport report counts, typed to the columns it uses."""
    valid = valid_lines(parse_trip_lines(lines))
    return valid.where(airport_line_predicate(rate_code, min_passengers)).select(
        "line_id", "vendor_id", "pickup", "dropoff", "passenger_count",
    )


def long_trip_lines(lines: DataFrame, min_duration_s: int = LONG_TRIP_MIN_SECONDS) -> DataFrame:
    """Valid lines lasting at least ``min_duration_s`` clock seconds, with no upper bound."""
    valid = valid_lines(parse_trip_lines(lines))
    timed = valid.withColumn("duration_s", clock_duration_seconds(F.col("pickup"), F.col("dropoff")))
    return timed.where(F.col("duration_s") >= min_duration_s).select(
        "line_id", "vendor_id", "pickup", "dropoff", "duration_s",
    )
