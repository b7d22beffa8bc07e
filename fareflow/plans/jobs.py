"""Batch jobs that read trips, build a report and write it as headerless CSV.

Command line::

    spark-submit --py-files fareflow.zip fareflow/plans/jobs.py airport_alarms --input trips/ --output out/
    python -m fareflow.plans.jobs large_trips --input trip_lines.parquet --input-format parquet \\
        --output out/ --on-error fail
    python -m fareflow.plans.jobs both --input trips/ --output out/
    python -m fareflow.plans.jobs ingest --input trips/ --output tables/trips     # typed trips and quarantine

``--on-error skip`` (the default) leaves malformed lines out and reports how
many there were, by reason, measured during the same pass that writes the
report. ``--on-error fail`` stops the job at the first malformed line.

Each run replaces the earlier output at ``--output``, once its own is complete.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.timing import DEFAULT_ZONE, clock_day, clock_duration_seconds, clock_text, event_seconds
from fareflow.functions.timing import window_start
from fareflow.operators.lines import (
    AIRPORT_MIN_PASSENGERS,
    AIRPORT_RATE_CODE,
    LONG_TRIP_MIN_SECONDS,
    REJECT_REASONS,
    airport_line_predicate,
    parse_trip_lines,
    valid_lines,
)
from fareflow.operators.records import airport_predicate, usable
from fareflow.operators.windows import ONE_HOUR_S, THREE_HOURS_S
from fareflow.plans.reports import LONG_TRIP_MIN_TRIPS, airport_alarms_from_parsed, large_trips_from_parsed
from fareflow.sinks.csv import replace_report_csv
from fareflow.sinks.publish import replace_output, replace_table
from fareflow.sources.text import read_text_lines

ON_ERROR_MODES = ("skip", "fail")
INGESTED_SCHEMA = ("line_id long, file_name string, line_no long, vendor_id long, pickup timestamp_ntz, dropoff timestamp_ntz, "
                   "passenger_count long, rate_code string, reason string, part string")
WINDOW_S = {"airport_alarms": ONE_HOUR_S, "large_trips": THREE_HOURS_S}

REPORT_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "airport_alarms": airport_alarms_from_parsed,
    "large_trips": large_trips_from_parsed,
}


def read_lines(spark: SparkSession, path: str, input_format: str = "text") -> DataFrame:
    """Trip lines from text files, or from a Parquet table of ``line_id, file_name, line_no, line``."""
    if input_format == "parquet":
        return spark.read.parquet(path).select("line_id", "file_name", "line_no", "line")
    if input_format == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown input format {input_format!r}")


def guard_malformed(parsed: DataFrame, on_error: str) -> tuple[DataFrame, Observation | None]:
    """Apply the malformed-line policy to parsed lines.

    ``skip`` attaches an observation that counts lines and rejects by reason
    while the job runs. ``fail`` turns the first rejected line into an error
    that names the line and its reason.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed trip line ("), F.col("reason"), F.lit(") in "),
            F.coalesce(F.col("file_name"), F.lit("?")), F.lit(": "), F.coalesce(F.col("text"), F.lit("")),
        )
        # The row itself comes out of the check, so no later filter can drop a bad line before it is seen.
        row = F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.struct(*parsed.columns))
        return parsed.select(F.explode(F.array(row)).alias("row")).select("row.*"), None
    observation = Observation("trip_lines")
    observed = parsed.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )
    return observed, observation


def observed_counts(observation: Observation) -> dict[str, int]:
    """Line counts of a finished job. Spark has none to give if the input was empty and no task ran."""
    try:
        return dict(observation.get)
    except Py4JJavaError:
        return dict.fromkeys(("lines", "malformed", *REJECT_REASONS), 0)


def run_report(spark: SparkSession, report: str, input_path: str, output_path: str, on_error: str = "skip",
               input_format: str = "text", single_file: bool = True, **options) -> dict:
    """Build one report from trip lines and write it to ``output_path``, in place of earlier output.

    Returns the line counts seen, which are empty under ``fail``.
    """
    parsed, observation = guard_malformed(parse_trip_lines(read_lines(spark, input_path, input_format)), on_error)
    replace_report_csv(REPORT_BUILDERS[report](parsed, **options), output_path, single_file)
    return observed_counts(observation) if observation is not None else {}


def report_tags(airport: Column, min_duration_s: int = LONG_TRIP_MIN_SECONDS, zone: str = DEFAULT_ZONE) -> Column:
    """For each report, its name with a trip's event time and window, or null if it doesn't count the trip."""
    event = event_seconds(F.col("pickup"), zone)
    long_trip = clock_duration_seconds(F.col("pickup"), F.col("dropoff")) >= min_duration_s

    def tag(report: str) -> Column:
        return F.struct(F.lit(report).alias("report"), event.alias("event_s"),
                        window_start(event, WINDOW_S[report]).alias("window_start_s"))

    return F.array(F.when(airport, tag("airport_alarms")), F.when(long_trip, tag("large_trips")))


def tagged_trips(trips: DataFrame, order_col: str) -> DataFrame:
    """Each trip once for every report that its ``tags`` name."""
    columns = ["vendor_id", "pickup", "dropoff", "passenger_count", order_col]
    return trips.selectExpr(*columns, "explode(tags) AS t").where("t IS NOT NULL").select("t.*", *columns)


def report_trips(trips: DataFrame, order_col: str, airport: Column, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each trip once for every report that counts it (none, one or both), with its event time and window."""
    return tagged_trips(trips.withColumn("tags", report_tags(airport, min_duration_s, zone)), order_col)


def window_lines(summary: DataFrame, min_trips: int = LONG_TRIP_MIN_TRIPS) -> DataFrame:
    """CSV lines of the windows of both reports. Large-trip windows under ``min_trips`` are left out."""
    is_airport = F.col("report") == "airport_alarms"
    kept = summary.where(is_airport | (F.col("trips") >= min_trips))
    first, last = clock_text(F.col("first_pickup")), clock_text(F.col("last_dropoff"))
    vendor = F.col("vendor_id").cast("string")
    line = F.when(is_airport, F.concat_ws(",", vendor, first, last, F.col("passengers").cast("string"))).otherwise(
        F.concat_ws(",", vendor, clock_day(F.col("first_pickup")), F.col("trips").cast("string"), first, last))
    return kept.select("report", line.alias("line"))


def _both_reports(trips: DataFrame, order_col: str, airport: Column, min_duration_s: int, min_trips: int,
                  zone: str) -> DataFrame:
    """Both reports from one pass: one scan and one aggregation on ``(report, vendor, window)``."""
    summary = report_trips(trips, order_col, airport, min_duration_s, zone).groupBy("report", "vendor_id", "window_start_s").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min_by("pickup", order_col).alias("first_pickup"),
        F.max_by("dropoff", order_col).alias("last_dropoff"),
        F.sum("passenger_count").alias("passengers"),
    )
    return window_lines(summary, min_trips)


def both_report_lines(lines: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                      min_passengers: int = AIRPORT_MIN_PASSENGERS, min_duration_s: int = LONG_TRIP_MIN_SECONDS,
                      min_trips: int = LONG_TRIP_MIN_TRIPS, zone: str = DEFAULT_ZONE,
                      on_error: str = "skip") -> DataFrame:
    """CSV lines of both reports over raw trip lines, tagged with ``report``.

    ``on_error="fail"`` stops at the first malformed line instead of leaving it out.
    """
    parsed = parse_trip_lines(lines)
    valid = valid_lines(guard_malformed(parsed, on_error)[0] if on_error != "skip" else parsed)
    return _both_reports(valid, "line_id", airport_line_predicate(rate_code, min_passengers), min_duration_s,
                         min_trips, zone)


def both_record_report_lines(records: DataFrame, rate_code: str = AIRPORT_RATE_CODE,
                             min_passengers: int = AIRPORT_MIN_PASSENGERS,
                             min_duration_s: int = LONG_TRIP_MIN_SECONDS, min_trips: int = LONG_TRIP_MIN_TRIPS,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """CSV lines of both reports over the typed feed, tagged with ``report``."""
    return _both_reports(records.where(usable()), "record_id", airport_predicate(rate_code, min_passengers),
                         min_duration_s, min_trips, zone)


def write_both_reports(report_lines: DataFrame, output_path: str) -> str | None:
    """Write each report's lines to one folder ``report=<name>`` and one file, in place of earlier output.

    Returns where the earlier output went, or None if there was none.
    """
    return replace_output(report_lines.sparkSession, output_path,
                          lambda staged: report_lines.repartition("report").write.partitionBy("report").text(staged))


def read_both_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """What ``write_both_reports`` wrote to ``output_path``, as ``report, line``."""
    rows = spark.read.text(output_path)
    report = F.col("report") if "report" in rows.columns else F.lit(None).cast("string")  # reports without rows have no folders
    return rows.select(report.alias("report"), F.col("value").alias("line"))


def write_ingested_lines(lines: DataFrame, output_path: str, on_error: str = "skip") -> None:
    """Write the typed trips and the quarantine from one read of the lines, in place of earlier output."""
    parsed = guard_malformed(parse_trip_lines(lines), on_error)[0] if on_error != "skip" else parse_trip_lines(lines)
    rows = parsed.select("line_id", "file_name", "line_no", "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code", "reason",
                         F.when(F.col("reason").isNull(), "trips").otherwise("rejects").alias("part"))
    replace_table(rows, output_path, "part")


def read_ingested_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The trips table and the quarantine that ``write_ingested_lines`` wrote to ``path``."""
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(path)
    trips = rows.where("part = 'trips'").select(F.col("line_id").alias("seq"), "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code")
    return trips, rows.where("part = 'rejects'").select("line_id", "file_name", "line_no", "reason")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=[*REPORT_BUILDERS, "both", "ingest"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--input-format", choices=("text", "parquet"), default="text")
    parser.add_argument("--on-error", choices=ON_ERROR_MODES, default="skip")
    parser.add_argument("--parallel-output", action="store_true", help="write one file per task")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fareflow-{args.report}").getOrCreate()
    if args.report == "ingest":
        write_ingested_lines(read_lines(spark, args.input, args.input_format), args.output, args.on_error)
        return
    if args.report == "both":
        write_both_reports(both_report_lines(
            read_lines(spark, args.input, args.input_format), on_error=args.on_error), args.output)
        print(json.dumps({"report": "both"}))
        return
    counts = run_report(spark, args.report, args.input, args.output, args.on_error, args.input_format,
                        not args.parallel_output)
    print(json.dumps({"report": args.report, "lines": counts}))


if __name__ == "__main__":
    main()
