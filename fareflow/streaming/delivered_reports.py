"""Both trip reports kept up delivery by delivery, with every late trip counted and kept.

One read of a delivery serves both reports and their late rows. The windows it adds to and those that were still
open are stored as one small table per delivery; a window is written out once the latest counted trip has passed its end. The
watermark during a delivery is the latest event time of earlier ones, less an allowed delay, and a trip is
late if its window had ended by then. Each window is written once, also when a delivery is repeated after a stop.

Command line, for text files announced by ``deliveries.note_delivery``::

    python -m fareflow.streaming.delivered_reports --notes landing/notes --output out/ --state state/

Closed windows are appended to ``<output>/airport_alarms`` and ``<output>/large_trips``, one headerless CSV file
per delivery. ``read_late_trips`` and ``read_totals`` give the late trips and the counts.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fareflow.functions.timing import DEFAULT_ZONE
from fareflow.operators.lines import airport_line_predicate, parse_trip_lines, valid_lines
from fareflow.operators.records import airport_predicate, usable
from fareflow.plans.jobs import ON_ERROR_MODES, WINDOW_S, guard_malformed, observed_counts, report_tags, report_trips, tagged_trips, window_lines
from fareflow.plans.reports import LONG_TRIP_MIN_TRIPS
from fareflow.sinks.publish import publish_once, publish_parts, read_note, visible_names, write_note
from fareflow.sources.tables import read_if_present
from fareflow.sources.text import read_text_lines
from fareflow.streaming.deliveries import delivery_writer

# Trips are in arrival order by delivery, then by their number in it.
ORDER = "decimal(38,0)"
OPEN_SCHEMA = (f"report string, vendor_id long, window_start_s long, trips long, first_order {ORDER}, first_pickup timestamp_ntz, "
               f"last_order {ORDER}, last_dropoff timestamp_ntz, passengers long")
OPEN_COLUMNS = [column.split()[0] for column in OPEN_SCHEMA.split(", ")]
TOTALS = "totals.json"
TOTALS_SCHEMA = "report string, latest_event_s long, ended_s long, counted long, late long, lines long, malformed long"
LATE_COLUMNS = {"report": "report", "vendor_id": "vendor_id", "pickup": "first_pickup", "dropoff": "last_dropoff",
                "passenger_count": "passengers", "arrival": "first_order", "window_start_s": "window_start_s"}


def _windows(trips: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Windows of the new ``trips`` and the ``earlier`` open ones together (kind ``open``), and each late trip by itself (``late``)."""
    single = trips.selectExpr(  # a trip as a window of its own
        "report", "vendor_id", "window_start_s", "1L AS trips", "arrival AS first_order", "pickup AS first_pickup", "arrival AS last_order",
        "dropoff AS last_dropoff", "passenger_count AS passengers", "CASE WHEN late THEN monotonically_increasing_id() END AS late_no")
    return (single if earlier is None else single.union(earlier.selectExpr("*", "NULL AS late_no"))).groupBy(
        "report", "vendor_id", "window_start_s", "late_no").agg(*map(F.expr, (
            "sum(trips) AS trips", "min(first_order) AS first_order", "min_by(first_pickup, first_order) AS first_pickup",
            "max(last_order) AS last_order", "max_by(last_dropoff, last_order) AS last_dropoff", "sum(passengers) AS passengers",
        ))).selectExpr(*OPEN_COLUMNS, "if(late_no IS NULL, 'open', 'late') AS kind")


def _ended(watermark: dict[str, int | None]) -> Column:
    """Whether the window of a row had ended at its report's watermark.

    The watermarks are decimals because Spark compiles a query anew for every other whole number in it.
    """
    ends = " ".join(f"WHEN report = '{report}' THEN window_start_s + {WINDOW_S[report]} <= CAST('{at}' AS DECIMAL(20, 0))"
                    for report, at in watermark.items() if at is not None)
    return F.expr(f"coalesce(CASE {ends} END, false)") if ends else F.lit(False)


def _counted(trips: DataFrame) -> tuple[DataFrame, Observation]:
    """``trips``, whose latest event, number and late ones are observed per report while they are read."""
    seen = Observation("trips")
    return trips.observe(seen, *[F.expr(f"{value} AS `{report}.{name}`") for report in WINDOW_S for name, value in (
        ("latest", f"max(if(report = '{report}', event_s, NULL))"), ("counted", f"count_if(report = '{report}')"),
        ("late", f"count_if(report = '{report}' AND late)"))]), seen


def line_trips(lines: DataFrame, number: int | None = None, on_error: str = "skip",
               zone: str = DEFAULT_ZONE) -> tuple[DataFrame, Observation | None]:
    """Trips that the reports count among raw lines, in the form ``add_delivery`` takes, and the counts of lines.

    They arrive by ``line_id``, or by delivery ``number`` first if the ids start anew with every delivery.
    Malformed lines are counted and left out, or stop the job under ``on_error="fail"``.
    """
    parsed, observation = guard_malformed(parse_trip_lines(lines), on_error)
    earlier = F.lit(number or 0).cast("decimal(18,0)") * F.lit(str(1 << 63)).cast("decimal(19,0)")
    trips = valid_lines(parsed).withColumn("arrival", (earlier + F.col("line_id")).cast(ORDER))
    return report_trips(trips, "arrival", airport_line_predicate(), zone=zone), observation


def tagged_lines(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Streamed raw lines, each with the reports that count it and whether it is malformed. They arrive by ``line_id``."""
    parsed = parse_trip_lines(lines)
    return parsed.select("vendor_id", "pickup", "dropoff", "passenger_count", F.col("line_id").cast(ORDER).alias("arrival"),
                         F.col("reason").isNotNull().alias("malformed"),
                         F.when(F.col("reason").isNull(), report_tags(airport_line_predicate(), zone=zone)).alias("tags"))


def tagged_records(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Streamed trips of the typed feed, each with the reports that count it. They arrive by ``record_id``."""
    return records.where(usable()).select(
        "vendor_id", "pickup", "dropoff", "passenger_count", F.col("record_id").cast(ORDER).alias("arrival"),
        F.lit(None).cast("boolean").alias("malformed"), report_tags(airport_predicate(), zone=zone).alias("tags"))


def added_deliveries(spark: SparkSession, state: str) -> list[int]:
    """Numbers of the deliveries that the reports include, in order."""
    return sorted(int(name.split("=")[1]) for name in visible_names(spark, state) if name.startswith("delivery="))


def _place(state: str, number: int) -> str:
    return f"{state}/delivery={number:012d}"


def add_delivery(spark: SparkSession, number: int, trips: DataFrame, observation: Observation | None, output: str, state: str,
                 delay_s: int = 0, min_trips: int = LONG_TRIP_MIN_TRIPS) -> None:
    """Bring both reports up to date with the ``trips`` of delivery ``number`` (see ``line_trips``).

    Nothing changes if the delivery was added before, and an interrupted attempt can be repeated.
    """
    def write(folder: str) -> None:
        before = max((n for n in added_deliveries(spark, state) if n < number), default=None)
        known = {} if before is None else {r["report"]: r for r in map(json.loads, read_note(spark, f"{_place(state, before)}/{TOTALS}").splitlines())}
        latest = {report: known.get(report, {}).get("latest_event_s") for report in WINDOW_S}
        counted, observed = _counted(trips.withColumn("late", _ended(_less(latest, delay_s))))
        earlier = None if before is None else _kept_windows(spark, _place(state, before)).where(
            ~_ended({report: known.get(report, {}).get("ended_s") for report in WINDOW_S}))
        _windows(counted, earlier).write.partitionBy("kind").parquet(f"{folder}/kept")

        seen, lines = observed_counts(observed), observed_counts(observation) if observation else {}
        latest = {report: max((t for t in (at, seen.get(f"{report}.latest")) if t is not None), default=None) for report, at in latest.items()}
        ended = _less(latest, delay_s)
        write_note(spark, f"{folder}/{TOTALS}", "".join(json.dumps({
            "report": report, "latest_event_s": latest[report], "ended_s": ended[report],
            **{c: known.get(report, {}).get(c, 0) + seen.get(f"{report}.{c}", 0) for c in ("counted", "late")},
            **{c: known.get(report, {}).get(c, 0) + lines.get(c, 0) for c in ("lines", "malformed")}}) + "\n" for report in WINDOW_S))
        closed = _kept_windows(spark, folder).where(_ended(ended))
        window_lines(closed, min_trips).coalesce(1).write.partitionBy("report").text(f"{folder}/closed")

    publish_once(spark, _place(state, number), write)
    publish_parts(spark, f"{_place(state, number)}/closed", output, f"delivery-{number:012d}.csv")


def _less(latest: dict[str, int | None], delay_s: int) -> dict[str, int | None]:
    return {report: None if at is None else at - delay_s for report, at in latest.items()}


def _kept_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows stored with a delivery: those that it closed and those that stayed open."""
    kept = spark.read.schema(f"{OPEN_SCHEMA}, kind string").parquet(f"{folder}/kept")
    return kept.where("kind = 'open'").drop("kind")


def read_totals(spark: SparkSession, state: str, number: int | None = None) -> DataFrame:
    """Per report, over all deliveries up to ``number`` (the newest by default): latest event time, trips counted
    and trips that came late, and the lines read and malformed."""
    newest = max(added_deliveries(spark, state)) if number is None else number
    return spark.read.schema(TOTALS_SCHEMA).json(f"{_place(state, newest)}/{TOTALS}")


def read_late_trips(spark: SparkSession, state: str) -> DataFrame | None:
    """Every trip that came too late for its report, or None if none did."""
    late = read_if_present(spark, f"{state}/delivery=*/kept/kind=late")
    return None if late is None else late.select(*[F.col(source).alias(name) for name, source in LATE_COLUMNS.items()])


def text_reports_writer(spark: SparkSession, notes: str, output: str, state: str, delay_s: int = 0,
                        on_error: str = "skip") -> DataStreamWriter:
    """Keep both reports under ``output`` up to date with the text files of every delivery noted in ``notes``."""
    def handle(number: int, paths: list[str]) -> None:
        add_delivery(spark, number, *line_trips(read_text_lines(spark, paths), number, on_error), output, state, delay_s)

    return delivery_writer(spark, notes, handle, f"{state}/_checkpoint")


def feed_reports_writer(feed: DataFrame, tagged: Callable[[DataFrame], DataFrame], output: str, state: str,
                        delay_s: int = 0) -> DataStreamWriter:
    """Keep both reports under ``output`` up to date with a streamed table, where each micro-batch is a delivery.

    ``tagged`` is ``tagged_lines`` or ``tagged_records``. It is part of the stream, so that Spark analyses it once
    and not for every delivery.
    """
    def handle(batch: DataFrame, number: int) -> None:
        lines = Observation("trip_lines")
        counted = batch.observe(lines, F.expr("count(malformed) AS lines"), F.expr("count_if(malformed) AS malformed"))
        add_delivery(batch.sparkSession, number, tagged_trips(counted, "arrival"), lines, output, state, delay_s)

    return tagged(feed).writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/_checkpoint")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    for name in ("--notes", "--output", "--state"):
        parser.add_argument(name, required=True)
    parser.add_argument("--delay-seconds", type=int, default=0)
    parser.add_argument("--on-error", choices=ON_ERROR_MODES, default="skip")
    parser.add_argument("--once", action="store_true", help="stop when all deliveries noted so far are in")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fareflow-delivered-reports").getOrCreate()
    writer = text_reports_writer(spark, args.notes, args.output, args.state, args.delay_seconds, args.on_error)
    (writer.trigger(availableNow=True) if args.once else writer).start().awaitTermination()
    if added_deliveries(spark, args.state):
        print(json.dumps([row.asDict() for row in read_totals(spark, args.state).collect()]))


if __name__ == "__main__":
    main()
