"""Repair of a published report: what it changes, and that a second repair finds nothing."""

from __future__ import annotations

import tempfile

from compare import assert_same_as_sql, spark_rows

from fareflow import queries
from fareflow.operators.lines import ingest_trip_lines, trip_line_rejects
from fareflow.plans import jobs
from fareflow.plans.repairs import repair_report, withdraw_files
from fareflow.plans.reports import large_trips_records
from fareflow.plans.reports_sql import WITHDRAW_TRIP_FILES_SQL
from fareflow.sinks.csv import read_report_csv, report_lines
from fareflow.sources.tables import read_trip_files, read_trip_lines, read_trip_records


def test_repair_replaces_what_differs_and_settles(spark, sf_tiny):
    records = read_trip_records(spark, sf_tiny)
    full = large_trips_records(records)
    published = large_trips_records(records.where("batch_no < 30"))  # a report that lacks later deliveries
    output = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = spark_rows(repair_report(published, full, output))
    old, new = ({line for (line,) in spark_rows(report_lines(r))} for r in (published, full))
    assert sorted(changes) == sorted([(line, "remove") for line in old - new] + [(line, "add") for line in new - old])
    assert changes
    repaired = read_report_csv(spark, output, full.schema)
    assert spark_rows(repaired) == spark_rows(full)
    assert repair_report(repaired, full, output).isEmpty()


def test_withdrawn_files_leave_table_and_reports(spark, sf_small):
    assert_same_as_sql(queries.withdraw_trip_files(spark, sf_small), WITHDRAW_TRIP_FILES_SQL, sf_small)
    lines, files = read_trip_lines(spark, sf_small), read_trip_files(spark, sf_small).where("uploader = 'resend'")
    trips, reports = (f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}" for name in ("trips", "reports"))
    withdraw_files(lines, files, trips, reports)
    assert withdraw_files(lines, files, trips, reports).isEmpty()
    left = lines.join(files, "file_name", "left_anti")
    stored = jobs.read_ingested_lines(spark, trips)
    for got, expected in zip(stored, (ingest_trip_lines(left), trip_line_rejects(left)), strict=True):
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
