"""Hand-made trip lines: thresholds, window edges, arrival order, daylight saving, dirty lines, CSV output.

All trip lines here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.lines import parse_trip_lines, timed_trip_lines
from fareflow.plans import jobs
from fareflow.plans.reports import airport_alarms, large_trips
from fareflow.sinks.csv import read_report_csv, report_lines
from fareflow.sources.tables import TRIP_LINES_SCHEMA
from fareflow.sources.text import read_text_lines

AIRPORT_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.LongType()), T.StructField("first_pickup", T.TimestampNTZType()),
    T.StructField("last_dropoff", T.TimestampNTZType()), T.StructField("passengers", T.LongType()),
])

F1 = """1,2019-06-01 00:05:00,2019-06-01 01:30:00,2,x,2
2,2019-06-01 00:10:00,2019-06-01 00:50:00,3,x,2,N,132,48
1,2019-06-01 00:20:00,2019-06-01 00:55:00,1,x,2
1,2019-06-01 00:25:00,2019-06-01 00:45:00,4,x,1
1,2019-06-01 00:30:00,2019-06-01 00:58:00,5,x,02
1,2019-06-01 00:59:59,2019-06-01 01:20:00,3,x,2
1,2019-06-01 01:00:00,2019-06-01 01:40:00,2,x,2
1,2019-06-01 01:00:00,2019-06-01 01:40:00,2,x,2
"""

F2 = """1,2019-06-01 22:59:59,2019-06-01 23:40:00,1,x,1
1,2019-06-01 23:00:00,2019-06-01 23:20:00,1,x,1
2,2019-06-01 23:05:00,2019-06-01 23:35:00,1,x,1
2,2019-06-01 23:10:00,2019-06-01 23:29:59,1,x,1
1,2019-06-01 23:30:00,2019-06-02 03:00:00,1,x,1
2,2019-06-01 23:45:00,2019-06-02 00:15:00,1,x,1
1,2019-06-02 00:10:00,2019-06-02 00:40:00,1,x,1
2,2019-06-02 00:20:00,2019-06-02 00:50:00,1,x,1
1,2019-06-02 01:00:00,2019-06-02 01:30:00,1,x,1
2,2019-06-02 01:10:00,2019-06-02 01:40:00,1,x,1
1,2019-06-02 01:59:59,2019-06-02 02:25:00,1,x,1
2,2019-06-02 02:00:00,2019-06-02 02:30:00,1,x,1
"""

F3 = """1,2019-01-16 00:00:00,2019-01-16 00:30:00
1,2019-01-16 00:10:00,2019-01-16 00:40:00
1,2019-01-16 00:20:00,2019-01-16 00:50:00
1,2019-01-16 00:30:00,2019-01-16 01:00:00
1,2019-01-16 00:40:00,2019-01-16 00:10:00
1,2019-01-16 00:59:59,2019-01-16 01:30:00
1,2019-01-16 01:00:00,2019-01-16 01:45:00
"""

F4 = """1,2019-06-01 00:40:00,2019-06-01 01:10:00,2,x,2
1,2019-06-01 00:10:00,2019-06-01 00:35:00,3,x,2
"""

F5 = """1,2019-03-10 01:55:00,2019-03-10 03:05:00
1,2019-03-10 02:30:00,2019-03-10 03:05:00
1,2019-11-03 01:30:00,2019-11-03 01:10:00
"""


def lines_df(spark, text: str):
    rows = [(i + 1, "f.csv", i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, TRIP_LINES_SCHEMA)


def csv_of(df) -> list[str]:
    return sorted(r.line for r in report_lines(df).collect())


def test_airport_predicate_hour_edge_and_last_arrival(spark):
    assert csv_of(airport_alarms(lines_df(spark, F1))) == sorted([
        "1,2019-06-01 00:05:00,2019-06-01 01:20:00,5",
        "2,2019-06-01 00:10:00,2019-06-01 00:50:00,3",
        "1,2019-06-01 01:00:00,2019-06-01 01:40:00,4",
    ])


def test_long_trip_thresholds_summer_window(spark):
    assert csv_of(large_trips(lines_df(spark, F2))) == ["1,2019-06-01,5,2019-06-01 23:00:00,2019-06-02 02:25:00"]


def test_winter_window_spans_midnight_three_field_lines(spark):
    assert csv_of(large_trips(lines_df(spark, F3))) == ["1,2019-01-16,5,2019-01-16 00:00:00,2019-01-16 01:30:00"]


def test_first_and_last_follow_arrival_not_time(spark):
    assert csv_of(airport_alarms(lines_df(spark, F4))) == ["1,2019-06-01 00:40:00,2019-06-01 00:35:00,5"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_daylight_saving_independent_of_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = timed_trip_lines(lines_df(spark, F5)).orderBy("line_id").select(
            "duration_s", "event_s", F.col("pickup").cast("string").alias("pickup")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.duration_s, r.event_s) for r in rows] == [
        (4200, 1552200900),   # 2019-03-10 06:55:00 UTC
        (2100, 1552203000),   # 2019-03-10 07:30:00 UTC: the gap time moves forward
        (-1200, 1572759000),  # 2019-11-03 05:30:00 UTC: the repeated hour takes daylight time
    ]
    assert rows[1].pickup == "2019-03-10 02:30:00"


DIRTY = [
    ("vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,rate_code", "bad_vendor"),
    ("", "too_few_fields"),
    ("\r", "too_few_fields"),
    ("1,2019-06-01 00:05:00", "too_few_fields"),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00", None),
    (" 1,2019-06-01 00:05:00,2019-06-01 00:30:00", "bad_vendor"),
    ("١,2019-06-01 00:05:00,2019-06-01 00:30:00", "bad_vendor"),
    ("99999999999999999999,2019-06-01 00:05:00,2019-06-01 00:30:00", "bad_vendor"),
    ("+7,2019-06-01 00:05:00,2019-06-01 00:30:00", None),
    ("1,2019-02-30 00:05:00,2019-03-01 00:30:00", "bad_pickup"),
    ("1,2019-06-01 24:00:00,2019-06-02 00:30:00", "bad_pickup"),
    ("1,2019-06-01T00:05:00,2019-06-01 00:30:00", "bad_pickup"),
    ("1,NULL,2019-06-01 00:30:00", "bad_pickup"),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30", "bad_dropoff"),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00\r", None),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00\r\r", "bad_dropoff"),
]


def test_dirty_lines_get_their_first_failing_reason(spark):
    rows = [(i, "f.csv", i, line) for i, (line, _) in enumerate(DIRTY)]
    parsed = parse_trip_lines(spark.createDataFrame(rows, TRIP_LINES_SCHEMA)).orderBy("line_id").collect()
    assert [r.reason for r in parsed] == [reason for _, reason in DIRTY]


AIRPORT_SPELLINGS = [
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,2", True),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,2.0", False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,02", False),
    ('1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,"2"', False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x, 2", False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,", False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,,x,2", False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,1,x,2", False),
    ("1,2019-06-01 00:05:00,2019-06-01 00:30:00,2,x,2,N,1,2,1,9.5" + ",free text" * 500, True),
]


def test_airport_rate_code_is_compared_as_text(spark):
    rows = [(i, "f.csv", i, line) for i, (line, _) in enumerate(AIRPORT_SPELLINGS)]
    out = airport_alarms(spark.createDataFrame(rows, TRIP_LINES_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0].passengers == 2 * sum(1 for _, counted in AIRPORT_SPELLINGS if counted)


def _write_text(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as handle:
        handle.write(text)
    return path


def test_text_job_replaces_earlier_output_by_one_headerless_file(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    _write_text(src, "a.csv", "vendor_id,pickup,dropoff,passenger_count,x,rate_code\r\n" + F1.replace("\n", "\r\n"))
    out = os.path.join(work, "out")
    counts = jobs.run_report(spark, "airport_alarms", src, out)
    assert counts["lines"] == 9 and counts["malformed"] == 1 and counts["bad_vendor"] == 1
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as handle:
        written = sorted(handle.read().splitlines())
    first_lines = sorted([
        "1,2019-06-01 00:05:00,2019-06-01 01:20:00,5",
        "2,2019-06-01 00:10:00,2019-06-01 00:50:00,3",
        "1,2019-06-01 01:00:00,2019-06-01 01:40:00,4",
    ])
    assert written == first_lines
    _write_text(src, "a.csv", F4)
    jobs.run_report(spark, "airport_alarms", src, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["1,2019-06-01 00:40:00,2019-06-01 00:35:00,5"]
    (earlier,) = glob.glob(os.path.join(out, "_earlier", "*", "part-*.csv"))
    with open(earlier) as handle:
        assert sorted(handle.read().splitlines()) == first_lines
    latest = read_report_csv(spark, out, AIRPORT_SCHEMA).collect()
    assert [(str(r.first_pickup), str(r.last_dropoff), r.passengers) for r in latest] == [
        ("2019-06-01 00:40:00", "2019-06-01 00:35:00", 5)]


def test_empty_reports_replace_full_ones(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    full, empty, out, both = (os.path.join(work, x) for x in ("full", "empty", "out", "both"))
    _write_text(full, "a.csv", F4)
    _write_text(empty, "a.csv", "")
    for src, rows in ((full, 1), (empty, 0), (full, 1)):
        jobs.run_report(spark, "airport_alarms", src, out)
        assert read_report_csv(spark, out, AIRPORT_SCHEMA).count() == rows
        jobs.write_both_reports(jobs.both_report_lines(jobs.read_lines(spark, src)), both)
        assert [(r.report, r.line) for r in jobs.read_both_reports(spark, both).collect()] == [
            ("airport_alarms", "1,2019-06-01 00:40:00,2019-06-01 00:35:00,5")] * rows


def test_text_order_follows_files_and_lines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_text(work, "a.csv", F4)
    _write_text(work, "b.csv", "1,2019-06-01 00:50:00,2019-06-01 00:55:00,2,x,2\n")
    rows = airport_alarms(read_text_lines(spark, work)).collect()
    assert [(str(r.first_pickup), str(r.last_dropoff), r.passengers) for r in rows] == [
        ("2019-06-01 00:40:00", "2019-06-01 00:55:00", 7)]


def test_text_lines_are_numbered_in_order_across_splits(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {name: [f"{name} {i} " + "x" * (i % 50) for i in range(size)] for name, size in (("b 1.csv", 900), ("a.csv", 3000), ("c.csv", 1), ("d.csv", 0))}
    for name, lines in texts.items():
        _write_text(work, name, "".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, work)
        assert lines.select("file_name", F.spark_partition_id()).distinct().count() > 10
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(rows, key=lambda r: r["line_id"])] == [line for name in sorted(texts) for line in texts[name]]
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_text_reports_use_hash_aggregation(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_text(work, "a.csv", F4)
    for report in (airport_alarms, large_trips):
        plan = report(read_text_lines(spark, work))._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_fail_mode_stops_at_first_malformed_line(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    _write_text(src, "a.csv", F1 + "\n")
    with pytest.raises(Exception) as info:
        jobs.run_report(spark, "airport_alarms", src, os.path.join(work, "out"), on_error="fail")
    assert "malformed trip line (too_few_fields)" in str(info.value)
    assert not isinstance(info.value, PythonException)


@pytest.mark.parametrize("report", ["airport_alarms", "large_trips", "both"])
@pytest.mark.parametrize("reason, line", [
    ("too_few_fields", "1,2019-06-01 00:50:00"),
    ("bad_vendor", "x,2019-06-01 00:50:00,2019-06-01 01:55:00,2,1.0,2"),
    ("bad_pickup", "1,2019-02-30 00:50:00,2019-06-01 01:55:00,2,1.0,2"),
    ("bad_dropoff", "1,2019-06-01 00:50:00,soon,2,1.0,2"),
])
def test_fail_mode_sees_every_reason(spark, report, reason, line):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    _write_text(src, "a.csv", line + "\n")
    with pytest.raises(Exception, match=rf"malformed trip line \({reason}\)"):
        if report == "both":
            jobs.both_report_lines(jobs.read_lines(spark, src), on_error="fail").collect()
        else:
            jobs.run_report(spark, report, src, out, on_error="fail")


def test_both_reports_in_one_pass(spark):
    lines = lines_df(spark, F1 + F2)
    got = jobs.both_report_lines(lines).collect()
    by_report = {}
    for r in got:
        by_report.setdefault(r.report, []).append(r.line)
    assert sorted(by_report["airport_alarms"]) == csv_of(airport_alarms(lines))
    assert sorted(by_report["large_trips"]) == csv_of(large_trips(lines))
