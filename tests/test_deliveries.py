"""Deliveries of several text files: whole deliveries, late trips, restarts. All trip lines are made up for the test."""

from __future__ import annotations

import os
import tempfile

from fareflow.streaming.delivered_reports import add_delivery, line_trips, read_late_trips, read_totals, text_reports_writer
from fareflow.streaming.deliveries import note_delivery
from fareflow.streaming.feeds import run_until_caught_up

FIRST = ["1,2019-06-01 00:10:00,2019-06-01 00:40:00,2,x,2", "1,2019-06-01 00:50:00,2019-06-01 00:55:00,3,x,2",
         "1,2019-06-01 02:30:00,2019-06-01 03:10:00,3,x,2", "not a trip"]
# Five trips for a window that the first delivery closed, in one group, and two that still count.
SECOND = [f"1,2019-06-01 00:2{i}:00,2019-06-01 00:50:00,4,x,2" for i in range(5)] + [
    "1,2019-06-01 02:05:00,2019-06-01 02:45:00,5,x,2", "1,2019-06-01 03:00:00,2019-06-01 03:30:00,6,x,2"]
THIRD = ["1,2019-06-01 09:00:00,2019-06-01 09:30:00,2,x,2"]


def deliver(spark, work: str, number: int, lines: list[str], files: int) -> None:
    """Land ``lines`` in order in so many files and note them as one delivery."""
    folder = f"{work}/landing/{number}"
    os.makedirs(folder)
    size = -(-len(lines) // files)
    for i in range(files):
        with open(f"{folder}/part {i}.csv", "w") as handle:
            handle.write("".join(line + "\r\n" for line in lines[i * size:(i + 1) * size]))
    assert note_delivery(spark, f"{work}/notes", number, [folder])
    assert not note_delivery(spark, f"{work}/notes", number, [folder])


def reports(spark, work: str) -> dict[str, list[str]]:
    out = {}
    for name in ("airport_alarms", "large_trips"):
        found = os.path.isdir(f"{work}/out/{name}")
        out[name] = sorted(r.value for r in spark.read.text(f"{work}/out/{name}").collect()) if found else []
    return out


def test_deliveries_of_several_files_count_as_one(spark):
    results = []
    for files, at_once in ((1, False), (3, False), (3, True)):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for number, lines in enumerate((FIRST, SECOND, THIRD)):
            deliver(spark, work, number, lines, files)
            if not at_once:  # a restart after every delivery
                run_until_caught_up(text_reports_writer(spark, f"{work}/notes", f"{work}/out", f"{work}/state"))
        run_until_caught_up(text_reports_writer(spark, f"{work}/notes", f"{work}/out", f"{work}/state"))
        late = read_late_trips(spark, f"{work}/state").where("report = 'airport_alarms'")
        totals = {r["report"]: (r["counted"], r["late"], r["lines"], r["malformed"]) for r in read_totals(spark, f"{work}/state").collect()}
        results.append((reports(spark, work), sorted(str(r["pickup"]) for r in late.collect()), totals))
    assert results[0] == results[1] == results[2]
    written, late, totals = results[0]
    assert written["airport_alarms"] == ["1,2019-06-01 00:10:00,2019-06-01 00:55:00,5", "1,2019-06-01 02:30:00,2019-06-01 02:45:00,8",
                                         "1,2019-06-01 03:00:00,2019-06-01 03:30:00,6"]
    assert late == [f"2019-06-01 00:2{i}:00" for i in range(5)]
    assert totals["airport_alarms"] == (11, 5, 12, 1)


def test_repeated_delivery_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "a.csv", i, line) for i, line in enumerate(FIRST + SECOND)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    for number, part in ((3, lines.where("line_id < 4")), (5, lines.where("line_id >= 4")), (5, lines), (3, lines)):
        add_delivery(spark, number, *line_trips(part), f"{work}/out", f"{work}/state", delay_s=7200)
        kept = reports(spark, work)
        assert kept["airport_alarms"] in ([], ["1,2019-06-01 00:10:00,2019-06-01 00:50:00,25"])
    assert [r["late"] for r in read_totals(spark, f"{work}/state").collect()] == [0, 0]


def test_a_delivery_takes_few_spark_jobs(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "a.csv", i, line) for i, line in enumerate(FIRST + SECOND)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    add_delivery(spark, 0, *line_trips(lines.where("line_id < 4")), f"{work}/out", f"{work}/state")
    spark.sparkContext.setJobGroup(work, "second delivery")
    try:
        add_delivery(spark, 1, *line_trips(lines.where("line_id >= 4")), f"{work}/out", f"{work}/state")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(work)) <= 4
    assert reports(spark, work)["airport_alarms"] == ["1,2019-06-01 00:10:00,2019-06-01 00:55:00,5", "1,2019-06-01 02:30:00,2019-06-01 02:45:00,8"]


def test_a_longer_delay_does_not_repeat_windows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, "a.csv", i, line) for i, line in enumerate(FIRST + THIRD)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    add_delivery(spark, 0, *line_trips(lines.where("line_id < 4")), f"{work}/out", f"{work}/state")
    add_delivery(spark, 1, *line_trips(lines.where("line_id >= 4")), f"{work}/out", f"{work}/state", delay_s=3600)
    assert reports(spark, work)["airport_alarms"] == ["1,2019-06-01 00:10:00,2019-06-01 00:55:00,5", "1,2019-06-01 02:30:00,2019-06-01 03:10:00,3"]
