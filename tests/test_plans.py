"""Physical plans of the reports: one read, one aggregation shuffle, pushed filters, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fareflow.operators import lines as L
from fareflow.plans import jobs
from fareflow.plans import reports as P
from fareflow.sources.tables import read_trip_lines, read_trip_records

PYTHON_NODES = ("PythonUDF", "EvalPython", "ArrowEvalPython", "InPandas", "MapInArrow")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", line)]


JOBS = [
    ("airport_alarms_records", lambda s, r: P.airport_alarms_records(read_trip_records(s, r))),
    ("large_trips_records", lambda s, r: P.large_trips_records(read_trip_records(s, r))),
    ("airport_alarms", lambda s, r: P.airport_alarms(read_trip_lines(s, r))),
    ("large_trips", lambda s, r: P.large_trips(read_trip_lines(s, r))),
    ("both_reports_from_lines", lambda s, r: jobs.both_report_lines(read_trip_lines(s, r))),
    ("both_reports_from_records", lambda s, r: jobs.both_record_report_lines(read_trip_records(s, r))),
    ("rejects_by_file", lambda s, r: L.trip_line_rejects_by_file(read_trip_lines(s, r))),
]


@pytest.mark.parametrize("name,build", JOBS, ids=[j[0] for j in JOBS])
def test_one_scan_one_shuffle_no_python(spark, sf_small, name, build):
    plan = _plan(build(spark, sf_small))
    assert len(_scans(plan)) == 1
    assert len(_shuffles(plan)) == 1
    assert not [node for node in PYTHON_NODES if node in plan]


def test_airport_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(P.airport_alarms_records(read_trip_records(spark, sf_small)))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(rate_code,2)" in pushed and "GreaterThanOrEqual(passenger_count,2)" in pushed
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert set(re.findall(r"(\w+):", schema.split("struct<", 1)[1])) == {
        "record_id", "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code"}


def test_line_reports_read_only_id_and_text(spark, sf_small):
    plan = _plan(P.large_trips(read_trip_lines(spark, sf_small)))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert schema == "ReadSchema: struct<line_id:bigint,line:string>"


def test_rejects_by_file_reads_no_line_id(spark, sf_small):
    plan = _plan(L.trip_line_rejects_by_file(read_trip_lines(spark, sf_small)))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert schema == "ReadSchema: struct<file_name:string,line_no:bigint,line:string>"
