"""Line parsing, quarantine and the two reports over raw lines, against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_as_sql

from fareflow.operators import lines as L
from fareflow.operators import lines_sql as LS
from fareflow.plans import reports as R
from fareflow.plans import reports_sql as RS
from fareflow.sources.tables import read_trip_lines

CASES = [
    ("ingest", L.ingest_trip_lines, LS.INGEST_TRIP_LINES_SQL),
    ("rejects", L.trip_line_rejects, LS.TRIP_LINE_REJECTS_SQL),
    ("rejects_by_file", L.trip_line_rejects_by_file, LS.TRIP_LINE_REJECTS_BY_FILE_SQL),
    ("timed", L.timed_trip_lines, LS.TIMED_TRIPS_SQL),
    ("airport_lines", L.airport_lines, LS.FILTER_AIRPORT_LINES_SQL),
    ("long_lines", L.long_trip_lines, LS.FILTER_LONG_TRIP_LINES_SQL),
    ("airport_alarms", R.airport_alarms, RS.AIRPORT_ALARMS_SQL),
    ("large_trips", R.large_trips, RS.LARGE_TRIPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(read_trip_lines(spark, root)), sql, root)
