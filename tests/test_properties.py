"""Laws of the two reports over generated trip records, checked against a brute-force model.

Every record here is generated for the test. Pickups cluster around the 2019
daylight-saving changes in New York, so gaps and repeated clock hours occur.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareflow.plans import reports as P
from fareflow.sources.tables import TRIP_RECORDS_SCHEMA, read_trip_records

NEW_YORK = ZoneInfo("America/New_York")
STARTS = [dt.datetime(2019, 3, 10, 0, 0), dt.datetime(2019, 11, 3, 0, 0), dt.datetime(2019, 6, 1, 20, 0)]
RECEIVED = dt.datetime(2019, 12, 1, 0, 0, tzinfo=dt.timezone.utc)


def _event_s(clock: dt.datetime) -> int:
    # fold=0: a clock time in the spring gap moves forward an hour, a repeated autumn time is the earlier instant.
    return int(clock.replace(tzinfo=NEW_YORK, fold=0).timestamp())


def _trip(start: int, minute: int, duration_s: int, vendor, passengers, rate, has_dropoff: bool):
    pickup = STARTS[start] + dt.timedelta(minutes=minute)
    dropoff = pickup + dt.timedelta(seconds=duration_s) if has_dropoff else None
    return vendor, pickup, dropoff, passengers, rate


trips = st.lists(
    st.builds(
        _trip,
        st.integers(0, len(STARTS) - 1),
        st.integers(0, 5 * 60),
        st.one_of(st.integers(-600, 7200), st.integers(1200, 3600), st.sampled_from([1199, 1200, 1201])),
        st.sampled_from([1, 1, 2, None]),
        st.sampled_from([None, 0, 1, 2, 2, 3, 6]),
        st.sampled_from(["2", "2", "2", "02", "1", None, " 2"]),
        st.sampled_from([True] * 9 + [False]),
    ),
    min_size=40,
    max_size=150,
)


def _records(spark, rows, ids):
    data = [
        (rid, rid % 3, RECEIVED, vendor, pickup, dropoff, passengers, 1.0, rate, "N", 1, 2, 1,
         10.0, 0.0, 0.0, 12.0, (0.5, 0.5, 0.3, 2.5))
        for rid, (vendor, pickup, dropoff, passengers, rate) in zip(ids, rows)
    ]
    return spark.createDataFrame(data, TRIP_RECORDS_SCHEMA)


def _groups(rows, ids, size_s, keep):
    groups = defaultdict(list)
    for rid, row in zip(ids, rows):
        vendor, pickup, dropoff = row[0], row[1], row[2]
        if vendor is None or pickup is None or dropoff is None or not keep(row):
            continue
        event = _event_s(pickup)
        groups[(vendor, event - event % size_s)].append((rid, row))
    return groups


def _model_airport(rows, ids):
    groups = _groups(rows, ids, 3600, lambda r: r[4] == "2" and r[3] is not None and r[3] >= 2)
    out = set()
    for (vendor, _), members in groups.items():
        first = min(members)[1]
        last = max(members)[1]
        out.add((vendor, first[1], last[2], sum(m[1][3] for m in members)))
    return out


def _model_large(rows, ids):
    groups = _groups(rows, ids, 10800, lambda r: (r[2] - r[1]).total_seconds() >= 1200)
    out = set()
    for (vendor, _), members in groups.items():
        if len(members) >= 5:
            first = min(members)[1]
            last = max(members)[1]
            out.add((vendor, first[1].strftime("%Y-%m-%d"), len(members), first[1], last[2]))
    return out


def _rows(df):
    return {tuple(r) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips, data=st.data())
def test_reports_match_brute_force_and_ignore_partitioning(spark, rows, data):
    ids = data.draw(st.permutations(range(1, len(rows) + 1)))
    records = _records(spark, rows, ids)
    airport = _model_airport(rows, ids)
    large = _model_large(rows, ids)
    assert _rows(P.airport_alarms_records(records)) == airport
    assert _rows(P.large_trips_records(records)) == large
    shuffled = records.repartition(5, "pickup").orderBy(F.rand(7))
    assert _rows(P.airport_alarms_records(shuffled)) == airport
    assert _rows(P.large_trips_records(shuffled)) == large


def test_passengers_conserved_and_groups_meet_threshold(spark, sf_small):
    records = read_trip_records(spark, sf_small)
    counted = records.where(
        F.col("vendor_id").isNotNull() & F.col("pickup").isNotNull() & F.col("dropoff").isNotNull()
        & (F.col("rate_code") == "2") & (F.col("passenger_count") >= 2))
    total = counted.agg(F.sum("passenger_count")).first()[0]
    assert P.airport_alarms_records(records).agg(F.sum("passengers")).first()[0] == total
    assert P.large_trips_records(records).where(F.col("trip_count") < 5).count() == 0
