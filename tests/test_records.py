"""Queries over the typed trip feed, against reference SQL, plus laws of the approximate ones."""

from __future__ import annotations

import math

import pytest
from compare import assert_same_as_sql, duck_for
from pyspark.sql import functions as F

from fareflow.operators import approx as A
from fareflow.operators import audits as U
from fareflow.operators import dedup as D
from fareflow.operators import lines_sql as LS
from fareflow.operators import records as R
from fareflow.operators import records_sql as RS
from fareflow.plans import reports as P
from fareflow.plans import reports_sql as PS
from fareflow.sources.tables import read_trip_files, read_trip_lines, read_trip_records

RECORD_CASES = [
    ("filter_airport_trips", R.filter_airport_trips, RS.FILTER_AIRPORT_TRIPS_SQL),
    ("project_timed_trips", R.project_timed_trips, RS.PROJECT_TIMED_TRIPS_SQL),
    ("filter_long_trips", R.filter_long_trips, RS.FILTER_LONG_TRIPS_SQL),
    ("trip_record_rejects", R.trip_record_rejects, RS.TRIP_RECORD_REJECTS_SQL),
    ("assign_event_time", R.assign_event_time, RS.ASSIGN_EVENT_TIME_SQL),
    ("tumbling_window_1h", lambda df: R.tumbling_window(df, 3600), RS.TUMBLING_WINDOW_1H_SQL),
    ("tumbling_window_3h", lambda df: R.tumbling_window(df, 10800), RS.TUMBLING_WINDOW_3H_SQL),
    ("pickup_day", R.pickup_day, RS.PICKUP_DAY_SQL),
    ("dedup_trip_records", D.first_copies, RS.DEDUP_TRIP_RECORDS_SQL),
    ("trip_record_repeats", D.record_repeats, RS.TRIP_RECORD_REPEATS_SQL),
    ("rate_code_variants", U.rate_code_variants, RS.RATE_CODE_VARIANTS_SQL),
    ("duration_anomalies", U.duration_anomalies, RS.DURATION_ANOMALIES_SQL),
    ("batch_arrival_profile", U.batch_arrival_profile, RS.BATCH_ARRIVAL_PROFILE_SQL),
    ("zone_hourly_pickups", U.zone_hourly_pickups, RS.ZONE_HOURLY_PICKUPS_SQL),
    ("vendor_daily_summary", U.vendor_daily_summary, RS.VENDOR_DAILY_SUMMARY_SQL),
    ("vendor_peak_trips", lambda records: U.vendor_peak_trips(D.first_copies(records)), RS.VENDOR_PEAK_TRIPS_SQL),
    ("airport_alarms_records", P.airport_alarms_records, PS.AIRPORT_ALARMS_RECORDS_SQL),
    ("large_trips_records", P.large_trips_records, PS.LARGE_TRIPS_RECORDS_SQL),
    ("airport_alarms_dedup", lambda df: P.airport_alarms_records(D.first_copies(df)), PS.AIRPORT_ALARMS_DEDUP_SQL),
    ("large_trips_dedup", lambda df: P.large_trips_records(D.first_copies(df)), PS.LARGE_TRIPS_DEDUP_SQL),
    ("airport_alarms_all_windows", P.airport_alarms_all_windows, PS.AIRPORT_ALARMS_ALL_WINDOWS_SQL),
    ("count_trips_3h", P.count_trips, PS.COUNT_TRIPS_3H_SQL),
    ("having_min_trips", P.having_min_trips, PS.HAVING_MIN_TRIPS_SQL),
    ("sum_passengers_1h", P.sum_passengers, PS.SUM_PASSENGERS_1H_SQL),
    ("first_pickup_last_dropoff", P.first_pickup_last_dropoff, PS.FIRST_PICKUP_LAST_DROPOFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", RECORD_CASES, ids=[c[0] for c in RECORD_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_records_match_reference_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(job(read_trip_records(spark, root)), sql, root)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_trip_file_stats(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = U.trip_file_stats(read_trip_lines(spark, root), read_trip_files(spark, root))
    assert_same_as_sql(df, LS.TRIP_FILE_STATS_SQL, root)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_trip_line_repeats(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(D.line_repeats(read_trip_lines(spark, root)), LS.TRIP_LINE_REPEATS_SQL, root)


def test_dedup_is_idempotent(spark, sf_small):
    once = D.first_copies(read_trip_records(spark, sf_small))
    assert D.first_copies(once).exceptAll(once).count() == 0
    assert once.count() == D.first_copies(once).count()


def test_having_min_trips_monotone(spark, sf_small):
    records = read_trip_records(spark, sf_small)
    counts = [P.having_min_trips(records, k).count() for k in (1, 5, 20)]
    assert counts[0] >= counts[1] >= counts[2]
    assert counts[0] == P.count_trips(records).count()


def _exact_duration_ranks(root):
    sql = f"""
    SELECT vendor_id, date_diff('second', pickup, dropoff) AS d,
           row_number() OVER (PARTITION BY vendor_id ORDER BY date_diff('second', pickup, dropoff)) AS rk,
           count(*) OVER (PARTITION BY vendor_id) AS n
    FROM trip_records WHERE vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL"""
    return duck_for(root).sql(sql).df()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_duration_quantiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = A.approx_duration_quantiles(read_trip_records(spark, root)).toPandas()
    exact = _exact_duration_ranks(root)
    for row in got.itertuples():
        mine = exact[exact.vendor_id == row.vendor_id]
        n = len(mine)
        assert row.trips == n
        assert row.p50_s <= row.p95_s
        for q, value in ((0.5, row.p50_s), (0.95, row.p95_s)):
            target = math.ceil(q * n)
            ranks = mine[mine.d == value].rk
            assert len(ranks) > 0
            assert min(abs(ranks - target)) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_zones_close_to_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = A.approx_distinct_dropoff_zones(read_trip_records(spark, root)).toPandas()
    exact = duck_for(root).sql("""
      SELECT vendor_id, strftime(pickup, '%Y-%m-%d') AS pickup_day, count(*) AS trips,
             count(DISTINCT do_location) AS zones
      FROM trip_records WHERE vendor_id IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL
        AND do_location IS NOT NULL GROUP BY 1, 2""").df()
    merged = got.merge(exact, on=["vendor_id", "pickup_day"], suffixes=("", "_exact"))
    assert len(merged) == len(got) == len(exact)
    assert (merged.trips == merged.trips_exact).all()
    assert (merged.zones <= merged.trips).all()
    close = (abs(merged.zones - merged.zones_exact) <= 0.05 * merged.zones_exact).mean()
    assert close >= 0.95


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_frequent_zone_pairs_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = A.frequent_zone_pairs(read_trip_records(spark, root)).toPandas()
    exact = duck_for(root).sql("""
      SELECT pu_location, do_location, count(*) AS trips, sum(count(*)) OVER () AS n
      FROM trip_records WHERE pu_location IS NOT NULL AND do_location IS NOT NULL GROUP BY 1, 2""").df()
    n = exact.n.iloc[0]
    must = exact[exact.trips >= 0.01 * n]
    keys = set(zip(got.pu_location, got.do_location))
    assert set(zip(must.pu_location, must.do_location)) <= keys
    counts = {(r.pu_location, r.do_location): r.trips for r in exact.itertuples()}
    for r in got.itertuples():
        assert counts[(r.pu_location, r.do_location)] >= 0.005 * n
        assert abs(counts[(r.pu_location, r.do_location)] - r.trips) <= 0.005 * n


def test_rate_code_variants_airport_flag(spark, odd_dir):
    got = U.rate_code_variants(read_trip_records(spark, odd_dir))
    flagged = got.where(F.col("airport")).collect()
    assert [r.rate_code for r in flagged] == ["2"]


def test_peak_trips_counts_each_move_once_and_carries_trips_over_days(spark):
    trips = spark.sql("""SELECT vendor_id, CAST(pickup AS TIMESTAMP_NTZ) AS pickup, CAST(dropoff AS TIMESTAMP_NTZ) AS dropoff FROM VALUES
        (1, '2019-06-01 23:00:00', '2019-06-04 08:00:00'), (1, '2019-06-01 23:30:00', '2019-06-03 00:00:00'),
        (1, '2019-06-03 00:00:00', '2019-06-03 01:00:00'), (1, '2019-06-03 02:00:00', '2019-06-03 03:00:00'),
        (1, '2019-06-05 09:00:00', '2019-06-05 09:00:00'), (1, '2019-06-05 10:00:00', NULL),
        (2, '2019-06-01 09:00:00', '2019-06-01 10:00:00'), (NULL, '2019-06-01 09:00:00', '2019-06-01 10:00:00')
        AS t(vendor_id, pickup, dropoff)""")
    peaks = U.vendor_peak_trips(trips)
    assert sorted((r.vendor_id, r.pickup_day, r.peak_trips, str(r.peak_at)) for r in peaks.collect()) == [
        (1, "2019-06-01", 2, "2019-06-01 23:30:00"), (1, "2019-06-03", 2, "2019-06-03 00:00:00"),
        (2, "2019-06-01", 1, "2019-06-01 09:00:00")]
    plan = peaks._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Generate") == 1
