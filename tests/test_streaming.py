"""Streaming jobs over small made-up deliveries: watermark, late rows, restarts, dedup, complete mode.

Every trip line and record here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import types as T

from fareflow.sinks.csv import read_report_csv
from fareflow.sources.tables import TRIP_LINES_SCHEMA, TRIP_RECORDS_SCHEMA
from fareflow.streaming import feeds, jobs
from fareflow.streaming import reports as S

AIRPORT_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.LongType()), T.StructField("first_pickup", T.TimestampNTZType()),
    T.StructField("last_dropoff", T.TimestampNTZType()), T.StructField("passengers", T.LongType()),
])

F6 = [
    "1,2019-06-01 00:10:00,2019-06-01 00:40:00,2,x,2",
    "1,2019-06-01 02:30:00,2019-06-01 03:10:00,3,x,2",
    "1,2019-06-01 00:20:00,2019-06-01 00:50:00,4,x,2",
    "1,2019-06-01 02:05:00,2019-06-01 02:45:00,5,x,2",
    "1,2019-06-01 03:00:00,2019-06-01 03:30:00,6,x,2",
]

LINE_BATCH_SCHEMA = T.StructType([*TRIP_LINES_SCHEMA.fields, T.StructField("batch_no", T.LongType())])


def _land_lines(spark, landing: str, batch: int, lines: list[tuple[int, str]]) -> None:
    rows = [(i, f"trips_{batch}.csv", i, text, batch) for i, text in lines]
    spark.createDataFrame(rows, LINE_BATCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/batch_no={batch}")


def _run_airport(spark, landing: str, work: str):
    src = feeds.read_line_deliveries(spark, landing)
    writer = jobs.report_csv_writer(S.airport_alarms_stream(src, "lines"), f"{work}/out", f"{work}/ck")
    return feeds.run_until_caught_up(writer)


def _run_late(spark, landing: str, work: str):
    src = feeds.read_line_deliveries(spark, landing)
    counted, _ = S.airport_trips(src, "lines")
    writer = jobs.late_rows_writer(counted, 3600, ["line_id", "batch_no", "vendor_id", "pickup"],
                                   f"{work}/late", f"{work}/late_ck")
    return feeds.run_until_caught_up(writer)


def test_late_row_restart_and_open_window(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    _land_lines(spark, landing, 0, [(1, F6[0]), (2, F6[1])])
    _run_airport(spark, landing, work)
    _run_late(spark, landing, work)
    first = read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).collect()
    assert [(r.vendor_id, str(r.first_pickup), str(r.last_dropoff), r.passengers) for r in first] == [
        (1, "2019-06-01 00:10:00", "2019-06-01 00:40:00", 2)]

    _land_lines(spark, landing, 1, [(3, F6[2]), (4, F6[3]), (5, F6[4])])
    run = _run_airport(spark, landing, work)
    _run_late(spark, landing, work)
    both = read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).collect()
    assert sorted((str(r.first_pickup), str(r.last_dropoff), r.passengers) for r in both) == [
        ("2019-06-01 00:10:00", "2019-06-01 00:40:00", 2),
        ("2019-06-01 02:30:00", "2019-06-01 02:45:00", 8),
    ]
    assert run.rows_dropped_by_watermark == 1
    late = jobs.read_epochs_or_empty(spark, f"{work}/late", T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("batch_no", T.LongType()),
        T.StructField("vendor_id", T.LongType()), T.StructField("pickup", T.TimestampNTZType())])).collect()
    assert [(r.line_id, r.batch_no) for r in late] == [(3, 1)]

    again = _run_airport(spark, landing, work)
    assert again.input_rows == 0
    assert read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).count() == 2


def test_a_backlog_gives_the_rows_of_one_by_one_delivery(spark):
    results = []
    for waiting in (False, True):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        landing = f"{work}/landing"
        for batch, lines in enumerate([
            [(1, F6[0])], [(2, F6[1])], [(3, F6[2]), (4, F6[3])], [(5, F6[4]), (6, F6[2])],
            [(7, "1,2019-06-01 05:05:00,2019-06-01 05:30:00,2,x,2")], [(8, F6[1])],
        ]):
            _land_lines(spark, landing, batch, lines)
            if batch == 0 or not waiting:
                _run_airport(spark, landing, work)
                _run_late(spark, landing, work)
        _run_airport(spark, landing, work)
        _run_late(spark, landing, work)
        late = spark.read.parquet(f"{work}/late").select("line_id").collect()
        rows = read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).collect()
        results.append((sorted((str(r.first_pickup), r.passengers) for r in rows), sorted(r.line_id for r in late)))
    assert results[0] == results[1] == ([
        ("2019-06-01 00:10:00", 2), ("2019-06-01 02:30:00", 8), ("2019-06-01 03:00:00", 6)], [3, 6, 8])


def _record(record_id, batch_no, vendor, pickup, dropoff, passengers=2, rate="2", congestion=2.5):
    received = dt.datetime(2019, 6, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    surcharges = None if congestion is None else (0.5, 0.5, 0.3, congestion)
    return (record_id, batch_no, received, vendor, pickup, dropoff, passengers, 1.5, rate, "N", 132, 48, 1,
            52.0, 0.0, 0.0, 60.0, surcharges)


def _land_records(spark, landing: str, batch: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{landing}/batch_no={batch}")


def test_streaming_dedup_keeps_first_taken_copy_forever(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    t0, t1 = dt.datetime(2019, 6, 1, 0, 5), dt.datetime(2019, 6, 1, 0, 40)
    _land_records(spark, landing, 0, [
        _record(15, 0, 1, t0, t1), _record(13, 0, 1, t0, t1),
        _record(14, 0, None, t0, t1, congestion=None), _record(16, 0, None, t0, t1, congestion=None),
    ])

    def run():
        src = feeds.read_record_deliveries(spark, landing)
        feeds.run_until_caught_up(jobs.dedup_stream_writer(src, f"{work}/out", f"{work}/ck"))

    run()
    _land_records(spark, landing, 1, [_record(20, 1, 1, t0, t1), _record(12, 1, 1, t0, t1), _record(21, 1, 2, t0, t1)])
    run()
    run()
    kept = jobs.read_epochs_or_empty(spark, f"{work}/out", TRIP_RECORDS_SCHEMA).collect()
    assert sorted(r.record_id for r in kept) == [13, 14, 21]


def test_complete_mode_rewrites_whole_report(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    from fareflow.plans.reports import airport_alarms

    def run():
        src = feeds.read_line_deliveries(spark, landing)
        feeds.run_until_caught_up(jobs.complete_report_writer(airport_alarms(src), f"{work}/out", f"{work}/ck"))

    _land_lines(spark, landing, 0, [(1, F6[0]), (2, F6[1])])
    run()
    _land_lines(spark, landing, 1, [(3, F6[2]), (4, F6[3]), (5, F6[4])])
    run()
    rows = read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).collect()
    assert sorted((str(r.first_pickup), r.passengers) for r in rows) == [
        ("2019-06-01 00:10:00", 6), ("2019-06-01 02:30:00", 8), ("2019-06-01 03:00:00", 6)]
    assert len([p for p in os.listdir(f"{work}/out") if p.startswith("part-")]) == 1


def test_record_stream_started_on_empty_landing_keeps_columns_in_place(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    src = feeds.read_record_deliveries(spark, landing)
    query = (jobs.report_csv_writer(S.airport_alarms_stream(src, "records"), f"{work}/out", f"{work}/ck")
             .trigger(processingTime="0 seconds").start())
    try:
        for batch, rows in enumerate([
            [_record(1, 0, 1, dt.datetime(2019, 6, 1, 0, 5), dt.datetime(2019, 6, 1, 0, 40), passengers=3),
             _record(2, 0, 1, dt.datetime(2019, 6, 1, 0, 10), dt.datetime(2019, 6, 1, 0, 20), passengers=1)],
            [_record(3, 1, 1, dt.datetime(2019, 6, 1, 2, 10), dt.datetime(2019, 6, 1, 2, 30))],
        ]):
            # Land as a partitioned writer would: batch_no only in the folder name.
            (spark.createDataFrame(rows, TRIP_RECORDS_SCHEMA).drop("batch_no").coalesce(1)
             .write.parquet(f"{landing}/batch_no={batch}"))
            query.processAllAvailable()
    finally:
        query.stop()
    rows = read_report_csv(spark, f"{work}/out", AIRPORT_SCHEMA).collect()
    assert [(r.vendor_id, str(r.first_pickup), str(r.last_dropoff), r.passengers) for r in rows] == [
        (1, "2019-06-01 00:05:00", "2019-06-01 00:40:00", 3)]


def test_distinct_airport_trips_stream_updates_only_touched_windows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    early, late = dt.datetime(2019, 6, 1, 0, 5), dt.datetime(2019, 6, 1, 5, 5)
    _land_records(spark, landing, 0, [
        _record(1, 0, 1, early, early + dt.timedelta(minutes=30)),
        _record(2, 0, 1, early, early + dt.timedelta(minutes=31)),
        _record(3, 0, 2, late, late + dt.timedelta(minutes=30)),
        _record(6, 0, 2, early, early + dt.timedelta(minutes=20)),
    ])
    # Batch 1 re-delivers trip 1 and adds one new trip to the late window of vendor 2.
    _land_records(spark, landing, 1, [
        _record(4, 1, 1, early, early + dt.timedelta(minutes=30)),
        _record(5, 1, 2, late, late + dt.timedelta(minutes=45)),
    ])
    src = feeds.read_record_deliveries(spark, landing)
    feeds.run_until_caught_up(jobs.latest_rows_writer(S.approx_distinct_airport_trips(src), f"{work}/out",
                                                      f"{work}/ck"))
    schema = T.StructType([T.StructField("vendor_id", T.LongType()), T.StructField("window_start_s", T.LongType()),
                           T.StructField("trips", T.LongType())])
    rows = jobs.read_latest_rows(spark, f"{work}/out", ["vendor_id", "window_start_s"], schema).collect()
    assert sorted((r.vendor_id, r.trips) for r in rows) == [(1, 2), (2, 1), (2, 2)]
    second = spark.read.parquet(f"{work}/out").where("epoch = 1").collect()
    assert sorted((r.vendor_id, r.trips) for r in second) == [(1, 2), (2, 2)]
    assert len(second) == 2


def test_a_replayed_epoch_counts_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = T.StructType([T.StructField("record_id", T.LongType())])
    for epoch, rows in [(0, [(1,), (2,)]), (0, [(1,), (2,)]), (1, [(3,)])]:
        spark.createDataFrame(rows, schema).write.parquet(jobs.epoch_path(f"{work}/out", epoch))
    got = jobs.read_epochs_or_empty(spark, f"{work}/out", schema).collect()
    assert sorted(r.record_id for r in got) == [1, 2, 3]
    assert len(os.listdir(f"{work}/out/epoch=0")) == 2


def test_listener_counts_late_rows_of_a_running_query(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{work}/landing"
    os.makedirs(landing)
    tally = feeds.LateRowTally()
    spark.streams.addListener(tally)
    try:
        src = feeds.read_line_deliveries(spark, landing)
        query = (jobs.report_csv_writer(S.airport_alarms_stream(src, "lines"), f"{work}/out", f"{work}/ck")
                 .trigger(processingTime="0 seconds").start())
        try:
            _land_lines(spark, landing, 0, [(1, F6[0]), (2, F6[1])])
            query.processAllAvailable()
            _land_lines(spark, landing, 1, [(3, F6[2]), (4, F6[3]), (5, F6[4])])
            query.processAllAvailable()
        finally:
            query.stop()
        key = str(query.id)
        deadline = time.monotonic() + 30
        while (tally.input_rows[key], tally.dropped[key]) != (5, 1) and time.monotonic() < deadline:
            time.sleep(0.2)
        assert (tally.input_rows[key], tally.dropped[key]) == (5, 1)
    finally:
        spark.streams.removeListener(tally)


def test_state_has_a_partition_per_core_and_the_session_keeps_its_settings(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get(feeds.PARTITIONS)
    _land_records(spark, f"{work}/landing", 1, [_record(1, 1, 1, dt.datetime(2019, 6, 1), dt.datetime(2019, 6, 1, 0, 30))])
    spark.conf.set(feeds.PARTITIONS, 5 * cores)
    try:
        records = feeds.read_record_deliveries(spark, f"{work}/landing")
        feeds.run_until_caught_up(jobs.dedup_stream_writer(records, f"{work}/out", f"{work}/checkpoint"))
        assert int(spark.conf.get(feeds.PARTITIONS)) == 5 * cores
    finally:
        spark.conf.set(feeds.PARTITIONS, before)
    assert len([name for name in os.listdir(f"{work}/checkpoint/state/0") if name.isdigit()]) == cores


def test_distinct_trips_of_small_windows_are_counted_exactly(spark):
    one = spark.createDataFrame([_record(1, 1, 1, dt.datetime(2019, 6, 1), dt.datetime(2019, 6, 1, 0, 30))], TRIP_RECORDS_SCHEMA)
    trips = one.drop("vendor_id", "total_amount").crossJoin(spark.range(8000).selectExpr(
        "id % 8 AS vendor_id", "CAST(id AS double) AS total_amount"))
    counts = S.approx_distinct_airport_trips(trips.union(trips)).collect()
    assert sorted((r["vendor_id"], r["trips"]) for r in counts) == [(vendor, 1000) for vendor in range(8)]


def test_state_of_windows_has_few_partitions(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land_lines(spark, f"{work}/landing", 0, list(enumerate(F6)))
    lines = feeds.read_line_deliveries(spark, f"{work}/landing")
    writer = jobs.report_csv_writer(S.airport_alarms_stream(lines, "lines"), f"{work}/out", f"{work}/ck")
    feeds.run_until_caught_up(writer, windows_only=True)
    partitions = [name for name in os.listdir(f"{work}/ck/state/0") if name.isdigit()]
    assert len(partitions) == -(-spark.sparkContext.defaultParallelism // 4)


def test_a_delivery_of_a_few_megabytes_is_read_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(0, 30_000, numPartitions=1).selectExpr("id AS line_id", "'a.csv' AS file_name", "id AS line_no", "sha2(string(id), 256) AS line")
    rows.write.parquet(f"{work}/landing/batch_no=0")
    before, parts = spark.conf.get(feeds.LEAST_PART), []
    lines = feeds.read_line_deliveries(spark, f"{work}/landing")
    feeds.run_until_caught_up(lines.writeStream.option("checkpointLocation", f"{work}/ck").foreachBatch(
        lambda batch, _: parts.append((batch.rdd.getNumPartitions(), batch.count()))))
    assert len(parts) == 1 and parts[0][0] > 1 and parts[0][1] == 30_000
    assert spark.conf.get(feeds.LEAST_PART) == before


def test_a_repeated_epoch_counts_once_and_is_read_once(spark):
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"
    schema = T.StructType([T.StructField("id", T.LongType())])
    for epoch, attempt, ids in ((0, "a2", [1, 2]), (0, "a1", [1, 2]), (1, "a2", [3, None]), (2, "a1", []), (10, "a3", [4]), (10, "a4", [4])):
        spark.createDataFrame([(i,) for i in ids], schema).write.parquet(f"{out}/epoch={epoch}/attempt={attempt}")
    rows = jobs.read_epochs_or_empty(spark, out, schema)
    assert sorted(r.id or 0 for r in rows.collect()) == [0, 1, 2, 3, 4]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1
