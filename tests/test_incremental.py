"""Incremental jobs applied in steps: same result as one pass, reapply harmless, partial commits invisible."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import assert_same_as_sql, spark_rows
from pyspark.sql import functions as F

from fareflow.functions.content import content_columns
from fareflow.functions.timing import DEFAULT_ZONE, event_seconds, window_start
from fareflow.operators.lines import ingest_trip_lines
from fareflow.operators.records import airport_predicate
from fareflow.operators.windows import ONE_HOUR_S
from fareflow.plans import incremental as I
from fareflow.plans.reports import airport_alarms_records, large_trips_records
from fareflow.sources.tables import read_trip_files, read_trip_lines, read_trip_records

STEP = 25


def _apply_in_steps(apply) -> list:
    applied, steps = [], 0
    while True:
        done = apply()
        if not done:
            return applied, steps
        applied.extend(done)
        steps += 1


def _first_taken_sql(columns: list[str]) -> str:
    keys = ", ".join(columns)
    return f"""
SELECT * EXCLUDE (_taken) FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY batch_no, record_id) AS _taken FROM trip_records)
WHERE _taken = 1
"""


def test_merge_in_steps_keeps_first_taken_copy(spark, odd_dir):
    records = read_trip_records(spark, odd_dir)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    applied, steps = _apply_in_steps(lambda: I.merge_record_batches(spark, records, store, max_batches=STEP))
    assert steps > 1
    assert applied == sorted(r.batch_no for r in records.select("batch_no").distinct().collect())
    merged = I.read_merged_trips(spark, store, records.columns)
    assert_same_as_sql(merged, _first_taken_sql(content_columns(records)), odd_dir)

    assert I.merge_record_batches(spark, records, store) == []
    # A run that wrote its rows but died before its log entry leaves nothing visible.
    records.limit(5).write.parquet(f"{store}/trips/commit=999999-999999-unlogged")
    assert I.read_merged_trips(spark, store, records.columns).count() == merged.count()


def test_merge_reads_only_the_days_of_a_batch(spark, sf_tiny):
    records = read_trip_records(spark, sf_tiny)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    I.merge_record_batches(spark, records, store)
    stored = I.committed(spark, store, "trips")
    day = stored.where("pickup IS NOT NULL").first()[I.PICKUP_DAY]
    plan = I.on_days(stored, [day])._jdf.queryExecution().executedPlan().toString()
    assert I.PICKUP_DAY in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert I.on_days(stored, [day, None]).select(I.PICKUP_DAY).distinct().count() <= 2 < stored.select(I.PICKUP_DAY).distinct().count()


def test_merge_opens_only_commits_with_its_days(spark, sf_tiny):
    records = read_trip_records(spark, sf_tiny).where("pickup IS NOT NULL")
    day = F.to_date("pickup")
    first, last = records.agg(F.min(day), F.max(day)).first()
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number, date in ((1, first), (2, last)):
        I.merge_record_batches(spark, records.where(day == date).withColumn("batch_no", F.lit(number).cast("bigint")), store)
    log = {r["batch_no"]: r["days"] for r in I.commit_log(spark, store).collect()}
    assert log == {1: [first.toordinal() - 719163], 2: [last.toordinal() - 719163]}
    # Made up for the test: the first commit can't be read, and a merge of the last day has no need to.
    commit = next(r["commit"] for r in I.commit_log(spark, store).collect() if r["batch_no"] == 1)
    os.rename(f"{store}/trips/commit={commit}", f"{store}/elsewhere")
    again = records.where(day == last).withColumn("batch_no", F.lit(3).cast("bigint"))
    assert I.merge_record_batches(spark, again, store) == [3]
    os.rename(f"{store}/elsewhere", f"{store}/trips/commit={commit}")
    assert I.read_merged_trips(spark, store, records.columns).where("batch_no = 3").isEmpty()


def test_snapshots_replace_earlier_commits(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(I, "SNAPSHOT_EVERY", 3)
    records = read_trip_records(spark, sf_tiny)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(8):
        I.upsert_airport_alarms(spark, records, store, max_batches=4)
        assert len(I.live_commits(spark, store)) <= 3
    _apply_in_steps(lambda: I.upsert_airport_alarms(spark, records, store))
    assert sorted(spark_rows(I.stored_airport_alarms(spark, store))) == sorted(spark_rows(airport_alarms_records(records)))


def test_upserts_in_steps_equal_the_batch_reports(spark, odd_dir):
    records = read_trip_records(spark, odd_dir)
    airport = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    large = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _apply_in_steps(lambda: I.upsert_airport_alarms(spark, records, airport, max_batches=STEP))
    _apply_in_steps(lambda: I.upsert_large_trips(spark, records, large, max_batches=STEP))
    assert sorted(spark_rows(I.stored_airport_alarms(spark, airport))) == sorted(
        spark_rows(airport_alarms_records(records)))
    assert sorted(spark_rows(I.stored_large_trips(spark, large))) == sorted(spark_rows(large_trips_records(records)))
    assert I.upsert_airport_alarms(spark, records, airport) == []


def test_file_ingest_in_steps_types_every_file_once(spark, sf_tiny):
    lines, files = read_trip_lines(spark, sf_tiny), read_trip_files(spark, sf_tiny)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingested, steps = _apply_in_steps(lambda: I.ingest_new_files(spark, lines, files, store, max_batches=STEP))
    assert steps > 1
    assert ingested == sorted(r.batch_no for r in files.select("batch_no").distinct().collect())
    trips = I.read_ingested(spark, store, "trips")
    expected = ingest_trip_lines(lines)
    assert sorted(spark_rows(trips.select(*expected.columns))) == sorted(spark_rows(expected))
    assert I.ingest_new_files(spark, lines, files, store) == []


def _commit_rows(spark, store: str) -> list[int]:
    rows = spark.read.parquet(f"{store}/summary").groupBy("commit").count()
    log = spark.read.parquet(f"{store}/_log").select("commit", "sequence").distinct()
    return [r["count"] for r in rows.join(log, "commit").orderBy("sequence").collect()]


def test_batches_applied_out_of_order_are_all_kept_and_write_only_their_windows(spark, odd_dir):
    records = read_trip_records(spark, odd_dir).where(airport_predicate())
    batches = [r.batch_no for r in records.groupBy("batch_no").count().orderBy("batch_no").limit(4).collect()]
    order = [batches[1], batches[3], batches[2], batches[0]]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch in order:
        assert I.upsert_airport_alarms(spark, records.where(F.col("batch_no") == batch), store) == [batch]
    together = records.where(F.col("batch_no").isin(batches))
    assert sorted(spark_rows(I.stored_airport_alarms(spark, store))) == sorted(
        spark_rows(airport_alarms_records(together)))
    window = window_start(event_seconds(F.col("pickup"), DEFAULT_ZONE), ONE_HOUR_S)
    touched = {r.batch_no: r.n for r in together.groupBy("batch_no").agg(
        F.count_distinct("vendor_id", window).alias("n")).collect()}
    assert _commit_rows(spark, store) == [touched[b] for b in order]


def test_an_unreadable_log_is_an_error_not_an_empty_store(spark, odd_dir):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_trip_records(spark, odd_dir)
    os.makedirs(f"{store}/_log/commit=c1")
    with open(f"{store}/_log/commit=c1/part-0.parquet", "w") as file:
        file.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        I.merge_record_batches(spark, records, store, max_batches=1)
