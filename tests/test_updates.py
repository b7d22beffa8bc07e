"""Trips and airport totals kept current from keyed changes: same result in steps, in one run and in any order."""

from __future__ import annotations

import tempfile

import pytest
from compare import assert_same_as_sql, spark_rows
from pyspark.sql import functions as F

from fareflow.plans import updates as U
from fareflow.plans import updates_sql as US
from fareflow.sources.tables import read_trip_updates


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changes_in_steps_and_at_once_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    updates = read_trip_updates(spark, root)
    steps, once = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    runs = 0
    while U.log_airport_changes(spark, updates, steps, max_batches=30):
        runs += 1
    assert runs > 1
    assert U.merge_update_batches(spark, updates, steps) == []
    assert_same_as_sql(U.airport_changes(spark, steps), US.AIRPORT_ALARM_CHANGES_SQL, root)
    assert_same_as_sql(U.current_trips(spark, steps), US.MERGE_TRIP_UPDATES_SQL, root)
    U.log_airport_changes(spark, updates, once)
    assert spark_rows(U.airport_changes(spark, once)) == spark_rows(U.airport_changes(spark, steps))


def test_batches_in_another_order_give_the_same_trips(spark, sf_small):
    updates = read_trip_updates(spark, sf_small)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in (updates.where("batch_no > 30"), updates.where("batch_no <= 30"), updates):
        U.merge_update_batches(spark, rows, store)
    assert_same_as_sql(U.current_trips(spark, store), US.MERGE_TRIP_UPDATES_SQL, sf_small)
    rejects = spark.read.parquet(f"{store}/rejects")
    assert rejects.count() == updates.where(F.col("trip_key").isNull()).count() > 0
