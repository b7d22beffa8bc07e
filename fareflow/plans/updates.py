"""A trips table and its airport totals kept current from keyed trip changes.

A change carries a whole trip as of some version, or cancels it. The change in force for a trip is the
one with the greatest version and, among equal versions, the greatest ``update_id``. That choice does
not depend on the order in which changes arrive, so a commit only adds what its batches say about each
trip, and readers take the greatest. Commits and the log work as in ``incremental``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.timing import DEFAULT_ZONE, event_seconds, window_start
from fareflow.operators.records import airport_predicate
from fareflow.operators.windows import ONE_HOUR_S
from fareflow.plans.incremental import committed, log_batches, new_commit, pending_batches, write_new

CANCEL = "cancel"
# ``version`` and ``update_id`` come first: a greater struct is the change in force.
CHANGE = ("version", "update_id", "action", "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code", "total_amount")


def changes_in_force(updates: DataFrame, *keys: str) -> DataFrame:
    """The change in force per ``keys``, as one struct ``change``."""
    return updates.where(F.col("trip_key").isNotNull()).groupBy(*keys).agg(F.max(F.struct(*CHANGE)).alias("change"))


def _stored_changes(spark: SparkSession, store: str) -> DataFrame | None:
    rows = committed(spark, store, "trips")
    return None if rows is None else changes_in_force(rows, "trip_key")


def _write_changes(chunk: DataFrame, store: str, commit: str) -> None:
    write_new(changes_in_force(chunk, "trip_key").select("trip_key", "change.*"), f"{store}/trips/commit={commit}")
    write_new(chunk.where(F.col("trip_key").isNull()), f"{store}/rejects/commit={commit}")


def merge_update_batches(spark: SparkSession, updates: DataFrame, store: str, max_batches: int | None = None) -> list[int]:
    """Merge pending batches of ``updates`` into the trips table under ``store``; returns the batches applied.

    Changes without a trip key go to ``<store>/rejects``.
    """
    pending = pending_batches(spark, updates, store, max_batches)
    if pending:
        commit = new_commit()
        _write_changes(updates.where(F.col("batch_no").isin(pending)), store, commit)
        log_batches(spark, store, commit, pending)
    return pending


def current_trips(spark: SparkSession, store: str) -> DataFrame | None:
    """One row per trip that is not cancelled, as its change in force has it, or None before the first commit."""
    changes = _stored_changes(spark, store)
    if changes is None:
        return None
    return changes.select("trip_key", "change.*").where(~F.col("action").eqNullSafe(CANCEL)).drop("action")


def log_airport_changes(spark: SparkSession, updates: DataFrame, store: str, max_batches: int | None = None,
                        zone: str = DEFAULT_ZONE) -> list[int]:
    """Append to ``<store>/changes`` how each pending batch changed the hourly airport totals.

    All pending batches are worked off together, with the rows that one run per batch would give. Changes
    are first cut to one per trip and batch, so a trip with very many versions stays a short history. The
    totals so far are the sum of the log. A batch that arrives after a later one was applied counts from
    then on. Returns the batches applied.
    """
    pending = pending_batches(spark, updates, store, max_batches)
    if not pending:
        return []
    commit = new_commit()
    chunk = updates.where(F.col("batch_no").isin(pending))
    history = changes_in_force(chunk, "trip_key", "batch_no")
    earlier = _stored_changes(spark, store)
    if earlier is not None:
        touched = earlier.join(chunk.select("trip_key"), "trip_key", "left_semi")
        history = history.unionByName(touched.withColumn("batch_no", F.lit(None).cast("bigint")))
    by_trip = Window.partitionBy("trip_key").orderBy(F.asc_nulls_first("batch_no"))
    steps = history.select(
        "batch_no",
        F.max("change").over(by_trip.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("change").over(by_trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("new"),
    ).where("batch_no IS NOT NULL AND NOT old <=> new")
    moves = steps.select("batch_no", F.inline(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("change")),
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("change"))))).select("batch_no", "sign", "change.*")
    counted = moves.where(airport_predicate() & ~F.col("action").eqNullSafe(CANCEL))
    deltas = counted.select(
        "batch_no", "vendor_id", window_start(event_seconds(F.col("pickup"), zone), ONE_HOUR_S).alias("window_start_s"),
        (F.col("sign") * F.col("passenger_count")).alias("passengers"),
    ).groupBy("batch_no", "vendor_id", "window_start_s").agg(F.sum("passengers").alias("passengers"))
    logged = committed(spark, store, "changes")
    if logged is not None:
        gain = F.coalesce("passengers_after", F.lit(0)) - F.coalesce("passengers_before", F.lit(0))
        deltas = deltas.unionByName(logged.groupBy("vendor_id", "window_start_s").agg(F.sum(gain).alias("passengers"))
                                    .withColumn("batch_no", F.lit(None).cast("bigint")))
    by_window = Window.partitionBy("vendor_id", "window_start_s").orderBy(F.asc_nulls_first("batch_no"))
    after = F.sum("passengers").over(by_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = deltas.withColumn("after", after).where("batch_no IS NOT NULL AND passengers <> 0")
    write_new(totals.select(
        "batch_no", "vendor_id", "window_start_s",
        F.nullif(F.col("after") - F.col("passengers"), F.lit(0)).alias("passengers_before"),
        F.nullif("after", F.lit(0)).alias("passengers_after"),
    ), f"{store}/changes/commit={commit}")
    _write_changes(chunk, store, commit)
    log_batches(spark, store, commit, pending)
    return pending


def airport_changes(spark: SparkSession, store: str) -> DataFrame | None:
    """The log of changed airport totals, or None before the first commit. No trips in a window is null."""
    rows = committed(spark, store, "changes")
    return None if rows is None else rows.drop("commit", "sequence")
