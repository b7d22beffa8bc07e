"""Incremental batch jobs that apply delivery batches to stored tables.

Each store is a folder with committed parts and a commit log:

* ``<store>/<table>/commit=<id>/`` holds the rows a run added or rewrote;
* ``<store>/_log/commit=<id>/`` lists the batches (or files) that run applied, with
  the commit's place in the sequence of commits, and is written only after the data
  of that run is complete.

A run reads only parts whose commit is in the log, so an interrupted run leaves
nothing visible. Every run writes new folders under a new commit id and never
replaces or removes earlier ones; a rerun after an interruption simply commits
under another id. Batches already in the log are skipped, so applying a batch
twice changes nothing, and a restart resumes at the first unapplied batch.

Every sixteenth commit of the window summaries is a snapshot of the whole table. Reads start at the last one,
so the cost of a batch does not grow with the number of commits.

The list of pending batch numbers is metadata (one value per delivery), so it
is the only thing brought to the driver. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.content import content_columns
from fareflow.functions.timing import DEFAULT_ZONE, clock_day, clock_duration_seconds, event_seconds, window_start
from fareflow.operators.lines import LONG_TRIP_MIN_SECONDS, parse_trip_lines, valid_lines
from fareflow.operators.records import airport_predicate, usable
from fareflow.operators.windows import ONE_HOUR_S, THREE_HOURS_S
from fareflow.plans.reports import LONG_TRIP_MIN_TRIPS
from fareflow.sources.tables import read_if_present


SNAPSHOT_EVERY = 16
FILES_PER_DAY = 4  # at most, per commit


def commit_log(spark: SparkSession, store: str) -> DataFrame | None:
    """The commit log of ``store``: one row per applied batch (or file) and the commit that applied it."""
    return read_if_present(spark, f"{store}/_log")


def live_commits(spark: SparkSession, store: str) -> list[tuple[str, int]]:
    """Commits that make up the current tables, with their sequence numbers: the last snapshot and all after it."""
    log = commit_log(spark, store)
    if log is None:
        return []
    commits = log.select("commit", "sequence", "snapshot").distinct().collect()  # one row per run
    start = max((c["sequence"] for c in commits if c["snapshot"]), default=0)
    return [(c["commit"], c["sequence"]) for c in commits if c["sequence"] >= start]


def committed(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """Rows of ``table`` in live commits, or None before the first commit. Folders of other commits are not listed."""
    live = live_commits(spark, store)
    rows = read_if_present(spark, f"{store}/{table}", [f"{store}/{table}/commit={commit}" for commit, _ in live]) if live else None
    if rows is None:
        return None
    return rows.join(F.broadcast(spark.createDataFrame(live, "commit STRING, sequence BIGINT")), "commit")


def pending_batches(spark: SparkSession, batches: DataFrame, store: str, max_batches: int | None) -> list[int]:
    """Batch numbers not yet applied to ``store``, oldest first."""
    log = commit_log(spark, store)
    todo = batches.select("batch_no").distinct()
    if log is not None:
        todo = todo.join(log.select("batch_no"), "batch_no", "left_anti")
    numbers = sorted(r.batch_no for r in todo.collect() if r.batch_no is not None)
    return numbers[:max_batches] if max_batches else numbers


def new_commit() -> str:
    """A commit id that no other run uses."""
    return f"c{uuid.uuid4().hex}"


def write_new(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``rows`` to a folder that does not exist yet."""
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def _write_log(spark: SparkSession, store: str, commit: str, rows: DataFrame, snapshot: bool = False,
               last: int | None = None) -> None:
    """Log ``commit``, whose predecessor has the sequence number ``last`` (looked up if not given)."""
    log = commit_log(spark, store) if last is None else None
    last = last if log is None else log.agg(F.max("sequence")).first()[0]
    write_new(rows.withColumns({"sequence": F.lit((last or 0) + 1).cast("bigint"), "snapshot": F.lit(snapshot)}),
              f"{store}/_log/commit={commit}")


def log_batches(spark: SparkSession, store: str, commit: str, batches: list[int], snapshot: bool = False) -> None:
    """Log that ``commit`` is complete and applied ``batches``. A ``snapshot`` holds the whole table."""
    _write_log(spark, store, commit, spark.createDataFrame([(b,) for b in batches], "batch_no BIGINT"), snapshot)


# Content-keyed trips table

PICKUP_DAY = "pickup_day"


def on_days(trips: DataFrame, days: list[int | None]) -> DataFrame:
    """Stored trips of the given pickup days (days since 1970, or None for trips without a pickup)."""
    known = [day for day in days if day is not None]
    return trips.where(F.col(PICKUP_DAY).isin(known) | (F.col(PICKUP_DAY).isNull() if None in days else F.lit(False)))


def merge_record_batches(spark: SparkSession, records: DataFrame, store: str,
                         max_batches: int | None = None) -> list[int]:
    """Merge pending delivery batches of ``records`` into the trips table under ``store``.

    A batch inserts the trips whose content is not yet in the table and leaves
    existing ones as they are. Within the applied batches, the copy of the
    earliest batch, then the smallest ``record_id``, is kept. That is the same
    result as applying them one by one. Returns the batches applied.

    The table is partitioned by pickup day, and the log names the days of each commit. So a merge opens only
    the commits that may hold trips of its days, however many there are by then.
    """
    log = commit_log(spark, store)
    applied = [] if log is None else log.select("commit", "sequence", "batch_no", "days").collect()
    delivered = {r.batch_no for r in records.select("batch_no").distinct().collect()} - {None}
    pending = sorted(delivered - {r.batch_no for r in applied})[:max_batches]
    if not pending:
        return []
    commit = new_commit()
    chunk = records.where(F.col("batch_no").isin(pending)).withColumn(PICKUP_DAY, F.unix_date(F.col("pickup").cast("date")))
    days = [r[0] for r in chunk.select(PICKUP_DAY).distinct().collect()]
    content = [PICKUP_DAY, *content_columns(records)]
    trips = chunk.withColumn("stored", F.lit(False))
    holders = {r.commit for r in applied if not set(days).isdisjoint(r.days)}
    if holders:
        table = spark.read.schema(chunk.schema).option("basePath", f"{store}/trips").parquet(*[f"{store}/trips/commit={c}" for c in holders])
        trips = trips.unionByName(on_days(table, days).select(*content, F.lit(True).alias("stored")), allowMissingColumns=True)
    order = F.struct("batch_no", "record_id")
    others = [c for c in records.columns if c not in content]
    fresh = trips.groupBy(*content).agg(F.max("stored").alias("stored"), *[F.min_by(c, order).alias(c) for c in others])
    fresh = fresh.where("NOT stored").select(*records.columns, PICKUP_DAY)
    write_new(fresh.repartition(PICKUP_DAY, F.pmod("record_id", F.lit(FILES_PER_DAY))), f"{store}/trips/commit={commit}", PICKUP_DAY)
    rows = spark.createDataFrame([(batch, days) for batch in pending], "batch_no BIGINT, days ARRAY<INT>")
    _write_log(spark, store, commit, rows.coalesce(1), last=max((r.sequence for r in applied), default=0))
    return pending


def read_merged_trips(spark: SparkSession, store: str, columns: list[str]) -> DataFrame | None:
    """The committed trips table, or None before the first commit."""
    rows = committed(spark, store, "trips")
    return None if rows is None else rows.select(*columns)


# Window summaries kept current per vendor and window

def _delta_summary(trips: DataFrame, window_s: int, zone: str, with_passengers: bool) -> DataFrame:
    keyed = trips.select(
        "vendor_id", "record_id", "pickup", "dropoff", "passenger_count",
        window_start(event_seconds(F.col("pickup"), zone), window_s).alias("window_start_s"),
    )
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.min("record_id").alias("first_id"),
        F.min_by("pickup", "record_id").alias("first_pickup"),
        F.max("record_id").alias("last_id"),
        F.max_by("dropoff", "record_id").alias("last_dropoff"),
        (F.sum("passenger_count") if with_passengers else F.lit(None).cast("bigint")).alias("passengers"),
    ]
    return keyed.groupBy("vendor_id", "window_start_s").agg(*aggs)


def _merge_summaries(current: DataFrame, delta: DataFrame) -> DataFrame:
    """The windows of ``delta``, combined with what is stored for them. Other windows are left out."""
    keys = ["vendor_id", "window_start_s"]
    c, d = current.alias("c"), delta.alias("d")
    new_first = F.col("c.first_id").isNull() | (F.col("d.first_id") < F.col("c.first_id"))
    new_last = F.col("c.last_id").isNull() | (F.col("d.last_id") > F.col("c.last_id"))
    return d.join(c, keys, "left").select(
        *keys,
        (F.coalesce("c.trips", F.lit(0)) + F.col("d.trips")).alias("trips"),
        *[F.when(new_first, F.col(f"d.{n}")).otherwise(F.col(f"c.{n}")).alias(n) for n in ("first_id", "first_pickup")],
        *[F.when(new_last, F.col(f"d.{n}")).otherwise(F.col(f"c.{n}")).alias(n) for n in ("last_id", "last_dropoff")],
        (F.coalesce("c.passengers", F.lit(0)) + F.col("d.passengers")).alias("passengers"),
    )


def _upsert_windows(spark: SparkSession, records: DataFrame, store: str, trips: DataFrame, window_s: int,
                    zone: str, with_passengers: bool, max_batches: int | None) -> list[int]:
    pending = pending_batches(spark, records, store, max_batches)
    if not pending:
        return []
    commit = new_commit()
    delta = _delta_summary(trips.where(F.col("batch_no").isin(pending)), window_s, zone, with_passengers)
    current = latest_summary(spark, store)
    merged = delta if current is None else _merge_summaries(current, delta)
    snapshot = len(live_commits(spark, store)) >= SNAPSHOT_EVERY
    if snapshot:  # from now on earlier commits are not read any more
        merged = merged.unionByName(current.join(merged, ["vendor_id", "window_start_s"], "left_anti"))
    write_new(merged, f"{store}/summary/commit={commit}")
    log_batches(spark, store, commit, pending, snapshot)
    return pending


def latest_summary(spark: SparkSession, store: str) -> DataFrame | None:
    """The window summaries as of the last commit, or None before the first.

    A commit holds only the windows it touched, so each window comes from the latest commit that has it.
    """
    rows = committed(spark, store, "summary")
    if rows is None:
        return None
    keys = ["vendor_id", "window_start_s"]
    values = [c for c in rows.columns if c not in (*keys, "commit", "sequence")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "sequence").alias(c) for c in values])


def upsert_airport_alarms(spark: SparkSession, records: DataFrame, store: str, max_batches: int | None = None,
                          window_s: int = ONE_HOUR_S, zone: str = DEFAULT_ZONE) -> list[int]:
    """Apply pending batches to the stored hourly airport summaries; returns the batches applied."""
    counted = records.where(airport_predicate())
    return _upsert_windows(spark, records, store, counted, window_s, zone, True, max_batches)


def upsert_large_trips(spark: SparkSession, records: DataFrame, store: str, max_batches: int | None = None,
                       min_duration_s: int = LONG_TRIP_MIN_SECONDS, window_s: int = THREE_HOURS_S,
                       zone: str = DEFAULT_ZONE) -> list[int]:
    """Apply pending batches to the stored three-hour long-trip summaries; returns the batches applied.

    Windows below the trip threshold are kept in the store, so they can reach it later.
    """
    kept = records.where(usable() & (clock_duration_seconds(F.col("pickup"), F.col("dropoff")) >= min_duration_s))
    return _upsert_windows(spark, records, store, kept, window_s, zone, False, max_batches)


def stored_airport_alarms(spark: SparkSession, store: str) -> DataFrame | None:
    """The airport report as currently stored."""
    summary = latest_summary(spark, store)
    if summary is None:
        return None
    return summary.select("vendor_id", "first_pickup", "last_dropoff", F.col("passengers").cast("bigint"))


def stored_large_trips(spark: SparkSession, store: str, min_trips: int = LONG_TRIP_MIN_TRIPS) -> DataFrame | None:
    """The long-trip report as currently stored."""
    summary = latest_summary(spark, store)
    if summary is None:
        return None
    return summary.where(F.col("trips") >= min_trips).select(
        "vendor_id", clock_day(F.col("first_pickup")).alias("pickup_day"), F.col("trips").alias("trip_count"),
        "first_pickup", "last_dropoff",
    )


# Trip files ingested once each

def ingest_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str,
                     max_batches: int | None = None) -> list[int]:
    """Ingest the lines of trip files not yet done, oldest batch first; returns the batches they came in.

    Trips go to ``<store>/trips``, rejected lines with their reason to
    ``<store>/rejects``, and the file names to the commit log. The files of a run are
    settled in ``<store>/_pending`` first, so a file that arrives meanwhile waits for the next run.
    """
    log = commit_log(spark, store)
    todo = files.where("file_name IS NOT NULL AND batch_no IS NOT NULL").select("file_name", "batch_no")
    if log is not None:
        todo = todo.join(log.select("file_name"), "file_name", "left_anti")
    if max_batches:
        todo = todo.join(todo.select("batch_no").distinct().orderBy("batch_no").limit(max_batches), "batch_no", "left_semi")
    commit = new_commit()
    write_new(todo, f"{store}/_pending/commit={commit}")
    chosen = spark.read.schema(todo.schema).parquet(f"{store}/_pending/commit={commit}")
    batches = sorted(r.batch_no for r in chosen.select("batch_no").distinct().collect())
    if not batches:
        return []
    parsed = parse_trip_lines(lines.join(chosen, "file_name", "left_semi")).persist()
    try:
        write_new(valid_lines(parsed).select(
            F.col("line_id").alias("seq"), "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code",
        ), f"{store}/trips/commit={commit}")
        write_new(parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"),
                   f"{store}/rejects/commit={commit}")
    finally:
        parsed.unpersist()
    _write_log(spark, store, commit, chosen.select("file_name"))
    return batches


def read_ingested(spark: SparkSession, store: str, table: str = "trips") -> DataFrame | None:
    """Committed rows of ``trips`` or ``rejects``."""
    rows = committed(spark, store, table)
    return None if rows is None else rows.drop("commit", "sequence")
