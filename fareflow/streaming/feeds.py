"""Streaming sources: delivery batches landing in a folder, and a helper to run a query.

Each delivery batch lands as one Parquet file under ``<landing>/batch_no=<b>/``.
With ``maxFilesPerTrigger=1`` the file source takes the oldest unseen file in
each micro-batch, so every delivery becomes exactly one micro-batch, in arrival
order. The offsets live in the checkpoint, and a restarted query resumes with
the next unseen delivery.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from fareflow.session import RECOMMENDED_CONF
from fareflow.sources.tables import TRIP_LINES_SCHEMA, TRIP_RECORDS_SCHEMA

LINE_BATCH_SCHEMA = T.StructType([*TRIP_LINES_SCHEMA.fields, T.StructField("batch_no", T.LongType())])


PARTITION_COLUMN = "batch_no"
PROGRESS_POLL_S = 1
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
CORES_PER_WINDOW_PARTITION = 4
LEAST_PART = "spark.sql.files.openCostInBytes"
DELIVERY_PART = "1m"


def read_deliveries(spark: SparkSession, landing: str, schema: T.StructType,
                    files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet deliveries under ``landing``, one (or ``files_per_batch``) file per micro-batch.

    ``batch_no`` comes from the ``batch_no=<b>`` folder, and Spark places a
    partition column after the file columns. The schema handed to the source
    therefore lists it last, and the result is put back in ``schema``'s order by
    name. Otherwise a query started on an empty landing folder, before Spark has
    seen a partition folder, would match the columns by position and shift them.
    """
    names = [f.name for f in schema.fields]
    if PARTITION_COLUMN in names:
        source_schema = T.StructType([*(f for f in schema.fields if f.name != PARTITION_COLUMN),
                                      schema[PARTITION_COLUMN]])
    else:
        source_schema = schema
    stream = (spark.readStream.schema(source_schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return stream.select(*names)


def read_record_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The typed trip feed as a stream of delivery batches."""
    return read_deliveries(spark, landing, TRIP_RECORDS_SCHEMA)


def read_line_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Raw trip lines, tagged with their file's ``batch_no``, as a stream of delivery batches."""
    return read_deliveries(spark, landing, LINE_BATCH_SCHEMA)


@dataclass
class StreamRun:
    """What a finished run of one or more streaming queries reported, over all of its micro-batches.

    Spark counts dropped rows after adding up each task's rows of a window, so several late trips may count as
    one. ``late_rows_writer`` writes out every late trip.
    """

    input_rows: int = 0
    rows_dropped_by_watermark: int = 0


class LateRowTally(StreamingQueryListener):
    """Running totals per query id of rows read and rows dropped as late, over every micro-batch.

    ``StreamingQuery.recentProgress`` keeps only the latest updates, so a query
    that runs for days needs a listener to count all of them. Register it with
    ``spark.streams.addListener``. Progress events arrive asynchronously, shortly
    after each micro-batch.
    """

    def __init__(self) -> None:
        super().__init__()
        self.input_rows: dict[str, int] = defaultdict(int)
        self.dropped: dict[str, int] = defaultdict(int)

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        key = str(progress.id)
        self.input_rows[key] += int(progress.numInputRows or 0)
        self.dropped[key] += sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        return None


def start_query(writer: DataStreamWriter, windows_only: bool = False) -> StreamingQuery:
    """Start a query with its state in one partition per core, kept in RocksDB.

    Every micro-batch opens and commits each partition of the state, and runs a task for each in every
    shuffle, however small the delivery is. With the 200 partitions that suit a large batch job, that takes
    most of the time. RocksDB keeps the state on disk, where a commit writes only what has changed.
    With ``windows_only`` the state holds a row per window, not one per trip. Spark adds up the trips of a
    delivery before it deals them to the state, so a quarter of the partitions do, and fewer files are written.
    Both are settled by the first start of a query and stay in its checkpoint. The session's own settings
    are as before afterwards.
    """
    spark = SparkSession.active()
    before = {PARTITIONS: spark.conf.get(PARTITIONS), STATE_STORE: spark.conf.get(STATE_STORE), CHANGELOG: spark.conf.get(CHANGELOG, None)}
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), -(-cores // CORES_PER_WINDOW_PARTITION) if windows_only else cores))
    for key in (STATE_STORE, CHANGELOG):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_until_caught_up(*writers: DataStreamWriter, windows_only: bool = False) -> StreamRun:
    """Start each query with an ``availableNow`` trigger and wait until all have processed everything.

    ``availableNow`` processes the backlog, still one delivery per micro-batch,
    and then stops. A later call with the same checkpoints picks up only what
    has landed since. ``windows_only`` is as in ``start_query``.

    A delivery is read by itself, and Spark cuts no file into parts under 4 MB by default, which would leave
    most cores idle. Until the run ends, the session allows parts of 1 MB. Spark looks this up for every read.
    """
    spark = SparkSession.active()
    before = spark.conf.get(LEAST_PART, None)
    spark.conf.set(LEAST_PART, DELIVERY_PART)
    try:
        return _caught_up([start_query(w.trigger(availableNow=True), windows_only) for w in writers])
    finally:
        spark.conf.unset(LEAST_PART) if before is None else spark.conf.set(LEAST_PART, before)


def _caught_up(queries: list[StreamingQuery]) -> StreamRun:
    """Wait until all ``queries`` have stopped and add up what they reported."""
    seen: dict[tuple, tuple[int, int]] = {}
    running = True
    while running:  # Spark keeps only the latest updates of a query, so they are noted while it runs
        running = not all([query.awaitTermination(PROGRESS_POLL_S) for query in queries])
        for query in queries:
            for update in query.recentProgress:
                seen[str(query.runId), update["batchId"], update["timestamp"]] = (
                    int(update["numInputRows"] or 0),
                    sum(int(op["numRowsDroppedByWatermark"] or 0) for op in update["stateOperators"]))
    return StreamRun(*(sum(part) for part in zip((0, 0), *seen.values(), strict=True)))
