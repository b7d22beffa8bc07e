"""Streaming sinks for the trip jobs, each resumable from its checkpoint.

* Append reports use Spark's CSV file sink, whose commit log makes every closed
  window appear exactly once, even across restarts.
* Side outputs and tables that depend on earlier batches use ``foreachBatch``.
  Each epoch appears as one finished ``epoch=<id>/attempt=<random>`` folder, moved
  into place once it is complete, so a torn attempt is never read. A replayed epoch
  holds the same rows as its first attempt, and readers take one attempt per epoch
  (``read_epochs_or_empty``).
* The late-row side output keeps the running maximum event time per epoch,
  and from it the watermark that was in force during each batch. That matches
  what the watermarked aggregation drops.
"""

from __future__ import annotations

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from fareflow.functions.content import content_columns
from fareflow.functions.timing import window_start
from fareflow.operators.lines import valid_lines
from fareflow.sinks.csv import formatted, replace_report_csv
from fareflow.sinks.publish import publish_once
from fareflow.sources.tables import read_if_present
from fareflow.streaming.reports import parsed_with_batch, window_end_s, with_event_time


def epoch_path(output: str, epoch_id: int) -> str:
    """A new folder for one attempt at writing ``epoch_id`` under ``output``."""
    return f"{output}/epoch={epoch_id}/attempt=a{uuid.uuid4().hex[:12]}"


def _write_epoch(rows: DataFrame, output: str, epoch_id: int) -> None:
    publish_once(rows.sparkSession, epoch_path(output, epoch_id), rows.write.parquet)


def report_csv_writer(report: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Append each closed window once to a headerless CSV folder.

    Deliveries that wait together are judged as if they had come one by one. For that, late rows must be
    held against the watermark of the batch at hand, which Spark does only for queries with a single stateful
    operator, as the reports are. A query keeps the setting of its first start in its checkpoint.
    """
    report.sparkSession.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    return (formatted(report).writeStream.format("csv")
            .option("header", False)
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .outputMode("append"))


def late_rows_writer(trips: DataFrame, size_s: int, columns: list[str], output: str, checkpoint: str,
                     delay_s: int = 0) -> DataStreamWriter:
    """Write every counted row whose window had closed when its batch arrived.

    ``trips`` are the rows the report counts, with a ``pickup`` column. The
    watermark during a batch is the greatest event time of earlier batches
    minus ``delay_s``. A row is late when its window ends at or before it. Rows
    land in ``<output>/epoch=<id>/attempt=<random>``; the running maximum goes
    to ``<checkpoint>/max_event`` in the same layout, where a batch reads only its predecessor's.
    """
    timed = with_event_time(trips).withColumn("window_start_s", window_start(F.col("event_s"), size_s))
    state_path = f"{checkpoint}/max_event"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        before = read_if_present(spark, f"{state_path}/epoch={epoch_id - 1}")
        previous = None if before is None else before.agg(F.max("max_event_s")).first()[0]
        batch = batch.select(*dict.fromkeys([*columns, "event_s"])).persist()
        try:
            if previous is not None:
                late = batch.where(window_end_s(F.col("event_s"), size_s) <= F.lit(previous - delay_s))
                _write_epoch(late.select(*columns), output, epoch_id)
            batch_max = batch.agg(F.max("event_s")).first()[0]
        finally:
            batch.unpersist()
        known = [v for v in (previous, batch_max) if v is not None]
        _write_epoch(spark.createDataFrame([(max(known, default=None),)], "max_event_s BIGINT"), state_path, epoch_id)

    return timed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/query")


def complete_report_writer(report: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Replace the whole report, one headerless CSV file, after every batch (complete mode)."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        replace_report_csv(batch, output)

    return report.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)


def latest_rows_writer(table: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Append the rows a keyed streaming aggregate changed in each batch (update mode).

    Each epoch writes only the keys its batch touched to ``<output>/epoch=<id>``,
    so the cost of a batch follows the batch, not the size of the table.
    ``read_latest_rows`` gives the current table.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, output, epoch_id)

    return table.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)


def read_latest_rows(spark: SparkSession, output: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table behind ``latest_rows_writer``: per key, the row of the latest epoch."""
    rows = read_epochs_or_empty(spark, output, StructType([*schema.fields, StructField("epoch", LongType())]))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])
    return latest.select(*[f.name for f in schema.fields])


def dedup_stream_writer(records: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Pass each trip on once: the first-taken copy of every content, never forgetting a copy.

    Records are taken by delivery batch, then by ``record_id``. The stream is a
    keyed aggregation on the full content (grouping treats nulls as equal and
    compares the ``surcharges`` struct field by field) in update mode. Its state
    store keeps, per trip, the first-taken copy and the latest batch that
    carried one, so a micro-batch only looks up the keys it holds. Every key in
    a micro-batch comes out updated; it is new exactly when its first copy
    belongs to the batch being taken. That needs one delivery per micro-batch,
    which is what the delivery readers give.
    """
    content = content_columns(records)
    taken = F.struct("batch_no", "record_id")
    firsts = records.groupBy(*content).agg(
        F.min(taken).alias("_first"),
        F.max("batch_no").alias("_latest_batch"),
        F.min_by("received_at", taken).alias("received_at"),
    )
    restored = {"record_id": F.col("_first.record_id"), "batch_no": F.col("_first.batch_no")}
    columns = [restored.get(c, F.col(c)).alias(c) for c in records.columns]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.where(F.col("_first.batch_no") == F.col("_latest_batch")).select(*columns), output,
                     epoch_id)

    return firsts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)


def ingest_stream_writer(lines: DataFrame, trips_output: str, rejects_output: str,
                         checkpoint: str) -> DataStreamWriter:
    """Type arriving lines into trips and quarantine the rest, each line handled once."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        parsed = parsed_with_batch(batch).persist()
        try:
            _write_epoch(valid_lines(parsed).select(
                F.col("line_id").alias("seq"), "vendor_id", "pickup", "dropoff", "passenger_count", "rate_code",
            ), trips_output, epoch_id)
            _write_epoch(parsed.where(F.col("reason").isNotNull()).select(
                "line_id", "file_name", "line_no", "reason", *(["batch_no"] if "batch_no" in parsed.columns else []),
            ), rejects_output, epoch_id)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)


def one_attempt_per_epoch(rows: DataFrame) -> DataFrame:
    """Keep the rows of the first visible attempt of every epoch.

    The folder names tell which attempts are repeats, so the rows are read only once and repeats not at all.
    """
    attempts = sorted({tuple(path.split("/")[-3:-1]) for path in rows.inputFiles()})
    repeats = ["/".join(later) for first, later in pairwise(attempts) if first[0] == later[0]]
    return rows.where(~F.format_string("epoch=%s/attempt=%s", "epoch", "attempt").isin(repeats))


def read_epochs_or_empty(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All rows a ``foreachBatch`` sink wrote under ``output``, as ``schema`` (empty if it wrote none).

    Each epoch counts once, however many attempts wrote it.
    """
    rows = read_if_present(spark, output)
    if rows is None:
        return spark.createDataFrame([], schema)
    return one_attempt_per_epoch(rows).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
