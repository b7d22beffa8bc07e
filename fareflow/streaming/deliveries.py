"""Deliveries of several files as a stream that takes a whole delivery at a time.

An uploader lands the files of a delivery anywhere and then adds a small note that names them. The stream
reads the notes, one per micro-batch, so its offsets count deliveries and Spark's checkpoint remembers
which were taken. The files themselves are read as in a batch job: large ones are split over many tasks, and text lines
can be numbered in order, which a text stream cannot do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fareflow.sinks.publish import publish_once


def note_delivery(spark: SparkSession, notes: str, number: int, paths: Sequence[str]) -> bool:
    """Announce the files or folders ``paths`` as delivery ``number`` in the folder ``notes``.

    Numbers must grow. Announcing a delivery again changes nothing and returns False.
    """
    note = spark.createDataFrame(pa.table({"number": [number], "paths": [list(paths)]}))
    return publish_once(spark, f"{notes}/delivery-{number:012d}", note.coalesce(1).write.json)


def delivery_writer(spark: SparkSession, notes: str, handle: Callable[[int, list[str]], None],
                    checkpoint: str) -> DataStreamWriter:
    """Call ``handle(number, paths)`` for every delivery noted in ``notes``, in the order of the notes.

    A delivery whose handling did not end is handled again after a restart, with the same number and paths.
    """
    noted = (spark.readStream.schema("number long, paths array<string>").option("maxFilesPerTrigger", 1)
             .option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").json(notes))

    def each(batch: DataFrame, _: int) -> None:
        for number, paths in batch.orderBy("number").collect():  # one small note
            handle(number, paths)

    return noted.select("number", F.col("paths")).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
