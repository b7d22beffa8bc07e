"""Plain-text trip files: one record per line, no header handling.

Lines split only at ``\\n``. A carriage return before it stays in the text and
is removed by the parser, exactly once. Text files carry no line id, so the
arrival order is rebuilt as one number from the order of the files, the place of
each split in its file and the position in the split. A number keeps the reports'
first and last in a hash aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.parsing import strip_one_cr

SPLIT_ROWS_BITS = 33  # monotonically_increasing_id counts the rows of a task in its lowest 33 bits


def least_split_bytes(spark: SparkSession) -> int:
    """The least size that Spark gives the splits of a file, other than its last one."""
    conf = spark.sparkContext._jvm.org.apache.spark.sql.internal.SQLConf.get()
    return min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of every file under ``path`` (or several paths) as ``line_id, file_name, line_no, line``.

    ``line_id`` is a BIGINT that grows with the lines: files by path, then lines by position. It has room
    for four petabytes. ``line_no`` is null because a split reader cannot know its absolute line number.
    The files are listed first, without reading them.
    """
    paths = path if isinstance(path, str) else list(path)
    listed = spark.read.format("binaryFile").load(paths).select("_metadata.file_path", "_metadata.file_size").collect()
    listed.sort(key=lambda file: unquote(file["file_path"]))
    unit = least_split_bytes(spark)
    first = accumulate((file["file_size"] // unit + 1 for file in listed), initial=0)
    files = spark.createDataFrame(pa.table({
        "file_path": pa.array([file["file_path"] for file in listed], pa.string()),
        "first_split": pa.array(list(first)[:len(listed)], pa.int64())}))
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.floor(F.col("_metadata.file_block_start") / unit).alias("split"),
        F.monotonically_increasing_id().bitwiseAND((1 << SPLIT_ROWS_BITS) - 1).alias("row"), F.col("value").alias("line"))
    split = F.shiftleft(F.col("first_split") + F.col("split"), SPLIT_ROWS_BITS)
    return raw.join(files, "file_path").select(
        (split + F.col("row")).alias("line_id"), "file_name", F.lit(None).cast("bigint").alias("line_no"), "line")


def scan_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Distinct line texts per file with their number of copies.

    The copies add up to the number of lines read.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return (
        raw.select(F.col("_metadata.file_name").alias("file_name"), strip_one_cr(F.col("value")).alias("line"))
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
