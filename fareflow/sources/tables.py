"""Readers for the trip tables, with their schemas.

Paths are always arguments. Each reader returns a lazy DataFrame, so Catalyst
pushes filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TRIP_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("uploader", T.StringType()),
])

SURCHARGES_TYPE = T.StructType([
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("improvement", T.DoubleType()),
    T.StructField("congestion", T.DoubleType()),
])

TRIP_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("pickup", T.TimestampNTZType()),
    T.StructField("dropoff", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("rate_code", T.StringType()),
    T.StructField("store_and_fwd", T.StringType()),
    T.StructField("pu_location", T.LongType()),
    T.StructField("do_location", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("surcharges", SURCHARGES_TYPE),
])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame | None:
    """The Parquet files under ``path``, or only in the partition folders ``parts`` of it; None if there are none yet."""
    try:
        return spark.read.option("basePath", path).parquet(*parts) if parts else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table found under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the delivered trip files."""
    return read_table(spark, root, "trip_lines")


def read_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered trip file, with its delivery batch."""
    return read_table(spark, root, "trip_files")


def read_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """The typed trip feed."""
    return read_table(spark, root, "trip_records")


def read_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """Keyed trip changes: new trips, corrections and cancellations."""
    return read_table(spark, root, "trip_updates")
