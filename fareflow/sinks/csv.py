"""Headerless CSV output for the reports.

Values are formatted before writing: times as ``yyyy-MM-dd HH:mm:ss``, integers in
plain decimal, no quotes. The writer therefore never formats a timestamp
itself, and the session time zone cannot leak into the text.

A new run of a report replaces the earlier output at its path (``replace_report_csv``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.timing import clock_text
from fareflow.sinks.publish import replace_output


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        text = clock_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def formatted(report: DataFrame) -> DataFrame:
    """The report with every column already rendered as its CSV text."""
    return report.select(*[_as_text(report, c).alias(c) for c in report.columns])


def report_lines(report: DataFrame) -> DataFrame:
    """Each report row as the text line the CSV file holds for it."""
    return report.select(F.concat_ws(",", *[_as_text(report, c) for c in report.columns]).alias("line"))


def write_report_csv(report: DataFrame, path: str, single_file: bool = True,
                     partition_by: list[str] | None = None) -> None:
    """Write ``report`` as headerless CSV into the new folder ``path``.

    The folder must not exist yet.
    ``single_file`` sends the (small, already aggregated) result through one
    writer task. ``repartition(1)`` is used instead of ``coalesce(1)``, so the
    aggregation itself stays parallel.
    """
    out = formatted(report)
    if single_file:
        out = out.repartition(1)
    writer = out.write.mode("errorifexists").option("header", False).option("emptyValue", "")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def replace_report_csv(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``report`` as headerless CSV to ``path``, in place of any earlier output there."""
    replace_output(report.sparkSession, path, lambda staged: write_report_csv(report, staged, single_file))


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_report_csv(spark, path: str, schema: T.StructType):
    """Read a headerless report CSV back with ``schema``.

    Values are read as text and converted with casts, so zoneless times come
    back exactly as written in any session time zone.
    """
    raw = spark.read.schema(_text_schema(schema)).option("header", False).csv(path)
    return _typed(raw, schema)
