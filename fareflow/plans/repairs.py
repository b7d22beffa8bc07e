"""Put published reports right, and say which of their lines change.

A stream leaves out late rows and windows that are still open, and an uploader may have sent bad files. The
repairs compare report lines, not rows, because the lines are what readers of the CSV output have seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.plans.jobs import both_report_lines, read_both_reports, write_both_reports, write_ingested_lines
from fareflow.sinks.csv import replace_report_csv, report_lines


def line_changes(published: DataFrame, full: DataFrame) -> DataFrame:
    """Lines that only one side holds: ``remove`` if only ``published`` has it, ``add`` if only ``full`` has it."""
    columns = full.columns
    sides = published.select(*columns, F.lit(-1).alias("side")).union(full.select(*columns, F.lit(1)))
    held = sides.groupBy(*columns).agg(F.min("side").alias("low"), F.max("side").alias("high"))
    return held.where("low = high").select(*columns, F.when(F.col("low") < 0, "remove").otherwise("add").alias("change"))


def repair_report(published: DataFrame, full: DataFrame, output: str) -> DataFrame:
    """Put the ``full`` report in place of what stands at ``output`` and return what it changes in ``published``.

    ``published`` may be read from ``output`` itself: the changes are stored before anything moves.
    """
    changes = f"{output}/_changes-{uuid.uuid4().hex[:12]}"
    line_changes(report_lines(published), report_lines(full)).write.parquet(changes)
    replace_report_csv(full, output)
    return full.sparkSession.read.schema("line string, change string").parquet(changes)


def withdraw_files(lines: DataFrame, withdrawn: DataFrame, trips_path: str, reports_path: str) -> DataFrame:
    """Take the files named in ``withdrawn`` back out of the trips table and both reports written from ``lines``.

    The table and the reports are written anew from the lines of the other files. Returns the lines that the
    reports lose or gain (report, line, change). Withdrawing the same files again changes nothing.
    """
    spark = lines.sparkSession
    left = lines.join(withdrawn.select("file_name").distinct(), "file_name", "left_anti")
    write_ingested_lines(left, trips_path)
    earlier = write_both_reports(both_report_lines(left), reports_path)
    now = read_both_reports(spark, reports_path)
    return line_changes(read_both_reports(spark, earlier) if earlier else now.limit(0), now)
