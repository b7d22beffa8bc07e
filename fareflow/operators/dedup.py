"""Re-delivered trips: keep the first copy, or list the later copies.

A copy group is found with one hash aggregation keyed on the full content
(not a hash of it, so two different trips can never merge). Partial
aggregation runs before the shuffle, so even a group of copies holding a large
share of all rows reaches the exchange as one row per task.

Listing the later copies needs every row again, so it joins the rows back to
the (much smaller) set of groups that have copies. Adaptive execution measures
that set at run time and broadcasts it only if it is small. Otherwise it splits
any skewed join partition, which is where a very large copy group would land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.content import content_columns, same_content
from fareflow.functions.parsing import strip_one_cr
from fareflow.operators.lines import parse_trip_lines, valid_lines


def first_copies(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """One row per distinct trip content: every column of its copy with the smallest ``order_col``."""
    content = content_columns(records)
    delivery = [c for c in records.columns if c not in content and c != order_col]
    firsts = records.groupBy(*content).agg(
        F.min(order_col).alias(order_col),
        *[F.min_by(c, order_col).alias(c) for c in delivery],
    )
    return firsts.select(*records.columns)


def record_repeats(records: DataFrame) -> DataFrame:
    """Every record whose content repeats an earlier-arrived record, linked to the first copy."""
    content = content_columns(records)
    groups = (
        records.groupBy(*content)
        .agg(F.min("record_id").alias("first_record_id"),
             F.min_by("batch_no", "record_id").alias("first_batch_no"),
             F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    rows = records.select("record_id", "batch_no", *content).alias("r")
    groups = groups.alias("g")
    joined = rows.join(groups, same_content(rows, groups, content), "inner")
    return joined.where(F.col("r.record_id") > F.col("g.first_record_id")).select(
        F.col("r.record_id").alias("record_id"), F.col("r.batch_no").alias("batch_no"),
        "first_record_id", "first_batch_no",
    )


def line_repeats(lines: DataFrame) -> DataFrame:
    """Valid trip lines whose text (less one trailing CR) repeats an earlier-read valid line.

    Whether a line is a trip depends only on its text, so a group of equal texts
    is valid as a whole or not at all. The copy groups are therefore found on the
    raw text without parsing it; only the rows joined back are parsed.
    """
    trips = valid_lines(parse_trip_lines(lines)).select("line_id", "file_name", "text")
    firsts = (
        lines.select("line_id", strip_one_cr(F.col("line")).alias("text"))
        .groupBy("text")
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("text", "first_line_id")
    )
    return trips.join(firsts, "text").where(F.col("line_id") > F.col("first_line_id")).select(
        "line_id", "file_name", "first_line_id",
    )
