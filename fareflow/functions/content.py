"""What makes two trip records the same trip.

A re-delivered record carries a new ``record_id``, ``batch_no`` and ``received_at``
but the same content: every other column, nulls equal to nulls, with the
``surcharges`` struct compared field by field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns of a trip record that describe delivery rather than the trip.
DELIVERY_COLUMNS = ("record_id", "batch_no", "received_at")


def content_columns(df: DataFrame) -> list[str]:
    """Every column of ``df`` except the delivery columns, in table order."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS]


def content_with_nulls(df: DataFrame) -> Column:
    """The content of each row as one struct, with a flag for every null.

    Spark's hashes skip nulls, so without the flags a value would hash alike in either of two columns.
    """
    fields = [F.col(c) for c in content_columns(df)]
    nested = [F.col(f"{f.name}.{inner.name}") for f in df.schema.fields if f.name in content_columns(df)
              and isinstance(f.dataType, StructType) for inner in f.dataType.fields]
    return F.struct(*fields, *[c.isNull().alias(f"null_{i}") for i, c in enumerate([*fields, *nested])])


def same_content(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Null-safe equality over ``columns``, usable as an equi-join condition."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
