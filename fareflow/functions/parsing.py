"""Column expressions that turn raw comma-separated trip lines into typed values.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage
codegen on the executors and no row ever passes through Python.

Rules:

* A line loses exactly one trailing carriage return, then splits at every comma.
  There is no quoting, and empty trailing fields are kept.
* An integer is an optional sign followed by ASCII digits and must fit in 64 bits.
  Padding, non-ASCII digits and decimals are rejected.
* A time is exactly ``yyyy-MM-dd HH:mm:ss`` and must be a real date and clock time.
  30 February, ``24:00:00`` and a 60th second are rejected. The value is a
  zoneless ``TIMESTAMP_NTZ``, so the session time zone cannot change it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted time layout, as a Java DateTimeFormatter pattern.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Anchored with \z, because Java's $ also matches before a final line terminator.
_INTEGER_RE = r"^[+-]?[0-9]+\z"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_one_cr(text: Column) -> Column:
    """Drop a single trailing carriage return, leaving any earlier one in place."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(text: Column, limit: int = -1) -> Column:
    """Split at every comma, keeping empty fields, including trailing ones.

    With a positive ``limit`` the last piece holds the rest of the line unsplit.
    """
    return F.split(text, ",", limit)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer if it is a sign and ASCII digits, else null."""
    return F.when(text.rlike(_INTEGER_RE), text.try_cast("bigint"))


def strict_time(text: Column) -> Column:
    """``text`` as a zoneless timestamp if it is an exact, real ``yyyy-MM-dd HH:mm:ss``.

    The shape test pins the layout. ``try_cast`` to ``TIMESTAMP_NTZ`` then rejects
    impossible dates and times with a null, without depending on ANSI mode or the
    session time zone.
    """
    return F.when(text.rlike(_TIME_RE), text.try_cast("timestamp_ntz"))
