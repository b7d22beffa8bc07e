"""Time arithmetic on zoneless trip times, independent of the session time zone.

Trip times are New York wall-clock values stored as ``TIMESTAMP_NTZ``. Two
different notions of time come from them:

* Clock duration: dropoff minus pickup as plain clock values. A trip across
  the spring change keeps its clock difference, so daylight saving is ignored.
* Event time: the instant at which the pickup happened. Nonexistent spring
  times move one hour forward, and repeated autumn times take the earlier,
  daylight-time instant. Event time drives the tumbling windows, which are
  aligned to the Unix epoch in UTC.

Spark's ``date_format`` and ``timestampdiff`` on NTZ values can shift times
that fall in the spring gap when the session is in New York. This module
avoids both and works with interval arithmetic and casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the trip clocks.
DEFAULT_ZONE = "America/New_York"


def clock_seconds(ts: Column) -> Column:
    """Seconds from ``1970-01-01 00:00:00`` to a zoneless clock value."""
    return (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("bigint")


def clock_duration_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, as plain clock values."""
    return (end - start).cast("bigint")


def event_seconds(clock: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Unix seconds of the instant at which ``clock`` is read in ``zone``.

    ``convert_timezone`` resolves gaps forward and overlaps to the earlier offset,
    following the zone rules of any year.
    """
    return clock_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), clock))


def window_start(event_s: Column, size_s: int) -> Column:
    """Start, in Unix seconds, of the tumbling window of ``size_s`` holding ``event_s``."""
    return event_s - F.pmod(event_s, F.lit(size_s))


def clock_text(ts: Column) -> Column:
    """A whole-second NTZ value as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(ts.cast("string"), 1, 19)


def clock_day(ts: Column) -> Column:
    """The ``yyyy-MM-dd`` date of a clock value, with no zone conversion."""
    return ts.cast("date").cast("string")


def clock_hour(ts: Column) -> Column:
    """A clock value cut down to the start of its hour, still zoneless."""
    return F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
