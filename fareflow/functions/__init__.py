"""Reusable column expressions: line parsing, time arithmetic and trip identity."""

from fareflow.functions.content import DELIVERY_COLUMNS, content_columns, same_content
from fareflow.functions.parsing import TIME_FORMAT, field, split_fields, strict_long, strict_time, strip_one_cr
from fareflow.functions.timing import (
    DEFAULT_ZONE,
    clock_day,
    clock_duration_seconds,
    clock_hour,
    clock_seconds,
    clock_text,
    event_seconds,
    window_start,
)

__all__ = [
    "DEFAULT_ZONE",
    "DELIVERY_COLUMNS",
    "TIME_FORMAT",
    "clock_day",
    "clock_duration_seconds",
    "clock_hour",
    "clock_seconds",
    "clock_text",
    "content_columns",
    "event_seconds",
    "field",
    "same_content",
    "split_fields",
    "strict_long",
    "strict_time",
    "strip_one_cr",
    "window_start",
]
