"""Column expressions shared by every job; all of them run JVM-side."""

from epiflow.functions.text import canonical, strip_ws, WHITESPACE
from epiflow.functions.timeparts import (
    EVENT_TIME_FORMATS, parse_event_time, epoch_seconds, days_until,
    calendar_columns, WEEKDAY_NAMES,
)

__all__ = [
    "canonical", "strip_ws", "WHITESPACE",
    "EVENT_TIME_FORMATS", "parse_event_time", "epoch_seconds", "days_until",
    "calendar_columns", "WEEKDAY_NAMES",
    
    
]
