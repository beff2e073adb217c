"""Event-time parsing and calendar parts.

Times arrive as text in ``yyyy-MM-dd HH:mm:ss`` or with ``T`` between date
and time; anything else parses to null instead of failing the job. All
parts are read in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from epiflow.functions.text import strip_ws

# Accepted event-time layouts, tried in this order.
EVENT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

# English weekday names, Monday first (the order of weekday reports).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c, formats=EVENT_TIME_FORMATS, strip: bool = False) -> Column:
    """Text to timestamp; null when no layout matches the whole text."""
    text = strip_ws(c) if strip else _col(c)
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, as bigint."""
    return F.unix_seconds(_col(c)).cast("bigint")


def days_until(c, as_of) -> Column:
    """Days from the event's date to ``as_of`` (a date or ISO date text)."""
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.datediff(F.to_date(F.lit(as_of)), F.to_date(_col(c))).cast("int")


def calendar_columns(c) -> dict[str, Column]:
    """Calendar parts of a timestamp, null when it is null."""
    t = _col(c)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t).cast("int"),
        "day_of_week": F.dayofweek(t).cast("int"),
        "day_name": F.date_format(t, "EEEE"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "day_of_year": F.dayofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }
