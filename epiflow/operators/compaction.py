"""Removing copies from the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import parse_event_time

STORED_FIELDS = ("event_type", "event_ts", "location", "severity", "details")


def compact_events(stored: DataFrame) -> DataFrame:
    """Each stored event once, with its smallest ``store_id`` and its number of copies.

    Rows are copies if all five fields are equal as stored; null equals null.
    ``event_date`` is the UTC date of the time text, null if it cannot be read.
    Rows that carry ``n_copies`` from an earlier run count that often, so
    compacting a compacted store changes nothing.
    """
    copies = F.sum("n_copies") if "n_copies" in stored.columns else F.count(F.lit(1))
    return (stored.groupBy(*STORED_FIELDS).agg(F.min("store_id").alias("store_id"), copies.alias("n_copies"))
            .select("store_id", F.to_date(parse_event_time("event_ts", strip=True)).alias("event_date"), *STORED_FIELDS, "n_copies"))
