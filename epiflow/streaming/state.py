"""Streaming jobs that remember what they have seen.

Their state lives in the stream's checkpoint, so a restarted job goes on where
it stopped, and results do not depend on how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epiflow.functions import canonical
from epiflow.operators.ingest import decode_messages, event_columns
from epiflow.streaming.common import append_to_folder

EVENT_SCHEMA = "msg_id long, event_type string, event_time timestamp, location string, severity string, details string"
ALERT_SCHEMA = "date date, location string, threshold long, alerted_at timestamp"


def _first_deliveries(seconds: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Pass on the records of a bucket whose value did not arrive in the last ``seconds``."""
    memory = pd.Timedelta(seconds=seconds).value // 1000

    def each(_bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = dict(zip(*state.get)) if state.exists else {}
        records = pd.concat(list(batches)).sort_values(["arrived", "msg_id"])
        fresh = []
        for value, arrived in zip(records["digest"], records["arrived"]):
            fresh.append(arrived - seen.get(value, arrived - memory - 1) > memory)
            seen[value] = max(arrived, seen.get(value, arrived))
        oldest = max(seen.values()) - memory
        kept = {value: arrived for value, arrived in seen.items() if arrived >= oldest}
        state.update((list(kept), list(kept.values())))
        yield records.loc[fresh, ["msg_id", "event_type", "event_time", "location", "severity", "details"]]
    return each


def load_deduplicated_events(records: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None,
                             seconds: int = 600, buckets: int = 256):
    """Store every decodable record as a typed event, without redelivered copies.

    A record is a copy if the same value text arrived at most ``seconds``
    earlier by broker time, whether or not that one was a copy itself; a value
    that comes back later is a new event. Records are expected in the order of
    their broker time; one that comes in behind a later record with the same
    value counts as its copy.

    Values are dealt by a digest into ``buckets``. A bucket's state holds the
    digests that arrived in the last ``seconds`` before its newest record, so it
    does not grow with the stream, and no late record is lost. One task sees all
    records of a bucket in a micro-batch, which the source's rate limit bounds.
    Raise ``buckets`` with the rate of the stream; a running stream keeps the
    number that it started with.
    """
    decoded = decode_messages(records).where("is_object")
    rows = decoded.select(
        *event_columns(decoded), F.unix_micros("broker_time").alias("arrived"), F.sha2("value", 256).alias("digest"),
        F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket"))
    fresh = rows.groupBy("bucket").applyInPandasWithState(
        _first_deliveries(seconds), EVENT_SCHEMA, "digests array<string>, arrived array<long>", "append", GroupStateTimeout.NoTimeout)
    return append_to_folder(fresh, store_path, checkpoint, trigger)


def _crossing(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Raise an alert at the row with which the flagged rows of a day and location exceed the threshold."""
    counted, alerted = state.get if state.exists else (0, False)
    rows = pd.concat(list(batches)).sort_values("scored_at")
    threshold = int(rows["threshold"].iloc[0])
    due = max(threshold - counted, 0)
    if not alerted and due < len(rows):
        alerted = True
        yield pd.DataFrame({"date": [key[0]], "location": [key[1]], "threshold": [threshold], "alerted_at": [rows["scored_at"].iloc[due]]})
    state.update((counted + len(rows), alerted))


def raise_outbreak_alerts(predictions: DataFrame, thresholds: DataFrame, alerts_path: str, checkpoint: str,
                          trigger: dict | None = None):
    """Raise one alert per day and location whose flagged anomalies exceed the location's threshold.

    ``predictions`` is a stream of scored events ``(event_time, location,
    is_anomaly, scored_at)``, expected in the order of ``scored_at``;
    ``thresholds`` holds ``(location, threshold)`` by canonical location, and a
    location without one has threshold 0. ``alerted_at`` is the ``scored_at`` of
    the row that passed the threshold. Late rows count, and no later row takes
    an alert back. The state is one count per day and location.
    """
    flagged = predictions.where((F.col("is_anomaly") == 1) & F.col("event_time").isNotNull() & F.col("location").isNotNull()).select(
        F.to_date("event_time").alias("date"), canonical("location").alias("location"), "scored_at")
    limits = thresholds.select("location", "threshold")
    due = flagged.join(limits, "location", "left").withColumn("threshold", F.coalesce("threshold", F.lit(0)))
    alerts = due.groupBy("date", "location").applyInPandasWithState(
        _crossing, ALERT_SCHEMA, "counted long, alerted boolean", "append", GroupStateTimeout.NoTimeout)
    return append_to_folder(alerts, alerts_path, checkpoint, trigger)
