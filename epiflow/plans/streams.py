"""Streaming jobs over the raw topic records.

Offline, the record table is replayed as a file stream and each job runs
with an available-now trigger: it processes every record, commits its
checkpoint and stops; the returned DataFrame reads what it wrote. The
same functions in :mod:`epiflow.streaming` run continuously when given a
processing-time trigger and a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.ml.registry import ModelRegistry
from epiflow.plans.common import canon_sql, table
from epiflow.session import job_dir, use_utc
from epiflow.sources.predictions import read_predictions
from epiflow.sources.store import read_event_store
from epiflow.sources.topics import read_topic_stream
from epiflow.streaming import sketches
from epiflow.streaming import (
    hourly_type_counts, hourly_unique_locations as hourly_unique, ingest_routed_events as ingest,
    latest_snapshot, live_running_counts as running, load_deduplicated_events, load_event_store,
    run_until_done, score_anomaly_stream as score_anomalies,
    score_with_latest_model as score_latest, windowed_risk_counts as windowed,
)

C = canon_sql


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic as a stream: the record table, one file or a folder of them, replayed."""
    use_utc(spark)
    # as a pattern, since a plain path of a stream has to be a folder
    return read_topic_stream(spark, f"{data_dir.rstrip('/')}/event_messages.parque[t]")


def run_ingest(spark: SparkSession, data_dir: str) -> dict:
    """Run the routing consumer over all records; returns its output folders."""
    base = job_dir(spark, "ingest_routed_events", data_dir, fresh=True)
    paths = {k: f"{base}/{k}" for k in ("topics", "store", "quarantine", "checkpoint")}
    run_until_done(ingest(topic_records(spark, data_dir), paths["topics"], paths["store"],
                          paths["quarantine"], paths["checkpoint"]))
    return paths


def ingest_routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing consumer over the records; return the stored accepted events with their topics."""
    paths = run_ingest(spark, data_dir)
    return read_event_store(spark, paths["store"]).select(
        "msg_id", "topic", "event_type", "event_time", "location", "severity", "details")


def load_event_store_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every decodable record as a typed row; return the store."""
    base = job_dir(spark, "load_event_store_typed", data_dir, fresh=True)
    run_until_done(load_event_store(topic_records(spark, data_dir), f"{base}/store",
                                    f"{base}/checkpoint"))
    return read_event_store(spark, f"{base}/store").select(
        "msg_id", "event_type", "event_time", "location", "severity", "details")


def deduplicated_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every decodable record once, leaving out copies redelivered within ten minutes; return the store."""
    base = job_dir(spark, "deduplicated_event_stream", data_dir, fresh=True)
    run_until_done(load_deduplicated_events(topic_records(spark, data_dir), f"{base}/store", f"{base}/checkpoint"))
    return read_event_store(spark, f"{base}/store").select(
        "msg_id", "event_type", "event_time", "location", "severity", "details")


def _snapshot_job(spark, data_dir, name, start_fn, **kw) -> DataFrame:
    base = job_dir(spark, name, data_dir, fresh=True)
    run_until_done(start_fn(topic_records(spark, data_dir), f"{base}/out",
                            f"{base}/checkpoint", **kw))
    snap = latest_snapshot(spark, f"{base}/out")
    return snap


def live_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts over the stream for ten key sets; return the final snapshot."""
    return _snapshot_job(spark, data_dir, "live_running_counts", running).select(
        "key_set", "key1", "key2", "count")


def hourly_type_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour tumbling counts per canonical type over the stream (no watermark)."""
    return _snapshot_job(spark, data_dir, "hourly_type_stream_counts", hourly_type_counts).select(
        "window_start", "window_end", "event_type", "count")


def hourly_unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct canonical locations per hour of the stream."""
    return _snapshot_job(spark, data_dir, "hourly_unique_locations", hourly_unique).select(
        "window_start", "window_end", "n_locations")


def approx_hourly_unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct locations per hour, from a fixed-size sketch."""
    return _snapshot_job(spark, data_dir, "approx_hourly_unique_locations", hourly_unique,
                         approximate=True).select(
        "window_start", "window_end", "n_locations_approx")


def distinct_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct locations per hour, day and month, from summaries stored for each hour of the stream."""
    base = job_dir(spark, "distinct_location_rollup", data_dir, fresh=True)
    run_until_done(sketches.store_location_sketches(topic_records(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return sketches.distinct_locations(spark.read.parquet(f"{base}/out"))


def frequent_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with about 2% of the stream's records or more, from a summary of fixed size."""
    return sketches.frequent_locations(_snapshot_job(
        spark, data_dir, "frequent_locations_stream", sketches.count_frequent_locations), share=0.02)


def windowed_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows sliding by 30 s per type, location and severity, with a one-minute watermark."""
    base = job_dir(spark, "windowed_risk_counts", data_dir, fresh=True)
    run_until_done(windowed(topic_records(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(
        "window_start", "window_end", "event_type", "location", "severity", "count")


def score_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly forest on the history, save it, then score the stream."""
    from epiflow.ml.training import train_anomaly_forest
    from pyspark.ml import PipelineModel

    base = job_dir(spark, "score_anomaly_stream", data_dir, fresh=True)
    history = table(spark, data_dir, "event_history")
    train_anomaly_forest(history, model_path=f"{base}/model")
    model = PipelineModel.load(f"{base}/model")
    run_until_done(score_anomalies(topic_records(spark, data_dir), model, f"{base}/out",
                                   f"{base}/checkpoint"))
    return read_predictions(spark, f"{base}/out").select(
        "msg_id", "event_type", "event_time", "location", "severity", "details", "is_anomaly")


def risk_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """The risk-model registry of the history in ``data_dir`` (one per
    feature layout, so a model is never scored with other input columns)."""
    from epiflow.ml.features import FEATURE_LAYOUT

    return ModelRegistry(spark, job_dir(spark, f"risk_registry/{FEATURE_LAYOUT}", data_dir))


def ensure_risk_model(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """The registry, with one fit of the risk model published if it was empty."""
    from epiflow.ml.training import publish_risk_model

    reg = risk_registry(spark, data_dir)
    if reg.latest_version() is None:
        publish_risk_model(table(spark, data_dir, "event_history"), reg)
    return reg


def score_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each micro-batch with the latest published risk model (publishing one first if none)."""
    reg = ensure_risk_model(spark, data_dir)
    base = job_dir(spark, "score_with_latest_model", data_dir, fresh=True)
    run_until_done(score_latest(topic_records(spark, data_dir), reg, f"{base}/out",
                                f"{base}/checkpoint"))
    return read_predictions(spark, f"{base}/out").select(
        "msg_id", "event_type", "event_epoch", "location", "severity", "details",
        "model_version", "is_anomaly")


# DuckDB spelling of the record decoding: PascalCase key if present, else
# snake_case; string values only; time in either accepted layout.
def _field_sql(pascal: str, snake: str) -> str:
    pick = (f"CASE WHEN json_type(value, '$.{pascal}') IS NOT NULL THEN '$.{pascal}' "
            f"ELSE '$.{snake}' END")
    return (f"CASE WHEN json_type(value, {pick}) = 'VARCHAR' "
            f"THEN json_extract_string(value, {pick}) END")


_DECODED_SQL = f"""
WITH d AS (
  SELECT msg_id, value,
         {_field_sql('EventType', 'event_type')} AS event_type,
         {_field_sql('Timestamp', 'timestamp')} AS ts,
         {_field_sql('Location', 'location')} AS location,
         {_field_sql('Severity', 'severity')} AS severity,
         {_field_sql('Details', 'details')} AS details
  FROM event_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
e AS (SELECT *, coalesce(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S')) AS event_time
      FROM d)
"""
LOAD_EVENT_STORE_TYPED_SQL = _DECODED_SQL + """
SELECT msg_id, event_type, event_time, location, severity, details FROM e
"""
DEDUPLICATED_EVENT_STREAM_SQL = _DECODED_SQL + """
, c AS (SELECT msg_id, broker_time - lag(broker_time) OVER (PARTITION BY value ORDER BY broker_time, msg_id) AS since
        FROM event_messages)
SELECT msg_id, event_type, event_time, location, severity, details
FROM e JOIN c USING (msg_id) WHERE since IS NULL OR since > INTERVAL 10 MINUTE
"""
LIVE_RUNNING_COUNTS_SQL = _DECODED_SQL + f"""
, k AS (
  SELECT 'event_type' AS key_set, {C('event_type')} AS key1, NULL AS key2 FROM e
  UNION ALL SELECT 'location', {C('location')}, NULL FROM e
  UNION ALL SELECT 'severity', {C('severity')}, NULL FROM e
  UNION ALL SELECT 'event_type+severity', {C('event_type')}, {C('severity')} FROM e
  UNION ALL SELECT 'event_type+location', {C('event_type')}, {C('location')} FROM e
  UNION ALL SELECT 'location+severity', {C('location')}, {C('severity')} FROM e
  UNION ALL SELECT 'hour', CAST(hour(event_time) AS VARCHAR), NULL FROM e
  UNION ALL SELECT 'day_of_week', CAST(dayofweek(event_time) + 1 AS VARCHAR), NULL FROM e
  UNION ALL SELECT 'month', CAST(month(event_time) AS VARCHAR), NULL FROM e
  UNION ALL SELECT 'year', CAST(year(event_time) AS VARCHAR), NULL FROM e)
SELECT key_set, key1, key2, count(*) AS count FROM k GROUP BY 1, 2, 3
"""
HOURLY_TYPE_STREAM_COUNTS_SQL = _DECODED_SQL + f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       {C('event_type')} AS event_type, count(*) AS count
FROM e WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""
HOURLY_UNIQUE_LOCATIONS_SQL = _DECODED_SQL + f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT {C('location')}) AS n_locations
FROM e WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

# Routing in DuckDB: accepted records (an object whose type and severity
# fields are absent or strings) and the one topic each is sent to.
def _json_type_sql(pascal: str, snake: str) -> str:
    v = "CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '{}' END"
    pick = (f"CASE WHEN json_type({v}, '$.{pascal}') IS NOT NULL THEN '$.{pascal}' "
            f"ELSE '$.{snake}' END")
    return f"json_type({v}, {pick})"


INGEST_ROUTED_EVENTS_SQL = _DECODED_SQL + f"""
, a AS (
  SELECT e.*, lower(coalesce(event_type, 'other')) AS t, lower(coalesce(severity, 'low')) AS s
  FROM e
  WHERE coalesce({_json_type_sql('EventType', 'event_type')}, 'VARCHAR') = 'VARCHAR'
    AND coalesce({_json_type_sql('Severity', 'severity')}, 'VARCHAR') = 'VARCHAR')
SELECT msg_id,
       CASE WHEN t IN ('hospital_admission', 'emergency_incident', 'vaccination', 'low', 'medium', 'high') THEN t
            WHEN t = 'other' THEN 'general_events'
            WHEN s IN ('low', 'medium', 'high') THEN s ELSE 'general_events' END AS topic,
       event_type, event_time, location, severity, details
FROM a
"""

# Sliding windows replayed in one micro-batch: every group whose window
# ends at least the watermark delay before the latest event time, with all
# of its rows.
WINDOWED_RISK_COUNTS_SQL = _DECODED_SQL + """
, t AS (SELECT * FROM e WHERE event_time IS NOT NULL),
  w AS (SELECT to_timestamp(floor(epoch(event_time) / 30) * 30) AS s1, * FROM t),
  x AS (SELECT s1 AS window_start, event_type, location, severity FROM w
        UNION ALL SELECT s1 - INTERVAL 30 SECOND, event_type, location, severity FROM w)
SELECT timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_start) + INTERVAL 60 SECOND AS window_end,
       event_type, location, severity, count(*) AS count
FROM x GROUP BY 1, 2, 3, 4, 5
HAVING timezone('UTC', window_start) + INTERVAL 60 SECOND
       <= (SELECT max(event_time) FROM t) - INTERVAL 60 SECOND
"""
