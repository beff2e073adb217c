"""Scheduled-job steps: data-quality checks and the event-store backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions import SEVERITY_LEVELS, canonical, parse_event_time
from epiflow.operators.compaction import compact_events
from epiflow.operators.ingest import normalize_stored_events
from epiflow.operators.reports import count_by
from epiflow.plans.common import table
from epiflow.session import files_tag, job_dir, list_dir
from epiflow.sources.store import append_batch, read_current, replace_table

# Event types the routing and reports know by name.
KNOWN_TYPES = ("hospital_admission", "emergency_incident", "vaccination", "health_mention",
               "general_health_report", "pharmacy_sale")

BACKFILL_SCHEMA = ("source_event_id long, event_type string, event_ts string, location string, severity string, "
                   "details string, date date")


def _checks(df: DataFrame, name: str, rules: dict[str, Column]) -> DataFrame:
    """One aggregate pass: rows failing each rule, as ``(table, check, ...)``."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_if(rule).alias(f"r{i}") for i, rule in enumerate(rules.values())])
    cells = [F.struct(F.lit(name).alias("table"), F.lit(check).alias("check"),
                      F.col("n_rows"), F.col(f"r{i}").cast("bigint").alias("n_failed"))
             for i, check in enumerate(rules)]
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _duplicates(df: DataFrame, name: str, key: str) -> DataFrame:
    """Rows beyond the first for each key value (repeated deliveries)."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_failed")).select(
        F.lit(name).alias("table"), F.lit(f"repeated_{key}").alias("check"),
        F.col("n_rows").cast("bigint"), F.col("n_failed").cast("bigint"))


def event_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows failing each check on the history and the store.

    Checks: null or unparseable time, missing or unknown type, missing
    location, severity outside low/medium/high, label outside 0/1, and
    repeated ids. ``failed_share`` is ``n_failed / n_rows``; ``passed`` is
    true when no row fails.
    """
    h = table(spark, data_dir, "event_history")
    s = table(spark, data_dir, "stored_events")
    sev_ok = canonical("severity").isin(list(SEVERITY_LEVELS))
    type_ok = canonical("event_type").isin(list(KNOWN_TYPES))
    hist = _checks(h, "event_history", {
        "null_event_time": F.col("event_time").isNull(),
        "null_event_type": F.col("event_type").isNull(),
        "unknown_event_type": F.col("event_type").isNotNull() & ~type_ok,
        "null_location": F.col("location").isNull(),
        "bad_severity": ~F.coalesce(sev_ok, F.lit(False)),
        "null_label": F.col("is_anomaly").isNull(),
        "bad_label": F.col("is_anomaly").isNotNull() & ~F.col("is_anomaly").isin(0, 1),
        "padded_or_cased_text": F.coalesce(
            (F.col("event_type") != canonical("event_type"))
            | (F.col("severity") != canonical("severity")), F.lit(False)),
    })
    ts = parse_event_time("event_ts", strip=True)
    store = _checks(s, "stored_events", {
        "unparseable_event_ts": F.col("event_ts").isNotNull() & ts.isNull(),
        "null_event_ts": F.col("event_ts").isNull(),
        "null_event_type": F.col("event_type").isNull(),
        "unknown_event_type": F.col("event_type").isNotNull() & ~type_ok,
        "null_location": F.col("location").isNull(),
        "bad_severity": ~F.coalesce(sev_ok, F.lit(False)),
    })
    dup = _duplicates(h, "event_history", "event_id")
    out = hist.unionByName(store).unionByName(dup)
    return out.select("table", "check", "n_rows", "n_failed",
                      F.try_divide(F.col("n_failed").cast("double"), F.col("n_rows")).alias("failed_share"),
                      (F.col("n_failed") == 0).alias("passed"))


def backfill_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append history events of days the store missed, then report them.

    A day is missed when the history has events on it and the store has
    none. Those days' history events are shaped as store rows (time as
    text, as the store keeps it), appended to a store backfill folder, and
    the job returns per missed day and canonical type the number of events
    backfilled. Days that an earlier run has backfilled are not missed any
    more, so a second run adds and returns nothing.
    """
    h = table(spark, data_dir, "event_history").where(F.col("event_time").isNotNull())
    stored = normalize_stored_events(table(spark, data_dir, "stored_events"))
    days = stored.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("date"))
    store = f"{job_dir(spark, 'backfill_event_store', data_dir)}/store"
    earlier = [name for name in list_dir(spark, store) if name.startswith("batch_id=")]
    for name in earlier:
        days = days.union(spark.read.schema(BACKFILL_SCHEMA).parquet(f"{store}/{name}").select("date"))
    rows = h.withColumn("date", F.to_date("event_time")).join(days.distinct(), "date", "left_anti").select(
        F.col("event_id").alias("source_event_id"), "event_type",
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_ts"),
        "location", "severity", "details", "date")
    append_batch(rows, store, len(earlier))
    written = spark.read.schema(BACKFILL_SCHEMA).parquet(f"{store}/batch_id={len(earlier)}")
    return (count_by(written, {"date": F.col("date"), "event_type": canonical("event_type")})
            .withColumnRenamed("count", "n_backfilled"))


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event store by day with each event once, and return the new store.

    Readers of the compacted store keep the old version until the new one is
    complete. A run over an unchanged store writes nothing.
    """
    store = f"{job_dir(spark, 'compact_event_store', data_dir)}/store"
    compacted = compact_events(table(spark, data_dir, "stored_events"))
    # by day, but a day with very many events is spread over several files
    replace_table(compacted.hint("rebalance", "event_date"), store,
                  files_tag(spark, f"{data_dir.rstrip('/')}/stored_events.parquet"), ["event_date"])
    return read_current(spark, store).select(compacted.columns)


COMPACT_EVENT_STORE_SQL = """
WITH t AS (SELECT *, trim(event_ts, ' ' || chr(9) || chr(13) || chr(10)) AS ts FROM stored_events)
SELECT min(store_id) AS store_id,
       CAST(coalesce(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS event_date,
       event_type, event_ts, location, severity, details, count(*) AS n_copies
FROM t GROUP BY ts, event_type, event_ts, location, severity, details
"""
