import os

from pyspark.sql import functions as F

from epiflow.operators.ingest import normalize_stored_events
from epiflow.plans import maintenance


def test_backfilled_days_are_missing_from_the_store(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = maintenance.backfill_event_store(spark, d)
    days = {r["date"] for r in out.select("date").distinct().collect()}
    stored = normalize_stored_events(spark.read.parquet(os.path.join(d, "stored_events.parquet")))
    stored_days = {r["d"] for r in stored.select(F.to_date("event_time").alias("d")).distinct().collect()}
    assert days and not (days & stored_days)
    hist = spark.read.parquet(os.path.join(d, "event_history.parquet")).where("event_time is not null")
    want = hist.where(F.to_date("event_time").isin(list(days))).count()
    assert out.agg(F.sum("n_backfilled")).collect()[0][0] == want


def test_quality_checks_count_failures(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = {(r["table"], r["check"]): r for r in maintenance.event_quality_checks(spark, d).collect()}
    hist = spark.read.parquet(os.path.join(d, "event_history.parquet"))
    assert out[("event_history", "null_event_time")]["n_failed"] == hist.where("event_time is null").count()
    assert out[("event_history", "repeated_event_id")]["n_failed"] == hist.count() - hist.select("event_id").distinct().count()
    assert all(r["n_rows"] > 0 for r in out.values())
