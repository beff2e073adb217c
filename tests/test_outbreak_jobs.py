"""Thresholds, episodes, forecasts and the compacted store on small built rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.operators.alerts import alert_thresholds
from epiflow.operators.compaction import compact_events
from epiflow.operators.forecast import forecast_weekly_anomalies
from epiflow.operators.outbreaks import outbreak_episodes
from epiflow.plans import maintenance
from epiflow.session import job_dir
from epiflow.sources import store as event_store

SCHEMA = "event_time timestamp, location string, is_anomaly int"
DAY = dt.timedelta(days=1)


def history(spark, counts, first=dt.datetime(2024, 1, 1)):
    """Anomalies per location and day number, and one event without anomaly on the first day."""
    rows = [(first + day * DAY + dt.timedelta(hours=hour % 24), place, 1)
            for place, days in counts.items() for day, n in days.items() for hour in range(n)]
    return spark.createDataFrame(rows + [(first, "Quiet ", 0), (None, "a", 1), (first, None, 1)], SCHEMA)


def test_thresholds_count_days_without_rows(spark):
    # 60 past days allow 3 alarms, and March has two days
    got = {r.location: r[1:] for r in alert_thresholds(history(spark, {
        "a": {0: 9, 1: 8, 2: 7, 3: 2, 4: 1, 61: 3}, "b": {0: 5, 59: 5, 60: 1}})).collect()}
    assert got == {"a": (2, 60, 3, 2, 1), "b": (0, 60, 2, 2, 1), "quiet": (0, 60, 0, 2, 0)}


def test_no_threshold_without_past_days(spark):
    assert [tuple(r) for r in alert_thresholds(history(spark, {}).where("location is not null")).collect()] == [
        ("quiet", None, 0, None, 1, None)]
    assert alert_thresholds(history(spark, {}).limit(0)).count() == 0


def test_episodes_end_after_more_than_a_day(spark):
    start = dt.datetime(2024, 1, 1, 23, 30)
    hours = [0, 24, 24, 49, 73 + 1 / 3600]
    rows = [(start + dt.timedelta(hours=h), "a", 1) for h in hours] + [(start, "b", 1), (start, "b", 0)]
    got = sorted(map(tuple, outbreak_episodes(spark.createDataFrame(rows, SCHEMA)).collect()))
    at = [start + dt.timedelta(hours=h) for h in hours]
    assert got == [("a", at[0], at[2], 3), ("a", at[3], at[3], 1), ("a", at[4], at[4], 1), ("b", start, start, 1)]


def test_forecasts_follow_a_change_and_use_the_past_only(spark):
    draw = np.random.default_rng(2)
    # location a has ten times the anomalies since day 150; b is steady
    counts = {"a": {d: int(draw.poisson(1 if d < 150 else 10)) for d in range(300)},
              "b": {d: int(draw.poisson(2)) for d in range(300)}}
    rows = history(spark, counts)
    last = dt.date(2024, 1, 1) + 299 * DAY
    got = forecast_weekly_anomalies(rows).toPandas()
    assert len(got) == 24 and got.forecast.min() >= 0
    assert sorted(got.week_start.unique()) == [last + (7 * w - 27) * DAY for w in range(8)]
    tested = got[got.actual.notna()]
    assert len(tested) == 12 and (tested[tested.location == "quiet"].actual == 0).all()
    mean = {p: sum(c.get(d, 0) for d in range(272)) / 272 * 7 for p, c in counts.items()}
    ours = ((tested.forecast - tested.actual) ** 2).sum()
    assert ours < 0.5 * ((tested.location.map(mean).fillna(0) - tested.actual) ** 2).sum()
    changed = forecast_weekly_anomalies(rows.withColumn("is_anomaly", F.when(
        F.to_date("event_time") > F.lit(last - 28 * DAY), 1 - F.col("is_anomaly")).otherwise(F.col("is_anomaly")))).toPandas()
    key = ["location", "week_start"]
    assert tested.set_index(key).forecast.sort_index().equals(
        changed[changed.actual.notna()].set_index(key).forecast.sort_index())


def test_forecasts_of_a_short_history(spark):
    got = forecast_weekly_anomalies(history(spark, {"a": {0: 3}})).toPandas()
    assert len(got) == 16 and got.forecast.notna().all() and got[got.location == "a"].actual.sum() == 3
    assert forecast_weekly_anomalies(history(spark, {}).limit(0)).count() == 0


def test_compacting_twice_changes_nothing(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "odd", "stored_events.parquet"))
    once = compact_events(stored)
    assert once.agg(F.sum("n_copies")).first()[0] == stored.count() > once.count()
    assert compact_events(once).exceptAll(once).count() == 0


def test_the_old_store_stays_until_the_new_one_is_complete(spark, sf_small, scratch, monkeypatch):
    source = os.path.join(scratch, "stored_events.parquet")
    rows = spark.read.parquet(os.path.join(sf_small, "stored_events.parquet"))
    rows.limit(100).write.parquet(source)
    before = maintenance.compact_event_store(spark, scratch)
    store = f"{job_dir(spark, 'compact_event_store', scratch)}/store"
    n, files = before.count(), before.inputFiles()
    assert maintenance.compact_event_store(spark, scratch).inputFiles() == files

    def stopped(*_):
        raise OSError("stopped before the new version was in place")
    rows.write.mode("append").parquet(source)
    with monkeypatch.context() as patch:
        patch.setattr(event_store, "move_path", stopped)
        with pytest.raises(OSError, match="stopped"):
            maintenance.compact_event_store(spark, scratch)
    assert event_store.read_current(spark, store).count() == before.count() == n
    assert maintenance.compact_event_store(spark, scratch).agg(F.sum("n_copies")).first()[0] == rows.count() + 100
    assert before.count() == n
