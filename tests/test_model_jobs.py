"""Jobs without reference SQL, checked against brute force or their laws."""

import math
import os

import numpy as np
from pyspark.sql import functions as F
from epiflow.plans import evaluation, reports, streams


def test_approx_threshold_is_a_score_near_the_target_rank(spark, sf_small):
    out = evaluation.approx_percentile_flags(spark, sf_small).collect()
    by_version = {}
    for r in out:
        by_version.setdefault(r["model_version"], []).append(r)
    for rows in by_version.values():
        scores = sorted(r["score"] for r in rows)
        t = {r["threshold"] for r in rows}
        assert len(t) == 1
        t = t.pop()
        n = len(scores)
        positions = [i + 1 for i, s in enumerate(scores) if s == t]
        assert positions and any(abs(p - 0.95 * n) <= 0.01 * n + 1 for p in positions)
        assert all(r["flagged"] == (r["score"] > t) for r in rows)


def test_approx_unique_locations_within_bound(spark, sf_small):
    exact = {r["window_start"]: r["n_locations"]
             for r in streams.hourly_unique_locations(spark, sf_small).collect()}
    approx = {r["window_start"]: r["n_locations_approx"]
              for r in streams.approx_hourly_unique_locations(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - e) <= max(1, 0.1 * e) for k, e in exact.items())


def test_label_correlation_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r["feature"]: r["corr"] for r in reports.label_correlation(spark, d).collect()}
    pdf = (spark.read.parquet(os.path.join(d, "event_history.parquet"))
           .where("is_anomaly is not null and event_time is not null").toPandas())
    y = pdf["is_anomaly"].astype(float).to_numpy()
    loc = pdf["location"].str.strip(" \t\r\n").str.lower()
    for v in loc.dropna().unique():
        x = (loc == v).astype(float).to_numpy()
        want = np.corrcoef(x, y)[0, 1] if x.std() > 0 else None
        g = got[f"loc_{v}"]
        assert (want is None and g is None) or abs(g - want) < 1e-9
    assert got["is_anomaly"] == 1.0
    hours = pdf["event_time"].dt.hour.astype(float).to_numpy()
    assert abs(got["hour"] - np.corrcoef(hours, y)[0, 1]) < 1e-9


def test_anomaly_stream_predictions_depend_only_on_categories(spark, sf_small):
    out = streams.score_anomaly_stream(spark, sf_small)
    msgs = spark.read.parquet(os.path.join(sf_small, "event_messages.parquet"))
    objects = msgs.where(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT")).count()
    assert out.count() == objects
    per = out.groupBy("event_type", "location", "severity").agg(
        F.countDistinct("is_anomaly").alias("k"), F.count(F.lit(1)).alias("n"))
    assert per.where("k > 1").count() == 0
    assert out.where("is_anomaly is null").count() == 0
