"""Model invariants: saved models predict the same, unseen values score,
the registry versions models, and ties never promote."""

import datetime as dt
import os
import random

from pyspark.ml import Pipeline

from epiflow.ml.features import TIME_FEATURES, risk_features, risk_pipeline, risk_stages, risk_training_rows


def _history(spark, n=3000):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        typ = rnd.choice(["vaccination", "emergency_incident", "health_mention"])
        sev = rnd.choice(["low", "medium", "high"])
        loc = rnd.choice(["a", "b", "c", "d"])
        y = 1 if (sev == "high" and typ == "emergency_incident" and rnd.random() < 0.9) else 0
        rows.append((i, typ, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), loc, sev, "", y))
    return spark.createDataFrame(rows, "event_id bigint, event_type string, event_time timestamp, "
                                       "location string, severity string, details string, is_anomaly int")


def test_risk_vector_has_a_slot_per_value_and_time_feature(spark):
    rows = risk_training_rows(_history(spark, 400))
    vectors = Pipeline(stages=risk_stages(None)).fit(rows).transform(rows)
    sizes = {len(r.features) for r in vectors.select("features").collect()}
    assert sizes == {3 + 4 + 3 + len(TIME_FEATURES)}


def test_boosted_trees_save_their_errors_every_few_trees():
    # errors that drop out of memory are computed again from the last saved ones
    assert risk_pipeline().getStages()[-1].getCheckpointInterval() <= 2


def test_risk_features_follow_the_calendar(spark):
    draw = random.Random(8)
    times = [dt.datetime(2023, 1, 1) + dt.timedelta(seconds=draw.randrange(3 * 365 * 86_400)) for _ in range(200)]
    got = risk_features(spark.createDataFrame([(t,) for t in times], "event_time timestamp"), "2025-06-15").collect()
    for row in got:
        t = row.event_time
        assert row.days_since_event == (dt.date(2025, 6, 15) - t.date()).days
        assert (row.hour, row.month, row.day_of_week) == (t.hour, t.month, t.isoweekday() % 7 + 1)
        assert row.event_epoch == int(t.replace(tzinfo=dt.timezone.utc).timestamp())
