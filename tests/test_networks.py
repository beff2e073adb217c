"""Networks fitted on counted events are those that MLlib fits on all events."""

import random

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from epiflow.ml.networks import fit_networks, loss_and_slope

LAYERS = [2, 3, 2]


def test_slope_is_that_of_the_loss():
    rng = np.random.default_rng(5)
    block = rng.normal(size=(6, 2)), np.array([0, 1, 1, 0, 1, 0]), np.array([1.0, 2.0, 1.0, 5.0, 1.0, 3.0])
    weights = rng.normal(size=17)
    got = loss_and_slope(block, weights, LAYERS)
    for i, bump in enumerate(np.eye(17) * 1e-5):
        rise = loss_and_slope(block, weights + bump, LAYERS)[1] - loss_and_slope(block, weights - bump, LAYERS)[1]
        assert abs(rise / 2e-5 - got[2 + i]) < 1e-5
    assert got[0] == 13


def test_counted_events_teach_the_same_as_all_events(spark):
    draw = random.Random(3)
    points = [(Vectors.dense(a, b), float(draw.random() < (0.9 if a == b else 0.2))) for a in (0, 1) for b in (0, 1) for _ in range(200)]
    events = spark.createDataFrame(points, ["features", "label"])
    counts = {}
    for point in points:
        counts[point] = counts.get(point, 0.0) + 1
    counted = spark.createDataFrame([(*point, n) for point, n in counts.items()], ["features", "label", "n"])
    ours = fit_networks(counted, LAYERS, [0, 100], seed=7)
    for steps, most in ((0, 1e-9), (100, 0.03)):
        theirs = MultilayerPerceptronClassifier(layers=LAYERS, seed=7, maxIter=steps).fit(events)
        chances = [[r.probability[1] for r in m.transform(counted).select("probability").collect()] for m in (ours[steps], theirs)]
        assert np.abs(np.subtract(*chances)).max() < most
