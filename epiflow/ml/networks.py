"""Feed-forward networks fitted on counted events.

MLlib's network takes no weights, so it has to read every event in each step.
Here equal events are one row with their number, and only the steps of the
weights are taken on the driver; the result is an MLlib model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

# Rows whose feature vectors are held as one dense matrix.
BLOCK_ROWS = 1024
# Steps remembered for the curvature, and losses for the end of the search.
CURVATURE_STEPS, LAST_LOSSES = 10, 20
TOLERANCE = 1e-6


def _blocks(rows: Iterable) -> Iterator[tuple]:
    """Matrices of features, labels and numbers of events, of at most ``BLOCK_ROWS`` rows each."""
    held = []
    for row in rows:
        held.append((row.features.toArray(), int(row.label), row.n))
        if len(held) == BLOCK_ROWS:
            yield tuple(map(np.array, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.array, zip(*held)))


def loss_and_slope(block: tuple, weights: np.ndarray, layers: list[int]) -> np.ndarray:
    """Number of events, their summed cross entropy and its slope: sigmoid layers with a softmax on top."""
    values, labels, n = block
    inputs, parts, at = [values], [], 0
    for i, (width, out) in enumerate(zip(layers, layers[1:])):
        parts.append(weights[at:at + width * out].reshape(width, out))
        at += width * out
        raw = inputs[-1] @ parts[-1] + weights[at:at + out]
        at += out
        inputs.append(raw if i == len(layers) - 2 else 1 / (1 + np.exp(-np.clip(raw, -500, 500))))
    raw = inputs.pop()
    raw = raw - raw.max(axis=1, keepdims=True)
    logs = raw - np.log(np.exp(raw).sum(axis=1, keepdims=True))
    picked = np.arange(len(labels)), labels
    error = np.exp(logs)
    error[picked] -= 1
    error *= n[:, None]
    slopes = []
    for part, given in zip(reversed(parts), reversed(inputs)):
        slopes[:0] = [(given.T @ error).ravel(), error.sum(axis=0)]
        error = (error @ part.T) * given * (1 - given)
    return np.concatenate([[n.sum(), -(n * logs[picked]).sum()], *slopes])


def _downhill(slope: np.ndarray, steps: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction from the last changes of the weights and of the slope."""
    way, kept = -slope, []
    for moved, bent in reversed(steps):
        share = (moved @ way) / (moved @ bent)
        way = way - share * bent
        kept.append(share)
    if steps:
        moved, bent = steps[-1]
        way = way * (moved @ bent) / (bent @ bent)
    for (moved, bent), share in zip(steps, reversed(kept)):
        way = way + moved * (share - (bent @ way) / (moved @ bent))
    return way


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, limits: Iterable[int]) -> dict[int, np.ndarray]:
    """The weights that L-BFGS reaches within each number of steps in ``limits``."""
    at, (value, slope) = start, loss(start)
    first, steps, values = value, deque(maxlen=CURVATURE_STEPS), deque([value], maxlen=LAST_LOSSES)
    found = {limit: start for limit in limits}
    for step in range(1, max(found) + 1):
        if np.linalg.norm(slope) <= max(TOLERANCE * value, 1e-8):
            break
        way = _downhill(slope, steps)
        size = 1.0 if steps else 1 / np.linalg.norm(slope)
        new_value, new_slope = loss(at + size * way)
        while not new_value <= value + 1e-4 * size * (slope @ way) and size > 1e-10:
            size /= 2
            new_value, new_slope = loss(at + size * way)
        if not new_value < value:
            break
        if (size * way) @ (new_slope - slope) > 0:
            steps.append((size * way, new_slope - slope))
        at, value, slope = at + size * way, new_value, new_slope
        found.update({limit: at for limit in found if limit >= step})
        values.append(value)
        if max(values) - value <= TOLERANCE * first:
            break
    return found


def fit_networks(events: DataFrame, layers: list[int], limits: Iterable[int], seed: int) -> dict[int, MultilayerPerceptronClassificationModel]:
    """The network after each number of steps in ``limits``, from one search.

    ``events`` has ``features``, ``label`` and the number ``n`` of equal
    events. The first weights are those that MLlib draws for the seed.
    """
    one = events.sparkSession.createDataFrame([(Vectors.sparse(layers[0], {}), 0.0), (Vectors.sparse(layers[0], {}), 1.0)], ["features", "label"])
    still = MultilayerPerceptronClassifier(layers=layers, seed=seed, maxIter=0, labelCol="label")
    blocks = events.select("features", "label", "n").rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total = blocks.map(lambda block: loss_and_slope(block, weights, layers)).treeReduce(np.add)
        return total[1] / total[0], total[2:] / total[0]

    found = minimise(loss, still.fit(one).weights.toArray(), limits)
    blocks.unpersist()
    return {limit: still.copy().setInitialWeights(Vectors.dense(weights)).fit(one) for limit, weights in found.items()}
