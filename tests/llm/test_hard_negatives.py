"""Hard negatives: exact scores, and results equal to a plain search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiflow.llm import hard_negatives
from epiflow.llm.hard_negatives import exact_scores, mine_hard_negatives, moduli, residues


@pytest.mark.parametrize("dimensions,size", [(1, 5), (3, 10), (64, 150), (64, 2 ** 27), (5000, 1000), (300, 2 ** 26)])
def test_scores_are_exact(dimensions, size):
    draw = np.random.default_rng(dimensions)
    left, right = (draw.integers(-size, size + 1, (n, dimensions)) for n in (20, 30))
    right[0], right[1] = left[0], -left[0]
    largest = int(max((m.astype(object) ** 2).sum(axis=1).max() for m in (left, right)))
    primes = moduli(dimensions, largest)
    got = exact_scores(residues(left, primes), residues(right, primes), primes)
    assert (got == left.astype(object) @ right.astype(object).T).all()


def searched(rows, low, high):
    """The expected rows for ``(id, label, vector)``."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, lab) for i, lab, v in rows if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and low * -minus <= 100 * -s[0] <= high * -minus][:5]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("low,high", [(80, 100), (0, 150)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, low, high):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 1)  # several blocks of 256 rows
    draw = np.random.default_rng(3)
    # few different values, so that many scores tie, and one label with a third of the rows
    rows = [(i, "hot" if i % 3 == 0 else f"l{i % 4}", draw.integers(-2, 3, 6).tolist()) for i in range(600)]
    table = spark.createDataFrame([(i, lab, [x / 4 for x in v]) for i, lab, v in rows], "id long, label string, v array<double>")
    got = mine_hard_negatives(table, "id", "label", "v", F.col("id") % 5 == 0, scale=4, low=low, high=high)
    assert sorted(map(tuple, got.collect())) == searched(rows, low, high)


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [1.0, 0.9]), (3, 2, [2.0]), (4, None, [1.0, 1.0]),
            (6, 2, None), (7, 2, [1.0, None]), (8, 2, [float("nan"), 1.0]), (9, 2, [float("inf"), 1.0]), (10, 3, []),
            (11, 2, [1e30, 0.0]), (12, 2, [1e-300, 0.0]), (None, 2, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, v array<double>, rank string")
    got = mine_hard_negatives(table, "id", "label", "v", F.col("id") % 5 == 0, scale=10)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 3, 200, 200), (0, 1, 2, 2, 200, 190)]
    assert mine_hard_negatives(table.limit(0), "id", "label", "v", F.col("id") % 5 == 0).count() == 0
