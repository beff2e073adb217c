"""Embedding links and neighbours against brute force."""

import numpy as np
import pytest

from epiflow.llm import embedding_dedup
from epiflow.llm.embedding_dedup import link_near_duplicates
from epiflow.llm.nearest_neighbours import encode, estimate, nearest
from tests.llm.test_near_duplicates import groups_of


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with near copies at cosines around 0.9, and rows that no cosine exists for."""
    draw = np.random.default_rng(3)
    base = draw.standard_normal((900, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = draw.standard_normal((900, 32))
    noise -= (noise * base).sum(axis=1, keepdims=True) * base
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = draw.uniform(0.86, 0.99, (900, 1))
    near = cosine * base + np.sqrt(1 - cosine ** 2) * noise
    rows = dict(enumerate(np.concatenate([base, near, base[:20]]).tolist()))
    odd = {5000: None, 5001: [], 5002: [0.0] * 32, 5003: [float("nan")] * 32, 5004: [None] * 32,
           5005: [float("inf")] * 32, 5006: [1.0] * 7}
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in (rows | odd).items()],
                                  "vec_id long, embedding array<double>, kept string, rank int").persist()
    return frame, rows, odd


def test_links_match_brute_force(vectors):
    frame, rows, odd = vectors
    unit = np.array(list(rows.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in link_near_duplicates(frame, "vec_id", "embedding").collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in odd)
    assert [got[i].n_links for i in rows] == linked.sum(axis=1).tolist()
    assert {i: got[i].component_id for i in rows} == groups_of(rows, zip(*np.nonzero(linked)))


def test_tiny_vectors_are_linked_by_direction(spark):
    rows = [(0, [1e-200, 2e-200]), (1, [2e-200, 4e-200]), (2, [1.0, 2.0]), (3, [2.0, -1.0]), (4, [5e-324, 0.0])]
    got = link_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (0, 4)}


@pytest.mark.parametrize("block", [400, 8192])
def test_large_group_of_near_copies_keeps_all_links(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(8)
    centre = draw.standard_normal(32)
    group = centre / np.linalg.norm(centre) + 0.28 * draw.standard_normal((3000, 32)) / np.sqrt(32)
    unit = np.concatenate([group, draw.standard_normal((1000, 32))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in link_near_duplicates(frame, "vec_id", "embedding").collect()}
    assert [got[i].n_links for i in range(len(unit))] == linked.sum(axis=1).tolist()
    want = groups_of(range(len(unit)), zip(*np.nonzero(linked)))
    assert all(got[i].component_id == want[i] for i in range(len(unit)))


def test_error_bound_holds_for_nearly_all_estimates():
    draw = np.random.default_rng(5)
    unit = draw.standard_normal((2000, 48))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, scale = encode(unit)
    got, error = estimate(codes, scale, unit[:50])
    assert (np.abs(got - unit[:50] @ unit.T) <= error).mean() > 0.99


def test_neighbours_match_brute_force(spark, vectors):
    frame, rows, odd = vectors
    got = nearest(frame, "vec_id", "embedding", frame["vec_id"] % 20 == 0, 5).collect()
    unit = np.array(list(rows.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = set()
    for query in range(0, len(unit), 20):
        score = (unit * unit[query]).sum(axis=1)
        score[query] = -2
        want |= {(query, rank + 1, int(i)) for rank, i in enumerate(np.lexsort((np.arange(len(unit)), -score))[:5])}
    found = {(r.query_id, r.rank, r.vec_id) for r in got}
    assert len(got) == len(want) and len(found & want) >= 0.95 * len(want)
    few = nearest(frame.where("vec_id < 3"), "vec_id", "embedding", frame["vec_id"] == 0, 5)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]


def test_empty_tables(vectors):
    frame = vectors[0].limit(0)
    assert link_near_duplicates(frame, "vec_id", "embedding").count() == 0
    assert nearest(frame, "vec_id", "embedding", frame["vec_id"] == 0, 5).count() == 0
