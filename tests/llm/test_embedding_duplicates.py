"""Linked vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from nightledger.llm import embedding_duplicates
from nightledger.llm.embedding_duplicates import link_near_vectors

VECTORS = "vec_id long, embedding array<double>, key string, links int"


def all_pairs(rows):
    """vec_id to (n_links, component_id), by comparing every vector with every other."""
    ids = [i for i, _ in rows]
    good = [v is not None and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    scaled = [np.array(v) / np.abs(v).max() if g else np.zeros(8) for (_, v), g in zip(rows, good)]
    units = np.array([v / np.linalg.norm(v) if v.any() else v for v in scaled])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        lower = np.array([min([component[i], *component[linked[i]]]) for i in range(len(ids))])
        if (lower == component).all():
            return {i: (int(linked[k].sum()), int(component[k])) for k, i in enumerate(ids)}
        component = lower


@pytest.fixture(scope="module")
def rows():
    """Made up: strangers, chains of close vectors, a large group of near copies, exact copies and odd vectors."""
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(500, 8)))
    step = rng.normal(size=8)
    vectors += [vectors[0] + 0.12 * i * step for i in range(20)]
    vectors += [vectors[1] + rng.normal(size=8) * 0.15 for _ in range(300)]
    vectors += [vectors[2] * (1 + i % 2) for i in range(200)]
    out = [(int(i), v.tolist()) for i, v in zip(rng.permutation(5000), vectors)]
    return out + [(6000, None), (6001, []), (6002, [0.0] * 8), (6003, [None] * 8), (6004, [math.nan] * 8), (6005, [1.0, 2.0]),
                  (6006, [math.inf] + [0.0] * 7), (6007, [1e-300] * 8), (6008, [1e300] * 8)]


@pytest.mark.parametrize(("centre_rows", "graph_rows"), [(2048, 1 << 14), (100, 1 << 14), (200, 64)])
def test_equals_all_pairs(spark, rows, monkeypatch, centre_rows, graph_rows):
    monkeypatch.setattr(embedding_duplicates, "CENTRE_ROWS", centre_rows)
    monkeypatch.setattr(embedding_duplicates, "GRAPH_ROWS", graph_rows)
    found = link_near_vectors(spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], VECTORS).repartition(4)).collect()
    expected = all_pairs(rows)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    missed = sum(expected[r.vec_id][0] - r.n_links for r in found)
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert missed <= 0.02 * sum(n for n, _ in expected.values())
    if centre_rows == 2048:
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_empty_and_unusable(spark):
    assert link_near_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    none = link_near_vectors(spark.createDataFrame([(1, None, "", 0), (2, [0.0], "", 0)], VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in none) == [(1, 0, 1, True), (2, 0, 2, True)]
