"""Whitened embeddings against a dense eigenvalue decomposition, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened string"


def whitened(spark, vectors, components=5):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", None) for i, v in enumerate(vectors)]
    whole = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    model = whitening.fit(whole, components)
    return {r.vec_id: r for r in whitening.whiten(whole, model).collect()}, model


@pytest.fixture(scope="module")
def vectors() -> list:
    made = np.random.default_rng(3).normal(size=(400, 40)) * np.linspace(3, 0.5, 40) + 7
    # Repeated vectors, and unusable ones: null, empty, with a null, infinite or missing number, and of another length.
    return [*made, made[0], made[0], None, [], [None, *made[1][1:]], [math.inf, *made[1][1:]], [math.nan, *made[1][1:]], [1.0, 2.0]]


def test_components_equal_those_of_the_whole_covariance(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "SPARE", 4)
    got, model = whitened(spark, vectors)
    x = np.floor(np.array(vectors[:402], np.float32).astype(float) * 64)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    found = np.array([got[i].whitened for i in range(402)])
    assert len(got) == 402
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, rtol=0, atol=1e-8)
    assert np.allclose(model.explained, values[:-6:-1] / values.sum(), rtol=1e-10)
    assert np.allclose(found.T @ found / len(x), np.eye(5), atol=1e-9) and model.identity_error < 1e-9
    whole, sums = x.astype(int).tolist(), x.sum(axis=0).astype(int).tolist()
    assert all(int(got[i].deviation) == sum((len(x) * a - s) ** 2 for a, s in zip(whole[i], sums)) for i in (0, 5, 401))


def test_vectors_in_a_plane_have_two_components(spark):
    plane = np.random.default_rng(5).integers(-9, 9, (50, 2)) @ np.array([[1, 2, 0, 4, 5, 6, 7, 8], [2, 0, 1, 1, 0, 3, 1, 1]])
    got, model = whitened(spark, list(plane))
    assert len(got[0].whitened) == 2 and math.isclose(model.explained.sum(), 1, rel_tol=1e-9)


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    got, model = whitened(spark, [[1, 2, 3]] * 4)
    assert [list(r.whitened) for r in got.values()] == [[]] * 4 and model.n == 4
    assert all(r.deviation == 0 for r in got.values())
    got, model = whitened(spark, [])
    assert not got and model.n == 0
