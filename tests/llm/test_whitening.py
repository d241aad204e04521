"""Eigenpairs, whitened vectors and exact deviations against numpy's own decomposition and plain sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lectio.llm.whitening import leading_eigenpairs, whitened_embeddings


def _rotated(values: list[float], seed: int = 1) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    [5.0, 4, 3, 2, 1], [1.0] * 6, [7.0, 7, 7, 1, 0, 0], [3.0, 3 - 1e-12, 3 - 2e-12, 1], [0.0] * 4, [2.0], [2.0, 1], [1e9, 1, 1e-3, 1e-9],
    list(np.geomspace(1, 1e-6, 64)), list(np.linspace(1, 1.001, 64)), [-1.0, 4, -9, 2]])
def test_eigenpairs(values):
    matrix = _rotated(values)
    found, vectors = leading_eigenpairs(matrix, min(32, len(values)))
    scale = max(map(abs, values)) or 1
    assert np.allclose(found, np.sort(values)[::-1][:32], atol=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale


def test_already_diagonal():
    found, vectors = leading_eigenpairs(np.diag([1.0, 3, 2]), 3)
    assert found.tolist() == [3, 2, 1] and np.allclose(np.abs(vectors), np.eye(3)[:, [1, 2, 0]])


def _write(spark, scratch, rows: dict) -> None:
    spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").selectExpr("*", "'x' as n", "1 as id").repartition(
        3).write.parquet(f"{scratch}/embeddings.parquet")


def test_whitened_vectors(spark, scratch):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) + 9).astype(np.float32)
    rows = {i: p.tolist() for i, p in enumerate(points)} | {400: points[3].tolist()}
    good = np.array(list(rows.values()))
    rows |= {401: None, 402: [1.0] * 39 + [None], 403: [math.nan] * 40, 404: [math.inf] * 40, 405: [], 406: [1.0] * 3}
    _write(spark, scratch, rows)
    x = np.floor(64 * good).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = centred @ axes / np.sqrt(values)
    found = whitened_embeddings(spark, scratch).orderBy("vec_id", "component").toPandas()
    assert len(found) == n * 32 and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    table = found["whitened"].to_numpy().reshape(n, 32)
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table * signs, expected, atol=1e-8)
    assert np.allclose(found["explained"][:32], values / (centred * centred).sum() * n)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert found["deviation"].tolist() == np.repeat(exact, 32).tolist() and set(found["n"]) == {n}


@pytest.mark.parametrize("rows", [{}, {1: None}, {1: [1.0, 2.0]}, {1: [1.0, 2.0], 2: [1.0, 2.0]}])
def test_vectors_without_variance(spark, scratch, rows):
    _write(spark, scratch, rows)
    assert whitened_embeddings(spark, scratch).collect() == []


def test_only_varied_directions_have_components(spark, scratch):
    _write(spark, scratch, {i: [float(i), -float(i), 5.0] for i in range(10)})
    found = whitened_embeddings(spark, scratch).collect()
    assert {r.component for r in found} == {1} and len(found) == 10 and abs(found[0].explained - 1) < 1e-12
