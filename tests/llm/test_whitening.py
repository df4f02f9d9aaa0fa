"""Whitened vectors and their components against numpy's own decomposition."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from trendstream.llm.whitening import SHIFT, STEPS, leading_components, whiten


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 1.0, 0.5], [2.0, 2.0, 2.0, 1.0], [1.0, 0.0, 0.0, 0.0], [3.0], [1.0, 1.0 - 1e-9, 1e-9],
    list(np.linspace(1, 9, 40)), [1e8, 1.0, 1e-3], [0.0, 0.0]])
def test_components_of_known_matrices(values):
    n = len(values)
    basis = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 8)
    expected = np.sort([v for v in values if v > 1e-14 * sum(values)])[::-1][:8]
    scale = max(values)
    assert np.allclose(found, expected, atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-13 * scale * n)


def test_diagonal_and_equal_matrices():
    found, vectors = leading_components(np.diag([1.0, 4.0, 2.0]), 2)
    assert np.allclose(found, [4, 2]) and np.allclose(vectors, [[0, 1, 0], [0, 0, 1]])
    assert len(leading_components(np.eye(5), 8)[0]) == 5


def test_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(8)
    good = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) / 7).tolist()
    good += [good[0]] * 200
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [], [1.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(None, good[1], "x"), (3, good[3], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = whiten(table.repartition(7)).collect()
    fitted = [(r[0], r[1]) for r in rows if r[1] is not None and len(r[1]) == 12
              and all(c is not None and abs(c) < 1e9 for c in r[1])]
    x = np.floor(np.array([v for _, v in fitted]) * STEPS).astype(int) + SHIFT
    n, y = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(y.T @ y / n)
    results = defaultdict(list)
    for r in found:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
        results[r["component"]].append((str(r["vec_id"]), r["deviation"], r["whitened"]))
    assert sorted(results) == list(range(1, 9))
    for component, own in results.items():
        expected = y @ vectors[:, -component] / np.sqrt(values[-component])
        exact = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
        rows = [sorted((str(i), int(d), s * w) for (i, _), d, w in zip(fitted, exact, expected))
                for s in (1, -1)]
        own.sort()
        assert any(all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 for a, b in zip(own, r, strict=True))
                   for r in rows)


def test_no_variance_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)], [(1, [])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
