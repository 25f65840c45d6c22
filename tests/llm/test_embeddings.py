"""Whitened embeddings against a plain eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quakespark.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<float>, n long, vector string"


def frame(spark, vectors, parts=5):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], 1, "v") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.mark.parametrize("parts", [1, 40])
def test_whitened_coordinates(spark, parts):
    rng = np.random.default_rng(3)
    vectors = [(i, row) for i, row in enumerate((rng.normal(size=(300, 12)) * np.logspace(1, -2, 12) + 5).astype(np.float32))]
    vectors += [vectors[7], vectors[7], (None, vectors[9][1])]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [math.nan] * 12), (903, [math.inf] + [0.0] * 11), (904, []), (905, [1.0, 2.0])]
    found = whitening.whiten(frame(spark, vectors + odd, parts)).collect()

    x = np.floor(1024 * np.array([v for _, v in vectors], float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = centred @ directions / np.sqrt(values)
    rows = {}
    for row in found:
        rows.setdefault((row.vec_id, row.component), []).append(row)
    assert len(found) == 8 * n and {len(v) for k, v in rows.items() if k[0] == 7} == {3}
    total = np.square(centred).sum() / n
    for component in range(8):
        sign = np.sign(rows[3, component + 1][0].whitened * want[3, component])
        for (vec_id, _), exact, value in zip(vectors, ((n * x - sums) ** 2).sum(axis=1), want[:, component]):
            for row in rows[vec_id, component + 1]:
                assert (row.n, row.deviation) == (n, exact)
                assert row.whitened == pytest.approx(sign * value, abs=1e-6)
                assert row.explained == pytest.approx(values[component] / total, rel=1e-9)
                assert row.identity_error < 1e-9


def test_vectors_without_variance(spark):
    found = whitening.whiten(frame(spark, [(1, [1, 2, 3]), (2, [1, 2, 4]), (3, [1, 2, 5])])).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in (1, 2, 3) for c in (1, 2, 3)]
    assert all((r.whitened is None) == (r.component > 1) and r.identity_error < 1e-12 for r in found)
    alike = whitening.whiten(frame(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert len(alike) == 4 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in alike)


def test_no_vectors(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, None)])).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    found = whitening.whiten(frame(spark, [(1, [1e8, 0]), (2, [-1e8, 0]), (3, [0, 0])])).collect()
    assert {r.vec_id: r.deviation for r in found} == {1: None, 2: None, 3: 0}


@pytest.mark.parametrize("values", [[5.0] * 3 + [2, 2, 1, 0, 0], [1.0, 1e-4, 1e-8], [0.0, 0.0], [3.0]])
def test_singular_vectors_of_equal_small_and_zero_values(values):
    rng = np.random.default_rng(1)
    left, right = (np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] for _ in "lr")
    for a in (np.diag(values), left @ np.diag(values) @ right):
        found, vectors = bidiagonal.largest_singular(a, len(values))
        assert np.sqrt(found) == pytest.approx(values, rel=1e-6, abs=1e-14)
        assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)
        assert a.T @ (a @ vectors) == pytest.approx(vectors * found, abs=1e-12)
