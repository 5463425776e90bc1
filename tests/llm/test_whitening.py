"""Whitening of embeddings."""

from decimal import Decimal

import numpy as np
import pytest

from labtrail.llm import whitening


@pytest.mark.parametrize("values", [
    [5, 5, 5, 1, 1, 0.1], [0, 0, 0], [1, 1 + 1e-7, 1 + 2e-7, 0, 0, 3], [1] * 10 + [1 + 1e-9] * 5 + [2] * 9,
    list(np.linspace(1, 2, 40)), [1e12, 1, 1e-3]])
def test_eigenvectors(values):
    size = len(values)
    turned = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turned * np.array(values)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * scale * size)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale * size


def test_whitened_components_are_uncorrelated(spark, tmp_path):
    rng = np.random.default_rng(7)
    points = np.floor(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 100).astype(int)
    rows = [(i, x.tolist(), "old") for i, x in enumerate(points)]
    # Made-up odd rows: copies of one vector, no vector, an empty one, one of another length, no id.
    rows += [(1000 + i, points[0].tolist(), None) for i in range(200)]
    rows += [(2000, None, ""), (2001, [], ""), (2002, [1, 2], ""), (None, points[1].tolist(), "")]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>, deviation string").repartition(3)
    model, distinct = whitening.fit(vectors, str(tmp_path))
    assert model.n == len(np.unique(points, axis=0)) == distinct.count()
    found = whitening.whiten(vectors, model)
    assert found.count() == 501 and found.columns == ["vec_id", "x", "whitened", "deviation"]
    own = np.array([r.whitened for r in found.where("vec_id < 1000").collect()])
    assert np.abs(np.cov(own.T, bias=True) - np.eye(5)).max() < 1e-10
    assert whitening.identity_error(whitening.whiten(distinct, model), 5) < 1e-10
    exact = sum((model.n * int(v) - s) ** 2 for v, s in zip(points[3], model.sums, strict=True))
    assert found.where("vec_id = 3").first().deviation == Decimal(exact)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_without_variance_there_are_no_components(spark, tmp_path, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>")
    model, distinct = whitening.fit(vectors, str(tmp_path))
    assert len(model.variances) == 0
    assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(vectors, model).collect())
    assert whitening.identity_error(distinct, 0) == 0


def test_numbers_beyond_64_bits(spark, tmp_path):
    big = 2**62
    vectors = spark.createDataFrame([(1, [big, 1]), (2, [big, 2]), (3, [big - 2**40, 3])], "vec_id long, x array<long>")
    model, _ = whitening.fit(vectors, str(tmp_path))
    assert model.sums == [3 * big - 2**40, 6]
    assert whitening.whiten(vectors, model).where("vec_id = 1").first().deviation == 2**80 + 9
