"""Whitening against plain double-precision arithmetic, on vectors made up for the tests."""

import numpy as np
import pytest

from bakeline.llm import whitening

RNG = np.random.default_rng(11)


@pytest.mark.parametrize("values", [np.linspace(1, 50, 40), np.r_[7 + 1e-9 * np.arange(5), RNG.random(20)],
                                    np.r_[5, 5, 5, np.zeros(4), 1, 2], np.r_[1e4, 1e4 * (1 + 1e-12), RNG.random(9)], [3.0], [0.0, 0.0]])
def test_eigenvectors_of_clustered_values(values):
    q, _ = np.linalg.qr(RNG.normal(size=(len(values),) * 2))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, x = whitening.eigenvectors(matrix)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size * len(values), rtol=0)
    assert np.abs(matrix @ x - x * found).max() < 1e-14 * size
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    vectors = (RNG.normal(size=(3000, 12)) * np.linspace(0.05, 0.4, 12) + 0.3).astype(np.float32)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    odd = [(9000, None, "old"), (9001, [float("nan")] * 12, "old"), (9002, [None] + [0.1] * 11, "old"),
           (9003, [float("inf")] * 12, "old"), (9004, [0.5], "old"), (9005, [], "old")]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, WHITENED string").repartition(5)
    whitened, explained = whitening.whiten(docs, 4)
    got = {r.vec_id: r for r in whitened.collect()}
    assert set(got) == set(range(3000)) and got[5].whitened == got[6].whitened
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    found = np.array([got[i].whitened for i in range(3000)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(explained, values[:4] / values.sum(), rtol=1e-10)
    assert [got[i].deviation for i in range(3000)] == ((x * 3000 - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(whitened, 4) < 1e-9


def test_tables_without_spread_or_without_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    whitened, _ = whitening.whiten(same)
    assert [(r.whitened, r.deviation) for r in whitened.collect()] == [([0.0, 0.0], 0)] * 3
    huge = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten(huge, 1)[0].collect()
    assert sorted(round(r.whitened[0], 9) for r in rows) == [-1.0, 1.0] and rows[0].deviation is None
    for none in (same.limit(0), spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")):
        assert whitening.whiten(none)[0].count() == 0
