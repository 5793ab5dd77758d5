"""Whitened embeddings against eigenvectors of the whole covariance matrix, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from martlake.llm import whitening

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("size,wanted,ties", [(64, 16, False), (300, 10, False), (5, 16, False), (40, 6, True), (1, 1, False)])
def test_eigenpairs(size, wanted, ties):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(rng.uniform(1, 100, size))[::-1]
    if ties:
        values[3:9] = values[3]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, size, wanted)
    wanted = min(wanted, size)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)


def _rows(n, size, seed=7):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, size)) * np.linspace(0.2, 2, size)).tolist()


def test_components_equal_the_whole_covariance(spark):
    size, wanted = 12, 4
    good = _rows(150, size)
    odd = [None, [], [None] * size, [NAN] + [0.0] * (size - 1), [INF] * size, [-INF] * size, [1.0], [0.1, None] + [0.0] * (size - 2)]
    rows = [(i, v, "z") for i, v in enumerate(good + good[:40] + odd)] + [(0, good[0], None), (None, good[1], None)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(4)
    found = whitening.whiten(made, wanted).toPandas()

    x = np.floor(64 * np.array(good + good[:40] + good[:2])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - total / n).T @ (fit - total / n) / n)
    values, vectors = values[::-1][:wanted], vectors[:, ::-1][:, :wanted]
    white = (x - total / n) @ vectors / np.sqrt(values)
    assert len(found) == len(x) * wanted and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-12
    assert sorted(map(int, found.loc[found["component"] == 1, "deviation"])) == sorted(((n * x - total) ** 2).sum(axis=1).tolist())
    share = ((fit - total / n) ** 2).sum() / n
    for c in range(wanted):
        mine = found[(found["component"] == c + 1) & found["vec_id"].between(1, 189)].sort_values("vec_id")
        assert np.allclose(mine["explained"], values[c] / share)
        sign = np.sign((mine["whitened"] * white[1:190, c]).sum())
        assert np.allclose(mine["whitened"] * sign, white[1:190, c], atol=1e-9)


def test_deviations_beyond_a_long_are_exact(spark):
    rows = spark.createDataFrame([(1, [1e9, 0.0]), (2, [-1e9, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows).collect()}
    assert found == {1: (3 * 64 * 10 ** 9) ** 2 + 64 ** 2, 2: (3 * 64 * 10 ** 9) ** 2 + 64 ** 2, 3: 128 ** 2}


def test_vectors_that_vary_little_or_not_at_all(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, schema)).collect()} == {1}
