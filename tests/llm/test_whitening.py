"""Whitening against plain calculations over small made-up vectors, odd ones included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from assayer.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n string"
RNG = np.random.default_rng(5)
SPREAD = RNG.standard_normal((6, 6)) * [3, 2, 1, 1, 0.5, 0.25]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [2, 2, 2, 2, 2, 2], [9, 9, 9, 1, 1, 1], [1e8, 1, 1, 1e-4, 0, 0], [1, 2, 3, 4, 5, 1e5]])
def test_components_are_eigenvectors(values):
    basis, _ = np.linalg.qr(RNG.standard_normal((6, 6)))
    a = basis * values @ basis.T
    for k in (1, 4, 6):
        found, vectors = whitening.leading_components((a + a.T) / 2, k)
        assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(values))


def test_whitening_matches_a_plain_calculation(spark):
    good = [(i, row.tolist()) for i, row in enumerate(RNG.standard_normal((300, 6)) @ SPREAD)]
    good += [(300, good[0][1]), (300, good[0][1]), (None, good[1][1])]
    bad = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [math.nan] * 6), (403, [math.inf] + [0.0] * 5)]
    other = [(404, [1.0, 2.0]), (405, [])]
    rows = spark.createDataFrame([(i, v, "clash", "clash") for i, v in good + bad + other], SCHEMA).repartition(5)
    got = whitening.whiten(rows, 4).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in good + other)
    assert all(r.whitened is None and r.deviation is None for r in got if r.vec_id in (404, 405))

    x = np.floor(np.array([v for _, v in good], np.float32).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-values)[:4]
    by_id = {r.vec_id: r for r in got}
    want = (x - sums / n) @ vectors[:, order] / np.sqrt(values[order])
    have = np.array([by_id[i].whitened for i, _ in good])
    assert np.allclose(have * np.sign((have * want).sum(0)), want, atol=1e-9)
    assert [by_id[i].deviation for i, _ in good] == [sum(int(n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    assert np.allclose(got[0].explained, values[order] / values.sum())


def test_fewer_directions_than_asked_for(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0], "", ""), (2, [2.0, 4.0, 6.0], "", ""), (2, [2.0, 4.0, 6.0], "", "")], SCHEMA)
    assert [len(r.whitened) for r in whitening.whiten(rows).collect()] == [1, 1, 1]
    assert [(r.whitened, r.deviation) for r in whitening.whiten(rows.where("vec_id = 1")).collect()] == [([], 0)]
    assert whitening.whiten(rows.limit(0)).count() == 0


def test_table(spark, sf0001):
    got = whitening.whitened_components(spark, sf0001)
    assert got.groupBy("component").count().collect() and got.where("component > 16 or identity_error > 0.0001").count() == 0
