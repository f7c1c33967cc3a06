"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.llm.whitening import components, polar_factor, whiten

VECTORS = "vec_id long, embedding array<float>, component string, n int"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from([0.0, 1e-9, 0.5, 1.0, 1.0 + 1e-7, 3.0, 100.0]), min_size=1, max_size=24), st.integers(0, 99))
def test_components_of_equal_close_and_missing_variances(values, seed):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    basis = components(matrix)
    found = basis.T @ matrix @ basis
    scale = max(values) or 1
    assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
    assert np.allclose(found, np.diag(sorted(values, reverse=True)), atol=1e-12 * scale)


def test_the_polar_factor_gives_the_signs():
    signs = polar_factor(np.diag([5.0, 1e-6, -1e-6, -2.0]))
    assert np.allclose(signs, np.diag([1, 1, -1, -1]), atol=1e-12)


@pytest.fixture(scope="module")
def made_up(spark):
    """Correlated vectors, a repeated one, and rows that cannot be used."""
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 40)) @ draw.normal(size=(40, 40)) * 0.1 + 0.3
    good = [(i, [float(c) for c in v.astype(np.float32)]) for i, v in enumerate(vectors)]
    good.append((300, good[0][1]))
    bad = [(401, None), (402, [None] * 40), (403, [float("nan")] * 40), (404, [float("-inf")] * 40), (405, []), (406, [1.0, 2.0])]
    return good, spark.createDataFrame([(*row, "x", 1) for row in good + bad], VECTORS).repartition(3)


def test_whitened_vectors_match_an_eigendecomposition(spark, made_up):
    good, df = made_up
    x = np.floor(64 * np.array([v for _, v in good])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:32]
    want = (x - total / n) @ vectors[:, order] / np.sqrt(values[order])
    rows = defaultdict(dict)
    for r in whiten(df).collect():
        rows[r.vec_id][r.component] = r
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[order][r.component - 1] / values.sum(), rel=1e-9)
    assert sorted(rows) == [i for i, _ in good] and all(sorted(r) == list(range(1, 33)) for r in rows.values())
    got = np.array([[rows[i][c].whitened for c in range(1, 33)] for i, _ in good])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert [rows[i][1].deviation for i, _ in good] == [int(((n * v - total) ** 2).sum()) for v in x]


def test_few_or_no_vectors(spark, made_up):
    empty = made_up[1].limit(0)
    assert whiten(empty).count() == 0 and whiten(empty).columns == whiten(made_up[1]).columns
    two = spark.createDataFrame([(1, [0.0, 0.5, 1.0]), (2, [0.0, 1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = {(r.vec_id, r.component): abs(r.whitened) for r in whiten(two).collect()}
    assert rows == {(1, 1): 1.0, (1, 2): 0, (1, 3): 0, (2, 1): 1.0, (2, 2): 0, (2, 3): 0}
