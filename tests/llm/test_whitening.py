"""Whitening against a dense eigendecomposition and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loansentry.llm import whitening
from loansentry.llm.eigenpairs import largest_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, n int"


def vectors(count: int, size: int) -> list[list[float] | None]:
    """Invented vectors with copies, a missing one and some that hold values which are no numbers."""
    draw = np.random.default_rng(3)
    out = [[float(np.float32(v)) for v in row] for row in draw.standard_normal((count, size)) * np.linspace(2, 1, size)]
    return [*out, *out[:9], *[out[0]] * 50, None, [None] * size, [math.nan, *out[1][1:]], [*out[2][:-1], math.inf]]


@pytest.mark.parametrize(("count", "size"), [(300, 12), (40, 3), (3, 6)])
def test_components_equal_a_dense_decomposition(spark, count, size):
    rows = [(i, v, i) for i, v in enumerate(vectors(count, size))]
    df = spark.createDataFrame(rows + [(None, rows[1][1], None)], SCHEMA).repartition(4)
    x = {i: [math.floor(256 * c) for c in v] for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    count_kept = min(4, size, n - 1)
    found = whitening.integer_vectors(df)
    rows_out = whitening.whitened(found, whitening.fit(found)).collect()
    assert len(rows_out) == (len(x) + 1) * count_kept
    got = {(r.vec_id, r.component): r for r in rows_out if r.vec_id is not None}
    for k in range(1, count_kept + 1):
        want = np.array([(np.array(v) - sums / n) @ axes[:, -k] / np.sqrt(values[-k]) for v in x.values()])
        have = np.array([got[i, k].whitened for i in x])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-9
        assert all(abs(got[i, k].explained - values[-k] / values.sum()) < 1e-12 for i in x)
    for i, v in x.items():
        assert got[i, 1].deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) and got[i, 1].n == n
    assert max(r.identity_error for r in rows_out) < 1e-10


def test_odd_tables(spark):
    def components(rows: list) -> list:
        found = whitening.integer_vectors(spark.createDataFrame(rows, SCHEMA))
        return whitening.whitened(found, whitening.fit(found)).collect()

    assert components([]) == [] and components([(1, None, 0)]) == []
    assert components([(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)]) == []
    # A shorter vector is filled up with zeros
    assert {r.vec_id: abs(r.whitened) for r in components([(1, [1.0], 0), (2, [1.0, 4.0], 0)])} == pytest.approx({1: 1.0, 2: 1.0})
    # Deviations beyond a long are null, not wrong
    assert {r.deviation for r in components([(1, [3e38], 0), (2, [-3e38], 0)])} == {None}


@pytest.mark.parametrize("inner_steps", [1, 5])
def test_eigenpairs_of_hard_matrices(inner_steps):
    draw = np.random.default_rng(8)
    turn, _ = np.linalg.qr(draw.standard_normal((150, 150)))
    for values in (np.ones(150), np.r_[5, 5, 5, 1, np.zeros(146)], np.linspace(3, 2.9, 150), np.geomspace(1e12, 1e-6, 150)):
        matrix = (turn * values) @ turn.T
        found, axes = largest_eigenpairs(lambda b, m=(matrix + matrix.T) / 2: m @ b, 150, 4, inner_steps=inner_steps, most_columns=40)
        assert np.abs(found - np.sort(values)[::-1][:4]).max() < 1e-12 * values.max()
        assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * values.max()
        assert np.abs(axes.T @ axes - np.eye(4)).max() < 1e-12
