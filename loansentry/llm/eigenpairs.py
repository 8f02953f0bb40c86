"""Jacobi-Davidson: the largest eigenpairs of a symmetric matrix known only by its products.

Each step improves several pairs at once, as a product with a block of vectors costs one pass over the data,
however many vectors it has.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EPS = np.finfo(np.float64).eps
Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `block` adds to the orthonormal columns of `against`."""
    kept = against
    for v in block.T:
        size = np.linalg.norm(v)
        for _ in range(2):
            v = v - kept @ (kept.T @ v)
        left = np.linalg.norm(v)
        if left > 1e-10 * size:
            v = v / left
            v = v - kept @ (kept.T @ v)
            kept = np.column_stack([kept, v / np.linalg.norm(v)])
    return kept[:, against.shape[1] :]


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Solve (I - QQ')(A - value I)(I - QQ') t = -residual by MINRES, for all columns in step; Q is `found`."""

    def inside(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    def norms(x: np.ndarray) -> np.ndarray:
        return np.sqrt((x * x).sum(axis=0))

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) > 0, x, 1.0)

    r = inside(-residuals)
    start = eta = beta = norms(r)
    v, v_before = r / safe(beta), np.zeros_like(r)
    t, w, w_before = np.zeros_like(r), np.zeros_like(r), np.zeros_like(r)
    c = c_before = np.ones_like(beta)
    s = s_before = np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        # Lanczos
        u = inside(product(v) - v * values)
        alpha = (u * v).sum(axis=0)
        u = inside(u - v * alpha - v_before * beta)
        beta_next = norms(u)
        # Givens rotations keep the tridiagonal matrix triangular
        delta = c * alpha - c_before * s * beta
        gamma = np.hypot(delta, beta_next)
        epsilon, zeta = s_before * beta, s * alpha + c_before * c * beta
        c_before, s_before = c, s
        c, s = delta / safe(gamma), beta_next / safe(gamma)
        w, w_before = (v - w * zeta - w_before * epsilon) / safe(gamma), w
        t = t + w * (c * eta)
        eta = -s * eta
        v, v_before, beta = u / safe(beta_next), v, beta_next
        if (np.abs(eta) <= enough * start).all():
            break
    return inside(t)


def largest_eigenpairs(product: Product, size: int, count: int, inner_steps: int = 2, most_columns: int = 96, rounds: int = 200, tolerance: float = 64 * EPS) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    product: the matrix times a (size, n) block. It must be symmetric. A pair is locked once its residual is
    at most `tolerance` times the largest eigenvalue, which is what rounding leaves. Equal eigenvalues get
    any orthonormal basis of their space. Raises ArithmeticError if `rounds` don't suffice.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(1).standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(rounds):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :count]
        residuals = images @ turn[:, :count] - vectors * values[:count]
        error = np.sqrt((residuals * residuals).sum(axis=0))
        open_pairs = error > tolerance * max(abs(values[0]), abs(values[-1]))
        if not open_pairs.any() or basis.shape[1] == size:
            return values[:count], vectors
        if basis.shape[1] + count > most_columns:
            # Restart with the best half, which holds the locked pairs
            keep = turn[:, : most_columns // 2]
            basis, images = basis @ keep, images @ keep
        new = _corrections(product, vectors, values[:count][open_pairs], residuals[:, open_pairs], inner_steps, 0.01)
        new = _orthonormal(new, basis)
        if not new.shape[1]:
            new = _orthonormal(residuals[:, open_pairs], basis)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise ArithmeticError(f"residuals {error} after {rounds} rounds")
