"""Tests for the L1-regularized factor model against the KKT optimality conditions."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pytest import approx

from halfstar.kernels import lasso
from halfstar.kernels.least_squares import Ridge, SparseRows, solve
from halfstar.sources.versions import read_table


def assert_optimal(x, gradient, l1_penalty, tolerance):
    """Assert that the L1 penalty cancels the gradient where x != 0 and bounds it where x == 0."""
    assert gradient[x != 0] == approx(-l1_penalty * np.sign(x[x != 0]), abs=tolerance)
    assert (np.abs(gradient[x == 0]) <= l1_penalty + tolerance).all()


def assert_factors_optimal(rows, factors, fixed_factors, l2_penalty, l1_penalty):
    gradients = defaultdict(float)
    counts = Counter(key for key, *_ in rows)
    for key, fixed_key, rating in rows:
        error = rating - factors[key] @ fixed_factors[fixed_key]
        gradients[key] += 2 * (
            l2_penalty * factors[key] - error * fixed_factors[fixed_key]
        )
    for key, n in counts.items():
        assert_optimal(factors[key], gradients[key] / n, l1_penalty, 1e-4)


def objective(rows, users, items, options, l1):
    def compute_penalty(vector, l2_penalty, l1_penalty):
        return l2_penalty * vector @ vector + l1_penalty * np.abs(vector).sum()

    return sum(
        (r - users[u] @ items[i]) ** 2
        + compute_penalty(users[u], options.user_penalty, l1.user)
        + compute_penalty(items[i], options.item_penalty, l1.item)
        for u, i, r in rows
    )


@settings(deadline=None, max_examples=30)
@given(
    strategies.integers(1, 30),
    strategies.floats(0.001, 2),
    strategies.integers(0, 1000),
)
def test_lasso_finds_optimum_of_small_ill_conditioned_problems(n_rows, threshold, seed):
    rng = np.random.default_rng(seed)
    designs = rng.normal(1, 0.5, (50, n_rows, 10))
    ratings = rng.uniform(0.5, 5, (50, n_rows))
    designs[..., 1] = designs[..., 0]
    grams = designs.mT @ designs + 0.01 * np.eye(10)
    targets = np.einsum("mni,mn->mi", designs, ratings)
    solutions = lasso.minimize(grams, targets, np.full(50, threshold))
    for gram, target, x in zip(grams, targets, solutions, strict=True):
        assert_optimal(x, gram @ x - target, threshold, 1e-4)


def test_peak_memory_is_bounded_for_many_single_rating_users():
    rng, n = np.random.default_rng(0), 30_000
    entries = (
        rng.integers(40, size=n),
        np.ones(n, int),
        rng.uniform(0.5, 5, n),
        np.zeros(n),
    )
    rows = SparseRows.of(np.arange(n), *entries)
    items = rng.normal(size=(40, 10)).astype(np.float32)
    tracemalloc.start()
    try:
        solve(rows, items, [Ridge(slice(0, 10), 0.01, l1_penalty=0.1)])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 * 1024**2
