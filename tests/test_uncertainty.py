"""Tests for variance estimates and predictive distributions on sample and synthetic data."""

import math

import numpy as np
import pytest
from pytest import approx
from halfstar.models.variance_components import estimate_effects
from halfstar.sources.versions import read_table
from tests.support import create_ratings_df


def assert_fixed_point(effects_df, ratings):
    """Assert that one more standard EM step leaves the estimates unchanged."""
    rows = {row[:2]: row for row in effects_df.collect()}
    variance = {
        key: row.noise_variance / (row.n + row.penalty) for key, row in rows.items()
    }
    mu = np.mean([r for *_, r in ratings])
    totals = dict.fromkeys(rows, 0.0)
    noise = []
    for user, item, rating in ratings:
        keys = ("user", user), ("item", item)
        error = rating - mu - sum(rows[key].effect for key in keys)
        noise.append(error**2 + sum(variance[key] for key in keys))
        for key in keys:
            totals[key] += error + rows[key].effect

    prior_variances = {
        entity: np.mean(
            [r.effect**2 + variance[key] for key, r in rows.items() if entity in key]
        )
        for entity in ("user", "item")
    }
    for key, row in rows.items():
        margin = 1.96 * math.sqrt(variance[key])
        assert row.effect == approx(totals[key] / (row.n + row.penalty), abs=1e-3)
        assert (row.lo, row.hi) == approx((row.effect - margin, row.effect + margin))
        assert row.penalty == approx(
            row.noise_variance / prior_variances[row.entity], rel=1e-3
        )
    assert row.noise_variance == approx(np.mean(noise), rel=1e-3)


def test_recovers_true_variances_with_nominal_interval_coverage(spark, no_broadcast):
    rng = np.random.default_rng(3)
    by_user = rng.normal(size=1000)
    by_item = np.append(0, rng.normal(size=499))
    effects = dict(
        user=0.3 * by_user / by_user.std(), item=0.6 * by_item / by_item.std()
    )
    users = rng.integers(1000, size=20_000)
    items = rng.integers(500, size=20_000)
    items[::3] = 0
    ratings = (
        3 + effects["user"][users] + effects["item"][items] + rng.normal(0, 0.6, 20_000)
    )
    rows = zip(users.tolist(), items.tolist(), ratings.tolist(), strict=True)

    fit = estimate_effects(create_ratings_df(spark, rows))
    assert fit.settled and fit.noise_variance == approx(0.36, rel=0.03)
    assert fit.model.penalties == approx((1, 4), rel=0.1)
    covered = [
        row.lo < effects[row.entity][row.id] < row.hi
        for row in fit.as_table().collect()
    ]
    assert 0.92 < np.mean(covered) < 0.98


def test_zero_user_variance_yields_large_penalty(spark):
    rows = [(u, i, 1 + i / 2 + (u + i) % 2) for u in range(6) for i in range(6)]
    fit = estimate_effects(create_ratings_df(spark, rows))
    assert_fixed_point(fit.as_table(), rows)
    assert fit.model.penalties.user > 1000


def log_likelihood(parameters, levels, x, z):
    logits = (parameters[:-3] - x @ parameters[-3:-1, None]) / np.exp(
        z * parameters[-1]
    )
    probabilities = np.diff(1 / (1 + np.exp(-logits)), prepend=0, append=1)
    return np.log(probabilities[np.arange(len(levels)), levels]).sum()


def numerical_gradient(function, point):
    steps = 1e-5 * np.eye(len(point))
    return (
        np.array([function(point + step) - function(point - step) for step in steps])
        / 2e-5
    )
