"""Empirical Bayes penalty estimation, with a credible interval for every effect.

If item effects, user effects and noise are independent and normal, the optimal penalty is the noise
variance divided by the effect variance. Variational EM estimates all three variances: it alternates
between updating each effect's mean and variance given all others, and the variances those imply.

Two optimizations save most of the passes without changing the fixed point. Variance updates use the
effective number of parameters (MacKay, 1992). Also, shifting a constant from the user effects to
the item effects leaves predictions unchanged, so the optimal shift is applied in closed form.
"""

import math
import warnings
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import constant
from halfstar.kernels.user_effects import USER_SUMS
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    EffectsModel,
    ItemMeans,
    Penalties,
    fit_user_effects,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.user_blocks import UserBlocks
from halfstar.session import release

# Convergence threshold for an EM step: absolute change in effects, relative change in variances.
TOLERANCE = 3e-4
MAX_ITERATIONS = 200

# The half-width of a 95% interval, in standard deviations.
INTERVAL_Z_SCORE = 1.96

# Outside this range, the noise variance or the item or user effect variance is effectively zero.
_LEAST_PENALTY, _GREATEST_PENALTY = 1e-9, 1e18


@dataclass(frozen=True)
class EstimatedEffects:
    """An effects model fitted with its estimated penalties.

    ``settled`` indicates convergence. It is false if there is no residual noise to estimate, for
    example when all ratings are equal. The model then uses the last valid penalties.
    """

    model: EffectsModel
    noise_variance: float
    n_iterations: int
    settled: bool

    def as_table(self) -> DataFrame:
        """Return ``(entity, id, n, effect, lo, hi, penalty, noise_variance)`` for every effect."""
        item_penalty, user_penalty = map(constant, self.model.penalties)
        penalty = F.when(F.col("entity") == "item", item_penalty).otherwise(
            user_penalty
        )
        noise_variance = constant(self.noise_variance)
        margin = INTERVAL_Z_SCORE * F.sqrt(noise_variance / (F.col("n") + penalty))
        interval = dict(lo=F.col("effect") - margin, hi=F.col("effect") + margin)
        estimates = dict(penalty=penalty, noise_variance=noise_variance)
        return self.model.as_table().drop("mu").withColumns(interval | estimates)


class _EffectStats(NamedTuple):
    """Sufficient statistics of either the item or the user effects, for the EM updates."""

    n_effects: int
    total: float
    squares: float
    n_parameters: float  # Effective number of parameters: the sum of n / (n + penalty)

    @staticmethod
    def aggregates(effect: Column, n: Column, penalty: float) -> list[Column]:
        terms = effect, effect * effect, n / (n + penalty)
        return [F.count("*"), *[F.zeroifnull(F.sum(term)) for term in terms]]

    def em_penalty(self, penalty: float, noise_variance: float) -> float:
        posterior_variance_sum = (
            noise_variance * (self.n_effects - self.n_parameters) / penalty
        )
        return noise_variance * self.n_effects / (self.squares + posterior_variance_sum)

    def next_penalty(self, noise_variance: float) -> float:
        estimate = (
            noise_variance * self.n_parameters / self.squares
            if self.squares
            else math.inf
        )
        return min(estimate, _GREATEST_PENALTY)


def estimate_effects(
    ratings: DataFrame,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> EstimatedEffects:
    """Fit the effects jointly with their penalties, in one pass over the ratings per iteration.

    Warns if the estimates do not converge.
    """
    means = ItemMeans.of(ratings)
    penalties = STANDARD_PENALTIES
    user_stats = None
    centered_sum = F.col("n_item") * (F.col("item_mean") - constant(means.mu))
    state = means.items.table.withColumns(dict(own_total=centered_sum, pull=F.lit(0.0)))
    with UserBlocks(ratings, means.n_ratings, means.mu) as blocks:
        total_ss = blocks.squares()
        for iteration in range(1, max_iterations + 1):
            previous_state, refitted = state, _refit_items(state, penalties, user_stats)
            state = blocks.with_pulls(refitted, F.col("b_i"), penalties.user)
            release(previous_state)
            item_stats, user_stats, explained_ss, max_residual = (
                _compute_iteration_stats(state, penalties.item)
            )

            residual_dof = (
                means.n_ratings - item_stats.n_parameters - user_stats.n_parameters
            )
            noise_variance = (
                max((total_ss - explained_ss) / residual_dof, 0.0)
                if residual_dof > 0
                else 0.0
            )
            next_penalties = Penalties(
                item_stats.next_penalty(noise_variance),
                user_stats.next_penalty(noise_variance),
            )
            has_noise = (
                noise_variance > _LEAST_PENALTY**2
                and min(next_penalties) > _LEAST_PENALTY
            )
            converged = has_noise and tolerance >= max(
                max_residual,
                abs(
                    item_stats.em_penalty(penalties.item, noise_variance)
                    / penalties.item
                    - 1
                ),
                abs(
                    user_stats.em_penalty(penalties.user, noise_variance)
                    / penalties.user
                    - 1
                ),
            )
            if converged or not has_noise or iteration == max_iterations:
                break
            penalties = next_penalties

    if not converged and means.n_ratings:
        warnings.warn(
            f"the variances did not settle in {iteration} iterations", stacklevel=2
        )
    item_effects = Lookup(state, ("item_id",), item_stats.n_effects).select(
        "n_item", "b_i"
    )
    model = fit_user_effects(ratings, means.mu, penalties, item_effects)
    return EstimatedEffects(model, noise_variance, iteration, converged)


def _best_item_effect(penalty: float) -> Column:
    """Return the optimal item effect given the current user effects.

    ``own_total`` is the item's sum of ``rating - mu``; ``pull`` is the sum of its users' effects.
    """
    return (F.col("own_total") - F.col("pull")) / (F.col("n_item") + penalty)


def _refit_items(
    state: DataFrame, penalties: Penalties, user_stats: _EffectStats | None
) -> DataFrame:
    """Refit the item effects and add the user-to-item shift that minimizes the L2 penalty."""
    effect = _best_item_effect(penalties.item)
    if user_stats:
        n_items, item_total = state.agg(F.count("*"), F.sum(effect)).first()
        negative_gradient = (
            penalties.user * user_stats.total - penalties.item * item_total
        )
        curvature = penalties.user * user_stats.n_effects + penalties.item * n_items
        effect += negative_gradient / curvature
    return state.select("item_id", "n_item", "own_total", effect.alias("b_i"))


def _compute_iteration_stats(
    state: DataFrame, item_penalty: float
) -> tuple[_EffectStats, _EffectStats, float, float]:
    """Return item stats, user stats, explained sum of squares and largest pending item update."""
    b_i, n = F.col("b_i"), F.col("n_item")
    (
        *item_sums,
        item_explained_ss,
        max_residual,
        (n_users, *user_sums, user_explained_ss),
    ) = state.agg(
        *_EffectStats.aggregates(b_i, n, item_penalty),
        F.zeroifnull(F.sum(b_i * (2 * F.col("own_total") - n * b_i))),
        F.zeroifnull(F.max(F.abs(_best_item_effect(item_penalty) - b_i))),
        F.array(*[F.zeroifnull(F.sum(name)) for name in USER_SUMS]),
    ).first()
    return (
        _EffectStats(*item_sums),
        _EffectStats(round(n_users), *user_sums),
        item_explained_ss + user_explained_ss,
        max_residual,
    )
