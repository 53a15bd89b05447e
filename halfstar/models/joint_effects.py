"""Item and user effects fitted jointly, so that each controls for the other.

Given the item effects, the optimal user effects have a closed form. Substituting them leaves a
linear system in the item effects alone, which preconditioned conjugate gradients solve in about a
quarter of the passes that alternating item and user updates would take.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import (
    STANDARD_PENALTIES,
    EffectsModel,
    ItemMeans,
    Penalties,
    fit_user_effects,
)
from halfstar.operators.user_blocks import UserBlocks
from halfstar.session import release

# Converged when refitting any item against the user effects would change it by less than this.
TOLERANCE = 5e-5
MAX_ITERATIONS = 500


def fit_joint_effects(
    ratings: DataFrame,
    penalties: Penalties = STANDARD_PENALTIES,
    tolerance: float = TOLERANCE,
) -> EffectsModel:
    """Minimize the squared error with separate L2 penalties on the item and user effects."""
    if min(penalties) <= 0:
        raise ValueError(
            f"joint effects are only unique at positive penalties: {penalties}"
        )
    means = ItemMeans.of(ratings)
    initial_effects = means.effects(penalties.item)
    with UserBlocks(ratings, means.n_ratings, means.mu) as blocks:
        item_effects = replace(
            initial_effects,
            table=_settle(blocks, initial_effects.table, penalties, tolerance),
        )
    return fit_user_effects(
        ratings, means.mu, penalties, item_effects.select("n_item", "b_i")
    )


def _settle(
    blocks: UserBlocks,
    initial_effects: DataFrame,
    penalties: Penalties,
    tolerance: float,
) -> DataFrame:
    """Update ``(item_id, n_item, b_i)`` until convergence, in one pass per iteration."""
    b_i, residual, direction, matvec = map(F.col, ("b_i", "gap", "direction", "image"))
    preconditioner = F.col("n_item") + penalties.item

    # "gap" is the preconditioned residual: an item's distance from its optimal effect, given the
    # optimal user effects. "image" is the preconditioned system matrix times the search direction,
    # i.e. the rate at which a step in that direction reduces each residual.
    pass_result = blocks.with_pulls(initial_effects, b_i, penalties.user)
    state = pass_result.withColumn("gap", -F.col("pull") / preconditioner).withColumn(
        "direction", residual
    )
    for _ in range(MAX_ITERATIONS):
        previous_result = pass_result
        pass_result = blocks.with_pulls(
            state, -direction, penalties.user, rating_weight=0.0
        )
        release(previous_result)
        state = pass_result.withColumn(
            "image", direction - F.col("pull") / preconditioner
        )
        norm_sq, curvature = state.agg(
            F.sum(preconditioner * residual * residual),
            F.sum(preconditioner * direction * matvec),
        ).first()
        step_size = norm_sq / curvature if norm_sq else 0.0
        state = state.withColumns(
            {"b_i": b_i + step_size * direction, "gap": residual - step_size * matvec}
        )
        max_residual, new_norm_sq = state.agg(
            F.max(F.abs(residual)), F.sum(preconditioner * residual * residual)
        ).first()
        if (max_residual or 0.0) <= tolerance:
            return state
        state = state.withColumn(
            "direction", residual + new_norm_sq / norm_sq * direction
        ).drop("image")
    raise RuntimeError(f"the effects did not settle in {MAX_ITERATIONS} iterations")
