"""Implicit-feedback matrix factorization, treating every unrated movie as a weak negative signal.

The dot product of a user vector and an item vector is a preference score: near 1 for pairs similar
to the observed ones and near 0 otherwise. It ranks recommendations and is not a predicted rating.
"""

import warnings
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.functions.numeric import vector_sum
from halfstar.models.factors import STANDARD_OPTIONS, FactorModel
from halfstar.operators.als import FactorOptions, ImplicitFactorization
from halfstar.operators.dense import gram_matrix, solve_symmetric
from halfstar.operators.lookup import Lookup, join_lookups, repartition_with_salting
from halfstar.session import materialize, release

# Confidence added per star of a user-item pair's mean rating, on top of the baseline of 1.
CONFIDENCE_PER_STAR = 1.0

# Training stops when an iteration's relative loss improvement falls below this threshold.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class ImplicitFit:
    """A fitted model and its loss per iteration. Its ``n`` counts distinct user-item pairs."""

    model: FactorModel
    losses: list[float]


def fit_implicit_factors(
    ratings: DataFrame,
    options: FactorOptions = STANDARD_OPTIONS,
    confidence_per_star: float = CONFIDENCE_PER_STAR,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> ImplicitFit:
    """Factorize the full user-item matrix of the valid ratings until the loss converges.

    Warns if it has not converged after ``max_iterations``. Penalties apply once per user-item pair.
    """
    interactions = materialize(_aggregate_pair_confidence(ratings, confidence_per_star))
    with ImplicitFactorization(interactions, options) as solver:
        release(interactions)

        losses: list[float] = []
        iterations = solver.iterate(solver.random_start(seed, mean=0.0))
        while True:
            loss, store_vectors = next(iterations)
            losses.append(loss)
            if len(losses) > 1 and loss >= (1 - tolerance) * losses[-2]:
                break
            if len(losses) >= max_iterations:
                message = f"the factors did not settle in {len(losses)} iterations"
                warnings.warn(message, stacklevel=2)
                break
        result = store_vectors()
    model = FactorModel(options, result.vectors("user"), result.vectors("item"))
    return ImplicitFit(model, losses)


def refresh_user_factors(
    model: FactorModel,
    ratings: DataFrame,
    users: DataFrame,
    confidence_per_star: float = CONFIDENCE_PER_STAR,
) -> FactorModel:
    """Recompute the factors of each new or existing ``user_id`` in ``users`` without retraining.

    ``ratings`` must contain all valid ratings to date. Ratings of items without factors are
    ignored, and users with no other ratings are left unchanged, as are all other vectors.

    A user's normal equations are sums over rated pairs, so Spark can use partial aggregation for
    any number of ratings. Unrated pairs contribute through the item Gram matrix, which is shared
    by all users.
    """
    n_factors = model.options.n_factors
    penalty = model.options.user_penalty
    item_vectors = model.items.select(
        "item_id", F.col("factors").cast("array<double>").alias("vector")
    )
    gram = gram_matrix(item_vectors, n_factors)
    upper_triangle = [
        F.expr(f"sum(confidence * vector[{row}] * vector[{column}])")
        + float(gram[row, column])
        for row, column in zip(*np.triu_indices(n_factors), strict=True)
    ]

    requested_users = Lookup.build(users.select("user_id").distinct(), "user_id")
    interactions = materialize(
        _aggregate_pair_confidence(
            join_lookups(ratings, requested_users, how="semi"), confidence_per_star
        )
    )
    item_lookup = Lookup.measure(model.items.select("item_id", "factors"), "item_id")
    matched = repartition_with_salting(
        join_lookups(interactions, item_lookup, how="inner"),
        "user_id",
        "item_id",
        traffic=interactions,
    )
    matched = matched.withColumn("vector", matched.factors.cast("array<double>"))
    sums = matched.groupBy("user_id").agg(
        F.count("*").alias("n"),
        F.array(*upper_triangle).alias("triangle"),
        vector_sum("vector", n_factors, "1 + confidence").alias("target"),
    )
    ridge_diagonal = F.array_repeat(sums.n * float(penalty), n_factors)
    factors = solve_symmetric(
        sums.triangle, ridge_diagonal, sums.target, n_factors
    ).cast("array<float>")
    updated_users = materialize(sums.select("user_id", "n", factors.alias("factors")))
    release(requested_users.table, interactions)

    unchanged_users = join_lookups(
        model.users,
        Lookup.measure(updated_users.select("user_id"), "user_id"),
        how="anti",
    )
    return replace(model, users=unchanged_users.unionByName(updated_users))


def _aggregate_pair_confidence(
    ratings: DataFrame, confidence_per_star: float
) -> DataFrame:
    if confidence_per_star <= 0:
        raise ValueError(f"the confidence must be positive: {confidence_per_star}")
    confidence = (confidence_per_star * F.avg("rating")).alias("confidence")
    return ratings.groupBy("user_id", "item_id").agg(confidence)
