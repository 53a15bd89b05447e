"""Ridge regression on any number of sparse features, with the coefficients kept in a DataFrame."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import dot, vector_sum
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import materialize, release

# Convergence threshold for the preconditioned residual norm, relative to that of the zero solution.
TOLERANCE = 1e-5
MAX_ITERATIONS = 500


def fit_sparse_ridge(
    examples: DataFrame,
    value: Column,
    penalty: Column,
    width: int,
    tolerance: float = TOLERANCE,
) -> Lookup:
    """Fit a ``solution`` vector for each ``feature`` using preconditioned conjugate gradients.

    Each example has an array of distinct ``features`` that is its unique key, a ``weight``, and a
    ``weighted_target`` (its target vector times the weight). The design matrix ``value`` and the
    ``penalty`` are expressions on ``feature``; ``value`` may also use ``features``. Each iteration
    multiplies by the sparse design matrix and its transpose, so the Gram matrix is never formed.
    """
    entries = _explode_features(examples, value)
    hot_keys = HotKeys(entries)
    state = entries.groupBy("feature").agg(
        (F.sum(F.expr("weight * value * value")) + penalty).alias("diagonal"),
        vector_sum("weighted_target", width, "value").alias("error"),
    )
    zeros = F.array_repeat(F.lit(0.0), width)
    checkpoint = state = materialize(
        state.withColumns({"solution": zeros, "direction": zeros})
    )
    residual_sq_expr = F.zeroifnull(
        F.sum(dot("error", "error", width) / F.col("diagonal"))
    )
    (initial_residual_sq,) = state.agg(residual_sq_expr).first()
    directions = Lookup.measure(state.select("feature", "direction"), "feature")

    residual_sq, beta = initial_residual_sq, 0.0
    for _ in range(MAX_ITERATIONS):
        if residual_sq <= tolerance**2 * initial_residual_sq:
            solutions = Lookup.build(state.select("feature", "solution"), "feature")
            release(checkpoint)
            return solutions
        direction = _linear_combination(
            "error", 1 / F.col("diagonal"), "direction", beta
        )
        state = state.withColumn("direction", direction).drop("image")
        directions = replace(directions, table=state.select("feature", "direction"))
        gram_products = _gram_product(
            join_lookups(entries, directions, hot_keys=hot_keys), value, width
        )
        joined = state.join(gram_products.hint("merge"), "feature")
        regularized_product = _linear_combination("image", 1.0, "direction", penalty)
        previous_checkpoint = checkpoint
        checkpoint = materialize(joined.withColumn("image", regularized_product))
        release(previous_checkpoint)

        (curvature,) = checkpoint.agg(F.sum(dot("direction", "image", width))).first()
        alpha = residual_sq / curvature
        state = checkpoint.withColumn(
            "solution", _linear_combination("solution", 1.0, "direction", alpha)
        )
        state = state.withColumn(
            "error", _linear_combination("error", 1.0, "image", -alpha)
        )
        (new_residual_sq,) = state.agg(residual_sq_expr).first()
        residual_sq, beta = new_residual_sq, new_residual_sq / residual_sq
    raise RuntimeError(f"the regression did not settle in {MAX_ITERATIONS} iterations")


def _explode_features(examples: DataFrame, value: Column) -> DataFrame:
    return examples.withColumn("feature", F.explode("features")).withColumn(
        "value", value
    )


def _gram_product(entries: DataFrame, value: Column, width: int) -> DataFrame:
    """Multiply the ``direction`` vectors by the weighted Gram matrix ``X^T W X``."""
    predicted = vector_sum("direction", width, "weight * value").alias("predicted")
    by_feature = _explode_features(
        entries.groupBy("features").agg(predicted), value
    ).groupBy("feature")
    return by_feature.agg(vector_sum("predicted", width, "value").alias("image"))


def _linear_combination(
    left: str, a: Column | float, right: str, b: Column | float
) -> Column:
    return F.zip_with(left, right, lambda x, y: a * x + b * y)
