"""Attribute a factor model's predictions to the user's most influential ratings.

With item vectors fixed, a user's optimal vector is ``p = A^-1 sum(rating * q)`` over their ratings,
where ``A = sum(q q') + n * penalty * I``. A prediction ``p.t`` is therefore a weighted sum of those
ratings with weights ``(A^-1 t).q``, so each item's contribution can be computed without refitting.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import round_for_sorting, constant, dot, vector_sum
from halfstar.models.factors import FactorModel
from halfstar.operators.dense import solve_symmetric
from halfstar.operators.lookup import Lookup, join_lookups, repartition_with_salting
from halfstar.operators.ordering import top_k_rows_per_group
from halfstar.operators.tiling import LEFT, RIGHT, Tiling
from halfstar.session import materialize, release

N_REASONS = 3

# Approximate limit on items per side of a tile when joining a user's requested and rated items.
ITEMS_PER_TILE = 1000

_PAIR_KEYS = ("user_id", "item_id")


def explain_predictions(
    model: FactorModel, ratings: DataFrame, requests: DataFrame, k: int = N_REASONS
) -> DataFrame:
    """Add ``prediction``, ``reason_ids`` and ``contributions``, dropping cold-start requests.

    Each user's vector is recomputed from their ``ratings`` of known items. An item's contribution
    is how much the prediction would drop if the user had given it the mean rating. The reasons
    are the top ``k`` rated items by absolute contribution, with ties broken by smaller id.
    """
    if model.l1_penalties.user or model.options.user_penalty <= 0:
        raise ValueError(
            "a user's vector is linear in their ratings only under an L2 penalty"
        )
    width = model.options.n_factors
    items = Lookup.measure(model.items.select("item_id", "factors"), "item_id")
    pairs = ratings.groupBy(*_PAIR_KEYS).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    history = materialize(join_lookups(pairs, items, how="inner"))
    (mean_rating,) = history.agg(F.sum("total") / F.sum("n")).first()
    targets = _with_directions(
        requests, history, items, model.options.user_penalty, width
    )

    centered_sum = (history.total - history.n * constant(mean_rating)).alias("surplus")
    rated = history.select(
        "user_id", history.item_id.alias("reason_id"), centered_sum, "factors"
    )
    tiling = Tiling(targets, rated, "user_id", ITEMS_PER_TILE)
    left = tiling.partition(tiling.place(targets, LEFT, "item_id"))
    right = tiling.partition(tiling.place(rated, RIGHT, "reason_id"))
    contribution = F.col("surplus") * dot("direction", "factors", width)
    contributions = left.join(right.hint("merge"), tiling.columns).select(
        *_PAIR_KEYS, "prediction", "reason_id", contribution.alias("contribution")
    )
    order_by = [round_for_sorting(F.abs("contribution")).desc(), "reason_id"]
    reasons = F.sort_array(
        F.collect_list(F.struct("place", "reason_id", "contribution"))
    )
    explanations = top_k_rows_per_group(contributions, _PAIR_KEYS, order_by, k).groupBy(
        *_PAIR_KEYS
    )
    explanations = explanations.agg(
        F.max("prediction").alias("prediction"),
        reasons.reason_id.alias("reason_ids"),
        reasons.contribution.alias("contributions"),
    )
    explanations = Lookup.build(explanations, *_PAIR_KEYS)
    release(history, targets)
    return join_lookups(requests, explanations, how="inner")


def _with_directions(
    requests: DataFrame, history: DataFrame, items: Lookup, penalty: float, width: int
) -> DataFrame:
    """Materialize ``direction`` (``A^-1 t``) and ``prediction`` for each distinct scorable pair."""
    indices = itertools.combinations_with_replacement(range(width), 2)
    triangle_sql = ", ".join(
        f"sum(n * double(factors[{i}]) * factors[{j}])" for i, j in indices
    )
    target_users = Lookup.build(requests.select("user_id").distinct(), "user_id")
    user_history = join_lookups(history, target_users, how="semi")
    # A shuffle join has already partitioned the rows, so repartition only after a broadcast join.
    if target_users.fits_broadcast:
        user_history = repartition_with_salting(
            user_history, *_PAIR_KEYS, traffic=history
        )
    equations = user_history.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.expr(f"array({triangle_sql})").alias("triangle"),
        vector_sum("factors", width, "total").alias("pull"),
    )
    equations = Lookup.build(equations, "user_id")
    pairs = join_lookups(
        requests.select(*_PAIR_KEYS).distinct(), items, equations, how="inner"
    )
    ridge = F.array_repeat(pairs.n * constant(penalty), width)
    direction = solve_symmetric(
        pairs.triangle, ridge, pairs.factors.cast("array<double>"), width
    )
    pairs = pairs.withColumn("direction", direction)
    prediction = dot("direction", "pull", width).alias("prediction")
    materialized = materialize(pairs.select(*_PAIR_KEYS, "direction", prediction))
    release(equations.table, target_users.table)
    return materialized
