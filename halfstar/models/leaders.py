"""Monte Carlo estimates of each item's probability of ranking in the top k.

Effects are sampled repeatedly from their estimated distributions, and each draw is ranked. Within
a draw, the minimum over k likely top items is a lower bound on the k-th largest value. Values below
it are filtered map-side, so few are sorted and each task shuffles at most k rows per draw.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED, uniform
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.ordering import top_k_rows_per_group
from halfstar.session import materialize, release, compute_task_count

N_TOP_ITEMS = 10
N_DRAWS = 1000

VALUES_PER_TASK = 100_000_000


def estimate_top_k_probabilities(
    items: DataFrame,
    k: int = N_TOP_ITEMS,
    n_draws: int = N_DRAWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``first_chance`` and ``top_chance``, the probabilities of ranking first and in the top k.

    ``items`` has one row per ``item_id``, with a normally distributed ``effect`` and its
    ``std_error``. Ties go to the smaller id. Probabilities are fractions of the draws, so the two
    columns sum to 1 and ``k`` respectively.
    """
    if min(k, n_draws) < 1:
        raise ValueError(
            f"need at least one leader and one draw, not {k} and {n_draws}"
        )
    estimates = items.select("item_id", "effect", "std_error")
    lower_bound_desc = (estimates.effect - 2 * estimates.std_error).desc()
    top_item_samples = sample_effects(
        estimates.orderBy(lower_bound_desc, "item_id").limit(k), n_draws, seed
    )
    thresholds = materialize(
        top_item_samples.groupBy("draw").agg(F.min("value").alias("floor"))
    )

    # Each item expands into many draws, which adaptive coalescing cannot infer from input size.
    n_tasks = compute_task_count(
        items.sparkSession, items.count() * n_draws, VALUES_PER_TASK
    )
    samples = sample_effects(estimates.repartition(n_tasks, "item_id"), n_draws, seed)
    # Broadcast the thresholds (one per draw) regardless of the session's auto-broadcast limit, to
    # avoid shuffling the samples.
    candidates = (
        samples.join(F.broadcast(thresholds), "draw")
        .filter("value >= floor")
        .drop("floor")
    )
    top_k = top_k_rows_per_group(candidates, ["draw"], [F.desc("value"), "item_id"], k)
    counts = dict(first_chance=F.count_if(top_k.place == 1), top_chance=F.count("*"))
    probabilities = top_k.groupBy("item_id").agg(
        *[(counts[name] / n_draws).alias(name) for name in counts]
    )
    probabilities = Lookup.build(probabilities, "item_id")
    release(thresholds)
    return join_lookups(items, probabilities).fillna(0.0, list(counts))


def sample_effects(
    estimates: DataFrame, n_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return deterministic normal samples as ``(item_id, draw, value)``, using Box-Muller."""
    u1, u2 = (uniform(seed, "item_id", "draw", F.lit(stream)) for stream in range(2))
    standard_normal = F.sqrt(-2 * F.log(F.greatest(u1, F.lit(2.0**-64)))) * F.cos(
        math.tau * u2
    )
    value = (F.col("effect") + F.col("std_error") * standard_normal).alias("value")
    draw_ids = F.explode(F.sequence(F.lit(1), F.lit(n_draws)))
    return estimates.withColumn("draw", draw_ids).select("item_id", "draw", value)
