"""Approximate statistics for tables that are too large to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.attributes import month_start
from halfstar.operators.profile import entity_totals
from halfstar.session import materialize

PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
HEAVY_HITTER_FRACTION = 0.002

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# Bounds the relative rank error of the quantiles at 1/10,000.
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_by_period(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users and items per month, per year and overall.

    HyperLogLog sketches are built once, by month, then merged for the yearly and overall estimates.
    """
    monthly = ratings.groupBy(month_start().cast("string").alias("first_day")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("item_id", _SKETCH_BITS).alias("items"),
    )
    month = F.regexp_replace("first_day", "-01$", "")
    year = F.regexp_replace("first_day", "-[0-9]{2}-01$", "")
    periods = F.explode(F.array_compact(F.array(month, year, F.lit("all"))))
    return (
        monthly.withColumn("period_name", periods)
        .groupBy("period_name")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )


def activity_quantiles(
    ratings: DataFrame, probabilities: Sequence[float] = PROBABILITIES
) -> DataFrame:
    """Estimate quantiles of the per-user and per-item rating counts and mean ratings."""
    unpivoted = entity_totals(ratings).unpivot(
        "entity",
        [F.col("n").cast("double").alias("count"), F.col("mean_rating").alias("mean")],
        "statistic",
        "value",
    )
    quantiles = unpivoted.groupBy(
        F.concat_ws("_", "entity", "statistic").alias("measure")
    ).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", list(probabilities), _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    probability = F.lit(list(probabilities))[F.col("position")]
    exploded = quantiles.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    )
    return exploded.select("measure", probability.alias("probability"), "n", "estimate")


def find_heavy_hitters(
    ratings: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the items that account for at least ``min_fraction`` of all ratings.

    There are far fewer items than ratings, so map-side partial aggregation costs no more than a
    frequency sketch, needs one scan instead of two, and gives exact counts.
    """
    counts = materialize(
        ratings.groupBy("item_id").agg(F.count("*").alias("n_estimate"))
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_estimate")).scalar())
    return with_total.filter(F.col("n_estimate") / F.col("n_total") >= min_fraction)
