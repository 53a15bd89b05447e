"""Ranking metrics that evaluate recommendations against the items users later liked."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_ranking_metrics(recs: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Return one row of ``(n_users, hit_rate, precision, recall, ndcg, n_items_listed)``.

    ``recs`` holds up to ``k`` rows ``(user_id, place, item_id)`` per user, and ``relevant`` the
    ground-truth ``(user_id, item_id)`` pairs. Metrics are averaged over the ``n_users`` users
    present in both. ``n_items_listed`` counts the distinct items across all recommendations.
    """
    rank = F.col("place")
    is_relevant = F.col("is_liked")
    combined = recs.select("user_id", "item_id", rank).unionByName(
        relevant.select("user_id", "item_id", F.lit(True).alias("is_liked")),
        allowMissingColumns=True,
    )
    per_user = (
        combined.groupBy("user_id", "item_id")
        .agg(F.min(rank).alias("place"), F.bool_or(is_relevant).alias("is_liked"))
        .groupBy("user_id")
        .agg(
            F.count(rank).alias("n_listed"),
            F.count_if(is_relevant).alias("n_liked"),
            F.count(F.when(is_relevant, rank)).alias("n_hits"),
            F.sum(F.when(is_relevant, 1 / F.log2(rank + 1))).alias("gain"),
        )
        .filter("n_listed > 0 and n_liked > 0")
    )
    ideal_dcgs = list(
        itertools.accumulate(1 / math.log2(i + 1) for i in range(1, k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_liked", F.lit(k)).cast("int")
    )
    n_hits = F.col("n_hits")
    metrics = per_user.agg(
        F.count("*").alias("n_users"),
        F.avg((n_hits > 0).cast("int")).alias("hit_rate"),
        F.avg(n_hits / k).alias("precision"),
        F.avg(n_hits / F.col("n_liked")).alias("recall"),
        F.avg(F.zeroifnull("gain") / ideal_dcg).alias("ndcg"),
    )
    return metrics.withColumn(
        "n_items_listed", recs.agg(F.count_distinct("item_id")).scalar()
    )
