"""Test block-based user effect fitting against a row-level pandas reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.kernels.user_effects import USER_SUMS
from halfstar.models.joint_effects import fit_joint_effects
from halfstar.models.variance_components import estimate_effects
from halfstar.operators import user_blocks
from halfstar.operators.user_blocks import UserBlocks
from tests.support import assert_rows, create_ratings_df, get_shuffle_write_bytes

N_RATINGS = 40_000


def generate_random_ratings(spark):
    key_exprs = "pmod(xxhash64(id), 5000) AS user_id", "id % 101 AS item_id"
    rating_expr = (
        "1D + user_id % 2 + item_id % 3 + pmod(hash(user_id, item_id), 2) AS rating"
    )
    return (
        spark.range(N_RATINGS, numPartitions=4)
        .selectExpr(*key_exprs)
        .selectExpr("*", rating_expr)
    )


@pytest.mark.parametrize(
    "block_ratings, rating_weight", [(10_000, 1.0), (200, 1.0), (200, 0.0)]
)
def test_user_effect_sums_are_independent_of_block_size_and_user_skew(
    spark, monkeypatch, block_ratings, rating_weight
):
    monkeypatch.setattr(user_blocks, "MAX_BLOCK_RATINGS", block_ratings)
    rng = np.random.default_rng(0)
    users = np.append(rng.integers(90, size=500), np.repeat([-7, 2**40], 150))
    items = rng.integers(30, size=800)
    rating_values = rng.integers(1, 11, 800) / 2
    pdf = pd.DataFrame(dict(user=users, item=items, rating=rating_values))
    residuals = rating_weight * (pdf.rating - 3) - pdf.item / 10
    by_user = residuals.groupby(pdf.user)
    b_u = by_user.sum() / (by_user.size() + 5)

    ratings_df = create_ratings_df(spark, pdf.itertuples(index=False))
    with UserBlocks(ratings_df, len(pdf), mu=3.0) as blocks:
        rated_items_df = ratings_df.select("item_id").distinct()
        result_df = blocks.with_pulls(
            rated_items_df, F.col("item_id") / 10, 5.0, rating_weight
        )
    assert_rows(
        result_df.select("item_id", "pull"),
        pdf.user.map(b_u).groupby(items).sum().items(),
    )
    sse_reduction = sum(residuals**2 - (residuals - pdf.user.map(b_u)) ** 2)
    sums = (
        len(b_u),
        sum(b_u),
        sum(b_u**2),
        sum(by_user.size() / (by_user.size() + 5)),
        sse_reduction,
    )
    assert_rows(result_df.agg(*map(F.sum, USER_SUMS)), [sums])


def test_joint_effects_do_not_shuffle_ratings_every_iteration(spark, no_broadcast):
    bytes_before = get_shuffle_write_bytes(spark)
    fit_joint_effects(generate_random_ratings(spark))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 80 * N_RATINGS


def test_estimated_effects_do_not_shuffle_ratings_every_iteration(spark, no_broadcast):
    bytes_before = get_shuffle_write_bytes(spark)
    assert estimate_effects(generate_random_ratings(spark)).settled
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 80 * N_RATINGS
