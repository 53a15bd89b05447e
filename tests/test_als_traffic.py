"""Test that ALS shuffle traffic is mostly limited to the factor vectors other blocks need."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from halfstar.kernels.arrays import compress_planes, decompress_planes
from halfstar.operators import als, als_layout
from halfstar.operators.als import Factorization, FactorOptions
from halfstar.operators.resident import ResidentBlocks
from halfstar.session import materialize
from tests.support import (
    assert_rows,
    create_ratings_df,
    record_stored_plans,
    session_settings,
    get_shuffle_write_bytes,
)
from tests.support import vectors_by_id as by_id
from tests.test_als import reference_als, errors, objective

OPTIONS = FactorOptions(10, 0.1, 0.05)


def measure_shuffle_bytes_per_iteration(spark, ratings):
    with Factorization(ratings, [OPTIONS]) as factorization:
        initial_df = factorization.random_start(seed=1)
        cumulative_bytes = [get_shuffle_write_bytes(spark)]
        for iterations in ([1], [1, 2]):
            factorization.alternate(initial_df, iterations)
            cumulative_bytes.append(get_shuffle_write_bytes(spark))
    return np.diff(cumulative_bytes, n=2)[0]


def test_iteration_does_not_shuffle_ratings(spark):
    ratings = spark.range(90_000).selectExpr(
        "id div 300 as user_id",
        "id % 300 as item_id",
        "pmod(hash(id), 4096) / 1024 + 1 as rating",
    )
    full_replication_bytes = 600 * 4 * 40
    assert (
        measure_shuffle_bytes_per_iteration(spark, ratings)
        < 1.5 * full_replication_bytes
    )


def generate_random_ratings(spark):
    """Generate 30 ratings each for 3,000 users over 2,000 items, so every block needs nearly every vector."""
    return spark.range(90_000).selectExpr(
        "id as rating_id",
        "id div 30 as user_id",
        "pmod(xxhash64(id), 2000) as item_id",
        "pmod(hash(id), 4096) / 1024 + 1 as rating",
    )


def test_grouped_blocks_share_one_copy_of_each_vector(spark, monkeypatch):
    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", 15_000)
    total_vector_bytes = 5000 * 40
    assert (
        measure_shuffle_bytes_per_iteration(spark, generate_random_ratings(spark))
        < 2.5 * total_vector_bytes
    )


def test_factors_are_identical_with_and_without_block_grouping(spark, monkeypatch):
    def train():
        with Factorization(generate_random_ratings(spark), [OPTIONS]) as factorization:
            result = factorization.alternate(factorization.random_start(seed=1), [1])
        return factorization._n_seats, sorted(result.vectors("item").collect())

    group_size, grouped_factors = train()
    monkeypatch.setattr(als, "MAX_TEAM_TRAFFIC", 0)
    assert group_size == 2 and train() == (1, grouped_factors)


def count_half_iterations_per_job(spark, monkeypatch, n_iterations):
    """Train with two folds and return the number of half-iterations in each job."""
    plans = record_stored_plans(monkeypatch, als)
    with Factorization(
        generate_random_ratings(spark), [OPTIONS], 2, F.pmod("rating_id", 2)
    ) as factorization:
        initial_df = factorization.random_start(seed=1)
        eval_iterations = [n_iterations]
        factorization.alternate(
            initial_df,
            range(1, n_iterations + 1),
            measured=eval_iterations,
            keep_vectors=False,
        )
    return [n - 1 for plan in plans if (n := plan.count(") MapInArrow"))]


def test_job_shuffle_budget_scales_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr(als, "MIN_JOB_BYTES", 1)
    monkeypatch.setattr(als, "JOB_BYTES_PER_RATING", 12)
    assert count_half_iterations_per_job(spark, monkeypatch, n_iterations=2) == [2, 2]


def test_sequential_folds_each_get_full_job_budget(spark, monkeypatch):
    monkeypatch.setattr(als, "SHARED_TRIALS_BYTES", 1)
    monkeypatch.setattr(als, "SHARED_ITERATIONS_BYTES", 1_000_000)
    assert count_half_iterations_per_job(spark, monkeypatch, n_iterations=2) == [4, 4]


def test_single_rating_user_factors_are_not_shuffled(spark):
    ratings = spark.range(50_000).selectExpr(
        "id as user_id",
        "id % 200 as item_id",
        "pmod(hash(id), 4096) / 1024 + 1 as rating",
    )
    assert measure_shuffle_bytes_per_iteration(spark, ratings) < 2 * 50_000


@pytest.mark.parametrize("sends_lone_users", [False, True])
def test_multi_chunk_blocks_match_reference_als(spark, monkeypatch, sends_lone_users):
    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", 700)
    monkeypatch.setattr(als, "MAX_CHUNK_CELLS", 90)
    monkeypatch.setattr(als_layout, "SIZING_RATINGS", 500)
    rng = np.random.default_rng(0)
    ids = np.append([-(2**63), 2**63 - 1, 0], rng.integers(-(2**63), 2**63, 900))
    users, items = (
        ids[(n * rng.random(2000) ** 4).astype(int)].tolist() for n in (900, 200)
    )
    rating_values = (rng.integers(1, 11, 2000) / 2).tolist()
    ratings = create_ratings_df(
        spark, zip(users, items, rating_values, strict=True)
    ).repartition(3)
    with Factorization(
        ratings, [OPTIONS], 2, F.pmod("rating_id", 3), sends_lone_users
    ) as factorization:
        initial_factors = factorization.random_start(seed=1)
        result, initial_factors = factorization.alternate(
            initial_factors, [1, 2], measured=[2]
        ), by_id(initial_factors)

    rows, expected = ratings.collect(), []
    for trial in range(2):
        train = [row for row in rows if row.rating_id % 3 != trial]
        held_out = [row for row in rows if row.rating_id % 3 == trial]
        model = reference_als(train, initial_factors, OPTIONS, 2)
        for entity, vectors in zip(("user", "item"), model, strict=True):
            actual_df = (
                result.vectors_by_trial(entity)
                .filter(F.col("trial") == trial)
                .drop("trial")
            )
            assert by_id(actual_df) == {
                key: approx(vector, abs=1e-3) for key, vector in vectors.items()
            }
        split_residuals = [errors(split, *model) for split in (train, held_out)]
        rmse = [np.sqrt(np.mean(residuals**2)) for residuals in split_residuals]
        expected.append(
            (
                trial,
                2,
                0,
                objective(train, *model, OPTIONS),
                *rmse,
                len(split_residuals[1]),
            )
        )
    assert_rows(result.errors(), expected, tolerance=1e-4)


@pytest.mark.parametrize("keeps_partitions", ["true", "false"])
def test_messages_are_colocated_with_their_block_in_a_dedicated_partition(
    spark, keeps_partitions
):
    blocks = ResidentBlocks(
        materialize(spark.range(21).selectExpr("int(id % 7) as block")), 7
    )
    messages_df = spark.range(10).selectExpr("int(14 + id % 5) as block", "id")
    with session_settings(
        spark, {"spark.sql.unionOutputPartitioning": keeps_partitions}
    ):
        inboxes_df = blocks.inboxes(messages_df, range(14, 19))
        block_partitions = inboxes_df.select("block", F.spark_partition_id()).collect()
    blocks.release()
    assert sorted(block_partitions) == [
        (14 + partition_id, partition_id) for partition_id in range(5) for _ in range(5)
    ]


def test_byte_plane_compression_is_lossless():
    floats = np.append(
        np.random.default_rng(0).normal(size=9000), [np.nan, -0.0, np.inf]
    )
    arrays = dict(
        floats=floats.astype(np.float32), ids=np.array([-(2**63), 0, 2**63 - 1])
    )
    arrays |= dict(flags=floats > 0, none=np.empty(0, np.float32))
    decompressed = decompress_planes(compress_planes(arrays))
    assert {n: v.tobytes() for n, v in decompressed.items()} == {
        n: v.tobytes() for n, v in arrays.items()
    }
