"""Test the blocked ALS solver against a row-by-row reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pytest import approx

from halfstar.kernels import als_blocks
from halfstar.kernels.arrays import groups
from halfstar.kernels.least_squares import Ridge, SparseRows, solve
from halfstar.models.factors import (
    OPTION_GRID,
    STANDARD_OPTIONS,
    cross_validate_factors,
)
from halfstar.operators import als
from halfstar.operators.als import Factorization, FactorOptions
from halfstar.sources.tables import RATING_BASE_COLUMNS, read_dev
from tests.support import (
    assert_rows,
    solve_ridge_vectors,
    record_stored_plans,
    vectors_by_id,
)

CANDIDATES = [FactorOptions(3, 0.2, 0.05), FactorOptions(8, 0.1, 0.1)]
FACTOR_SLICES = [slice(0, 3), slice(3, 11)]


@pytest.fixture
def ratings(spark, odd_dir):
    return read_dev(spark, odd_dir).select(*RATING_BASE_COLUMNS)


def reference_als(rows, item_factors, options, n_iterations):
    for _ in range(n_iterations):
        user_factors = solve_ridge_vectors(
            [(u, i, r) for _, u, i, r in rows], item_factors, options.user_penalty
        )
        item_factors = solve_ridge_vectors(
            [(i, u, r) for _, u, i, r in rows], user_factors, options.item_penalty
        )
    return user_factors, item_factors


def errors(rows, user_factors, item_factors):
    return np.array(
        [
            r - user_factors[u] @ item_factors[i]
            for _, u, i, r in rows
            if u in user_factors and i in item_factors
        ]
    )


def objective(rows, user_factors, item_factors, options):
    return sum(errors(rows, user_factors, item_factors) ** 2) + sum(
        options.user_penalty * user_factors[u] @ user_factors[u]
        + options.item_penalty * item_factors[i] @ item_factors[i]
        for _, u, i, _ in rows
    )


@pytest.mark.parametrize(
    "block_cells", [10_000, 300, 100], ids=["1 block", "3 blocks", "8 blocks"]
)
def test_factors_are_independent_of_block_count_and_hot_keys(
    ratings, monkeypatch, block_cells
):
    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", block_cells)
    factorization = Factorization(ratings, CANDIDATES[:1])
    initial_df = factorization.random_start(seed=1)
    result = factorization.alternate(initial_df, [1, 2])

    expected = reference_als(
        ratings.collect(), vectors_by_id(initial_df), CANDIDATES[0], 2
    )
    for entity, vectors in zip(("user", "item"), expected, strict=True):
        actual_df = result.vectors(entity)
        assert_rows(
            actual_df.drop("factors"), ratings.groupBy(f"{entity}_id").count().collect()
        )
        for key, vector in vectors_by_id(actual_df).items():
            assert vector == approx(vectors[key], abs=1e-3)


def test_jointly_trained_trials_and_candidates_match_separate_fits(
    ratings, monkeypatch
):
    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", 300)
    factorization = Factorization(
        ratings, CANDIDATES, 2, held_out_in=F.pmod("rating_id", 2)
    )
    initial_df = factorization.random_start(seed=1)
    metrics_df = factorization.alternate(
        initial_df, [1, 2], measured=[2], keep_vectors=False
    ).errors()

    rows = ratings.collect()
    initial_factors = vectors_by_id(initial_df)
    expected = []
    for trial in range(2):
        train = [row for row in rows if row.rating_id % 2 != trial]
        held_out = [row for row in rows if row.rating_id % 2 == trial]
        for candidate_idx, (options, columns) in enumerate(
            zip(CANDIDATES, FACTOR_SLICES, strict=True)
        ):
            candidate_factors = {
                item: vector[columns] for item, vector in initial_factors.items()
            }
            model = reference_als(train, candidate_factors, options, 2)
            split_residuals = [errors(split, *model) for split in (train, held_out)]
            rmse = [np.sqrt(np.mean(residuals**2)) for residuals in split_residuals]
            loss = objective(train, *model, options)
            expected.append(
                (trial, 2, candidate_idx, loss, *rmse, len(split_residuals[1]))
            )
    assert_rows(metrics_df, expected, tolerance=1e-4)


def test_short_per_trial_jobs_match_single_job(ratings, monkeypatch):
    def train():
        with Factorization(
            ratings, CANDIDATES[:1], 2, F.pmod("rating_id", 2)
        ) as factorization:
            result = factorization.alternate(
                factorization.random_start(seed=1), [1, 2], measured=[1, 2]
            )
        item_factors_df = result.vectors_by_trial("item")
        return result.errors(), item_factors_df.select(
            "trial", "item_id", "n", F.posexplode("factors")
        )

    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", 300)
    single_job_dfs = train()
    monkeypatch.setattr(als, "SHARED_TRIALS_BYTES", 1)
    monkeypatch.setattr(als, "SHARED_ITERATIONS_BYTES", 1)
    plans = record_stored_plans(monkeypatch, als)
    for actual_df, expected_df in zip(train(), single_job_dfs, strict=True):
        assert_rows(actual_df, expected_df.collect(), tolerance=1e-6)
    assert [n for plan in plans if (n := plan.count(") MapInArrow"))] == [3] * 4


def test_only_very_large_grid_searches_are_split():
    assert als.group_candidates(OPTION_GRID, 10**6) == [list(OPTION_GRID)]
    low_rank_groups = [list(OPTION_GRID[:3]), list(OPTION_GRID[3:5])]
    assert als.group_candidates(OPTION_GRID, 10**8) == low_rank_groups + [
        [o] for o in OPTION_GRID[5:]
    ]
    candidate_groups = als.group_candidates(OPTION_GRID, 10**11)
    assert [options for group in candidate_groups for options in group] == list(
        OPTION_GRID
    )
    assert (
        max(sum(options.n_factors for options in group) for group in candidate_groups)
        == 30
    )


def test_splitting_grid_search_preserves_cv_rmse(ratings, monkeypatch):
    joint_result = cross_validate_factors(
        ratings, CANDIDATES, n_folds=2, n_iterations=1
    )
    monkeypatch.setattr(als, "MAX_SHARED_BLOCKS", 2)
    monkeypatch.setattr(als, "MAX_BLOCK_NUMBERS", 3000)
    assert len(als.group_candidates(CANDIDATES, ratings.count())) == 2
    split_result = cross_validate_factors(
        ratings, CANDIDATES, n_folds=2, n_iterations=1
    )
    assert split_result.cv_rmse == approx(joint_result.cv_rmse, rel=1e-4)


def test_objective_is_comparable_to_mllib(spark, sample_dir):
    ratings = read_dev(spark, sample_dir).select(*RATING_BASE_COLUMNS)
    int32_id_ratings = ratings.filter(F.greatest("user_id", "item_id") < 2**31)
    factorization = Factorization(int32_id_ratings, [STANDARD_OPTIONS])
    metrics_df = factorization.alternate(
        factorization.random_start(seed=1), range(1, 11), measured=[10]
    ).errors()

    estimator = ALS(
        rank=10, regParam=0.1, maxIter=10, userCol="user_id", itemCol="item_id", seed=1
    )
    model = estimator.setNumBlocks(2).fit(int32_id_ratings)
    mllib_factors = vectors_by_id(model.userFactors), vectors_by_id(model.itemFactors)
    mllib_objective = objective(
        int32_id_ratings.collect(), *mllib_factors, STANDARD_OPTIONS
    )
    assert 0.98 < metrics_df.first().objective / mllib_objective < 1.001


def test_large_batch_solve_matches_individual_solves():
    rng = np.random.default_rng(0)
    ids = np.repeat(np.arange(900), rng.choice([1, 3, 12], 900))
    fixed_ids = rng.integers(40, size=len(ids))
    means = rng.uniform(0.5, 5, len(ids))
    vectors = rng.normal(size=(40, 6)).astype(np.float32)
    rows = SparseRows.of(
        ids, fixed_ids, np.ones(len(ids), int), means, np.zeros(len(ids))
    )
    expected = solve_ridge_vectors(
        zip(ids, fixed_ids, means, strict=True), dict(enumerate(vectors)), 0.01
    )
    actual = solve(rows, vectors, [Ridge(slice(0, 6), 0.01)])
    assert actual == approx(np.array(list(expected.values())), abs=1e-3)


@pytest.mark.parametrize("n_blocks", [4, 25, 100])
def test_arrow_batch_count_is_linear_in_block_count(n_blocks):
    users, items = np.random.default_rng(2).integers(5000, size=(2, 100_000))
    step = als_blocks.HalfIteration("user", [Ridge(slice(0, 3), 0.1)], n_blocks)
    cells = pa.table(
        {
            **dict(block=users % n_blocks, ids=users, hot=users < 0),
            **dict(
                partner_blocks=items % n_blocks,
                partners=items,
                partner_hot=items < n_blocks,
            ),
            **dict.fromkeys(
                ["held_out_in", "counts", "means", "spreads"], np.ones_like(users)
            ),
        }
    )
    layouts = [
        als_blocks.build_layout(cells.take(indices))
        for _, indices in groups(users % n_blocks)
    ]
    batches = [
        batch
        for layout in layouts
        for batch in als_blocks.run_step(layout.to_batches(), step)
    ]
    assert sum(map(len, batches)) > n_blocks**2
    assert len(batches) <= 6 * n_blocks


def test_solution_is_independent_of_other_rows_in_batch():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 6)).astype(np.float32)
    cells = (
        np.repeat(np.arange(400), 9),
        rng.integers(40, size=3600),
        np.ones(3600, int),
    )
    cells += rng.uniform(0.5, 5, 3600), np.zeros(3600)
    subset_factors, all_factors = (
        solve(
            SparseRows.of(*[field[:n] for field in cells]),
            vectors,
            [Ridge(slice(0, 6), 0.01)],
        )
        for n in (90, 3600)
    )
    assert np.array_equal(subset_factors, all_factors[:10])


def test_penalties_must_be_positive(ratings):
    with pytest.raises(ValueError, match="positive"):
        Factorization(ratings, [FactorOptions(5, 0.0, 0.1)])
