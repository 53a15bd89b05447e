"""Tests for implicit-feedback ALS against a dense NumPy reference implementation."""

import numpy as np
import pytest
from pytest import approx

from halfstar.models.factors import FactorModel
from halfstar.models.implicit_factors import refresh_user_factors
from halfstar.operators import als, lookup
from halfstar.operators.als import FactorOptions, ImplicitFactorization
from halfstar.plans.common_sql import DEV_CTE
from halfstar.session import create_small_dataframe
from tests.support import query, get_shuffle_write_bytes, vectors_by_id

USER_ITEM_PAIRS_SQL = (
    f"WITH {DEV_CTE} SELECT user_id, item_id, avg(rating) FROM dev GROUP BY ALL"
)


class DenseProblem:
    def __init__(self, pairs, options):
        (_, rows), (_, columns) = (
            np.unique([p[k] for p in pairs], False, True) for k in (0, 1)
        )
        confidences = np.zeros((rows.max() + 1, columns.max() + 1))
        confidences[rows, columns] = [pair[2] for pair in pairs]
        self.x = confidences > 0
        self.w = 1 + confidences
        self.options = options

    def best_users(self, items):
        return self._best(self.x, self.w, items, self.options.user_penalty)

    def best_items(self, users):
        return self._best(self.x.T, self.w.T, users, self.options.item_penalty)

    def loss(self, users, items):
        return (
            np.sum(self.w * (self.x - users @ items.T) ** 2)
            + self.options.user_penalty * self.x.sum(axis=1) @ np.sum(users**2, axis=1)
            + self.options.item_penalty * self.x.sum(axis=0) @ np.sum(items**2, axis=1)
        )

    @staticmethod
    def _best(x, w, fixed_factors, penalty):
        grams = (fixed_factors.T * w[:, None]) @ fixed_factors
        grams += np.multiply.outer(
            penalty * x.sum(axis=1), np.eye(fixed_factors.shape[1])
        )
        return np.linalg.solve(grams, ((w * x) @ fixed_factors)[..., None])[..., 0]


def as_matrix(factors_df):
    return np.array([vector for _, vector in sorted(vectors_by_id(factors_df).items())])


@pytest.mark.parametrize("block_cells", [10_000, 200], ids=["1 block", "4 blocks"])
def test_each_iteration_matches_dense_reference(
    spark, odd_dir, monkeypatch, block_cells
):
    monkeypatch.setattr(als, "MAX_BLOCK_CELLS", block_cells)
    pairs = query(odd_dir, USER_ITEM_PAIRS_SQL)
    options = FactorOptions(4, 0.2, 0.05)
    pairs_df = create_small_dataframe(
        spark, pairs, "user_id long, item_id long, confidence double"
    )
    solver = ImplicitFactorization(pairs_df, options)
    reference = DenseProblem(pairs, options)
    initial_factors = solver.random_start(seed=1, mean=0.0)

    items = as_matrix(initial_factors)
    iterations = solver.iterate(initial_factors)
    for _ in range(2):
        users = reference.best_users(items)
        items = reference.best_items(users)
        loss, store_vectors = next(iterations)
        assert loss == approx(reference.loss(users, items), rel=1e-5)
    result = store_vectors()
    assert as_matrix(result.vectors("user")) == approx(users, abs=1e-4)
    assert as_matrix(result.vectors("item")) == approx(items, abs=1e-4)


def refreshed_users(spark, ratings_df):
    factors_expr = "transform(sequence(1, 10), k -> float(sin(id * k))) as factors"
    items_df = spark.range(997).selectExpr("id as item_id", "3L as n", factors_expr)
    empty_users_df = items_df.withColumnRenamed("item_id", "user_id").limit(0)
    model = FactorModel(FactorOptions(10, 0.1, 0.1), empty_users_df, items_df)
    return as_matrix(refresh_user_factors(model, ratings_df, ratings_df).users)


def test_refresh_does_not_shuffle_user_normal_equations(spark, many_partitions):
    ratings_df = spark.range(4000).selectExpr(
        "id div 4 user_id", "id % 997 item_id", "3D rating"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(refreshed_users(spark, ratings_df)) == 1000
    assert get_shuffle_write_bytes(spark) - bytes_before < 1000 * 8 * 55


def test_refresh_is_unchanged_when_users_are_split_across_tasks(spark, monkeypatch):
    ratings_df = spark.range(400).selectExpr(
        "least(id div 4, 50) user_id", "id item_id", "3D rating"
    )
    expected = refreshed_users(spark, ratings_df)
    monkeypatch.setattr(lookup, "GATHERED_ROWS", 100)
    assert refreshed_users(spark, ratings_df) == approx(expected, abs=1e-7)
