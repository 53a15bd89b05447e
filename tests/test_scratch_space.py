"""Tests that iterative training retains scratch files only for the current iteration."""

from halfstar.models.factors import (
    fit_factors,
    train_with_curve,
    cross_validate_factors,
)
from halfstar.models.implicit_factors import fit_implicit_factors
from halfstar.operators.als import FactorOptions, ImplicitFactorization
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, temporary_defaults
from tests.support import create_ratings_df, list_scratch_files

TRIPLES = [
    (user, item, 1.0 + (user + item) % 4)
    for user in range(12)
    for item in range(user % 5)
]
OPTIONS = FactorOptions(2, 0.1, 0.1)


def test_training_retains_only_factor_table(spark):
    files_before = list_scratch_files(spark)
    model = fit_factors(create_ratings_df(spark, TRIPLES), OPTIONS, n_iterations=6)
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in list_scratch_files(spark) - files_before
            }
        )
        == 1
    )
    assert model.items.count() == 4


def test_scratch_file_count_is_constant_across_implicit_iterations(spark):
    pairs_df = create_ratings_df(spark, TRIPLES).withColumnRenamed(
        "rating", "confidence"
    )
    files_before = list_scratch_files(spark)
    solver = ImplicitFactorization(pairs_df, OPTIONS)
    iterations = zip(
        range(3), solver.iterate(solver.random_start(1, mean=0.0)), strict=False
    )
    assert len({len(list_scratch_files(spark) - files_before) for _ in iterations}) == 1


def test_temporary_setting_persists_until_all_overlapping_contexts_exit(spark):
    (key,) = SHUFFLE_CLEANUP_SETTINGS
    first, second = (
        temporary_defaults(spark, SHUFFLE_CLEANUP_SETTINGS) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "true"
    assert spark.conf.get(key, None) is None


def count_tables_after_fit(spark, fit):
    """Count the scratch tables left by `fit`, asserting that it leaves no new cached RDDs."""
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    files_before = list_scratch_files(spark)
    rdd_ids_before = set(get_cached_rdds())
    fit(create_ratings_df(spark, TRIPLES))
    assert set(get_cached_rdds()) <= rdd_ids_before
    return len(
        {path.rpartition("/")[0] for path in list_scratch_files(spark) - files_before}
    )


def test_implicit_training_retains_only_factor_table(spark):
    assert (
        count_tables_after_fit(
            spark, lambda df: fit_implicit_factors(df, OPTIONS, tolerance=1)
        )
        == 1
    )


def test_train_with_curve_retains_only_saved_model(spark, tmp_path):
    def train(df):
        train_with_curve(df, df, str(tmp_path), OPTIONS, n_iterations=1)

    assert count_tables_after_fit(spark, train) == 0


def test_cross_validation_cleans_up_scratch_tables(spark):
    assert (
        count_tables_after_fit(
            spark, lambda df: cross_validate_factors(df, [OPTIONS], 2, 1)
        )
        == 0
    )
