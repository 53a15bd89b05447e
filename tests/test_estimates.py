"""Tests that sketches, resampling and iterative solvers stay within their error bounds."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pytest import approx

from halfstar.models.joint_effects import fit_joint_effects
from halfstar.operators.sketches import estimate_distinct_by_period
from halfstar.operators.spectrum import singular_values
from halfstar.plans import diagnostics, effects, profiling
from halfstar.plans.common_sql import DEV_CTE
from halfstar.session import materialize, create_small_dataframe
from tests.support import connect_duckdb, create_ratings_df


def read_valid_ratings(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {DEV_CTE} SELECT user_id, item_id, rating FROM dev")
        .df()
    )


def assert_converged(ratings, effects_df):
    """Assert that refitting any effect with the others held fixed leaves it unchanged."""
    fitted = {(row.entity, row.id): row.effect for row in effects_df.collect()}
    assert len(fitted) == ratings.user_id.nunique() + ratings.item_id.nunique()
    for entity, other_entity, penalty in (("item", "user", 4.5), ("user", "item", 5)):
        other_effects = [
            fitted[other_entity, key] for key in ratings[f"{other_entity}_id"]
        ]
        residuals = ratings.rating - ratings.rating.mean() - other_effects
        grouped = residuals.groupby(ratings[f"{entity}_id"])
        for key, expected in (grouped.sum() / (grouped.size() + penalty)).items():
            assert fitted[entity, key] == approx(expected, abs=1e-4)


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    columns = (
        "id as user_id",
        "id % 50000 as item_id",
        "cast(null as timestamp_ntz) as rated_at",
    )
    (overall,) = estimate_distinct_by_period(
        spark.range(400_000).selectExpr(*columns)
    ).collect()
    assert tuple(overall) == (
        "all",
        400_000,
        approx(400_000, rel=0.03),
        approx(50_000, rel=0.03),
    )


@pytest.mark.parametrize(
    "triples",
    [
        [(1, 1, 3.0), (2, 1, 3.0)],
        [(k, k + step, 1 + k / 4 + step) for k in range(10) for step in (0, 1)] * 100,
    ],
    ids=["nothing to explain", "a chain of heavy pairs"],
)
def test_joint_effects_converge_on_edge_cases(spark, triples):
    ratings_df = create_ratings_df(spark, triples)
    assert_converged(ratings_df.toPandas(), fit_joint_effects(ratings_df).as_table())


@pytest.mark.parametrize(
    "dense",
    [
        np.zeros((3, 2)),
        np.outer(np.arange(1, 13), np.arange(1, 61)) / 100,
        np.diag([2.0] * 50),
        np.diag([3000, *np.linspace(2, 1, 80)]),
        np.array([[1.0, 2, 0, 4], [0, 1, 1, -1]]),
    ],
    ids=["zero", "rank one", "equal values", "one giant value", "two rows"],
)
def test_singular_values_of_special_matrices(spark, dense):
    rows = [(*index, value) for index, value in np.ndenumerate(dense)]
    entries_df = create_small_dataframe(
        spark, rows, "user_id long, item_id long, value double"
    )
    result_df = singular_values(entries_df, 10)
    expected = np.linalg.svd(dense, compute_uv=False)[:10]
    assert [row[1] for row in sorted(result_df.collect())] == approx(
        expected, rel=0.01, abs=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.approx_audience_counts,
        profiling.approx_activity_quantiles,
        effects.converged_effects,
        diagnostics.rmse_bootstrap_interval,
        diagnostics.residual_spectrum,
    ],
)
def test_returns_no_estimates_without_ratings(spark, untrained_dir, job):
    assert job(spark, untrained_dir).collect() == []


@pytest.mark.parametrize(
    "job, n_needed",
    [(diagnostics.residual_spectrum, 2), (effects.converged_effects, 3)],
)
def test_superseded_scratch_tables_are_deleted(spark, odd_dir, job, n_needed):
    def list_scratch_tables():
        return set(Path(urlparse(scratch_file).path).parents[1].iterdir())

    scratch_file = materialize(spark.range(1)).inputFiles()[0]
    tables_before = list_scratch_tables()
    result_df = job(spark, odd_dir)
    assert len(list_scratch_tables() - tables_before) == n_needed
    assert not result_df.isEmpty()
