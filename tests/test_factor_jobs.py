"""Tests for cold-start vectors, resumed training, model selection and feature model predictions."""

import math

import numpy as np
import pytest
from pytest import approx

from halfstar.functions.numeric import rmse
from halfstar.models.factors import FactorModel, FactorSearch, train_with_curve
from halfstar.models.genre_vectors import estimate_cold_start_vectors
from halfstar.operators.als import Factorization, FactorOptions
from halfstar.plans import context
from halfstar.plans.common_sql import DEV_CTE, with_effects
from halfstar.session import create_small_dataframe
from halfstar.sources.tables import read_dev, read_holdout
from halfstar.sources.versions import read_table, write_table
from tests.support import (
    assert_rows,
    query,
)


def compute_item_means(data_dir):
    return dict(
        query(
            data_dir,
            f"WITH {DEV_CTE} SELECT item_id, avg(rating) FROM dev GROUP BY ALL",
        )
    )


def test_cold_start_item_uses_genre_offsets(spark):
    # An item with 20 ratings has weight 1/2, so a genre's offset is 1/2 / (1/2 + 2) of its item's.
    vectors = [(1, 20, [6.0]), (2, 20, [-4.0])]
    items_df = create_small_dataframe(
        spark, vectors, "item_id long, n long, factors array<float>"
    )
    genres = ["Up", "Down", " UP|up|", "Up|Down", "Unheard|Down", "", None]
    movies_df = create_small_dataframe(
        spark, enumerate(genres, start=1), "item_id long, genres string"
    )
    result_df = estimate_cold_start_vectors(
        FactorModel(FactorOptions(1, 0.1, 0.1), items_df, items_df), movies_df
    )
    assert_rows(
        result_df.select("item_id", result_df.factors[0]),
        [(3, 2), (4, 1), (5, 0), (6, 1), (7, 1)],
    )


def test_cold_start_uses_all_genres_at_high_cardinality(spark, no_broadcast):
    rng, n_genres = np.random.default_rng(0), 700
    genres = [
        {item % n_genres, *rng.integers(20, size=item % 3).tolist()}
        for item in range(1600)
    ]
    design = np.ones((len(genres), n_genres + 1))
    design[:, 1:] = [
        np.isin(range(n_genres), [*ids]) / math.sqrt(len(ids)) for ids in genres
    ]
    vectors = rng.normal(1, 1, (900, 2)).astype(np.float32)
    gram = design[:900].T @ design[:900] / 2 + np.diag([0] + [2] * n_genres)
    expected = design[900:] @ np.linalg.solve(gram, design[:900].T @ vectors / 2)

    item_rows = [(item, 20, vector) for item, vector in enumerate(vectors.tolist())]
    items_df = create_small_dataframe(
        spark, item_rows, "item_id long, n long, factors array<float>"
    )
    genre_strings = [
        "|".join(f"genre {genre_id}" for genre_id in ids) for ids in genres
    ]
    movies_df = create_small_dataframe(
        spark, enumerate(genre_strings), "item_id long, genres string"
    )
    result_df = estimate_cold_start_vectors(
        FactorModel(FactorOptions(2, 0.1, 0.1), items_df, items_df), movies_df
    )
    assert np.array([row.factors for row in sorted(result_df.collect())]) == approx(
        expected, abs=1e-3
    )


def test_training_resumes_only_with_same_data_and_settings(
    spark, odd_dir, tmp_path, monkeypatch
):
    dev_df = read_dev(spark, odd_dir)
    holdout_df = read_holdout(spark, odd_dir)
    path = str(tmp_path)
    curve = train_with_curve(dev_df, holdout_df, path, n_iterations=1).collect()
    monkeypatch.delattr(Factorization, "alternate")
    assert (
        train_with_curve(
            dev_df.repartition(3), holdout_df, path, n_iterations=1
        ).collect()
        == curve
    )
    for ratings_df, seed in ((dev_df, 2), (dev_df.replace(4.0, 4.5, "rating"), 1)):
        with pytest.raises(ValueError, match="other settings"):
            train_with_curve(ratings_df, holdout_df, path, seed=seed)


def test_search_selects_simplest_candidate_on_tie(spark):
    errors = dict.fromkeys([(20, 0.01, 0.01), (10, 0.1, 0.01), (10, 0.01, 0.1)], 0.7)
    errors[5, 0.1, 0.1] = None
    search = FactorSearch(
        spark, {FactorOptions(*key): error for key, error in errors.items()}
    )
    assert search.best == (10, 0.01, 0.1)


def test_feature_model_scores_identical_edge_case_rows_consistently(spark, odd_dir):
    input_cols = ["user_id", "item_id", "genres", "rated_at"]
    predictions_df = context.feature_model_predictions(spark, odd_dir)
    joined_df = read_holdout(spark, odd_dir).join(predictions_df, "rating_id", "left")
    first_seen = {}
    for *row, prediction in joined_df.select(*input_cols, "prediction").collect():
        assert math.isfinite(prediction)
        assert first_seen.setdefault(tuple(row), prediction) == approx(
            prediction, abs=1e-12
        )
