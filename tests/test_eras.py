"""Tests for the era model on ratings with injected mean shifts."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from halfstar.models.eras import EraModel, fit_eras
from halfstar.plans import context
from halfstar.plans.context_sql import ERA_PREDICTIONS
from halfstar.session import create_small_dataframe
from halfstar.sources.versions import read_table
from tests.support import assert_matches_sql, create_ratings_df, write_inputs

START = datetime(2020, 1, 1)


def generate_ratings_with_shifts(seed, n):
    """Yield ratings shifted up on day 10 (all) and 25 (user 7), and down on days 20-29 (item 3)."""
    rng = np.random.default_rng(seed)
    for rating_id in range(n):
        user, item, day = rng.integers(40, size=3).tolist()
        item_shift = item == 3 and 20 <= day < 30
        user_shift = user == 7 and day >= 25
        rating = 2.5 + 0.5 * (day >= 10) - item_shift + user_shift + rng.normal(0, 0.2)
        yield rating_id, user, item, rating, (
            START + timedelta(day) if rating_id % 200 else None
        )


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("eras")
    data_dir = write_inputs(
        base_dir,
        dev_ratings=generate_ratings_with_shifts(1, 12_000),
        holdout_ratings=generate_ratings_with_shifts(2, 900),
    )
    return data_dir, base_dir, context.era_predictions(spark, data_dir, base_dir)


def test_detects_exactly_the_injected_shifts(spark, study):
    _, output_dir, _ = study
    eras = (
        read_table(spark, f"{output_dir}/rating_eras")
        .orderBy("entity", "first_day")
        .collect()
    )
    assert [row[:4] for row in eras] == [
        ("all", 0, None, date(2020, 1, 10)),
        ("all", 0, date(2020, 1, 11), None),
        ("item", 3, None, date(2020, 1, 20)),
        ("item", 3, date(2020, 1, 21), date(2020, 1, 30)),
        ("item", 3, date(2020, 1, 31), None),
        ("user", 7, None, date(2020, 1, 25)),
        ("user", 7, date(2020, 1, 26), None),
    ]
    shift_sizes = np.diff([row.effect for row in eras])[[0, 2, 3, 5]]
    assert shift_sizes == approx([0.5, -1, 1, 1], abs=0.15)


def test_predictions_match_sql_and_reduce_error_to_noise_level(study):
    data_dir, _, predictions_df = study
    assert_matches_sql(predictions_df, ERA_PREDICTIONS, data_dir)
    _, rating, static, adjusted = np.array(predictions_df.collect()).T
    assert np.std(rating - adjusted) < 0.22 and np.std(rating - static) > 0.29


def test_saved_model_scores_any_timestamp_without_retraining(spark, study, monkeypatch):
    data_dir, model_dir, _ = study
    monkeypatch.delattr(context, "fit_eras")
    predictions_df = context.era_predictions(spark, data_dir, model_dir=model_dir)
    assert_matches_sql(predictions_df, ERA_PREDICTIONS, data_dir)

    timestamps = [
        datetime(1960, 1, 1),
        START,
        START + timedelta(39),
        datetime(2099, 1, 1),
        None,
    ]
    rows = [(i, 7, 999, timestamp) for i, timestamp in enumerate(timestamps)]
    requests_df = create_small_dataframe(
        spark, rows, "n int, user_id long, item_id long, asked timestamp_ntz"
    )
    model = EraModel.load(spark, f"{model_dir}/era_model")
    scored = sorted(model.predict(requests_df, "asked").collect())
    far_past, first_day, last_day, far_future, undated = (
        row.prediction for row in scored
    )
    assert (
        far_past
        == first_day
        < undated
        == scored[0].static_prediction
        < last_day
        == far_future
    )


def test_rejects_zero_min_score(spark):
    with pytest.raises(ValueError, match="score"):
        fit_eras(create_ratings_df(spark, []), min_score=0)
