"""Genre and time effects, which the baseline models do not capture."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.kernels.mean_shifts import MIN_SHIFT_SCORE
from halfstar.models.context import (
    effects_by_genre,
    effects_by_month,
    fit_context,
    genre_affinities,
)
from halfstar.models.effects import fit_effects
from halfstar.models.eras import ERA_MODEL, EraModel, fit_eras
from halfstar.models.features import fit_feature_model
from halfstar.operators.scoring import leaderboard
from halfstar.session import resolve_output_dir
from halfstar.sources.tables import RATING_BASE_COLUMNS, read_dev, read_holdout
from halfstar.sources.versions import write_table


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating and its mean residual after item and user effects."""
    return effects_by_genre(_compute_residuals(spark, data_dir))


def monthly_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's mean rating and its mean residual after item and user effects."""
    return effects_by_month(_compute_residuals(spark, data_dir))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's affinity for each genre, controlling for item and user effects."""
    return genre_affinities(_compute_residuals(spark, data_dir))


def genre_time_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a month effect and genre affinities to the model, and compare holdout RMSE."""
    dev = read_dev(spark, data_dir)
    scored = fit_context(fit_effects(dev), dev).predict_stepwise(
        read_holdout(spark, data_dir)
    )
    return leaderboard(
        scored, {name: name for name in ("effects", "time", "time_genre")}, None
    )


def feature_model_predictions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score the holdout, including cold-start rows, using user, item, genre and time features."""
    return fit_feature_model(read_dev(spark, data_dir), seed).predict(
        read_holdout(spark, data_dir)
    )


def era_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = MIN_SHIFT_SCORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every holdout rating with effects that shift at detected change points.

    Writes ``era_model``, and its eras as ``rating_eras``. If ``model_dir`` (the output directory
    of an earlier run) is given, the model is loaded from it and nothing is trained or written.
    """
    if model_dir:
        model = EraModel.load(spark, f"{model_dir}/{ERA_MODEL}")
    else:
        output_path = resolve_output_dir(spark, output_dir)
        model = fit_eras(read_dev(spark, data_dir), min_score).save(
            f"{output_path}/{ERA_MODEL}"
        )
        write_table(model.as_table(), f"{output_path}/rating_eras")
    scored = model.predict(
        read_holdout(spark, data_dir).select(*RATING_BASE_COLUMNS, "rated_at")
    )
    return scored.select("rating_id", "rating", "static_prediction", "prediction")


def _compute_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_dev(spark, data_dir)
    return fit_effects(ratings).with_residuals(ratings)
