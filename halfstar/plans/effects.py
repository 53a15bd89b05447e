"""Training and prediction for the effects model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.context import score_with_fallback
from halfstar.models.effects import (
    EFFECTS_MODEL,
    NO_PENALTIES,
    STANDARD_PENALTIES,
    EffectsModel,
    ItemMeans,
    fit_effects,
    predict_stepwise,
)
from halfstar.models.joint_effects import fit_joint_effects
from halfstar.models.outliers import item_rankings
from halfstar.models.releases import live_folder
from halfstar.models.unseen import best_unseen_items
from halfstar.session import resolve_output_dir
from halfstar.sources.tables import (
    RATING_BASE_COLUMNS,
    read_dev,
    read_holdout,
    read_input,
)
from halfstar.sources.versions import write_table


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items with and without regularization, to expose ranks driven by small samples."""
    return item_rankings(
        ItemMeans.of(read_dev(spark, data_dir)), STANDARD_PENALTIES.item
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each user's unregularized effect, controlling for item effects."""
    model = fit_effects(read_dev(spark, data_dir), NO_PENALTIES)
    return model.users.table.withColumnRenamed("n_user", "n")


def predict_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every holdout rating with the global mean, item and item-plus-user baselines."""
    model = fit_effects(read_dev(spark, data_dir), NO_PENALTIES)
    holdout = read_holdout(spark, data_dir).select(*RATING_BASE_COLUMNS)
    return predict_stepwise(model, holdout).drop("user_id", "item_id")


def regularized_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit with the standard penalties, save as ``effects_model`` and return the effects."""
    path = f"{resolve_output_dir(spark, output_dir)}/{EFFECTS_MODEL}"
    fit_effects(read_dev(spark, data_dir)).save(path)
    return EffectsModel.load(spark, path).as_table()


def predict_regularized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the holdout with the regularized model and write ``regularized_predictions``.

    Loads the live model from ``model_dir`` if given; otherwise fits a new one.
    """
    if model_dir:
        model = EffectsModel.load(
            spark, f"{live_folder(spark, model_dir)}/{EFFECTS_MODEL}"
        )
    else:
        model = fit_effects(read_dev(spark, data_dir))
    predictions = model.predict(
        read_holdout(spark, data_dir).select(*RATING_BASE_COLUMNS)
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, output_dir)}/regularized_predictions"
    )


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit item and user effects jointly, so that item effects also control for user bias."""
    return fit_joint_effects(read_dev(spark, data_dir)).as_table().drop("mu")


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to genre effects and the global mean for unknown IDs."""
    requests = read_input(spark, data_dir, "score_requests")
    return score_with_fallback(
        fit_effects(read_dev(spark, data_dir)),
        read_input(spark, data_dir, "movies"),
        requests.select("request_id", "user_id", "item_id"),
    ).drop("user_id", "item_id")


def top_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated items, ranked by the regularized model."""
    ratings = read_dev(spark, data_dir)
    return best_unseen_items(fit_effects(ratings), ratings)
