"""Error diagnostics for the regularized effects model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.models.backtest import backtest_by_year, predict_prequential
from halfstar.models.effects import (
    NO_PENALTIES,
    STANDARD_PENALTIES,
    ItemMeans,
    fit_effects,
)
from halfstar.models.outliers import worst_predictions
from halfstar.operators.cores import NestedCores
from halfstar.operators.lookup import HotKeys
from halfstar.operators.scoring import (
    bootstrap_interval,
    calibration,
    errors_by_support,
)
from halfstar.operators.spectrum import singular_values
from halfstar.session import run_concurrently
from halfstar.sources.tables import RATING_BASE_COLUMNS, read_dev, read_holdout

N_SINGULAR_VALUES = 10


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: score each year with a model fit on all earlier years."""
    return backtest_by_year(read_dev(spark, data_dir))


def replay_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rating with the regularized item model fit on strictly earlier ratings."""
    return predict_prequential(read_dev(spark, data_dir))


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down holdout RMSE by the number of training ratings per item and per user."""
    dev = read_dev(spark, data_dir)
    item_means = ItemMeans.of(dev)
    unregularized, regularized = run_concurrently(
        spark,
        lambda: fit_effects(dev, NO_PENALTIES, item_means),
        lambda: fit_effects(dev, STANDARD_PENALTIES, item_means),
    )
    holdout = read_holdout(spark, data_dir).select(*RATING_BASE_COLUMNS)
    warm_predictions = unregularized.predict(holdout, "plain", how="inner")
    with_support = regularized.with_effects(warm_predictions, hot_keys=HotKeys(holdout))
    scored = with_support.withColumn("regularized", regularized.prediction)
    return errors_by_support(
        scored, {"plain_rmse": "plain", "regularized_rmse": "regularized"}
    )


def error_by_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the k-core size and holdout RMSE at each ``warm_core`` threshold.

    Every row uses the same model on a different holdout subset, so a lower RMSE reflects
    selection bias.
    """
    dev = read_dev(spark, data_dir)
    cores, scored = run_concurrently(
        spark, lambda: NestedCores.of(dev), lambda: _score_holdout(spark, data_dir)
    )
    return cores.profile(dev, scored)


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 holdout ratings with the largest absolute residuals."""
    holdout = read_holdout(spark, data_dir)
    ratings = holdout.select("rating_id", "user_id", "item_id", "title", "rating")
    return worst_predictions(fit_effects(read_dev(spark, data_dir)), ratings)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings by half-star band, with raw and clipped RMSE."""
    return calibration(_score_holdout(spark, data_dir))


def rmse_bootstrap_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap a confidence interval for holdout RMSE, to test whether it beats the target."""
    return bootstrap_interval(_score_holdout(spark, data_dir), seed=seed)


def residual_spectrum(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the residual matrix's top singular values, to help choose the number of factors."""
    ratings = read_dev(spark, data_dir).select("user_id", "item_id", "rating")
    residuals = fit_effects(ratings).with_residuals(ratings)
    matrix_entries = residuals.select(
        "user_id", "item_id", F.col("residual").alias("value")
    )
    return singular_values(matrix_entries, N_SINGULAR_VALUES, seed, traffic=ratings)


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = read_holdout(spark, data_dir).select(*RATING_BASE_COLUMNS)
    return fit_effects(read_dev(spark, data_dir)).predict(holdout, how="inner")
