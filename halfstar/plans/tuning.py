"""Hyperparameter tuning for the effects model's regularization penalties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.functions.numeric import rmse
from halfstar.models.effects import (
    NO_PENALTIES,
    STANDARD_PENALTIES,
    ItemMeans,
    fit_effects,
)
from halfstar.models.penalties import (
    cross_validate_penalties,
    evaluate_penalty_grid,
    tune_effects,
)
from halfstar.operators.split import train_and_test
from halfstar.session import (
    run_concurrently,
    resolve_output_dir,
    create_small_dataframe,
)
from halfstar.sources.tables import RATING_BASE_COLUMNS, read_dev, read_holdout
from halfstar.sources.versions import write_table


def item_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for each item penalty, with user effects left unregularized."""
    dev = read_dev(spark, data_dir)
    holdout = read_holdout(spark, data_dir)
    return evaluate_penalty_grid(dev, holdout, user_grid=[NO_PENALTIES.user]).curve(
        "item"
    )


def user_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for each user penalty, using the standard item penalty."""
    dev = read_dev(spark, data_dir)
    holdout = read_holdout(spark, data_dir)
    return evaluate_penalty_grid(
        dev, holdout, item_grid=[STANDARD_PENALTIES.item]
    ).curve("user")


def joint_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search all 441 penalty pairs, to check whether sequential tuning misses a better one."""
    return evaluate_penalty_grid(
        read_dev(spark, data_dir), read_holdout(spark, data_dir)
    ).as_table()


def cross_validated_penalties(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate each penalty with five-fold cross-validation, to avoid relying on a single split."""
    return cross_validate_penalties(read_dev(spark, data_dir), seed=seed)


def tuned_penalties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the item penalty and then the user penalty on a test split, and refit the model.

    Writes ``penalty_curves`` and ``split_effects_model``. Returns an empty DataFrame if no test
    rows can be scored.
    """
    output_path = resolve_output_dir(spark, output_dir)
    train, test = train_and_test(
        read_dev(spark, data_dir).select(*RATING_BASE_COLUMNS), seed
    )
    model, grid_results = tune_effects(train, test)
    run_concurrently(
        spark,
        lambda: write_table(grid_results.curves(), f"{output_path}/penalty_curves"),
        lambda: model.save(f"{output_path}/split_effects_model"),
    )
    penalties = grid_results.best_in_turn()
    return create_small_dataframe(
        spark,
        (
            [(*penalties, grid_results.rmse[penalties], grid_results.n_scored)]
            if penalties
            else []
        ),
        "item_penalty double, user_penalty double, rmse double, n_scored long",
    )


def inner_tuned_evaluation(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune on a split of the development set, refit on the full set and score the holdout."""
    dev = read_dev(spark, data_dir)
    train, test = train_and_test(dev.select(*RATING_BASE_COLUMNS), seed)
    grid_results, item_means = run_concurrently(
        spark, lambda: evaluate_penalty_grid(train, test), lambda: ItemMeans.of(dev)
    )
    rows = []
    if penalties := grid_results.best_in_turn():
        scored = fit_effects(dev, penalties, item_means).predict(
            read_holdout(spark, data_dir)
        )
        holdout_rmse, n_scored = scored.agg(rmse(), F.count("prediction")).first()
        rows.append((*penalties, grid_results.rmse[penalties], holdout_rmse, n_scored))
    return create_small_dataframe(
        spark,
        rows,
        "item_penalty double, user_penalty double, test_rmse double, holdout_rmse double, "
        "n_scored long",
    )
