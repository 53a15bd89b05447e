"""Serving for the regularized effects model: scoring, user effect updates and error monitoring.

Each job loads the live ``effects_model`` from ``model_dir``, or fits one on the development ratings
if ``model_dir`` is not given. The model version is pinned alongside the checkpoint, so a resumed
job keeps using it even if a newer one has since been saved or promoted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numeric import constant, rmse
from halfstar.models.effects import EFFECTS_MODEL, EffectsModel, fit_effects
from halfstar.models.releases import live_folder
from halfstar.operators.lookup import HotKeys, join_lookups
from halfstar.operators.scoring import TARGET_RMSE
from halfstar.session import resolve_output_dir
from halfstar.sources.tables import read_dev, read_feed, read_input
from halfstar.sources.versions import get_latest_version, find_latest_version, record
from halfstar.streaming.runtime import (
    append_stream,
    upsert_stream,
    read_stream,
    read_submissions,
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request exactly once. The prediction is null for an unknown user or item."""
    output_root = resolve_output_dir(spark, output_dir)
    requests = read_stream(spark, data_dir, "score_requests").drop("requested_at")
    hot_keys = HotKeys(read_input(spark, data_dir, "score_requests"))
    predictions = _load_pinned_model(spark, data_dir, output_root, model_dir).predict(
        requests, hot_keys=hot_keys
    )
    return append_stream(predictions, output_root, "answers")


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the effects of users in the feed, holding the global mean and item effects fixed."""
    output_root = resolve_output_dir(spark, output_dir)
    model = _load_pinned_model(spark, data_dir, output_root, model_dir)
    hot_keys = HotKeys(read_feed(spark, data_dir))
    submissions = read_submissions(spark, data_dir, "user_id", "item_id")
    enriched = join_lookups(submissions, model.items, model.users, hot_keys=hot_keys)

    # Recover the training residual sum by multiplying the saved effect by its weight.
    n_dev = F.zeroifnull(F.max("n_user"))
    n_feed = F.count("*")
    dev_weight = n_dev + model.penalties.user
    dev_sum = F.zeroifnull(F.max("b_u")) * dev_weight
    feed_sum = F.sum(F.col("rating") - constant(model.mu) - F.zeroifnull("b_i"))
    effects = enriched.groupBy("user_id").agg(
        n_dev.alias("n_dev"),
        n_feed.alias("n_feed"),
        ((dev_sum + feed_sum) / (dev_weight + n_feed)).alias("b_u"),
    )
    return upsert_stream(effects, output_root, "live_user_effects", ["user_id"])


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the feed's ratings and track the daily RMSE against the target."""
    output_root = resolve_output_dir(spark, output_dir)
    submissions = read_submissions(
        spark, data_dir, "user_id", "item_id", "rated_at", dated_only=True
    )
    daily_metrics = (
        _load_pinned_model(spark, data_dir, output_root, model_dir)
        .predict(submissions, hot_keys=HotKeys(read_feed(spark, data_dir)))
        .groupBy(F.col("rated_at").cast("date").alias("rated_on"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("prediction").isNull()).alias("n_cold"),
            rmse().alias("rmse"),
            (rmse() <= TARGET_RMSE).alias("meets_target"),
        )
    )
    return upsert_stream(daily_metrics, output_root, "live_daily_errors", ["rated_on"])


def _load_pinned_model(
    spark: SparkSession, data_dir: str, folder: str, model_dir: str | None
) -> EffectsModel:
    """Load the model version pinned for an output directory, pinning one on the first run."""
    pin_path = f"{folder}/pinned_model"
    if not find_latest_version(spark, pin_path):
        if model_dir:
            path = f"{live_folder(spark, model_dir)}/{EFFECTS_MODEL}"
        else:
            fit_effects(read_dev(spark, data_dir)).save(path := f"{folder}/own_model")
        record(
            spark, pin_path, model=path, version=get_latest_version(spark, path).name
        )
    pin = get_latest_version(spark, pin_path).facts
    is_in_model_dir = pin["model"].startswith(f"{str(model_dir).rstrip('/')}/")
    if model_dir and not (is_in_model_dir and pin["model"].endswith(EFFECTS_MODEL)):
        raise ValueError(
            f"the streams in {folder} began with another model: {pin['model']}"
        )
    return EffectsModel.load(spark, pin["model"], pin["version"])
