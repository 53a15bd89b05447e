"""Incremental batch updates of the ratings table and the saved model from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.refresh import IncrementalEffectsModel
from halfstar.session import resolve_output_dir
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.tables import read_dev, read_feed

N_BATCHES = 2


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, keeping the latest rating per user and item.

    Rows are ranked by ``rated_at``. Ties go to the feed, and then to the higher ``rating_id``.
    """

    def with_origin(ratings: DataFrame, origin: str) -> DataFrame:
        columns = ["user_id", "item_id", "rating_id", "rating", "rated_at"]
        return ratings.select(*columns, F.lit(origin).alias("origin"))

    dev = with_origin(read_dev(spark, data_dir), "dev")
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/current_ratings",
        dev.schema,
        keys=["user_id", "item_id"],
        precedence=["rated_at", "origin", "rating_id"],  # "feed" sorts after "dev"
    )
    if not table.exists:
        table.merge(dev)
    for batch in split_by_arrival_time(read_feed(spark, data_dir), n_batches):
        table.merge(with_origin(batch, "feed"))
    return table.read()


def incremental_effects_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Incrementally update ``refreshed_model`` from the feed, exactly matching a full refit."""
    model = IncrementalEffectsModel(
        spark, f"{resolve_output_dir(spark, output_dir)}/refreshed_model"
    )
    model.start(read_dev(spark, data_dir))
    for batch in split_by_arrival_time(read_feed(spark, data_dir), n_batches):
        model.apply(batch)
    return model.load().as_table()


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into equal-length ``received_at`` intervals that cover all its rows."""
    if n_batches < 1:
        raise ValueError(f"the feed needs at least one batch, not {n_batches}")
    epoch_sec = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "received_at"
    )
    min_sec, max_sec = feed.agg(F.min(epoch_sec), F.max(epoch_sec)).first()
    if min_sec is None:
        return []
    batch_index = F.floor((epoch_sec - min_sec) * n_batches / (max_sec - min_sec + 1))
    return [feed.filter(batch_index == i) for i in range(n_batches)]
