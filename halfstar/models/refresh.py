"""Incremental updates to a saved effects model, matching a full refit after each ratings batch.

A new global mean changes every effect, but the change can be factored out. An item's effect is
``level - mu * weight``, with ``level = total / (n + penalty)`` and ``weight = n / (n + penalty)``,
and a user's effect needs only the sums of those two terms over the user's ratings. A batch
therefore changes the sums only for the items it contains and the users who have ever rated them.
Historical ratings of all other items are not joined or shuffled again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numeric import constant
from halfstar.models.effects import STANDARD_PENALTIES, EffectsModel, Penalties
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently, materialize
from halfstar.sources.tables import RATING_BASE_COLUMNS
from halfstar.sources.versions import (
    Version,
    get_latest_version,
    find_latest_version,
    new_version,
)

_RATINGS_SCHEMA = "rating_id long, user_id long, item_id long, rating double"
_ITEM_SUMS_SCHEMA = "item_id long, n_item long, total double"
_USER_SUMS_SCHEMA = (
    "user_id long, n_user long, total double, level double, weight double"
)


class IncrementalEffectsModel:
    """A saved model with the aggregates and rating history needed for incremental updates.

    Each version stores the ratings it added and is committed atomically, so an interrupted batch
    is either fully applied or not at all. ``EffectsModel.load`` reads it like any other model.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def start(
        self, ratings: DataFrame, penalties: Penalties = STANDARD_PENALTIES
    ) -> None:
        """Fit and save the initial model, unless one already exists at the path."""
        if not find_latest_version(self._spark, self._path):
            self._add(ratings, penalties, previous=None)

    def apply(self, batch: DataFrame) -> bool:
        """Apply the ratings not seen in earlier batches, and return whether there were any."""
        previous = get_latest_version(self._spark, self._path)
        new_ratings = batch.select(*RATING_BASE_COLUMNS).distinct()
        # Exclude the initial load from deduplication: its ids are independent of the feed's.
        if previous_batches := previous.facts["history"][1:]:
            incoming = Lookup.build(new_ratings, "rating_id")
            applied_ids = self._history(previous_batches).select("rating_id")
            duplicates = Lookup.build(
                join_lookups(applied_ids, incoming.select(), how="semi"), "rating_id"
            )
            new_ratings = join_lookups(incoming.table, duplicates, how="anti")
            has_new_ratings = duplicates.n_rows < incoming.n_rows
        else:
            has_new_ratings = not batch.isEmpty()
        if has_new_ratings:
            self._add(new_ratings, Penalties(**previous.facts["penalties"]), previous)
        return has_new_ratings

    def load(self) -> EffectsModel:
        """Load the model as of the last applied batch."""
        return EffectsModel.load(self._spark, self._path)

    def _add(
        self, ratings: DataFrame, penalties: Penalties, previous: Version | None
    ) -> None:
        previous_versions = previous.facts["history"] if previous else []
        with new_version(
            self._spark, self._path, penalties=penalties._asdict()
        ) as version:
            ratings.select(*RATING_BASE_COLUMNS).write.parquet(
                f"{version.folder}/ratings"
            )
            new_ratings = self._history([version.name])
            items = materialize(self._item_sums(new_ratings, previous))
            mu, n_changed = items.agg(
                F.sum("total") / F.sum("n_item"),
                F.count_if(F.col("n_item") > F.col("n_before")),
            ).first()
            changed_items = Lookup(
                items.filter("n_item > n_before"), ("item_id",), n_changed
            )
            users = self._user_sums(
                new_ratings, changed_items, penalties.item, previous
            )

            n_item = F.col("n_item")
            n_user = F.col("n_user")
            total = F.col("total")
            b_i = (total - constant(mu) * n_item) / (n_item + penalties.item)
            residual_sum = (
                total - F.col("level") - constant(mu) * (n_user - F.col("weight"))
            )
            items = items.select("item_id", n_item, total, b_i.alias("b_i"))
            users = users.withColumn("b_u", residual_sum / (n_user + penalties.user))
            run_concurrently(
                self._spark,
                lambda: items.write.parquet(f"{version.folder}/items"),
                lambda: users.write.parquet(f"{version.folder}/users"),
            )
            version.facts.update(mu=mu, history=[*previous_versions, version.name])

    def _item_sums(self, new_ratings: DataFrame, previous: Version | None) -> DataFrame:
        """Return each item's rating count and total, before and after adding the new ratings."""
        partial_sums = new_ratings.select(
            "item_id", F.lit(1), "rating", F.lit(0), F.lit(0.0)
        )
        if previous:
            previous_sums = self._spark.read.schema(_ITEM_SUMS_SCHEMA).parquet(
                f"{previous.folder}/items"
            )
            partial_sums = partial_sums.union(
                previous_sums.select("*", "n_item", "total")
            )
        return _sum_by_key(
            partial_sums.toDF("item_id", "n_item", "total", "n_before", "total_before")
        )

    def _user_sums(
        self,
        new_ratings: DataFrame,
        changed_items: Lookup,
        item_penalty: float,
        previous: Version | None,
    ) -> DataFrame:
        """Update each user's sums with the new ratings and the deltas of previously rated items."""

        def apply_shrinkage(value_col: str, count_col: str) -> Column:
            return F.zeroifnull(
                F.try_divide(value_col, F.col(count_col) + item_penalty)
            )

        level = apply_shrinkage("total", "n_item")
        weight = apply_shrinkage("n_item", "n_item")
        partial_sums = join_lookups(
            new_ratings.drop("rating_id"), changed_items
        ).select("user_id", F.lit(1), "rating", level, weight)
        if previous:
            previous_sums = self._spark.read.schema(_USER_SUMS_SCHEMA).parquet(
                f"{previous.folder}/users"
            )
            old_ratings = self._history(previous.facts["history"]).select(
                "user_id", "item_id"
            )
            deltas = join_lookups(old_ratings, changed_items, how="inner").select(
                "user_id",
                F.lit(0),
                F.lit(0.0),
                level - apply_shrinkage("total_before", "n_before"),
                weight - apply_shrinkage("n_before", "n_before"),
            )
            partial_sums = partial_sums.union(previous_sums).union(deltas)
        return _sum_by_key(
            partial_sums.toDF("user_id", "n_user", "total", "level", "weight")
        )

    def _history(self, versions: list[str]) -> DataFrame:
        paths = [f"{self._path}/{name}/ratings" for name in versions]
        return self._spark.read.schema(_RATINGS_SCHEMA).parquet(*paths)


def _sum_by_key(df: DataFrame) -> DataFrame:
    key_col, *value_cols = df.columns
    return df.groupBy(key_col).agg(*[F.sum(name).alias(name) for name in value_cols])
