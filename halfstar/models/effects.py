"""The effects model: a rating is the global mean plus an item effect plus a user effect.

Item effects are fitted first, then user effects, in one pass each::

    b_i = sum(rating - mu)       / (n + item_penalty)   over the item's n ratings
    b_u = sum(rating - mu - b_i) / (n + user_penalty)   over the user's n ratings

The penalties shrink effects estimated from few ratings towards zero. Predictions are not clipped.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numeric import constant, regularized_mean
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import run_concurrently, materialize
from halfstar.sources.versions import (
    get_latest_version,
    get_version_by_name,
    new_version,
)

# Name that jobs use to save and load the model trained on all development ratings.
EFFECTS_MODEL = "effects_model"


class Penalties(NamedTuple):
    """Item and user regularization strengths, as pseudo-counts of ratings with zero residual."""

    item: float
    user: float


NO_PENALTIES = Penalties(item=0.0, user=0.0)
STANDARD_PENALTIES = Penalties(item=4.5, user=5.0)


@dataclass(frozen=True)
class ItemMeans:
    """Aggregates from the first pass over the ratings, reusable across penalty values."""

    mu: float | None
    n_ratings: int
    items: Lookup  # item_id, n_item, item_mean

    @classmethod
    def of(cls, ratings: DataFrame) -> "ItemMeans":
        means = materialize(
            ratings.groupBy("item_id").agg(
                F.count("*").alias("n_item"), F.avg("rating").alias("item_mean")
            )
        )
        n_items, n_ratings, total = means.agg(
            F.count("*"), F.sum("n_item"), F.sum(F.col("n_item") * F.col("item_mean"))
        ).first()
        mu = total / n_ratings if n_items else None
        return cls(mu, n_ratings or 0, Lookup(means, ("item_id",), n_items))

    def effect(self, penalty: float) -> Column:
        """Return the item effect for the given penalty as a column expression on ``items``."""
        n = F.col("n_item")
        return (F.col("item_mean") - constant(self.mu)) * (n / (n + penalty))

    def effects(self, penalty: float) -> Lookup:
        """Return an ``(item_id, n_item, b_i)`` lookup for the given penalty."""
        return self.items.select("n_item", self.effect(penalty).alias("b_i"))


@dataclass(frozen=True)
class EffectsModel:
    """A fitted effects model. ``mu`` is None if the training set was empty."""

    mu: float | None
    penalties: Penalties
    items: Lookup  # item_id, n_item, b_i
    users: Lookup  # user_id, n_user, b_u

    @property
    def prediction(self) -> Column:
        """Prediction expression over the joined effects; null if the user or item is unknown."""
        return constant(self.mu) + F.col("b_i") + F.col("b_u")

    @property
    def baseline(self) -> Column:
        """Prediction expression over the joined effects, treating missing effects as zero."""
        return constant(self.mu) + F.zeroifnull("b_i") + F.zeroifnull("b_u")

    @property
    def terms(self) -> tuple[Lookup, Lookup]:
        """Item and user lookups pruned to the columns needed to predict: ``b_i`` and ``b_u``."""
        return self.items.select("b_i"), self.users.select("b_u")

    def with_effects(
        self, df: DataFrame, how: str = "left", hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add ``n_item, b_i, n_user, b_u``. An inner join drops cold-start rows."""
        return join_lookups(df, self.items, self.users, how=how, hot_keys=hot_keys)

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        how: str = "left",
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add a prediction column. An inner join drops cold-start rows."""
        scored = join_lookups(df, *self.terms, how=how, hot_keys=hot_keys)
        return scored.select(*df.columns, self.prediction.alias(output_col))

    def with_residuals(self, ratings: DataFrame) -> DataFrame:
        """Add ``residual``, the rating minus the prediction."""
        scored = self.predict(ratings, "residual")
        return scored.withColumn("residual", F.col("rating") - F.col("residual"))

    def as_table(self) -> DataFrame:
        """Return ``(entity, id, n, effect, mu)`` for every item and user."""
        items = self.items.table.select(F.lit("item"), "item_id", "n_item", "b_i")
        users = self.users.table.select(F.lit("user"), "user_id", "n_user", "b_u")
        combined = items.union(users).toDF("entity", "id", "n", "effect")
        return combined.withColumn("mu", constant(self.mu))

    def save(self, path: str, **metadata) -> None:
        """Atomically replace the model at ``path``."""
        spark = self.items.table.sparkSession
        metadata |= dict(mu=self.mu, penalties=self.penalties._asdict())
        with new_version(spark, path, **metadata) as version:
            run_concurrently(
                spark,
                lambda: self.items.table.write.parquet(f"{version.folder}/items"),
                lambda: self.users.table.write.parquet(f"{version.folder}/users"),
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, name: str | None = None
    ) -> "EffectsModel":
        """Load the named model version from ``path``, defaulting to the latest."""
        version = (
            get_version_by_name(spark, path, name)
            if name
            else get_latest_version(spark, path)
        )

        def read_lookup(table_name: str, schema: str) -> Lookup:
            table = spark.read.schema(schema).parquet(f"{version.folder}/{table_name}")
            return Lookup.measure(table, table.columns[0])

        items, users = run_concurrently(
            spark,
            lambda: read_lookup("items", "item_id long, n_item long, b_i double"),
            lambda: read_lookup("users", "user_id long, n_user long, b_u double"),
        )
        return cls(
            version.facts["mu"], Penalties(**version.facts["penalties"]), items, users
        )


def fit_effects(
    ratings: DataFrame,
    penalties: Penalties = STANDARD_PENALTIES,
    means: ItemMeans | None = None,
) -> EffectsModel:
    """Fit the model in two passes over the ratings, or one if ``means`` is precomputed."""
    if min(penalties) < 0:
        raise ValueError(f"penalties must not be negative: {penalties}")
    means = means or ItemMeans.of(ratings)
    return fit_user_effects(ratings, means.mu, penalties, means.effects(penalties.item))


def fit_user_effects(
    ratings: DataFrame, mu: float | None, penalties: Penalties, items: Lookup
) -> EffectsModel:
    """Fit optimal user effects in one pass, holding item effects fixed, and return the model."""
    residual = F.col("rating") - constant(mu) - F.col("b_i")
    users = (
        join_lookups(
            ratings.select("user_id", "item_id", "rating"), items.select("b_i")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_user"),
            regularized_mean(residual, penalties.user).alias("b_u"),
        )
    )
    return EffectsModel(mu, penalties, items, Lookup.build(users, "user_id"))


def predict_stepwise(
    model: EffectsModel, df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add three predictions: mean only, mean plus item effect, and mean plus both effects."""
    mu = constant(model.mu)
    return model.with_effects(df, how).select(
        *df.columns,
        mu.alias("mean_prediction"),
        (mu + F.col("b_i")).alias("item_prediction"),
        model.prediction.alias("item_user_prediction"),
    )
