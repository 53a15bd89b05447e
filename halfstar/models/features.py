"""Linear regression on user, item, genre and time features that also scores cold-start rows.

The features are the context model's terms, plus the level of the row's genres as a fallback for
items with few or no ratings. The weights are learned by stacking: the terms are fitted on 80% of
the ratings and the regression on the held-out 20%, where the terms are as noisy, and as often
missing, as they will be at inference time. The final terms are fitted on all ratings.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.attributes import genre_labels
from halfstar.functions.draws import DEFAULT_SEED, rating_fold
from halfstar.functions.numeric import regularized_mean
from halfstar.models.context import CONTEXT_PENALTY, ContextModel, fit_context
from halfstar.models.effects import fit_effects
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently, materialize

FEATURES = ("item", "user", "month", "genre_level", "mean_affinity", "total_affinity")

_STACKING_FOLDS = 5
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class FeatureTables:
    """Fitted lookup tables for the user, item, month and genre features."""

    context: ContextModel
    genre_levels: Lookup  # genre, level

    @classmethod
    def fit(cls, ratings: DataFrame) -> "FeatureTables":
        effects = fit_effects(ratings)
        levels = (
            join_lookups(ratings.select("item_id", "genres").distinct(), effects.items)
            .select("b_i", F.explode(genre_labels()).alias("genre"))
            .groupBy("genre")
            .agg(regularized_mean("b_i", CONTEXT_PENALTY).alias("level"))
        )
        return cls(fit_context(effects, ratings), Lookup.build(levels, "genre"))

    def features(self, ratings: DataFrame) -> DataFrame:
        """Return ``(rating_id, rating, baseline, *FEATURES)``. Features are never null."""
        effects = self.context.effects
        shrinkage = effects.penalties.item / (
            effects.penalties.item + F.zeroifnull("n_item")
        )
        return (
            join_lookups(self.context.terms_by_genre(ratings), self.genre_levels)
            .groupBy(
                "rating_id",
                "rating",
                effects.baseline.alias("baseline"),
                F.zeroifnull("b_i").alias("item"),
                F.zeroifnull("b_u").alias("user"),
                F.col("b_t").alias("month"),
            )
            .agg(
                F.avg(shrinkage * F.zeroifnull("level")).alias("genre_level"),
                F.avg("affinity").alias("mean_affinity"),
                F.sum("affinity").alias("total_affinity"),
            )
        )


@dataclass(frozen=True)
class FeatureModel:
    """The effects model's prediction, corrected by a weighted sum of the features."""

    tables: FeatureTables
    weights: dict[str, float]

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Return ``(rating_id, rating, baseline, prediction)``; ``rating`` is passthrough only."""
        correction = sum(weight * F.col(name) for name, weight in self.weights.items())
        return self.tables.features(ratings).select(
            "rating_id",
            "rating",
            "baseline",
            (F.col("baseline") + correction).alias("prediction"),
        )


def fit_feature_model(ratings: DataFrame, seed: int = DEFAULT_SEED) -> FeatureModel:
    """Fit the feature tables and the regression weights."""
    tables, weights = run_concurrently(
        ratings.sparkSession,
        lambda: FeatureTables.fit(ratings),
        lambda: _learn_weights(ratings, seed),
    )
    return FeatureModel(tables, weights)


def _learn_weights(ratings: DataFrame, seed: int) -> dict[str, float]:
    is_holdout = rating_fold(_STACKING_FOLDS, seed) == 0
    features_df = FeatureTables.fit(ratings.filter(~is_holdout)).features(
        ratings.filter(is_holdout)
    )
    examples = materialize(
        features_df.dropna(subset="baseline").select(
            (F.col("rating") - F.col("baseline")).alias("label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
    )
    if examples.select("label").distinct().limit(2).count() < 2:
        return {}
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY, fitIntercept=False, standardization=False
    )
    return dict(
        zip(FEATURES, regression.fit(examples).coefficients.tolist(), strict=True)
    )
