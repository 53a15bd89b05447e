"""Genre and time extensions to the effects model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.attributes import genre_labels, genre_names, month_start
from halfstar.functions.numeric import constant, regularized_mean
from halfstar.models.effects import EffectsModel
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import materialize

CONTEXT_PENALTY = 5.0


def effects_by_genre(residuals: DataFrame) -> DataFrame:
    """Return ``(genre, n, n_items, mean_rating, b_g)``; a rating counts under each of its genres.

    Ratings are pre-aggregated by item to avoid splitting the genres string on every row.
    """
    per_item = residuals.groupBy("item_id", "genres").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum("residual").alias("left"),
    )
    return (
        per_item.withColumn("genre", F.explode(genre_labels()))
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n"),
            F.count_distinct("item_id").alias("n_items"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            (F.sum("left") / F.sum("n")).alias("b_g"),
        )
    )


def effects_by_month(residuals: DataFrame, penalty: float = 0.0) -> DataFrame:
    """Return ``(month_start, n, mean_rating, b_t)`` for every month with ratings."""
    return (
        residuals.filter(F.col("rated_at").isNotNull())
        .groupBy(month_start().alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            regularized_mean("residual", penalty).alias("b_t"),
        )
    )


def genre_affinities(
    residuals: DataFrame, penalty: float = CONTEXT_PENALTY
) -> DataFrame:
    """Return ``(user_id, genre, n, affinity)``, where affinity is the regularized mean residual."""
    return (
        residuals.select(
            "user_id", "residual", F.explode(genre_labels()).alias("genre")
        )
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("n"),
            regularized_mean("residual", penalty).alias("affinity"),
        )
    )


@dataclass(frozen=True)
class ContextModel:
    """The effects model extended with a month effect, then with per-user genre affinities."""

    effects: EffectsModel
    months: Lookup  # month_start, b_t
    affinities: Lookup  # user_id, genre, affinity

    def terms_by_genre(self, ratings: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per rating and genre, with the effects, ``b_t`` and ``affinity``."""
        df = _select_context_columns(ratings, "rating_id")
        enriched = _with_month_effect(self.effects.with_effects(df, how), self.months)
        genre_cols = {"genre": F.explode(genre_labels())}
        by_genre = enriched.withColumns(genre_cols)
        hot_keys = HotKeys(df.withColumns(genre_cols))
        return join_lookups(by_genre, self.affinities, hot_keys=hot_keys).fillna(
            {"affinity": 0.0}
        )

    def predict_stepwise(self, ratings: DataFrame) -> DataFrame:
        """Return ``effects``, ``time`` and ``time_genre`` predictions for known users and items."""
        base_prediction = self.effects.prediction
        return (
            self.terms_by_genre(ratings, how="inner")
            .withColumns(
                {"effects": base_prediction, "time": base_prediction + F.col("b_t")}
            )
            .groupBy("rating_id", "rating", "effects", "time")
            .agg((F.col("time") + F.avg("affinity")).alias("time_genre"))
        )


def fit_context(
    effects: EffectsModel, ratings: DataFrame, penalty: float = CONTEXT_PENALTY
) -> ContextModel:
    """Fit month effects to the model's residuals, then genre affinities to the remaining error."""
    df = _select_context_columns(ratings)
    residuals = materialize(effects.with_residuals(df).drop("item_id"))
    months = Lookup.build(effects_by_month(residuals, penalty), "month_start").select(
        "b_t"
    )
    adjusted = _with_month_effect(residuals, months).withColumn(
        "residual", F.col("residual") - F.col("b_t")
    )
    affinities = Lookup.build(
        genre_affinities(adjusted, penalty).drop("n"), "user_id", "genre"
    )
    return ContextModel(effects, months, affinities)


def _select_context_columns(ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the model's input columns, truncating ``rated_at`` to the month to save space."""
    month = month_start().alias("rated_at")
    return ratings.select(*extra_cols, "user_id", "item_id", "rating", month, "genres")


def _with_month_effect(df: DataFrame, months: Lookup) -> DataFrame:
    return join_lookups(df.withColumn("month_start", month_start()), months).fillna(
        {"b_t": 0.0}
    )


def score_with_fallback(
    model: EffectsModel, movies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``prediction``, ``item_basis`` and ``user_known`` to every request.

    A cold-start movie falls back to the mean level of its genres, where a genre's level is the
    mean effect of its rated movies. Any other missing effect defaults to zero.
    """
    catalog = join_lookups(
        movies.select("item_id", "genres"), model.items.select("b_i")
    )
    by_genre = materialize(
        catalog.select("item_id", "b_i", F.explode(genre_names()).alias("genre"))
    )
    levels = (
        by_genre.dropna(subset="b_i").groupBy("genre").agg(F.avg("b_i").alias("level"))
    )
    fallbacks = (
        join_lookups(
            by_genre.filter(F.col("b_i").isNull()),
            Lookup.build(levels, "genre"),
            how="inner",
        )
        .groupBy("item_id")
        .agg(F.avg("level").alias("genre_level"))
    )
    b_i = F.col("b_i")
    genre_level = F.col("genre_level")
    item_term = F.coalesce(b_i, genre_level, F.lit(0.0))
    item_basis = F.when(b_i.isNotNull(), "ratings").when(
        genre_level.isNotNull(), "genres"
    )
    return join_lookups(
        requests, model.items, Lookup.build(fallbacks, "item_id"), model.users
    ).select(
        *requests.columns,
        (constant(model.mu) + item_term + F.zeroifnull("b_u")).alias("prediction"),
        item_basis.otherwise("none").alias("item_basis"),
        F.col("b_u").isNotNull().alias("user_known"),
    )
