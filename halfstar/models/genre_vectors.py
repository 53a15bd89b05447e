"""Cold-start factors for unrated items, estimated by regressing rated items' factors on genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.attributes import genre_names
from halfstar.functions.numeric import vector_sum
from halfstar.models.factors import FactorModel
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.sparse_ridge import fit_sparse_ridge
from halfstar.session import materialize, release

# Number of ratings at which an item's factor vector gets a sample weight of 0.5.
ITEM_PENALTY = 20.0

# Ridge penalty: a genre coefficient fitted on this many full-weight items is shrunk by half.
GENRE_PENALTY = 2.0

# Added to every item. The empty string cannot collide with a genre name.
_INTERCEPT_FEATURE = ""


def estimate_cold_start_vectors(model: FactorModel, movies: DataFrame) -> DataFrame:
    """Return ``(item_id, n, factors)``, with n = 0, for movies missing from the model.

    Each vector is an intercept plus the coefficients of the item's g genres, each divided by
    sqrt(g). Genre order and case are ignored. The intercept and coefficients come from a ridge
    regression of the learned factors. An item with no known genre gets the intercept, which is
    zero if the model is empty.
    """
    catalogue = movies.select("item_id", F.lower("genres").alias("genres")).dropna(
        subset="item_id"
    )
    genres = F.sort_array(F.coalesce(genre_names(), F.array()))
    catalogue = catalogue.select(
        "item_id", F.array_prepend(genres, _INTERCEPT_FEATURE).alias("features")
    )
    catalogue = materialize(
        join_lookups(catalogue, Lookup.measure(model.items, "item_id"))
    )
    rated = catalogue.filter("n is not null")
    unrated = catalogue.filter("n is null")

    n_factors = model.options.n_factors
    weight_sql = f"n / (n + double({ITEM_PENALTY}))"
    training_data = materialize(
        rated.groupBy("features").agg(
            F.sum(F.expr(weight_sql)).alias("weight"),
            vector_sum("factors", n_factors, weight_sql).alias("weighted_target"),
        )
    )
    is_intercept = F.col("feature") == _INTERCEPT_FEATURE
    feature_value = F.when(is_intercept, 1.0).otherwise(
        F.pow(F.size("features") - 1, -0.5)
    )
    coefficients = fit_sparse_ridge(
        training_data,
        feature_value,
        F.when(is_intercept, 0).otherwise(GENRE_PENALTY),
        n_factors,
    )
    release(training_data)

    item_features = join_lookups(
        unrated.select("item_id", F.explode("features").alias("feature")), coefficients
    )
    sums = item_features.withColumn("is_base", is_intercept).groupBy("item_id")
    sums = sums.agg(
        vector_sum("solution", n_factors, "int(is_base)").alias("base"),
        vector_sum("solution", n_factors, "int(not is_base)").alias("offset"),
        F.count(F.when(~is_intercept, item_features.solution)).alias("n_known"),
    )
    genre_scale = F.pow(F.greatest("n_known", F.lit(1)), -0.5)
    vector = F.zip_with(
        "base",
        "offset",
        lambda intercept, offset: F.zeroifnull(intercept + genre_scale * offset),
    )
    factors = vector.cast("array<float>").alias("factors")
    return sums.select("item_id", F.lit(0).cast("long").alias("n"), factors)
