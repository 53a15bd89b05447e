"""Data profiling for the ratings: summary statistics, chart data and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.models.effects import NO_PENALTIES, ItemMeans, fit_effects
from halfstar.models.outliers import highest_items, lowest_users
from halfstar.operators import profile, sketches
from halfstar.operators.split import split_ratings
from halfstar.session import run_concurrently, materialize, resolve_output_dir
from halfstar.sources.tables import RATING_BASE_COLUMNS, read_dev, read_holdout
from halfstar.sources.versions import write_tables


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the development and holdout ratings, with one row per dataset."""
    dev = profile.summarize(read_dev(spark, data_dir)).select(
        F.lit("dev").alias("dataset"), "*"
    )
    return dev.union(
        profile.summarize(read_holdout(spark, data_dir)).select(F.lit("holdout"), "*")
    )


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings."""
    return profile.preview(read_dev(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each rating value."""
    return profile.distribution(read_dev(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, distinct item count and mean rating."""
    return profile.describe_users(read_dev(spark, data_dir))


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's most frequent title, rating count, distinct user count and mean rating."""
    return profile.describe_items(read_dev(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-item and per-user rating counts to each rating."""
    ratings = read_dev(spark, data_dir).select(*RATING_BASE_COLUMNS)
    return profile.with_activity(ratings)


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users and items by their number of ratings, on a logarithmic scale."""
    return profile.activity_histogram(_materialize_totals(read_dev(spark, data_dir)))


def mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users and items by their mean rating."""
    return profile.mean_histogram(_materialize_totals(read_dev(spark, data_dir)))


def deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each user's and each item's mean rating from the global mean."""
    return profile.deviations(_materialize_totals(read_dev(spark, data_dir)))


def deviation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users and items by their deviation from the global mean."""
    return profile.deviation_histogram(_materialize_totals(read_dev(spark, data_dir)))


def distribution_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of the five charted distributions."""
    return profile.shapes(read_dev(spark, data_dir))


def top_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten (item, title, rating) rows with the highest unregularized item effect."""
    ratings = read_dev(spark, data_dir)
    return highest_items(
        ItemMeans.of(ratings).effects(NO_PENALTIES.item).table, ratings
    )


def bottom_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten (user, rating) rows with the lowest unregularized user effect."""
    ratings = read_dev(spark, data_dir)
    return lowest_users(fit_effects(ratings, NO_PENALTIES).users.table, ratings)


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts per month, per year and overall."""
    return sketches.estimate_distinct_by_period(read_dev(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of ratings and the mean rating, per user and per item."""
    return sketches.activity_quantiles(read_dev(spark, data_dir))


def approx_blockbusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with at least 0.2% of all ratings) as a quick data skew check."""
    return sketches.find_heavy_hitters(read_dev(spark, data_dir))


def profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the development ratings, write the training set report and return its summary."""
    split = split_ratings(read_dev(spark, data_dir), seed=seed)
    tables = build_report_tables(split.train, split.ratings)
    return write_tables(resolve_output_dir(spark, output_dir), **tables)["summary"]


def build_report_tables(train: DataFrame, dev: DataFrame) -> dict[str, DataFrame]:
    """Build the profiling report tables for a training set split from ``dev``.

    Two outputs use data outside the training set: the summary's ``n_ratings`` counts all of
    ``dev``, and the outlier tables list every title and rating value in ``dev`` for their entries.
    """
    ratings = materialize(train.select("user_id", "item_id", "rating"))

    def build_histograms() -> dict[str, DataFrame]:
        totals = _materialize_totals(ratings)
        return {
            "activity_histograms": profile.activity_histogram(totals),
            "mean_histograms": profile.mean_histogram(totals),
            "deviation_histograms": profile.deviation_histogram(totals),
        }

    def find_outliers() -> dict[str, DataFrame]:
        model = fit_effects(ratings, NO_PENALTIES)
        return {
            "top_items": highest_items(model.items.table, dev),
            "bottom_users": lowest_users(model.users.table, dev),
        }

    def build_overview() -> dict[str, DataFrame]:
        n_ratings = F.lit(dev.count()).cast("long")
        return {
            "summary": profile.summarize(ratings).withColumn("n_ratings", n_ratings),
            "preview": profile.preview(train),
            "rating_distribution": profile.distribution(ratings),
        }

    sections = run_concurrently(
        train.sparkSession, build_overview, build_histograms, find_outliers
    )
    return {name: table for section in sections for name, table in section.items()}


def _materialize_totals(ratings: DataFrame) -> DataFrame:
    return materialize(profile.entity_totals(ratings))
