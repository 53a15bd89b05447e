"""Streaming aggregations over the rating feed. Late-arriving ratings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import resolve_output_dir
from halfstar.streaming.runtime import upsert_stream, read_submissions

WINDOW_DAYS = 7


def stream_item_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each item's rating count, mean, standard deviation and latest rating timestamp."""
    stats = (
        read_submissions(spark, data_dir, "item_id", "rated_at")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("sd_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return upsert_stream(
        stats, resolve_output_dir(spark, output_dir), "live_item_stats", ["item_id"]
    )


def stream_rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the rating distribution over seven-day sliding windows starting each midnight."""
    window = F.window("rated_at", f"{WINDOW_DAYS} days", "1 day")
    counts = (
        read_submissions(spark, data_dir, "rated_at", dated_only=True)
        .groupBy(window, "rating")
        .agg(F.count("*").alias("n"))
        .select(F.col("window.start").cast("date").alias("window_start"), "rating", "n")
    )
    output_root = resolve_output_dir(spark, output_dir)
    snapshot = upsert_stream(
        counts, output_root, "live_rating_counts", ["window_start", "rating"]
    )
    totals = snapshot.groupBy("window_start").agg(F.sum("n").alias("total"))
    return join_lookups(snapshot, Lookup.build(totals, "window_start")).select(
        *snapshot.columns, (F.col("n") / F.col("total")).alias("share")
    )
