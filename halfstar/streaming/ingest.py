"""Streaming ingestion of new ratings from the feed or from CSV files.

Valid and invalid rows share one file sink, partitioned into ``destination=ratings`` and
``destination=quarantine``. A single commit covers both, so they stay consistent after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import VALID, validation_status
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import resolve_output_dir
from halfstar.sources.export import is_accepted, is_rejected, parse_lines
from halfstar.sources.tables import RATINGS_SCHEMA, read_input
from halfstar.streaming.runtime import (
    append_stream,
    create_file_stream_reader,
    deduplicate_submissions,
    read_stream,
)

RATINGS_TABLE = "ratings"
QUARANTINE = "quarantine"
SKIPPED = "skipped"


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed, enrich it with title and genres, and append valid rows to a table.

    Invalid submissions are quarantined with a ``reason``. Returns the ratings table.
    """
    movies = read_input(spark, data_dir, "movies").select("item_id", "title", "genres")
    submissions = join_lookups(
        deduplicate_submissions(read_stream(spark, data_dir, "rating_feed")),
        Lookup.measure(movies, "item_id"),
        hot_keys=HotKeys(read_input(spark, data_dir, "rating_feed")),
    )
    routed = submissions.withColumn(
        "reason", F.nullif(validation_status(), F.lit(VALID))
    ).withColumn(
        "destination",
        F.when(F.col("reason").isNull(), RATINGS_TABLE).otherwise(QUARANTINE),
    )
    ingested = append_stream(
        routed, resolve_output_dir(spark, output_dir), "ingested", by=["destination"]
    )
    ratings = ingested.filter(F.col("destination") == RATINGS_TABLE)
    return ratings.select(*RATINGS_SCHEMA.names, "received_at")


def load_new_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Incrementally load new CSV rating files from the ``inbox`` directory.

    Files are tracked by name, so a redelivered file is ignored, even in another subdirectory.
    The line separator is LF, CRLF or CR, unless ``line_break`` specifies one.
    Returns a load summary for every file: ``(file_name, n_accepted, n_rejected, mean_rating)``.
    """
    reader = create_file_stream_reader(spark, "raw_line string").option(
        "fileNameOnly", True
    )
    # Spark URL-encodes the file name but leaves plus signs literal, so escape them before decoding.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    lines = reader.text(str(inbox), lineSep=line_break, recursiveFileLookup=True)
    destination = (
        F.when(is_accepted(), RATINGS_TABLE)
        .when(is_rejected(), QUARANTINE)
        .otherwise(SKIPPED)
    )
    parsed = parse_lines(lines.select(file_name.alias("file_name"), "raw_line"))
    routed = parsed.withColumn("destination", destination)
    loaded = append_stream(
        routed, resolve_output_dir(spark, output_dir), "loaded", by=["destination"]
    )
    is_accepted_row = F.col("destination") == RATINGS_TABLE
    return loaded.groupBy("file_name").agg(
        F.count_if(is_accepted_row).alias("n_accepted"),
        F.count_if(F.col("destination") == QUARANTINE).alias("n_rejected"),
        F.avg(F.when(is_accepted_row, F.col("rating"))).alias("mean_rating"),
    )
