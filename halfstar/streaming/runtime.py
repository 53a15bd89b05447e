"""Sources, sinks and state store configuration shared by the streaming jobs."""

import re
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import LongType, StructType

from halfstar.functions.validity import is_valid
from halfstar.kernels.arrays import first_in_batch
from halfstar.session import create_small_dataframe, temporary_defaults
from halfstar.sources import filesystem
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.tables import SCHEMAS, input_path

MAX_BATCH_BYTES = 64 * 1024**3

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# Deduplication state covers every submission, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Serializes query startup, which temporarily applies the state settings to the shared session.
_QUERY_START_LOCK = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and never skips old files."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_MAX_FILE_AGE)


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source rejects a path to a single file but accepts a glob pattern that matches it.
    parent_dir, basename = input_path(data_dir, name).rsplit("/", 1)
    escaped_dir = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", parent_dir)
    return create_file_stream_reader(spark, SCHEMAS[name]).parquet(
        f"{escaped_dir}/{{{basename}}}"
    )


def deduplicate_submissions(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``rating_id`` without a watermark, as duplicates can arrive arbitrarily late.

    Streaming deduplication has no map-side step, so a heavily duplicated submission would skew
    one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    locally_deduplicated = feed.mapInArrow(
        partial(first_in_batch, key="rating_id"), feed.schema
    )
    return locally_deduplicated.dropDuplicates(["rating_id"])


def read_submissions(
    spark: SparkSession, data_dir: str, *columns: str, dated_only: bool = False
) -> DataFrame:
    """Stream valid, deduplicated ratings with ``rating_id``, ``rating`` and the given columns.

    Filters and projections are applied here because Spark cannot push them below ``mapInArrow``.
    """
    feed = read_stream(spark, data_dir, "rating_feed").filter(is_valid())
    if dated_only:
        feed = feed.filter(F.col("rated_at").isNotNull())
    return deduplicate_submissions(feed.select("rating_id", "rating", *columns))


def append_stream(
    stream: DataFrame, output_dir: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's new rows to a table exactly once, and return the whole table."""
    spark = stream.sparkSession
    path = f"{output_dir}/{name}"
    writer = stream.writeStream.format("parquet").option("path", path).partitionBy(*by)
    _run_until_caught_up(spark, writer, output_dir, name)
    if not filesystem.list_names(spark, f"{path}/_spark_metadata"):
        return create_small_dataframe(spark, [], stream.schema.toNullable().toDDL())
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def upsert_stream(
    stream: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table, and return the table.

    The upsert is idempotent, so replaying a micro-batch after a restart is safe.
    """
    spark = stream.sparkSession
    schema = StructType(list(stream.schema)).add("batch_id", LongType())
    table = KeyedTable(
        spark, f"{output_dir}/{name}", schema, keys, precedence=["batch_id"]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    _run_until_caught_up(
        spark,
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        name,
    )
    return table.read().drop("batch_id")


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, name: str
) -> None:
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
    with _QUERY_START_LOCK, temporary_defaults(spark, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
