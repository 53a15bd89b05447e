"""Helpers to key documents, materialize intermediate tables and join results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, materialize, temporary_defaults

# Non-null composite key that matches only for rows with the same id and text.
ROW_KEY = ("id_key", "row_digest")

# The Bloom filter has at most 2**27 bits, stored as two million rows of two integers.
MAX_FILTER_BITS = 2**27

# Delete shuffle files as soon as a table is materialized, and send text to Python in small batches.
STORE_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def row_key() -> list[Column]:
    """Return the column expressions for :data:`ROW_KEY`."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.zeroifnull(doc_id).alias(ROW_KEY[0]),
        F.xxhash64(doc_id, "text").alias(ROW_KEY[1]),
    ]


def namespace_columns(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Append the given columns, renaming the input columns by position to avoid name collisions."""
    table = docs.select("*", *columns)
    n = len(docs.columns)
    return table.toDF(*[f"input_{i}" for i in range(n)], *table.columns[n:])


def restore_columns(
    table: DataFrame, docs: DataFrame, /, **results: Column
) -> DataFrame:
    """Restore the columns of ``docs`` and add ``results``, replacing columns of the same name."""
    restored = [
        results.get(name.lower(), F.col(f"input_{i}")).alias(name)
        for i, name in enumerate(docs.columns)
    ]
    input_names = {name.lower() for name in docs.columns}
    return table.select(
        *restored, *[results[n].alias(n) for n in results if n not in input_names]
    )


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct expression as a column."""
    table = namespace_columns(docs, struct_col.alias("findings"))
    names = table.schema["findings"].dataType.names
    return restore_columns(
        table, docs, **{name: F.col("findings")[name] for name in names}
    )


def store(table: DataFrame) -> DataFrame:
    """Materialize a table in the shared scratch directory and clean up its shuffle files."""
    with temporary_defaults(table.sparkSession, STORE_SETTINGS):
        return materialize(table)


def materialize_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Materialize a table with one row per key and measure its size for lookup joins."""
    return Lookup.measure(store(table), *keys)


def bloom_filter_rows(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose hash ``key`` may occur in ``members``, without shuffling ``rows``.

    Builds a fixed-size bitmap from ``members`` and broadcasts it. There are no false negatives, but
    false positives increase as the bitmap fills, so an exact check must follow.
    """
    bit = F.col(key).bitwiseAND(MAX_FILTER_BITS - 1)
    word = F.shiftright(bit, 6).alias("bitmap_word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")
    )
    bitmap = members.groupBy(word).agg(F.bit_or(mask).alias("bitmap_bits"))
    joined = rows.select("*", word).join(F.broadcast(bitmap), "bitmap_word")
    return joined.filter(F.col("bitmap_bits").bitwiseAND(mask) != 0).select(
        *rows.columns
    )
