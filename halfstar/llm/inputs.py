"""Readers for the input tables of the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, NumericType, StringType, StructType

from halfstar.sources.tables import SchemaError, input_path, require_schema


def read_documents(spark: SparkSession, data_dir: str, *label_cols: str) -> DataFrame:
    """Read the documents table, also requiring the given string columns, such as ``lang``."""
    return _read_table(spark, data_dir, "documents", ["doc_id"], ["text", *label_cols])


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not leak into the training data."""
    return _read_table(spark, data_dir, "benchmark", ["item_id"], ["text"])


def read_embeddings(spark: SparkSession, data_dir: str, *label_cols: str) -> DataFrame:
    """Read the embeddings table, also requiring the given integer columns."""
    df = _read_table(spark, data_dir, "embeddings", ["vec_id", *label_cols], [])
    match {field.name: field.dataType for field in df.schema}.get("embedding"):
        case ArrayType(elementType=NumericType()):
            return df
    raise SchemaError("embeddings: column embedding must be an array of numbers")


def _read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    long_cols: list[str],
    string_cols: list[str],
) -> DataFrame:
    schema = StructType()
    for column in [*long_cols, *string_cols]:
        schema.add(column, LongType() if column in long_cols else StringType())
    return require_schema(spark.read.parquet(input_path(data_dir, name)), schema, name)
