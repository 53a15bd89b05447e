"""Input table schemas and readers with schema validation.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from halfstar.functions.validity import is_valid


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_RATING_FIELDS = dict(
    rating_id=_ID, user_id=_ID, item_id=_ID, rating=DoubleType(), rated_at=_TIME
)

RATINGS_SCHEMA = _schema(**_RATING_FIELDS, title=_TEXT, genres=_TEXT)

# Columns required by the models. Selecting them early keeps long text columns out of shuffles.
RATING_TRIPLE = ("user_id", "item_id", "rating")
RATING_BASE_COLUMNS = ("rating_id", *RATING_TRIPLE)

_INTEGER_TYPES = ("tinyint", "smallint", "int")
_UPCASTABLE_TYPES = {"bigint": _INTEGER_TYPES, "double": (*_INTEGER_TYPES, "float")}

SCHEMAS = {
    "dev_ratings": RATINGS_SCHEMA,
    "holdout_ratings": RATINGS_SCHEMA,
    "rating_feed": _schema(**_RATING_FIELDS, received_at=_TIME),
    "rating_export": _schema(line_id=_ID, file_name=_TEXT, raw_line=_TEXT),
    "movies": _schema(item_id=_ID, title=_TEXT, genres=_TEXT),
    "score_requests": _schema(
        request_id=_ID, user_id=_ID, item_id=_ID, requested_at=_TIME
    ),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


def require_schema(
    table: DataFrame,
    schema: StructType,
    name: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Validate and cast a table to the schema, or raise a ``SchemaError`` listing all mismatches.

    Columns that are not ``required`` may be absent, and extra columns are allowed. Narrower
    numeric types, such as 32-bit IDs, are upcast.
    """
    actual_types = dict(table.dtypes)
    errors = []
    upcasts = {}
    for field in schema:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            if required is None or field.name in required:
                errors.append(f"column {field.name} ({expected}) is missing")
        elif actual_types[field.name] in _UPCASTABLE_TYPES.get(expected, ()):
            upcasts[field.name] = table[field.name].cast(field.dataType)
        elif actual_types[field.name] != expected:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return table.withColumns(upcasts) if upcasts else table


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Read an unfiltered input table and validate its schema, requiring all columns by default."""
    df = spark.read.parquet(input_path(data_dir, name))
    return require_schema(df, SCHEMAS[name], name, required)


def read_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid development ratings used to fit models."""
    return read_input(spark, data_dir, "dev_ratings", RATING_TRIPLE).filter(is_valid())


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid holdout ratings reserved for the final evaluation."""
    return read_input(spark, data_dir, "holdout_ratings", RATING_TRIPLE).filter(
        is_valid()
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the rating feed, which may contain duplicate submissions."""
    return read_input(spark, data_dir, "rating_feed", RATING_BASE_COLUMNS).filter(
        is_valid()
    )


def content_digest(table: DataFrame) -> str:
    """Compute a checksum of a table's rows, independent of row order and file layout."""
    hash_inputs = [
        expr for name in table.columns for expr in (table[name], table[name].isNull())
    ]
    n_rows, hash_sum = table.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38)"))
    ).first()
    return f"{n_rows}:{hash_sum}"
