"""Validation rules for ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0

VALID = "valid"
VALIDATION_STATUSES = (
    "missing_user",
    "missing_item",
    "missing_rating",
    "out_of_range",
    VALID,
)


def is_valid() -> Column:
    """Check for non-null ids and an in-range rating. Supports Parquet predicate pushdown.

    Spark orders NaN above every number, so the range check excludes it.
    """
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
    )


def validation_status() -> Column:
    """Return the first validation failure for each row, or ``valid``."""
    rating = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("item_id").isNull(), "missing_item")
        .when(rating.isNull() | F.isnan(rating), "missing_rating")
        .when(~rating.between(MIN_RATING, MAX_RATING), "out_of_range")
        .otherwise(VALID)
    )
