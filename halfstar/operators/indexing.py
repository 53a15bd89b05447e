"""Map 64-bit ids to the contiguous indexes that sparse matrix libraries require."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ordering import with_row_index

_MAX_INDEX = 2**31 - 1


def build_dense_index(ratings: DataFrame, entity: str) -> DataFrame:
    """Return ``(<entity>_id, <entity>_index)``, indexing distinct ids from 0 in ascending order."""
    key, index = f"{entity}_id", f"{entity}_index"
    indexed = with_row_index(ratings.select(key).distinct(), [key], index)
    overflow = F.raise_error(f"there are too many values of {key} for a 32-bit index")
    return indexed.withColumn(
        index,
        F.when(F.col(index) <= _MAX_INDEX, F.col(index))
        .otherwise(overflow)
        .cast("int"),
    )
