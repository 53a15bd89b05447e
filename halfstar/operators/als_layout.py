"""Rating matrix statistics and block layouts for :mod:`halfstar.operators.als`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.kernels import als_cells
from halfstar.session import materialize

# Blocks are sized from a sample of about this many ratings, at a rate of at least 1 in 1,000.
SIZING_RATINGS = 500_000
MAX_SAMPLING_STRIDE = 1000


class RowSizes:
    """Estimated rating counts per user and item. These affect partitioning only, not results.

    For large tables, a sample of pairs estimates the longest rows and a sample of ids the rest.
    """

    def __init__(self, ratings: DataFrame, n_ratings: int) -> None:
        self._stride = min(max(n_ratings // SIZING_RATINGS, 1), MAX_SAMPLING_STRIDE)
        unpivoted = ratings.selectExpr(
            "stack(2, 'user', user_id, 'item', item_id) as (entity, id)",
            f"pmod(hash(user_id, item_id), {self._stride}) = 0 as pair_drawn",
        ).withColumn("id_drawn", F.pmod(F.hash("id"), self._stride) == 0)
        n_estimated = (self._stride * F.count_if("pair_drawn")).alias("n")
        sampled = unpivoted.where("pair_drawn or id_drawn").groupBy("entity", "id")
        self.table = materialize(
            sampled.agg(n_estimated, F.count_if("id_drawn").alias("length"))
        )
        # Bin lengths on a log scale in 10% steps, which gives at most a few hundred bins.
        bins = self.table.where("length > 0").groupBy(
            "entity", F.ceil(F.log(1.1, "length"))
        )
        self._lengths = bins.agg(F.avg("length"), F.count("*")).collect()

    def longer_than(self, entity: str, n_ratings: float) -> DataFrame:
        """Return the user or item ids whose estimated rating count exceeds ``n_ratings``."""
        long_rows = self.table.where(
            (F.col("entity") == entity) & (F.col("n") > n_ratings)
        )
        return long_rows.select(F.col("id").alias(f"{entity}_id"))

    def vectors_per_block(
        self, n_blocks: int, exclude_singleton_users: bool
    ) -> list[float]:
        """Return the expected numbers of user vectors and item vectors that a block receives."""
        totals = dict(user=0.0, item=0.0)
        for entity, _, length, n_rows in self._lengths:
            if not (exclude_singleton_users and entity == "user" and length == 1):
                totals[entity] += (
                    self._stride * n_rows * (1 - (1 - 1 / n_blocks) ** length)
                )
        return list(totals.values())


def materialize_layouts(
    ratings: DataFrame, n_blocks: int, chunk_cells: int, marks_lone_users: bool
) -> DataFrame:
    """Materialize ``(block, entity, layout, item_ids)`` from ratings with both block ids set."""
    schema = from_arrow_schema(als_cells.SHUFFLE_SCHEMA)
    packed = ratings.mapInArrow(
        partial(als_cells.pack, chunk_cells=chunk_cells), schema
    )
    for entity in ("user", "item"):
        kwargs = dict(
            entity=entity, chunk_cells=chunk_cells, marks_lone_users=marks_lone_users
        )
        by_block = packed.repartitionById(n_blocks, "block")
        packed = by_block.mapInArrow(partial(als_cells.lay_out_side, **kwargs), schema)
    return materialize(packed.drop("cells"))
