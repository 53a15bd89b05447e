"""Skew handling for many-to-many joins by splitting each join key into tiles of bounded size."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import compute_task_count

LEFT, RIGHT = "left", "right"

# About 30 MB for 64-dimensional vectors, or 300 MB for 768-dimensional ones.
ROWS_PER_TASK = 100_000


class Tiling:
    """A fragment-and-replicate plan that co-locates the rows of two tables by join key.

    For each key, both sides are hashed into shards according to their row counts. A tile pairs one
    left shard with one right shard, so every matching pair of rows appears in exactly one tile.
    Keys present on only one side are dropped. ``rows_per_shard`` is the target shard size, or a
    ``(left, right)`` pair of sizes.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        rows_per_shard: int | tuple[int, int],
    ) -> None:
        sizes = (
            (rows_per_shard,) * 2 if isinstance(rows_per_shard, int) else rows_per_shard
        )
        tagged_keys = left.select(key, F.lit(LEFT).alias("side")).union(
            right.select(key, F.lit(RIGHT))
        )
        n_left, n_right = (F.count_if(F.col("side") == side) for side in (LEFT, RIGHT))
        left_shards = F.ceil(n_left / sizes[0])
        right_shards = F.ceil(n_right / sizes[1])
        counts = tagged_keys.groupBy(key).agg(
            left_shards.alias("_left_shards"),
            right_shards.alias("_right_shards"),
            (1.0 * n_left * right_shards + 1.0 * n_right * left_shards).alias(
                "_n_placed"
            ),
        )
        self._shards = Lookup.build(
            counts.filter("_left_shards > 0 and _right_shards > 0"), key
        )
        self.columns = [key, "left_shard", "right_shard"]

    def place(self, df: DataFrame, side: str, row_id: str) -> DataFrame:
        """Replicate each row of one side to all of its tiles, which are identified by ``columns``."""
        other_side = RIGHT if side == LEFT else LEFT
        other_shards = F.sequence(F.lit(0), F.col(f"_{other_side}_shards") - 1)
        return join_lookups(df, self._shards, how="inner").select(
            *df.columns,
            _assign_shard(side, row_id),
            F.explode(other_shards).alias(f"{other_side}_shard"),
        )

    def place_pairs(self, pairs: DataFrame, left_id: str, right_id: str) -> DataFrame:
        """Assign each left-right pair to the single tile that contains both rows."""
        return join_lookups(pairs, self._shards, how="inner").select(
            *pairs.columns, _assign_shard(LEFT, left_id), _assign_shard(RIGHT, right_id)
        )

    def partition(self, tiled: DataFrame) -> DataFrame:
        """Repartition rows by their assigned tile.

        A tile's cost is the product of its two sides' sizes. Adaptive query execution sees only
        their sum and would coalesce small but expensive partitions, so the partition count is set
        explicitly from the replicated row count.
        """
        return tiled.repartition(self._n_tasks, *self.columns)

    @cached_property
    def _n_tasks(self) -> int:
        (n_replicated_rows,) = self._shards.table.agg(
            F.zeroifnull(F.sum("_n_placed"))
        ).first()
        return compute_task_count(
            self._shards.table.sparkSession, n_replicated_rows, ROWS_PER_TASK
        )


def _assign_shard(side: str, row_id: str) -> Column:
    return F.pmod(F.xxhash64(row_id), f"_{side}_shards").alias(f"{side}_shard")
