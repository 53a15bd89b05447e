"""Iterative refitting of user effects to updated item effects, without rejoining the ratings.

Ratings are packed once into blocks partitioned by user, at a few bytes per rating. On each pass, a
block receives its items' effects, fits its users, and returns one sum per item. User effects are
never shuffled. To avoid skew, heavy users are salted across all blocks and pre-aggregated.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.numeric import constant
from halfstar.kernels import user_effects
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups, find_frequent_keys
from halfstar.session import materialize, release

MAX_BLOCK_RATINGS = 4_000_000
MIN_BLOCK_RATINGS = 100_000

# A user is heavy if their ratings exceed this fraction of the maximum block size.
HEAVY_USER_FRACTION = 1 / 8


class UserBlocks:
    """A table's ``n_ratings`` valid ratings, centred on their mean ``mu`` and partitioned by user.

    When used as a context manager, it releases the blocks on exit.
    """

    def __init__(self, ratings: DataFrame, n_ratings: int, mu: float | None) -> None:
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        min_parallelism = min(cores, n_ratings // MIN_BLOCK_RATINGS)
        self._n_blocks = max(
            math.ceil(n_ratings / MAX_BLOCK_RATINGS), min_parallelism, 1
        )

        centred = (F.col("rating") - constant(mu)).alias("centred")
        rows = ratings.select("user_id", "item_id", centred)
        self._heavy_rows = None
        flagged = rows.withColumn("is_heavy", F.lit(False))
        if heavy_users := find_frequent_keys(
            rows, "user_id", n_ratings, HEAVY_USER_FRACTION * MAX_BLOCK_RATINGS
        ):
            flagged = join_lookups(
                rows, heavy_users.select(F.lit(True).alias("is_heavy"))
            ).fillna(False)
            self._heavy_rows = materialize(join_lookups(rows, heavy_users, how="semi"))
            self._hot_keys = HotKeys(self._heavy_rows)

        salted_key = F.xxhash64(F.spark_partition_id(), "user_id", "item_id")
        key = F.when(F.col("is_heavy"), salted_key).otherwise(F.xxhash64("user_id"))
        with_block = flagged.withColumn(
            "block", F.pmod(key, self._n_blocks).cast("int")
        )
        blocks = with_block.repartitionById(self._n_blocks, "block").groupBy("block")
        schema = from_arrow_schema(user_effects.LAYOUTS)
        self._layouts = materialize(blocks.applyInArrow(user_effects.lay_out, schema))
        routes = (
            self._asked("item_id")
            .groupBy("id")
            .agg(F.collect_list("block").alias("blocks"))
        )
        self._routes = materialize(routes)
        if heavy_users:
            release(heavy_users.table)

    def __enter__(self) -> "UserBlocks":
        return self

    def __exit__(self, *_) -> None:
        release(self._layouts, self._routes)
        if self._heavy_rows is not None:
            release(self._heavy_rows)

    def squares(self) -> float:
        """Return the total sum of squares, ``sum((rating - mu)^2)``."""
        return self._layouts.agg(F.zeroifnull(F.sum("squares"))).first()[0]

    def with_pulls(
        self,
        items: DataFrame,
        item_effect: Column,
        penalty: float,
        rating_weight: float = 1.0,
    ) -> DataFrame:
        """Add ``pull``, the sum of user effects b_u over each item's ratings, and materialize.

        ``items`` must contain every rated item and only numeric columns. b_u is
        ``sum(rating_weight * (rating - mu) - item_effect) / (n + penalty)`` over a user's n ratings.
        The other added columns give the ``user_effects.USER_SUMS`` when summed over all rows.
        """

        def fit_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            return user_effects.sum_user_effects_by_item(
                block, messages, penalty, rating_weight
            )

        item_effects = items.select("item_id", item_effect.alias("value"))
        routed = item_effects.toDF("id", "value").join(self._routes.hint("merge"), "id")
        messages = routed.select("id", F.explode("blocks").alias("block"), "value")
        messages = messages.withColumn("n", F.lit(None).cast("long"))
        if self._heavy_rows is not None:
            effect_lookup = Lookup.measure(item_effects, "item_id")
            rows = join_lookups(
                self._heavy_rows, effect_lookup, hot_keys=self._hot_keys
            )
            residual_sum = F.sum(rating_weight * rows.centred - rows.value).alias(
                "value"
            )
            totals = rows.groupBy(rows.user_id.alias("id")).agg(
                residual_sum, F.count("*").alias("n")
            )
            messages = messages.unionByName(totals.join(self._asked("user_id"), "id"))

        layouts, messages = (
            df.repartitionById(self._n_blocks, "block").groupBy("block")
            for df in (self._layouts.select("block", "layout"), messages)
        )
        partial_sums = layouts.cogroup(messages).applyInArrow(
            fit_block, from_arrow_schema(user_effects.EFFECT_SUMS)
        )
        combined = items.drop(*partial_sums.columns[1:]).unionByName(
            partial_sums, allowMissingColumns=True
        )
        sums = [
            F.sum(name).alias(name) for name in combined.columns if name != "item_id"
        ]
        return materialize(combined.groupBy("item_id").agg(*sums))

    def _asked(self, key: str) -> DataFrame:
        return self._layouts.select(F.explode(key), "block").toDF("id", "block")
