"""Exact set similarity self-join on users' item sets, using prefix filtering.

With every set sorted by ascending item frequency, two sets that share t items must share m + 1
among the first ``size - t + m + 1`` of each. When items are hashed into m buckets, two of those
land in the same bucket. These pairs of rare items serve as join keys and are far more selective
than single items. Because m grows with the smaller set, each user has only a few keys per item.
Size, positional and bitmap filters then prune almost all remaining candidates inside the join.
See Xiao et al. (2008), "Efficient similarity joins for near duplicate detection", and Wang et al.
(2016), "Local similarity search for unstructured text".
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.ordering import with_prefix_sums
from halfstar.operators.tiling import LEFT, RIGHT, Tiling
from halfstar.session import materialize, release

TILE_ROWS = 10_000
SIGNATURE_WORDS = 8

# Prevents floating-point division error from rounding a required count up.
_EPSILON = 1e-6


class _OverlapThresholds(NamedTuple):
    """Overlap thresholds for a pair, and the bounds they imply for a given set size."""

    min_common: int
    min_overlap: float

    def at_least(self, n_items: Column) -> Column:
        return F.greatest(F.ceil(n_items - _EPSILON), F.lit(self.min_common))

    def needed_by_pair(self, total_size: Column) -> Column:
        return self.at_least(total_size * self.min_overlap / (1 + self.min_overlap))

    def classes(self, log2_size: Column) -> Column:
        """Return the bucket count m when the smaller set has at least ``2 ** log2_size`` items.

        m is always less than the required number of common items.
        """
        return F.greatest(F.floor(F.pow(2, log2_size) * self.min_overlap / 4), F.lit(1))


def find_shared_items(
    cells: DataFrame, min_common: int, min_overlap: float
) -> DataFrame:
    """Return one row per candidate user pair and common item, ready for aggregation.

    ``cells`` is a materialized ``(user_id, item_id, value)`` table, unique by user and item. The
    result is ``(user_a, size_a, value_a, user_b, size_b, value_b)``. Every pair with at least
    ``min_common`` common items and a Jaccard similarity of at least ``min_overlap`` is covered
    exactly once. A few false positives may also be included.
    """
    if min_common < 2 or not 0 < min_overlap <= 1:
        raise ValueError(
            "a pair needs two or more common items, and an overlap between 0 and 1"
        )
    users = Lookup.build(
        _build_bitmap_signatures(cells).filter(F.col("size") >= min_common), "user_id"
    )
    pairs = materialize(
        _candidates(cells, users, _OverlapThresholds(min_common, min_overlap))
    )
    candidate_users = pairs.select(
        F.explode(F.array("user_a", "user_b")).alias("user_id")
    ).distinct()
    candidate_cells = join_lookups(
        cells, Lookup.build(candidate_users, "user_id"), how="semi"
    )
    lookup_b = Lookup.build(
        candidate_cells.toDF("user_b", "item_id", "value_b"), "user_b", "item_id"
    )
    cells_a = lookup_b.table.toDF("user_a", "item_id", "value_a")
    pair_items = _tiled_join(pairs, "user_b", cells_a, "item_id", key="user_a")
    return join_lookups(pair_items, lookup_b, how="inner").drop("item_id")


def _build_bitmap_signatures(cells: DataFrame) -> DataFrame:
    """Compute each user's set size and bitmap signature, in which every item sets one bit."""
    words = [
        F.expr(
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0)) as word{word}"
        )
        for word in range(SIGNATURE_WORDS)
    ]
    with_bit = cells.withColumn("bit", F.pmod(F.hash("item_id"), 64 * SIGNATURE_WORDS))
    return with_bit.groupBy("user_id").agg(F.count("*").alias("size"), *words)


def _candidates(
    cells: DataFrame, users: Lookup, thresholds: _OverlapThresholds
) -> DataFrame:
    """Return candidates ``(user_a, size_a, user_b, size_b)``, where ``user_a`` has the smaller set."""
    keys = materialize(build_prefix_keys(cells, users.select("size"), *thresholds))
    joinable_keys = Lookup.build(filter_joinable_keys(keys), "key")
    prefixes = join_lookups(
        join_lookups(keys, joinable_keys, how="semi"), users, hot_keys=HotKeys(keys)
    )
    prefixes = materialize(prefixes.withColumnRenamed("user_id", "user"))
    release(keys, joinable_keys.table)

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *[name if name == "key" else name + suffix for name in df.columns]
        )

    smaller_side = add_suffix(prefixes.filter("as_smaller"), "_a")
    total_size = F.col("size_a") + F.col("size_b")
    required_common = thresholds.needed_by_pair(total_size)
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(word{word}_a ^ word{word}_b)" for word in range(SIGNATURE_WORDS)
        )
    )
    return (
        _tiled_join(
            smaller_side, "user_a", add_suffix(prefixes, "_b"), "user_b", key="key"
        )
        .filter("size_a < size_b or (size_a = size_b and user_a < user_b)")
        .filter(F.least("reach_a", "reach_b") >= required_common)
        .filter(hamming_distance <= total_size - 2 * required_common)
        .select("user_a", "size_a", "user_b", "size_b")
        .distinct()
    )


def filter_joinable_keys(keys: DataFrame) -> DataFrame:
    """Return the keys shared by multiple users, at least one of which can be the smaller side."""
    is_joinable = (F.count("*") > 1) & F.bool_or("as_smaller")
    return (
        keys.groupBy("key")
        .agg(is_joinable.alias("can_meet"))
        .filter("can_meet")
        .select("key")
    )


def build_prefix_keys(
    cells: DataFrame, sizes: Lookup, min_common: int, min_overlap: float
) -> DataFrame:
    """Return ``(user_id, key, reach, as_smaller)`` per same-bucket pair of a user's prefix items.

    ``reach`` is an upper bound on the number of common items when this is a pair's first matching
    key. The smaller set must share a larger fraction of its items, so only some of the keys are
    flagged ``as_smaller``.
    """
    thresholds = _OverlapThresholds(min_common, min_overlap)
    size = F.col("size")
    n_buckets = F.col("n_classes")
    eligible_cells = materialize(
        join_lookups(cells.select("user_id", "item_id"), sizes, how="inner")
    )
    item_counts = Lookup.build(eligible_cells.groupBy("item_id").count(), "item_id")
    ordered = with_prefix_sums(
        join_lookups(eligible_cells, item_counts),
        ["count", "item_id"],
        {"rarer": F.lit(1)},
        by=["user_id"],
    )
    min_required = thresholds.at_least(size * min_overlap)
    bucket_counts = F.transform(
        F.sequence(_floor_log2(min_required), _floor_log2(size)), thresholds.classes
    )
    buckets = (
        ordered.filter(F.col("count") > 1)
        .withColumn("n_classes", F.explode(F.array_distinct(bucket_counts)))
        .withColumn("reach", size - F.col("rarer") + n_buckets)
        .filter(F.col("reach") >= min_required)
        .groupBy(
            "user_id", "size", "n_classes", F.pmod(F.xxhash64("item_id"), n_buckets)
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rarer", "item_id", "reach"))).alias(
                "items"
            )
        )
    )

    def pair_with_rarer_items(item: Column, index: Column) -> Column:
        def build_key(rarer_item: Column) -> Column:
            pair_hash = F.xxhash64(n_buckets, rarer_item.item_id, item.item_id)
            return F.struct(pair_hash.alias("key"), item.reach.alias("reach"))

        return F.transform(F.slice("items", 1, index), build_key)

    keys = F.inline(F.flatten(F.transform("items", pair_with_rarer_items)))
    is_own_bucket_count = n_buckets == thresholds.classes(_floor_log2(size))
    as_smaller = is_own_bucket_count & (
        F.col("reach") >= thresholds.needed_by_pair(2 * size)
    )
    exploded = buckets.select("user_id", "size", "n_classes", keys)
    return exploded.select("user_id", "key", "reach", as_smaller.alias("as_smaller"))


def _floor_log2(size: Column) -> Column:
    return F.length(F.bin(size)) - 1


def _tiled_join(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, key: str
) -> DataFrame:
    tiling = Tiling(left, right, key, TILE_ROWS)
    tiled_sides = tiling.place(left, LEFT, left_id), tiling.place(
        right, RIGHT, right_id
    )
    left, right = map(tiling.partition, tiled_sides)
    return left.join(right.hint("merge"), tiling.columns).drop(*tiling.columns[1:])
