"""K-cores of the rating graph: maximal subgraphs in which every node meets a minimum degree."""

import itertools
import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.kernels import h_indexes
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.ordering import with_prefix_sums
from halfstar.operators.resident import ResidentBlocks
from halfstar.session import (
    run_concurrently,
    materialize,
    release,
    create_small_dataframe,
)

MIN_DEGREE = 10

MAX_BLOCK_PAIRS = 2_000_000
MIN_BLOCK_PAIRS = 200_000

# A user or item is hot if its pairs exceed this fraction of an average block.
HOT_KEY_FRACTION = 1 / 8

# Must be even and at least 4, so that every job starts with users and has two item steps.
_STEPS_PER_JOB = 12

_KEYS = ("user_id", "item_id")
_MESSAGE_SCHEMA = from_arrow_schema(h_indexes.MESSAGES)
_NODE_KEYS = ("is_item", "id")


def filter_to_k_core(
    ratings: DataFrame, min_items: int = MIN_DEGREE, min_users: int = MIN_DEGREE
) -> DataFrame:
    """Return the ratings in the k-core, with their in-core degrees as ``n_items`` and ``n_users``.

    Every user in the core has at least ``min_items`` distinct items, and every item ``min_users``
    distinct users. The core may be empty. Duplicates of a pair are kept or dropped together.

    Nodes below the minimum degree are pruned until none remain, with no iteration limit. Each
    iteration only decrements the degrees of the pruned nodes' neighbors. The edge list is compacted
    once half of it has been removed, so later iterations read and shuffle less data.
    """
    pairs = ratings.select("user_id", "item_id").distinct()
    bidirectional = pairs.selectExpr(
        "stack(2, false, user_id, item_id, true, item_id, user_id)"
    )
    edges = materialize(bidirectional.toDF(*_NODE_KEYS, "partner"))
    degrees = materialize(edges.groupBy(*_NODE_KEYS).agg(F.count("*").alias("degree")))
    below_min = F.col("degree") < F.when(F.col("is_item"), min_users).otherwise(
        min_items
    )
    n_edges, hot_keys = edges.count(), HotKeys(edges)

    while True:
        stats = degrees.agg(F.count("*"), F.count_if(below_min), F.sum("degree"))
        n_nodes, n_to_prune, n_active_edges = stats.first()
        if not n_to_prune:
            break
        if 2 * n_active_edges < n_edges:
            previous = edges
            edges = _induced_subgraph(
                edges, Lookup(degrees, _NODE_KEYS, n_nodes), hot_keys
            )
            n_edges, hot_keys = n_active_edges, HotKeys(edges)
            release(previous)
        nodes_to_prune = Lookup(
            degrees.where(below_min), _NODE_KEYS, n_to_prune
        ).select()
        removed = join_lookups(edges, nodes_to_prune, how="semi", hot_keys=hot_keys)
        previous, degrees = degrees, _decrement_degrees(
            degrees.where(~below_min), _reverse_edges(removed)
        )
        release(previous)
    release(edges)

    def build_lookup(key: str, degree_col: str) -> Lookup:
        side_degrees = degrees.where(F.col("is_item") == (key == "item_id")).select(
            "id", "degree"
        )
        return Lookup.measure(side_degrees.toDF(key, degree_col), key)

    degree_lookups = build_lookup("user_id", "n_items"), build_lookup(
        "item_id", "n_users"
    )
    return join_lookups(
        ratings.drop("n_items", "n_users"), *degree_lookups, how="inner"
    )


@dataclass(frozen=True)
class NestedCores:
    """A k-core decomposition. ``core_number`` is the largest k whose core contains the node."""

    users: Lookup  # user_id, n_partners, core_number
    items: Lookup  # item_id, n_partners, core_number

    @classmethod
    def of(cls, ratings: DataFrame) -> "NestedCores":
        """Compute core numbers by iteratively taking the h-index of each node's neighbors' values.

        Starting from the degrees, this converges (Montresor et al., 2013) in far fewer passes than
        peeling for each k. User and item steps alternate, so each sees the latest values.

        Pairs are packed once into resident blocks of bounded size, so a step shuffles only the
        latest estimates. A hot node's pairs stay with its neighbors, which send it partial counts.
        """
        graph = _BipartiteGraph(ratings)
        is_total = F.col("kind") == h_indexes.TOTAL
        messages = create_small_dataframe(
            ratings.sparkSession, [], _MESSAGE_SCHEMA.toDDL()
        )
        while True:
            updated = reduce(
                graph.step, range(_STEPS_PER_JOB), messages.where(~is_total)
            )
            previous = messages
            messages = materialize(updated)
            release(previous)
            totals = dict(
                messages.where(is_total).groupBy("sender").sum("total").collect()
            )
            # Estimates never increase, so an unchanged total means they have converged.
            if totals.get(_STEPS_PER_JOB - 1) == totals.get(_STEPS_PER_JOB - 3):
                break
        users = graph.numbers(messages, "user_id")
        items = graph.numbers(graph.step(messages, 0), "item_id")
        for blocks in graph.blocks.values():
            blocks.release()
        release(messages, *graph.layouts.values())
        return cls(users, items)

    def as_table(self) -> DataFrame:
        """Return ``(entity, id, n_partners, core_number)`` for every user and item."""
        users = self.users.table.select(F.lit("user"), "*")
        nodes = users.union(self.items.table.select(F.lit("item"), "*"))
        return nodes.toDF("entity", "id", "n_partners", "core_number")

    def locate(self, rows: DataFrame) -> DataFrame:
        """Drop cold-start rows and add ``core_number``, the lower of the user's and the item's."""
        sides = dict(_user_core=self.users, _item_core=self.items)
        lookups = [
            side.select(F.col("core_number").alias(name))
            for name, side in sides.items()
        ]
        matched = join_lookups(rows, *lookups, how="inner")
        return matched.withColumn("core_number", F.least(*sides)).drop(*sides)

    def profile(self, ratings: DataFrame, predictions: DataFrame) -> DataFrame:
        """Return each distinct core's size and the RMSE of the ``predictions`` within it.

        Cores are keyed by their largest ``min_partners``; a threshold in between maps to the next.
        """
        scored = self.locate(predictions)
        metrics = dict(
            n_users=(self.users.table, F.count("*")),
            n_items=(self.items.table, F.count("*")),
            n_ratings=(self.locate(ratings.select("user_id", "item_id")), F.count("*")),
            n_scored=(scored, F.count("*")),
            squares=(scored, F.sum((scored.rating - scored.prediction) ** 2)),
        )
        metric_dfs = [
            df.groupBy("core_number").agg(m.alias(n)) for n, (df, m) in metrics.items()
        ]
        shells = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics]
        shells = materialize(shells.groupBy("core_number").agg(*sums))
        running = with_prefix_sums(
            shells, [F.desc("core_number")], {f"inner_{n}": n for n in metrics}
        )
        cores = running.withColumns(
            {n: running[n] + running[f"inner_{n}"] for n in metrics}
        )
        rmse = F.sqrt(F.try_divide("squares", "n_scored")).alias("rmse")
        summary = cores.select(cores.core_number.alias("min_partners"), *metrics, rmse)
        return summary.drop("squares")


class _BipartiteGraph:
    """Distinct user-item pairs, partitioned into blocks once by user and once by item."""

    def __init__(self, ratings: DataFrame) -> None:
        spark = ratings.sparkSession
        pairs = materialize(ratings.select(*_KEYS).distinct())
        n_pairs = pairs.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_pairs // MIN_BLOCK_PAIRS
        )
        self._n_blocks = max(math.ceil(n_pairs / MAX_BLOCK_PAIRS), parallelism, 1)

        def find_hot_keys(key: str) -> Lookup:
            is_hot = F.col("count") > HOT_KEY_FRACTION * n_pairs / self._n_blocks
            hot_counts = pairs.groupBy(key).count().where(is_hot)
            return Lookup.build(
                hot_counts.withColumnRenamed("count", f"hot_{key}"), key
            )

        def hash_to_block(key: str) -> Column:
            return F.pmod(F.xxhash64(key), self._n_blocks).cast("int")

        def build_layout(key: str, neighbor_key: str) -> DataFrame:
            assigned = flagged.select(
                hash_to_block(key).alias("block"),
                hash_to_block(neighbor_key).alias("partner_block"),
                F.col(key).alias("id"),
                F.col(neighbor_key).alias("partner"),
                F.isnotnull(f"hot_{key}").alias("hot"),
                F.isnotnull(f"hot_{neighbor_key}").alias("partner_hot"),
            ).where("partner_hot or not hot")
            blocks = assigned.repartitionById(self._n_blocks, "block").groupBy("block")
            return materialize(blocks.applyInArrow(h_indexes.lay_out, _MESSAGE_SCHEMA))

        hot_lookups = run_concurrently(
            spark, *[partial(find_hot_keys, key) for key in _KEYS]
        )
        flagged = join_lookups(pairs, *hot_lookups)
        layout_jobs = [
            partial(build_layout, *keys) for keys in itertools.permutations(_KEYS)
        ]
        self.layouts = dict(
            zip(_KEYS, run_concurrently(spark, *layout_jobs), strict=True)
        )
        release(pairs, *[lookup.table for lookup in hot_lookups])
        self.blocks = {
            key: ResidentBlocks(self.layouts[key], self._n_blocks) for key in _KEYS
        }

    def step(self, messages: DataFrame, number: int) -> DataFrame:
        """Apply one step and return the resulting messages. Even steps update the users."""
        kernel = partial(h_indexes.run_step, step=number, n_blocks=self._n_blocks)
        return (
            self.blocks[_KEYS[number % 2]]
            .inboxes(messages)
            .mapInArrow(kernel, _MESSAGE_SCHEMA)
        )

    def numbers(self, messages: DataFrame, key: str) -> Lookup:
        """Return ``(key, n_partners, core_number)`` for the side that receives the messages."""
        schema = from_arrow_schema(h_indexes.RESULTS)
        nodes = (
            self.blocks[key]
            .inboxes(messages)
            .mapInArrow(h_indexes.list_numbers, schema)
        )
        return Lookup.build(nodes.withColumnRenamed("id", key), key)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(~F.col("is_item"), "partner", "id").toDF(*edges.columns)


def _induced_subgraph(edges: DataFrame, nodes: Lookup, hot_keys: HotKeys) -> DataFrame:
    """Materialize the edges with both endpoints in ``nodes``. Edges appear in both directions."""
    for _ in range(2):
        edges = join_lookups(
            _reverse_edges(edges), nodes.select(), how="semi", hot_keys=hot_keys
        )
    return materialize(edges)


def _decrement_degrees(degrees: DataFrame, removed_edges: DataFrame) -> DataFrame:
    decrements = removed_edges.groupBy(*_NODE_KEYS).agg(F.count("*").alias("lost"))
    joined = degrees.join(decrements, list(_NODE_KEYS), "left")
    updated = joined.withColumn("degree", joined.degree - F.zeroifnull("lost"))
    return materialize(updated.drop("lost"))
