"""Random-projection spill trees (Dasgupta and Freund, 2008; Liu et al., 2004).

Oversized nodes are split along random directions at the mean of their points. A point near a split
boundary spills into both children, so few close pairs are separated. Each pass applies several
levels of splits to all nodes of several trees. Means are plain aggregates over all points, so no
tree is fitted on a sample and no node is ever collected into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.functions.numeric import dot, vector_sum
from halfstar.kernels.arrays import to_list_array
from halfstar.llm.expressions import positions
from halfstar.llm.kernels.cosines import project
from halfstar.llm.rows import store
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release

LEVELS_PER_PASS = 8

# Projections are quantized to multiples of this step, so their sums do not depend on row order.
_STEP = 2.0**-10

# A node is not split if its spread is below this fraction of the maximum link distance, as that
# would lose about as many links as it saves comparisons. It stays a leaf regardless of its size.
_MIN_SPREAD = 0.85


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for building the forest.

    Nodes are split until they hold at most ``leaf_size`` points. A point spills into both children
    if it lies within ``spill`` times the maximum link distance of a split. Trees are added until a
    pair at the maximum distance is expected to share a leaf with probability ``recall``. Closer
    pairs have higher recall.
    """

    leaf_size: int = 1024
    spill: float = 0.2
    recall: float = 0.99
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.leaf_size < 2 or not 0 <= self.spill <= 0.5 or not 0 < self.recall < 1:
            raise ValueError(
                f"need leaf_size >= 2, 0 <= spill <= 0.5 and 0 < recall < 1: {self}"
            )


@dataclass(frozen=True)
class Trees:
    """Leaf assignments for a batch of trees.

    ``survival`` is the per-tree probability that a pair at the maximum link distance shares a leaf.
    """

    placements: DataFrame  # id, leaf, leaf_size
    survival: float


def build_trees(
    points: DataFrame,
    n_points: int,
    tree_ids: Sequence[int],
    max_distance: float,
    config: ForestConfig,
) -> Trees:
    """Assign each ``(id, vector, radius)`` to leaves of the given trees and materialize the result.

    ``max_distance`` is the maximum distance between two linked unit vectors. Vectors of different
    dimensions get separate trees, and a point's radius widens its spill margin.
    """
    margin = config.spill * max_distance
    depth = (
        2 * math.ceil(math.log2(max(2 * n_points / config.leaf_size, 1)))
        + LEVELS_PER_PASS
    )
    rows = store(
        _init_root_rows(points, tree_ids, depth + LEVELS_PER_PASS, margin, config.seed)
    )
    while True:
        nodes = store(_compute_splits(rows, max_distance, config))
        survival = F.sum(nodes.n * nodes.survival) / F.sum("n")
        n_nodes, n_levels, survival = nodes.agg(
            F.count("*"), F.max("n_levels"), survival
        ).first()
        joined = join_lookups(
            rows.drop("survival"), Lookup(nodes, ("node",), n_nodes, 80 * n_nodes)
        )
        if not n_levels:
            break
        previous_rows = rows
        rows = store(_route_to_child_nodes(joined))
        release(previous_rows, nodes)
    leaf_assignments = store(
        joined.select("id", "node", "n").toDF("id", "leaf", "leaf_size")
    )
    release(rows, nodes)
    return Trees(leaf_assignments, 1.0 if survival is None else survival)


def _init_root_rows(
    points: DataFrame,
    tree_ids: Sequence[int],
    n_directions: int,
    margin: float,
    seed: int,
) -> DataFrame:
    """Return one root row per point and tree, with its remaining projections in ``ahead``."""

    @F.arrow_udf("array<smallint>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        by_tree = [
            project(vectors, (seed, tree_id), n_directions) for tree_id in tree_ids
        ]
        return to_list_array(
            (np.hstack(by_tree) / step).round().clip(-32767, 32767).astype(np.int16)
        )

    step = _STEP
    trees = F.posexplode(F.lit(list(tree_ids))).alias("at", "tree")
    rows = points.withColumn("projections", project_vectors("vector")).select(
        "*", trees
    )
    return rows.select(
        "id",
        F.xxhash64("tree", F.size("vector")).alias("node"),
        ((margin + rows.radius / 2) / _STEP).alias("margin"),
        F.slice("projections", rows.at * n_directions + 1, n_directions).alias("ahead"),
        F.lit(1.0).alias("survival"),
    )


def _compute_splits(
    rows: DataFrame, max_distance: float, config: ForestConfig
) -> DataFrame:
    """Compute each node's size ``n``, the ``n_levels`` to split in this pass, and its ``centre``.

    ``survival`` is the probability that a pair at the maximum link distance is not separated by
    these splits or any earlier ones.
    """
    nodes = rows.groupBy("node").agg(
        F.count("*").alias("n"),
        vector_sum("ahead", LEVELS_PER_PASS).alias("sums"),
        F.sum(dot("ahead", "ahead", LEVELS_PER_PASS)).alias("squares"),
        F.min(F.size("ahead") - LEVELS_PER_PASS).alias("levels_left"),
        F.min("survival").alias("survival"),
    )
    variance = (
        nodes.squares - dot("sums", "sums", LEVELS_PER_PASS) / nodes.n
    ) / nodes.n
    spread = (
        F.sqrt(F.greatest(variance, F.lit(0)) / LEVELS_PER_PASS) * _STEP / max_distance
    )
    nodes = nodes.withColumn("spread", spread)

    # Projections are approximately normal, which gives the density at a split. A link is lost if it
    # spans the split and both margins. Its own projection is normal, scaled by the link's length.
    normal = NormalDist()
    spill_width = 2 * config.spill
    density = normal.pdf(0) / F.greatest("spread", F.lit(_MIN_SPREAD))
    loss_prob = (
        2 * density * (normal.pdf(spill_width) - spill_width * normal.cdf(-spill_width))
    )
    target_levels = F.ceil(
        F.log(2 * nodes.n / config.leaf_size) / F.log(2 / (1 + spill_width * density))
    )
    should_split = (nodes.n > config.leaf_size) & (nodes.spread > _MIN_SPREAD)
    n_levels = F.when(
        should_split, F.least(target_levels, "levels_left", F.lit(LEVELS_PER_PASS))
    ).otherwise(0)
    return nodes.select(
        "node",
        "n",
        n_levels.cast("int").alias("n_levels"),
        F.transform("sums", lambda total: total / nodes.n).alias("centre"),
        (nodes.survival * F.pow(1 - loss_prob, n_levels)).alias("survival"),
    )


def _route_to_child_nodes(rows: DataFrame) -> DataFrame:
    def descend(nodes: Column, level: Column) -> Column:
        def get_child_ids(side: int, is_on_side: Column) -> Column:
            child_ids = F.transform(nodes, lambda node: F.xxhash64(node, F.lit(side)))
            return F.when(is_on_side, child_ids).otherwise(F.array())

        offset = rows.ahead[level] - rows.centre[level]
        return F.concat(
            get_child_ids(0, offset <= rows.margin),
            get_child_ids(1, offset > -rows.margin),
        )

    target_nodes = F.aggregate(positions(rows.n_levels), F.array("node"), descend)
    remaining = F.slice("ahead", rows.n_levels + 1, F.size("ahead")).alias("ahead")
    return rows.select(
        "id", F.explode(target_nodes).alias("node"), "margin", remaining, "survival"
    )
