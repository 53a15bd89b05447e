"""Near-duplicate detection for embeddings, using a random projection forest.

Vectors are compared within the leaves of many trees, verified by exact cosine similarity, and
grouped into connected components. The full edge list is never materialized: a pair counts only in
the first leaf that contains both, so a leaf emits just a link count and one edge per vector.

A large group of near-duplicates would fill one leaf of every tree. Such a group is first clustered
into a ball small enough that all its members are linked, and the forest treats it as one point.
The triangle inequality resolves a ball's external links in bulk, and members are compared
individually only where the bound is inconclusive.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.expressions import all_finite, positions
from halfstar.llm.kernels.cosines import (
    ANGLE_ERROR,
    COMPARISON_SCHEMA,
    LINK_COUNTS_SCHEMA,
    angles,
    compare_tile,
    count_links,
    project,
)
from halfstar.llm.projection_forest import ForestConfig, build_trees
from halfstar.llm.rows import (
    namespace_columns,
    store,
    materialize_lookup,
    restore_columns,
)
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.tiling import LEFT, RIGHT, ROWS_PER_TASK, Tiling
from halfstar.session import release, compute_task_count

MIN_COSINE = 0.9

# Minimum number of vectors in a random-hyperplane LSH bucket before trying to form a ball.
MIN_BALL_SIZE = 16

# Trees in a batch share passes over the data, and their shuffle files are on disk at the same time.
TREES_PER_BATCH = 6

# Larger leaves are compared in tiles of about this many points per side.
TILE_POINTS = 1024

# An audit replicates every vector to each query shard, so it uses larger tiles: 32 MB each.
AUDIT_TILE_POINTS = 2048


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two vectors are linked if the forest makes them a candidate pair and their double-precision
    cosine similarity is at least ``min_cosine``. ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id in its connected component, and the vector with that id is
    marked ``kept``.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite values.
    Vectors of different dimensions are never linked. Identical vectors with different ids are
    linked. Rows with the same id are deduplicated to the first valid vector in array sort order,
    and all receive its result. A row with a null id has no links or component and is kept. Other
    columns pass through unless they share a name with an output column. Empty input produces empty
    output.
    """
    if not 0 <= min_cosine < 1:
        raise ValueError(f"need 0 <= min_cosine < 1: {min_cosine}")
    join_key = F.col("vec_id").cast("long").alias("id")
    joined = join_lookups(
        namespace_columns(vectors, join_key),
        _find_components(_get_valid_vectors(vectors), min_cosine, forest),
    )
    component_id = F.coalesce(joined.component_id, joined.id)
    is_kept = component_id.eqNullSafe(joined.id)
    n_links = F.zeroifnull(joined.n_links)
    return restore_columns(
        joined, vectors, n_links=n_links, component_id=component_id, kept=is_kept
    )


def audit_links(
    vectors: DataFrame,
    query_every: int,
    min_cosine: float = MIN_COSINE,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, n_true_links)`` for a sample of query vectors.

    The queries are the valid vectors whose id is divisible by ``query_every``. ``n_links`` counts
    the links the forest finds among all vectors. ``n_true_links`` comes from a tiled brute-force
    comparison of each query with every vector. The forest has no false positives, so the ratio of
    the two sums is its recall on this dataset. Invalid and duplicate rows are handled as in
    :func:`group_similar_vectors`, other columns are ignored, and empty input produces no rows.
    """
    if query_every < 1 or not 0 <= min_cosine < 1:
        raise ValueError("need query_every >= 1 and 0 <= min_cosine < 1")

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return count_links(tile, min_cosine)

    valid_vectors = store(
        _get_valid_vectors(vectors).withColumn("width", F.size("vector"))
    )
    queries = valid_vectors.filter(valid_vectors.id % query_every == 0)
    tiling = Tiling(queries, valid_vectors, "width", AUDIT_TILE_POINTS)
    left = tiling.place(queries, LEFT, "id").withColumn("is_left", F.lit(True))
    right = tiling.place(valid_vectors, RIGHT, "id").withColumn("is_left", F.lit(False))
    tiles = tiling.partition(left.unionByName(right)).groupBy(*tiling.columns)
    exact_counts = (
        tiles.applyInArrow(count_tile_links, LINK_COUNTS_SCHEMA)
        .groupBy("id")
        .sum("n_links")
    )
    exact_counts = materialize_lookup(exact_counts.toDF("id", "n_true_links"), "id")

    approx_counts = _find_components(
        valid_vectors.drop("width"), min_cosine, forest
    ).select("n_links")
    audited = join_lookups(queries.select("id"), approx_counts, exact_counts).fillna(0)
    return audited.withColumnRenamed("id", "vec_id")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    is_finite_nonzero = all_finite(rows.vector) & F.exists(
        "vector", lambda value: value != 0
    )
    valid_rows = rows.filter(rows.id.isNotNull() & is_finite_nonzero)
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _find_components(
    vectors: DataFrame, min_cosine: float, forest: ForestConfig
) -> Lookup:
    """Compute ``n_links`` and ``component_id`` for every ``id`` with at least one link."""
    points, members = _cluster_near_duplicates(
        vectors, math.acos(min_cosine) / 2, forest.seed
    )
    batches = _search_forest(points, min_cosine, forest)
    matches = reduce(DataFrame.union, batches)
    verified = _verify_ambiguous_pairs(matches, points, members, min_cosine)

    # A ball takes the id of one of its members, and every member inherits the ball's links.
    within_balls = points.filter("weight > 1").select(
        "id", (points.weight - 1).alias("n_links")
    )
    point_counts = within_balls.union(matches.select("id", "n_links")).groupBy(
        F.col("id").alias("ball")
    )
    point_counts = materialize_lookup(
        point_counts.agg(F.sum("n_links").alias("n_links")), "ball"
    )
    member_counts = join_lookups(
        members.filter("id != ball").select("id", "ball"), point_counts
    ).drop("ball")
    link_counts = member_counts.union(point_counts.table).union(
        verified.select("id", "n_links")
    )

    edges = (
        matches.union(verified)
        .select("id", "leader")
        .union(members.select("id", "ball"))
    )
    components = connected_components(edges.toDF("a", "b"))
    min_ids = components.table.groupBy("leader").agg(
        F.min("node").alias("component_id")
    )
    min_ids = materialize_lookup(min_ids, "leader")
    component_ids = join_lookups(components.table, min_ids).select(
        F.col("node").alias("id"), "component_id"
    )

    result = link_counts.unionByName(component_ids, allowMissingColumns=True).groupBy(
        "id"
    )
    result = result.agg(
        *[F.sum(name).alias(name) for name in ("n_links", "component_id")]
    )
    result = materialize_lookup(result, "id")
    release(
        points,
        members,
        *batches,
        verified,
        point_counts.table,
        components.table,
        min_ids.table,
    )
    return result


def _cluster_near_duplicates(
    vectors: DataFrame, max_radius: float, seed: int
) -> list[DataFrame]:
    """Materialize points ``(id, vector, weight, radius)`` and members ``(id, vector, ball)``."""

    @F.arrow_udf("long")
    def compute_simhash(values: pa.Array) -> pa.Array:
        return pa.array(np.packbits(project(values, (seed,), 64) > 0).view(np.int64))

    @F.arrow_udf("double")
    def compute_angle_bound(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(angles(left, right) + 2 * ANGLE_ERROR)

    hashed = store(vectors.withColumn("sides", compute_simhash("vector")))
    # With about as many buckets as vectors, only near-duplicates produce large buckets.
    n_buckets = 2 ** hashed.count().bit_length()
    bucketed = hashed.withColumn("cell", hashed.sides.bitwiseAND(n_buckets - 1))
    buckets = bucketed.groupBy("cell").agg(
        F.count("*").alias("n"), F.min("id").alias("id")
    )
    centre_ids = materialize_lookup(
        buckets.filter(buckets.n >= MIN_BALL_SIZE).select("id"), "id"
    )
    centres = join_lookups(bucketed, centre_ids, how="semi").select(
        "cell", "id", "vector"
    )
    centres = materialize_lookup(centres.toDF("cell", "ball", "centre"), "cell")

    candidates = join_lookups(bucketed, centres, how="inner").withColumn(
        "radius", compute_angle_bound("vector", "centre")
    )
    members = store(
        candidates.filter(candidates.radius <= max_radius).select(
            "id", "vector", "ball", "radius"
        )
    )
    balls = members.groupBy(members.ball.alias("id")).agg(
        F.first(F.when(members.id == members.ball, members.vector), True).alias(
            "vector"
        ),
        F.count("*").alias("weight"),
        F.max("radius").alias("radius"),
    )
    unclustered = join_lookups(
        hashed, Lookup.measure(members.select("id"), "id"), how="anti"
    )
    points = store(
        balls.union(unclustered.select("id", "vector", F.lit(1), F.lit(0.0)))
    )
    release(hashed, centre_ids.table, centres.table)
    return [points, members]


def _search_forest(
    points: DataFrame, min_cosine: float, forest: ForestConfig
) -> list[DataFrame]:
    """Materialize the matches per batch of trees. The first tree estimates how many are needed."""
    max_distance = math.sqrt(2 - 2 * min_cosine)
    n_points = points.count()
    batches = []
    tree_ids = range(1)
    log_miss_prob = 0.0
    while tree_ids:
        trees = build_trees(points, n_points, tree_ids, max_distance, forest)
        batches.append(_search_leaves(points, trees.placements, batches, min_cosine))
        release(trees.placements)
        if trees.survival >= forest.recall:
            break
        log_miss_per_tree = math.log1p(-trees.survival)
        log_miss_prob += len(tree_ids) * log_miss_per_tree
        n_remaining = math.ceil(
            (math.log1p(-forest.recall) - log_miss_prob) / log_miss_per_tree
        )
        tree_ids = range(
            tree_ids.stop, tree_ids.stop + min(n_remaining, TREES_PER_BATCH)
        )
    return batches


def _search_leaves(
    points: DataFrame,
    placements: DataFrame,
    previous_batches: list[DataFrame],
    min_cosine: float,
) -> DataFrame:
    """Compare points within each leaf.

    From previous batches, only the leaves that produced a new result for a point are relevant.
    """
    n_shards = F.ceil(placements.leaf_size / TILE_POINTS).cast("int").alias("n_shards")
    visits = placements.select("id", "leaf", n_shards)
    (n_rows,) = visits.agg(F.zeroifnull(F.sum("n_shards"))).first()
    for batch in previous_batches:
        visits = visits.union(batch.select("id", "leaf", F.lit(0)))
    visits = visits.groupBy("id").agg(
        F.collect_set(F.struct("leaf", "n_shards")).alias("visits")
    )

    def is_earlier(visit: Column) -> Column:
        return (visit.n_shards == 0) | (visit.leaf < rows.leaf)

    rows = points.join(visits.hint("merge"), "id").select("*", F.inline("visits"))
    rows = rows.select(
        *points.columns,
        "leaf",
        F.filter("visits", is_earlier).leaf.alias("earlier"),
        F.pmod(F.hash("id"), F.greatest("n_shards", F.lit(1))).alias("own"),
        F.explode(positions(rows.n_shards)).alias("other"),
    )
    shard_cols = dict(low=F.least("own", "other"), high=F.greatest("own", "other"))
    side_cols = dict(is_left=rows.own <= rows.other, is_right=rows.own >= rows.other)
    tiles = rows.withColumns(shard_cols | side_cols).drop("own", "other")
    tile_keys = ["leaf", *shard_cols]
    n_tasks = compute_task_count(points.sparkSession, n_rows, ROWS_PER_TASK)
    return _compare_tiles(tiles.repartition(n_tasks, *tile_keys), tile_keys, min_cosine)


def _verify_ambiguous_pairs(
    matches: DataFrame, points: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    """Materialize member-level links for the ball-point pairs whose bounds were inconclusive."""
    ambiguous = matches.select(
        matches.id.alias("leaf"), F.explode("doubts").alias("ball")
    )
    if ambiguous.isEmpty():
        return matches.limit(0)
    unclustered = points.filter("radius = 0").select(
        "id", "vector", points.id.alias("ball")
    )
    vectors = members.select(*unclustered.columns).union(unclustered)
    join_tiling = Tiling(ambiguous, vectors, "ball", TILE_POINTS)
    tiled_vectors = join_tiling.partition(join_tiling.place(vectors, RIGHT, "id"))
    candidates = tiled_vectors.join(
        join_tiling.partition(join_tiling.place(ambiguous, LEFT, "leaf")),
        join_tiling.columns,
    )
    candidates = store(candidates.select("id", "vector", "leaf"))
    ball_members = members.select("id", "vector", members.ball.alias("leaf"))

    tiling = Tiling(ball_members, candidates, "leaf", TILE_POINTS)
    left = tiling.place(ball_members, LEFT, "id").withColumn("is_left", F.lit(True))
    right = tiling.place(candidates, RIGHT, "id").withColumn("is_left", F.lit(False))
    singleton_cols = dict(
        weight=F.lit(1), radius=F.lit(0.0), earlier=F.array().cast("array<long>")
    )
    tiles = left.unionByName(right).withColumns(
        singleton_cols | dict(is_right=~F.col("is_left"))
    )
    verified = _compare_tiles(tiling.partition(tiles), tiling.columns, min_cosine)
    release(candidates)
    return verified


def _compare_tiles(
    tiles: DataFrame, tile_keys: list[str], min_cosine: float
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return compare_tile(tile, min_cosine)

    return store(tiles.groupBy(*tile_keys).applyInArrow(compare, COMPARISON_SCHEMA))
