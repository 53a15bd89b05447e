"""Merkle trees as a content-addressed DAG, built and traversed with built-in functions only.

Each group of consecutive nodes is hashed into a parent with SHA-256, until only the root is left.
Records map a digest to its children and hold no position, so identical subtrees share one record.
A request for a leaf starts at the root, selects a child by each digit of the leaf's rank, and
collects that child's siblings. In reverse order, the siblings form the leaf's inclusion proof.

A record also holds several levels below the children, so one join traverses multiple levels.
Requests with a common rank prefix are deduplicated, so not even the root record is a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import let, positions, integer_divide
from halfstar.llm.rows import store, materialize_lookup
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release

MAX_RECORD_WIDTH = 4096


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fan_out`` children per node and ``generations`` levels per record."""

    fan_out: int = 2
    generations: int = 6

    def __post_init__(self):
        if self.fan_out < 2 or self.generations < 1 or self.span > MAX_RECORD_WIDTH:
            raise ValueError(
                f"a record must span 2 to {MAX_RECORD_WIDTH} nodes: {self}"
            )

    @property
    def span(self) -> int:
        """The number of nodes in the bottom level of a full record."""
        return self.fan_out**self.generations

    @property
    def powers(self) -> Column:
        """The number of leaves in a full subtree, indexed by height."""
        powers = (self.fan_out**height for height in range(63))
        return F.array(
            *[F.lit(power).cast("long") for power in powers if power < 2**63]
        )


def build_trees(leaves: DataFrame, shape: TreeShape) -> tuple[DataFrame, list[Lookup]]:
    """Build Merkle trees from ``(tree, rank, digest)`` rows, with zero-based ranks in each tree.

    Returns the materialized ``(tree, n_leaves, digest)`` of every root, and the record tiers from
    the bottom up. A record has a ``digest`` and its ``descendants`` by level. In a single-leaf
    tree, the leaf is the root.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n_leaves"))
    height = F.size(F.filter(shape.powers, lambda power: power < F.col("n_leaves")))
    sizes = materialize_lookup(sizes.withColumn("height", height), "tree")
    (max_height,) = sizes.table.agg(F.max("height")).first()

    def add_parent_level(levels: Column, _: Column) -> Column:
        def hash_children(parent_index: Column) -> Column:
            children = F.slice(
                levels[0], parent_index * shape.fan_out + 1, shape.fan_out
            )
            return F.sha2(F.array_join(children, ""), 256)

        n_parents = F.ceil(F.size(levels[0]) / shape.fan_out).cast("int")
        return F.array_prepend(levels, F.transform(positions(n_parents), hash_children))

    sorted_nodes = F.sort_array(F.collect_list(F.struct("rank", "digest")))
    nodes, tiers = join_lookups(leaves, sizes), []
    for base_height in range(0, max_height or 1, shape.generations):
        groups = nodes.groupBy(
            *sizes.table.columns, integer_divide(nodes.rank, shape.span).alias("rank")
        )
        groups = groups.agg(sorted_nodes.digest.alias("run"))
        steps = positions(
            F.least(groups.height - base_height, F.lit(shape.generations))
        )
        initial_levels = F.array("run").cast("array<array<string>>")
        subtrees = groups.withColumn(
            "built", F.aggregate(steps, initial_levels, add_parent_level)
        )
        record_columns = dict(
            digest=subtrees.built[0][0],
            descendants=F.slice("built", 2, shape.generations),
        )
        previous = nodes
        nodes = store(subtrees.withColumns(record_columns).drop("run", "built"))
        records = nodes.filter(F.size("descendants") > 0).select(*record_columns)
        tiers.append(materialize_lookup(records.dropDuplicates(["digest"]), "digest"))
        release(previous)
    release(sizes.table)
    return nodes.select("tree", "n_leaves", "digest"), tiers


def build_proof_paths(
    requests: DataFrame, roots: DataFrame, tiers: Sequence[Lookup], shape: TreeShape
) -> DataFrame:
    """Add the leaf's ``digest`` and ``path`` to each materialized ``(tree, rank)`` request.

    ``roots`` has each tree's ``digest`` and initial ``path``; its other columns are passed through.
    A path lists the sibling digests ``before`` and ``after`` each selected child, root to leaf.
    """
    frontier = roots.withColumn("node", F.lit(0).cast("long"))
    node_lookup = None
    for tier in reversed(range(len(tiers))):
        previous = node_lookup
        node_lookup = materialize_lookup(
            join_lookups(frontier, tiers[tier]), "tree", "node"
        )
        if previous:
            release(previous.table)
        targets = requests.withColumn(
            "goal", integer_divide(requests.rank, shape.span**tier)
        )
        if tier:
            targets = targets.select("tree", "goal").distinct()
        joined = join_lookups(
            targets.withColumn("node", integer_divide(targets.goal, shape.span)),
            node_lookup,
        )
        updates = _traverse_record(joined.goal % shape.span, shape)
        frontier = joined.withColumns(updates | {"node": joined.goal}).drop(
            "goal", "descendants"
        )
    return frontier.drop("node")


def empty_path() -> Column:
    """Return the empty path for a request starting at the root."""
    return F.array().cast("array<struct<before: string, after: string>>")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its proof (the reversed path)."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def _traverse_record(offset: Column, shape: TreeShape) -> dict[str, Column]:
    """Return the ``digest`` and ``path`` of the node at ``offset`` in a record's bottom level.

    A shallow tree has no record in the upper tiers, so its requests pass through unchanged.
    """
    descendants = F.coalesce("descendants", F.array())

    def build_proof_step(level: Column, depth: Column) -> Column:
        def get_siblings(index: Column) -> Column:
            child_index = index % shape.fan_out
            before = F.slice(level, index - child_index + 1, child_index)
            after = F.slice(level, index + 2, shape.fan_out - 1 - child_index)
            siblings = dict(before=before, after=after)
            return F.struct(
                *[
                    F.array_join(digests, "").alias(side)
                    for side, digests in siblings.items()
                ]
            )

        subtree_width = shape.powers[F.size(descendants) - 1 - depth]
        return let(integer_divide(offset, subtree_width).cast("int"), get_siblings)

    target_digest = F.get(F.try_element_at(descendants, F.lit(-1)), offset.cast("int"))
    path = F.concat("path", F.transform(descendants, build_proof_step))
    return {"digest": F.coalesce(target_digest, "digest"), "path": path}
