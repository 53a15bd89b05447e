"""Distributed connected components using graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.rows import store, materialize_lookup
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` in the edges ``(a, b)`` to its component's representative, ``leader``.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, until
    no edges remain. Nodes are ranked by value, which collapses a star centred on its smallest node
    in one iteration. If an iteration fails to halve the node count, the next ranks nodes by a newly
    seeded hash, which shrinks any graph by a constant fraction in expectation (Bögeholz, Brand and
    Todor, 2020).
    """
    mappings: list[Lookup] = []
    edges = store(_deduplicate_edges(edges))
    while not (mappings and edges.isEmpty()):
        stalled = len(mappings) > 1 and 2 * mappings[-1].n_rows > mappings[-2].n_rows
        mappings.append(
            materialize_lookup(
                _select_representatives(edges, len(mappings) if stalled else None),
                "node",
            )
        )
        contracted = store(
            _deduplicate_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
        release(edges)
        edges = contracted
    release(edges)

    representatives = mappings.pop()
    for mapping in reversed(mappings):
        assignments = mapping.table.select(
            F.col("node").alias("a"), F.col("leader").alias("b")
        )
        merged = materialize_lookup(
            _relabel_endpoint(assignments, "b", representatives).toDF("node", "leader"),
            "node",
        )
        release(mapping.table, representatives.table)
        representatives = merged
    return representatives


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()


def _select_representatives(edges: DataFrame, seed: int | None) -> DataFrame:
    def with_rank(endpoint: str) -> Column:
        rank = F.col(endpoint) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("leader"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(with_rank("a"), with_rank("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.leader", "first.rank").alias("leader")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, representatives: Lookup
) -> DataFrame:
    """Replace the given endpoint of each edge with its representative, if it has one."""
    joined = join_lookups(edges.withColumn("node", F.col(endpoint)), representatives)
    return joined.withColumn(endpoint, F.coalesce("leader", endpoint)).select("a", "b")
