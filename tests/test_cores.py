"""Test k-core decomposition of the rating graph against a brute-force implementation."""

import itertools
import random
from collections import Counter

from halfstar.operators import cores
from halfstar.operators.cores import NestedCores, filter_to_k_core
from halfstar.sources.versions import read_table
from tests.support import (
    assert_rows,
    create_ratings_df,
    record_stored_plans,
    get_shuffle_write_bytes,
)


def reference_k_core(triples, min_items, min_users):
    edges, prev_edges = {triple[:2] for triple in triples}, None
    while edges != prev_edges:
        user_degrees, item_degrees = Counter(u for u, _ in edges), Counter(
            i for _, i in edges
        )
        remaining_edges = {
            (u, i)
            for u, i in edges
            if user_degrees[u] >= min_items and item_degrees[i] >= min_users
        }
        prev_edges, edges = edges, remaining_edges
    indexed_triples = enumerate(triples, start=1)
    return [
        (n, u, i, r, user_degrees[u], item_degrees[i])
        for n, (u, i, r) in indexed_triples
        if (u, i) in edges
    ]


def test_k_core_handles_hot_item_duplicates_and_asymmetric_thresholds(
    spark, no_broadcast
):
    rng = random.Random(1)
    triples = [(rng.randrange(80), rng.randrange(60), 3.0) for _ in range(400)]
    triples += [(user, 0, 4.0) for user in range(700)] + [(900, 900, 1.0)] * 50
    expected = reference_k_core(triples, 3, 5)
    assert_rows(filter_to_k_core(create_ratings_df(spark, triples), 3, 5), expected)
    assert 100 < len(expected) < 450


def test_k_core_prunes_entire_dangling_path(spark):
    cycle = [(user, item, 5.0) for user, item in itertools.product((-1, -2), (0, -1))]
    dangling_path = [
        (user, user + offset, 2.0) for user in range(6) for offset in (0, 1)
    ]
    core_df = filter_to_k_core(create_ratings_df(spark, cycle + dangling_path), 2, 2)
    assert_rows(core_df, reference_k_core(cycle, 2, 2))


def test_core_numbers_match_brute_force(spark, no_broadcast):
    rng = random.Random(2)
    triples = [
        (user, item, 3.0)
        for user in range(14)
        for item in range(12)
        if rng.random() < 0.7
    ]
    triples += [(user, 0, 4.0) for user in range(300)] + [(900, 900, 1.0)] * 50
    triples += [
        (user, item, 2.0) for user in range(20, 26) for item in range(user - 19)
    ]
    triples += [
        (user, user + offset, 2.0) for user in range(11, 15) for offset in (0, 1)
    ]
    expected = {}
    for k in range(1, 13):
        for _, user, item, *_ in reference_k_core(triples, k, k):
            expected["user", user] = expected["item", item] = k
    core_numbers_df = NestedCores.of(create_ratings_df(spark, triples)).as_table()
    assert_rows(
        core_numbers_df.drop("n_partners"), [(*key, k) for key, k in expected.items()]
    )
    assert len(set(expected.values())) > 5


def test_slow_convergence_across_blocks_with_hot_keys_uses_few_jobs(spark, monkeypatch):
    rng, large_id = random.Random(3), 2**62
    edges = {(rng.randrange(60), rng.randrange(40)) for _ in range(400)}
    edges |= {(user, -large_id) for user in [*range(200), large_id]} | {
        (large_id, item) for item in range(150)
    }
    edges |= {(user, user + offset) for user in range(500, 530) for offset in (0, 1)}
    triples = [(*edge, 3.0) for edge in edges]
    expected = {}
    for k in range(1, 12):
        for _, user, item, *_ in reference_k_core(triples, k, k):
            expected["user", user] = expected["item", item] = k
    degrees = Counter(
        node for edge in edges for node in zip(("user", "item"), edge, strict=True)
    )

    monkeypatch.setattr(cores, "MAX_BLOCK_PAIRS", 200)
    plans = record_stored_plans(monkeypatch, cores)
    core_numbers_df = NestedCores.of(create_ratings_df(spark, triples)).as_table()
    assert_rows(
        core_numbers_df, [(*key, degrees[key], k) for key, k in expected.items()]
    )
    assert len(plans) < 10


def test_step_does_not_shuffle_edges(spark):
    cells_df = spark.range(160_000).filter("hash(id) % 2 = 0")
    graph = cores._BipartiteGraph(
        cells_df.selectExpr("id div 400 as user_id", "id % 400 as item_id")
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert graph.step(graph.step(graph.layouts["user_id"].limit(0), 0), 1).collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 10_000
