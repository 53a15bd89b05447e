import random

import numpy as np
import pytest
import xxhash

from halfstar.llm.components import connected_components
from halfstar.llm.jobs import near_duplicate_groups
from halfstar.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ascii_lower,
    collect_column_by_doc_id,
    create_docs_df,
    edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_rows, session_settings


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    rows = [(row[0], reference_simhash(row[1])) for row in read_rows(corpus_dir)]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )

    def get_component_id(fingerprint):
        return min(
            (
                i
                for i, other in rows
                if i is not None and other in components[fingerprint]
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_component_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_rows(near_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_cell_rows"), [(2, 1024), (2, 24), (3, 100)]
)
def test_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, max_cell_rows
):
    rng = random.Random(max_distance)
    unsigned = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    for _ in range(900):
        bits_to_flip = rng.sample([*range(12), 63], rng.randint(1, 3)) + [
            rng.randrange(64)
        ]
        unsigned.append(rng.choice(unsigned) ^ sum({1 << bit for bit in bits_to_flip}))
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = link_fingerprints(
            fingerprints_df, max_distance, max_cell_rows
        ).collect()
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 5 < len(set(expected.values())) < 800


def test_connected_components_contracts_long_sorted_paths_and_stars(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(5000, n) for n in range(1000, 1100)]
        + [(7, 7)]
    )
    labels = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).table.collect()
    assert len(labels) == 302
    assert len({(node < 1000, label) for node, label in labels}) == 2
    assert len({label for _, label in labels}) == 2


def test_groups_near_duplicates_and_keeps_one_per_group(spark, no_broadcast):
    original = generate_text(1, 4000)
    texts = [
        generate_text(2, 4000),
        f"{original} more",
        original.upper(),
        original.replace(" ", "\n "),
    ]
    docs = create_docs_df(spark, texts)
    assert collect_column_by_doc_id(group_near_duplicates(docs), "component_id") == [
        0,
        1,
        1,
        1,
    ]
    assert collect_column_by_doc_id(drop_near_duplicates(docs), "text") == texts[:2]


def test_deduplicates_identical_rows_and_rows_with_null_ids(spark):
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    expected = [None, -5, 1, 3, 3, 8, 9, 10, 12, 13, 2**62]
    assert_rows(deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected])
