"""Test the manifest against reference Merkle trees built level by level in pure Python."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from halfstar.llm.jobs import corpus_changes, publish_manifest, verify_documents
from halfstar.llm.manifest import build_manifest
from halfstar.llm.merkle_dag import TreeShape
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def build_merkle_tree(digests, fan_out):
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes, bottom-up)."""
    proofs, span = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [digests[i : i + fan_out] for i in range(0, len(digests), fan_out)]
        for rank, proof in enumerate(proofs):
            group_idx, child_idx = divmod(rank // span, fan_out)
            proof.append(
                (
                    "".join(groups[group_idx][:child_idx]),
                    "".join(groups[group_idx][child_idx + 1 :]),
                )
            )
        digests, span = [sha256_hex(*group) for group in groups], span * fan_out
    return digests[0], proofs


def reference_manifest(rows, fan_out=2):
    """Return the expected ``(doc_id, lang, rank, leaf, subroot, root, proof)`` for each row."""
    shards = []
    for lang in sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    ):
        entries = sorted(
            (r[0] is not None, r[0], hash_leaf(*r)) for r in rows if r[2] == lang
        )
        shards.append(
            (lang, entries, *build_merkle_tree([leaf for *_, leaf in entries], fan_out))
        )
    root, shard_proofs = build_merkle_tree(
        [subroot for _, _, subroot, _ in shards], fan_out
    )
    return [
        (doc_id, lang, rank, leaf, subroot, root, proofs[rank] + shard_proof)
        for (lang, entries, subroot, proofs), shard_proof in zip(
            shards, shard_proofs, strict=True
        )
        for rank, (_, doc_id, leaf) in enumerate(entries)
    ]


def build_corpus_rows():
    """Build shards with unusual sizes and names, plus edge-case rows and duplicates of one row."""
    shard_sizes = {
        "": 1,
        "-": 2,
        "é": 4,
        "ｚ": 5,
        "\U0001f3ac": 64,
        "de": 65,
        "Z": 9,
        "en": 130,
    }
    rows = [
        (100 + 7 * n, generate_text(n, 3), lang, "web", n)
        for lang in shard_sizes
        for n in range(shard_sizes[lang])
    ]
    return rows + edge_case_rows() + [(50, "again", "en", None, None)] * 70


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 1)], ids=str)
def test_proofs_match_reference_merkle_tree(spark, shape, many_partitions):
    docs_df = with_clashing_columns(
        create_small_dataframe(spark, build_corpus_rows(), DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["tree", "rank", "digest", "serial"], F.lit("own"))
    )
    proofs_df = build_manifest(docs_df.repartition(3), shape=shape).proofs()
    assert_rows(proofs_df, reference_manifest(build_corpus_rows(), shape.fan_out))


def test_deduplicates_identical_subtrees(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "same", "en", "web", 4)] * 64, DOCUMENTS_SCHEMA
    )
    manifest = build_manifest(docs_df, shape=TreeShape(2, 3))
    assert [tier.n_rows for tier in manifest.shard_records] == [1, 1]


def test_published_manifest_detects_changed_and_added_rows(
    spark, tmp_path, no_broadcast
):
    rows = edge_case_rows()
    path = str(tmp_path / "manifest")
    expected = reference_manifest(rows)
    shards_df = publish_manifest(spark, write_corpus(tmp_path, rows), path)
    assert_rows(shards_df.drop("n_rows"), {(row[1], *row[4:6]) for row in expected})

    changed = [
        (8, "One", "en", "web", 3),
        (6, None, "en", "books", 0),
        (3, "new", "fi", "web", 3),
    ]
    added = (99, *rows[0][1:])
    audit_df = verify_documents(
        spark, write_corpus(tmp_path, [*rows[1:], *changed, added]), path
    )
    unchanged = [row for row in expected if row[:3] != (1, "en", 3)]
    assert_rows(audit_df.filter("verified").drop("folded_root", "verified"), unchanged)

    failed = {row.doc_id: row for row in audit_df.filter("not verified").collect()}
    assert failed.pop(99).folded_root is None and len(failed) == 3
    for row in changed:
        digest = hash_leaf(*row)
        for left, right in next(
            proof for doc_id, *_, proof in expected if doc_id == row[0]
        ):
            digest = sha256_hex(left, digest, right)
        assert failed[row[0]].folded_root == digest != expected[0][5]


def test_changes_match_row_level_diff(spark, tmp_path):
    # Simulate deleted, duplicated, updated and inserted rows.
    before = build_corpus_rows()
    path = str(tmp_path / "manifest")
    after = [
        *before[2:-1],
        before[5],
        (3, "edited", "fi", "web", 6),
        (-1, "new", "en", "web", 3),
    ]
    after = [row for row in after if row[0] != 107] + [
        (None, "no id", None, None, None)
    ]
    root = publish_manifest(spark, write_corpus(tmp_path, before), path).first().root
    assert corpus_changes(spark, tmp_path, path).isEmpty()

    expected = []
    for doc_id in {row[0] for row in before + after}:
        old, new = (
            Counter(row for row in rows if row[0] == doc_id) for rows in (before, after)
        )
        if old != new:
            change_type = "changed" if old and new else "removed" if old else "added"
            expected.append(
                (doc_id, change_type, old.total(), new.total(), (old & new).total())
            )
    assert {row[:2] for row in expected} >= {
        (107, "removed"),
        (-1, "added"),
        (50, "changed"),
    }
    assert_rows(
        corpus_changes(spark, write_corpus(tmp_path, after), path, root), expected
    )


def test_trusted_root_detects_tampering_with_both_manifest_and_corpus(spark):
    docs_df = create_small_dataframe(
        spark,
        [(n, generate_text(n, 3), "en", "web", 3) for n in range(3)],
        DOCUMENTS_SCHEMA,
    )
    manifest = build_manifest(docs_df)
    assert_rows(
        manifest.changes(docs_df.limit(0)), [(n, "removed", 1, 0, 0) for n in range(3)]
    )

    tampered = replace(manifest, leaves=manifest.leaves.filter("doc_id > 0"))
    assert tampered.changes(
        with_clashing_columns(docs_df.filter("doc_id > 0"))
    ).isEmpty()
    with pytest.raises(ValueError, match="leads to the root"):
        tampered.authenticated(manifest.root)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    row = None, None, None, None, None
    docs_df = create_small_dataframe(spark, [row], DOCUMENTS_SCHEMA)
    leaf = sha256_hex("-----")
    audit_df = build_manifest(docs_df).verify(docs_df)
    assert_rows(audit_df, [(None, None, 0, leaf, leaf, leaf, [], leaf, True)])

    empty_manifest = build_manifest(docs_df.limit(0))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert_rows(empty_manifest.verify(docs_df), [(*[None] * 8, False)])


def test_rejects_invalid_tree_shape():
    with pytest.raises(ValueError, match="span"):
        TreeShape(fan_out=16, generations=6)
