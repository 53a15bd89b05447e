"""A Merkle manifest of a corpus: a single root digest that authenticates every row.

Each row is a leaf. The leaves of a shard, such as a language, form a tree whose root is the
shard's subroot, and the subroots form the top-level tree. A row's inclusion proof, a few digests
long, shows anyone who trusts the root that the row was in the corpus and has not changed since.
"""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.merkle_dag import (
    TreeShape,
    build_trees,
    build_proof_paths,
    empty_path,
    compute_root_from_proof,
)
from halfstar.llm.rows import (
    namespace_columns,
    store,
    materialize_lookup,
    restore_columns,
    with_fields,
)
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.ordering import with_row_index, with_prefix_sums
from halfstar.session import run_concurrently, release
from halfstar.sources.versions import get_latest_version, new_version

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Sentinel for null values. It sorts before the colon that prefixes every non-null key.
_NULL_MARKER = "-"


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus. ``root`` is None for an empty corpus.

    Every digest is SHA-256 in lowercase hex, and parent digests are computed from that hex text.
    """

    root: str | None
    fields: tuple[str, ...]
    shape: TreeShape
    leaves: DataFrame  # tree, rank, doc_id, digest
    shards: DataFrame  # shard, n_leaves, and as leaves of the top-level tree: tree, rank, digest
    shard_records: list[Lookup]
    top_records: list[Lookup]

    def summary(self) -> DataFrame:
        """Return ``(shard, n_rows, subroot, root)`` for every shard."""
        shard_summary = self.shards.select(
            _shard_name("shard"), "n_leaves", "digest", self._root()
        )
        return shard_summary.toDF("shard", "n_rows", "subroot", "root")

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, shard, rank, leaf, subroot, root, proof)`` for every row of the corpus.

        A proof lists the sibling digests ``before`` and ``after`` each node, from leaf to root.
        """
        return self._prove(self.leaves.drop("digest"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` columns plus ``folded_root`` and ``verified`` for each row.

        ``folded_root`` is recomputed from the row's current content and its recorded proof. Rows
        are looked up by id with null-safe equality. If several leaves share the id, the first with
        a matching digest is used, or else the first overall. A row with an unknown id has no leaf,
        proof or ``folded_root``, and fails verification. Other columns are ignored.
        """
        id_key = _null_safe_key(F.col("doc_id")).alias("id_key")
        input_digests = store(
            docs.select(_doc_id(), id_key, leaf_digest(self.fields).alias("shown"))
        )
        recorded = self.leaves.select(
            id_key, F.col("digest").alias("shown"), "tree", "rank"
        )
        first_leaf = F.min(F.struct("tree", "rank"))
        by_leaf, by_id = (
            materialize_lookup(
                recorded.groupBy(*keys).agg(first_leaf.alias(name)), *keys
            )
            for name, keys in dict(same=["id_key", "shown"], named=["id_key"]).items()
        )
        located = join_lookups(
            input_digests, by_leaf, by_id, hot_keys=HotKeys(input_digests)
        )
        located = located.withColumn("place", F.coalesce("same", "named"))
        requests = store(located.select("doc_id", "shown", "place.*"))
        release(input_digests, by_leaf.table, by_id.table)

        proofs = self._prove(requests, "shown")
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(proofs.shown, proofs.proof)
        )
        is_verified = (recomputed.folded_root == recomputed.root).eqNullSafe(True)
        return recomputed.withColumn("verified", is_verified).drop("shown")

    def certify(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``proof``, so that :func:`check_proofs` can verify it from the root alone.

        Use this to share a subset of a corpus: proofs are built only for the given rows, and only
        once for duplicates. A row with no exact match in the manifest, nulls included, gets a null
        proof. Other columns are passed through, an existing ``proof`` is overwritten, and empty
        input gives empty output.
        """
        digest = leaf_digest(self.fields).alias("digest")
        input_digests = store(docs.select(digest))
        distinct_digests = materialize_lookup(input_digests.distinct(), "digest")
        first_leaf = F.min(F.struct("tree", "rank", "doc_id")).alias("first")
        requests = (
            join_lookups(self.leaves, distinct_digests, how="semi")
            .groupBy("digest")
            .agg(first_leaf)
        )
        requests = store(requests.select("first.*"))
        proofs = self._prove(requests).select(F.col("leaf").alias("digest"), "proof")
        proofs = materialize_lookup(proofs, "digest")
        joined = join_lookups(
            namespace_columns(docs, digest), proofs, hot_keys=HotKeys(input_digests)
        )
        release(input_digests, distinct_digests.table, requests)
        return restore_columns(joined, docs, proof=joined.proof)

    def changes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, change, n_recorded, n_present, n_intact)`` for ids whose rows differ.

        Unlike :meth:`verify`, this also detects deleted and duplicated rows. ``change`` is
        ``removed`` if the id is only in the manifest, ``added`` if it is only in the input, and
        ``changed`` otherwise. Null is treated as a regular id. Other columns are ignored, and empty
        input reports every id as removed. Only digests are shuffled, and duplicates are
        pre-aggregated within each partition.
        """
        digest = leaf_digest(self.fields)
        recorded = self.leaves.select(
            "doc_id", "digest", F.lit(True).alias("is_recorded")
        )
        combined = recorded.union(docs.select(_doc_id(), digest, F.lit(False)))
        sides = dict(n_recorded=F.col("is_recorded"), n_present=~F.col("is_recorded"))
        counts = [
            F.count_if(condition).alias(name) for name, condition in sides.items()
        ]
        by_leaf = combined.groupBy("doc_id", "digest").agg(*counts)
        by_id = by_leaf.groupBy("doc_id").agg(
            *[F.sum(name).alias(name) for name in sides],
            F.sum(F.least(*sides)).alias("n_intact"),
        )
        change_type = F.when(by_id.n_present == 0, "removed").when(
            by_id.n_recorded == 0, "added"
        )
        mismatched = by_id.filter(by_id.n_intact < F.greatest(*sides))
        labelled = mismatched.withColumn("change", change_type.otherwise("changed"))
        return labelled.select("doc_id", "change", *sides, "n_intact")

    def authenticated(self, trusted_root: str) -> "Manifest":
        """Rebuild the manifest from its leaves, raising ValueError if the root does not match.

        An attacker who can modify a corpus can often modify the manifest stored with it. A root
        stored separately detects such tampering, as every digest above the leaves is recomputed.
        """
        rebuilt = _from_digests(self.leaves.drop("rank"), self.fields, self.shape)
        if rebuilt.root != trusted_root.lower():
            raise ValueError(
                f"the manifest leads to the root {rebuilt.root}, not {trusted_root}"
            )
        return rebuilt

    def save(self, path: str) -> "Manifest":
        """Publish the manifest as the next version at ``path`` and return the reloaded copy."""
        spark = self.leaves.sparkSession
        tiers = dict(shard=self.shard_records, top=self.top_records)
        tables = dict(leaves=self.leaves, shards=self.shards)
        for tree_type, lookups in tiers.items():
            tables |= {
                f"{tree_type}_records/{tier}": lookup.table
                for tier, lookup in enumerate(lookups)
            }
        metadata = dict(root=self.root, fields=self.fields, shape=asdict(self.shape))
        metadata["n_tiers"] = {
            tree_type: len(lookups) for tree_type, lookups in tiers.items()
        }
        with new_version(spark, path, **metadata) as version:
            outputs = {
                f"{version.folder}/{name}": table for name, table in tables.items()
            }
            run_concurrently(
                spark, *[partial(outputs[dest].write.parquet, dest) for dest in outputs]
            )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest version of the manifest at ``path``."""
        version = get_latest_version(spark, path)

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{version.folder}/{name}")

        def read_records(tree_type: str) -> list[Lookup]:
            tiers = range(version.facts["n_tiers"][tree_type])
            return [
                Lookup.measure(read_table(f"{tree_type}_records/{tier}"), "digest")
                for tier in tiers
            ]

        root, fields, shape = (
            version.facts[name] for name in ("root", "fields", "shape")
        )
        tables = (
            read_table("leaves"),
            read_table("shards"),
            read_records("shard"),
            read_records("top"),
        )
        return cls(root, tuple(fields), TreeShape(**shape), *tables)

    def _prove(self, requests: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Build proofs by traversing from the root to each shard once, then to requested leaves."""
        shard_requests = self.shards.select("shard", "tree", "rank")
        top_root = shard_requests.filter("rank = 0").select(
            "tree", self._root(), empty_path()
        )
        top_root = top_root.toDF("tree", "digest", "path")
        shard_paths = build_proof_paths(
            shard_requests, top_root, self.top_records, self.shape
        )
        subroots = shard_paths.selectExpr(
            "shard AS tree", "digest", "digest AS subroot", "path"
        )
        return build_proof_paths(
            requests, subroots, self.shard_records, self.shape
        ).select(
            "doc_id",
            _shard_name("tree").alias("shard"),
            "rank",
            F.col("digest").alias("leaf"),
            "subroot",
            self._root().alias("root"),
            F.reverse("path").alias("proof"),
            *passthrough_columns,
        )

    def _root(self) -> Column:
        return F.lit(self.root).cast("string")


def build_manifest(
    docs: DataFrame,
    fields: tuple[str, ...] = DOCUMENT_FIELDS,
    shard_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash the ``fields`` of every row in full and build the trees. Texts are never shuffled.

    Within a shard, leaves are sorted by ``doc_id``, nulls first, with the digest as a tiebreaker.
    Duplicate rows each get their own leaf. Shards are sorted bytewise by their string value, with
    the null shard first. Null and empty fields hash differently, other columns are ignored, and an
    empty table has no root. The result does not depend on row order.
    """
    leaf_columns = (
        _null_safe_key(F.col(shard_by)).alias("tree"),
        _doc_id(),
        leaf_digest(fields).alias("digest"),
    )
    return _from_digests(docs.select(*leaf_columns), fields, shape)


def check_proofs(
    docs: DataFrame, trusted_root: str, fields: tuple[str, ...] = DOCUMENT_FIELDS
) -> DataFrame:
    """Add ``verified``: whether a row's ``fields`` and ``proof`` hash to the trusted root.

    This is a single projection and reads no manifest. Proofs are untrusted, so siblings must be
    complete digests. If free text were allowed, a forged row could pass verification when its
    digest appears in the text of a genuine row.

    A null or malformed proof fails verification. Rows are checked independently, so duplicates of
    a genuine row all pass. Other columns are passed through, an existing ``verified`` is
    overwritten, and empty input gives empty output.
    """

    def are_digests(siblings: Column) -> Column:
        return (F.length(siblings) % 64 == 0) & ~siblings.rlike("[^0-9a-f]")

    is_well_formed = F.forall(
        "proof", lambda step: are_digests(step.before) & are_digests(step.after)
    )
    matches_root = (
        compute_root_from_proof(leaf_digest(fields), F.col("proof"))
        == trusted_root.lower()
    )
    verified = (is_well_formed & matches_root).eqNullSafe(True)
    return with_fields(docs, F.struct(verified.alias("verified")))


def leaf_digest(fields: tuple[str, ...]) -> Column:
    """Hash a row's fields, encoding each as ``<byte count>:<text>``, or ``-`` if null."""

    def encode_field(value: Column) -> Column:
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit(_NULL_MARKER))

    return F.sha2(
        F.concat(*[encode_field(F.col(name).cast("string")) for name in fields]), 256
    )


def _from_digests(
    digests: DataFrame, fields: tuple[str, ...], shape: TreeShape
) -> Manifest:
    """Rank ``(tree, doc_id, digest)`` rows and build the Merkle trees over them."""
    # Materialize a unique id per row so that even duplicate rows can be spread across tasks.
    rows = store(digests.withColumn("serial", F.monotonically_increasing_id()))
    ranked = with_prefix_sums(
        rows, ["doc_id", "digest", "serial"], {"rank": F.lit(1)}, by=["tree"]
    )
    leaves = store(ranked.drop("serial"))
    release(rows)

    subroots, shard_records = build_trees(leaves.drop("doc_id"), shape)
    shards = subroots.withColumns(dict(shard=subroots.tree, tree=F.lit("top")))
    shards = store(with_row_index(shards, ["shard"], "rank"))
    top_root, top_records = build_trees(shards.select("tree", "rank", "digest"), shape)
    (root,) = top_root.agg(F.max("digest")).first()
    return Manifest(
        root, tuple(fields), shape, leaves, shards, shard_records, top_records
    )


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _null_safe_key(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(":"), value.cast("string")), F.lit(_NULL_MARKER))


def _shard_name(key: str) -> Column:
    return F.when(F.col(key) != _NULL_MARKER, F.substr(key, F.lit(2)))
