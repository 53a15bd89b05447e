"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Each distinct fingerprint gets a vector of Hamming distances to a few dozen reference fingerprints,
the pivots. By the triangle inequality, the largest coordinate difference between two vectors is a
lower bound on the distance between their fingerprints. Pairs are pruned by that bound, and the
remaining candidates are verified.

The same distances are used for blocking, so pairs are never shuffled. For links of up to d bits,
the bits are split into d + 1 bands, each with a family of pivots that differ only within that band.
Linked fingerprints match on at least one band, so the differences between that family's coordinates
are equal in both vectors. These differences form the key of a cell. Oversized cells are split again
with new pivots over the bits that still vary, which bounds cell size without losing links.
"""

import itertools
import random
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components
from halfstar.llm.expressions import positions, text_or_empty
from halfstar.llm.kernels.fingerprints import link_cells, simhash
from halfstar.llm.rows import (
    ROW_KEY,
    namespace_columns,
    row_key,
    store,
    materialize_lookup,
    restore_columns,
)
from halfstar.operators.lookup import HotKeys, join_lookups
from halfstar.operators.ordering import top_k_rows_per_group
from halfstar.session import release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PIVOTS_PER_FAMILY = 12
MAX_CELL_ROWS = 1024


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        return simhash(texts, shingle_words)

    return compute_simhash(text_or_empty()).alias("fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest id in the connected component. Text is never truncated. Null and empty texts share
    the fingerprint 0, which links like any other. Rows with a null id are grouped as usual, and a
    group with only null ids has a null ``component_id``. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    rows = _with_representatives(
        docs.select("doc_id", fingerprint(shingle_words)), max_distance
    )
    component_ids = rows.groupBy("leader").agg(F.min("doc_id").alias("component_id"))
    grouped = join_lookups(rows, materialize_lookup(component_ids, "leader"))
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    keys = docs.select(
        F.isnull("doc_id").alias("no_id"), *row_key(), fingerprint(shingle_words)
    )
    rows = _with_representatives(keys, max_distance)
    min_keys = rows.groupBy("leader").agg(
        F.min(F.struct("no_id", *ROW_KEY)).alias("first")
    )
    keys_to_keep = materialize_lookup(
        min_keys.select("first.*").drop("no_id"), *ROW_KEY
    )
    release(rows)
    # The join key is unique on both sides, so the join has no skew and reuses the one text shuffle.
    deduplicated = top_k_rows_per_group(
        namespace_columns(docs, *row_key()), ROW_KEY, ROW_KEY, 1
    )
    return restore_columns(
        deduplicated.join(keys_to_keep.table, list(ROW_KEY), "semi"), docs
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Materialize edges ``(a, b)`` with the same connected components as the full set of links."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    n_bands = max_distance + 1
    # A cell with more distinct fingerprints than this has at least one varying bit per band.
    max_cell_rows = max(max_cell_rows, 2**n_bands)
    band_masks = [
        _signed_long_literal(sum(1 << bit for bit in range(b, 64, n_bands)))
        for b in range(n_bands)
    ]
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumns({"cell": F.lit(0), "parts": F.array(*band_masks)})

    completed, intermediates = [], []
    for level in itertools.count():
        pivot_distances = store(
            _compute_pivot_distances(pending, n_bands, random.Random(level))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cells = pivot_distances.groupBy("cell").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized = cells.filter(cells.n > max_cell_rows)
        oversized = materialize_lookup(
            oversized.select("cell", _split_bit_masks(cells.varying, n_bands)), "cell"
        )
        intermediates += [pivot_distances, oversized.table]
        hot_keys = HotKeys(pivot_distances)
        completed.append(
            join_lookups(pivot_distances, oversized, how="anti", hot_keys=hot_keys)
        )
        if not oversized.n_rows:
            break
        pending = join_lookups(
            pivot_distances, oversized, how="inner", hot_keys=hot_keys
        )

    rows = reduce(DataFrame.union, completed).repartition("cell")
    rows = rows.sortWithinPartitions("cell", rows.distances[0])
    links = store(
        rows.mapInArrow(
            partial(link_cells, max_distance=max_distance), "a long, b long"
        )
    )
    release(*intermediates)
    return links


def _with_representatives(rows: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the representative fingerprint of each row's group, and materialize."""
    rows = store(rows)
    links = link_fingerprints(rows, max_distance)
    components = connected_components(links)
    joined = join_lookups(rows.withColumn("node", rows.fingerprint), components)
    grouped = store(
        joined.select(*rows.columns, F.coalesce("leader", "node").alias("leader"))
    )
    release(rows, links, components.table)
    return grouped


def _compute_pivot_distances(
    pending: DataFrame, n_bands: int, rng: random.Random
) -> DataFrame:
    """Return one row per fingerprint and band, with its cell key and distances to all pivots."""
    distances, cells = [], []
    for band in range(n_bands):
        base, *flips = (
            _signed_long_literal(rng.getrandbits(64)) for _ in range(PIVOTS_PER_FAMILY)
        )
        pivots = [
            base,
            *[base.bitwiseXOR(flip.bitwiseAND(pending.parts[band])) for flip in flips],
        ]
        first, *others = (
            F.col("distances")[len(distances) + k] for k in range(len(pivots))
        )
        cells.append(
            F.xxhash64("cell", F.lit(band), *[other - first for other in others])
        )
        distances += [
            F.bit_count(pending.fingerprint.bitwiseXOR(pivot)) for pivot in pivots
        ]
    df = pending.withColumn("distances", F.array(*distances).cast("array<tinyint>"))
    return df.select(
        F.explode(F.array(*cells)).alias("cell"), "fingerprint", "distances"
    )


def _split_bit_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of an integer round-robin across ``n_bands`` masks."""
    zero = _signed_long_literal(0)
    one = _signed_long_literal(1)
    single_bits = F.transform(
        positions(F.lit(64)), lambda k: F.call_function("shiftleft", one, k)
    )
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, rank: rank % n_bands == band)
        return F.aggregate(band_bits, zero, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(positions(F.lit(n_bands)), build_mask).alias("parts")


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")
