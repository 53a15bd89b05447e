"""Mining hard negatives for contrastive training, with bounds from a spanning tree of the anchors.

A negative is hard if it scores nearly as well as a positive, but not so well that it is probably a
mislabelled positive itself. Both are found by the same exact search: blocks of anchors meet blocks
of candidates in tiles, each tile walks its anchors' spanning tree, and only its best few rows for
each anchor are shuffled on. See :mod:`halfstar.llm.kernels.anchor_tree` for the walk.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import all_finite, array_sum, integer_divide
from halfstar.llm.kernels.anchor_tree import HITS_SCHEMA, top_k_in_windows
from halfstar.llm.rows import store, materialize_lookup
from halfstar.operators.lookup import join_lookups
from halfstar.operators.ordering import top_k_rows_per_group
from halfstar.operators.tiling import LEFT, RIGHT, Tiling
from halfstar.session import release

TILE_ANCHORS = 2048
TILE_CANDIDATES = 32_768
MIN_TILE_CANDIDATES = 1024

# Long vectors get smaller tiles, so that neither side of one exceeds 32 MB.
MAX_SIDE_NUMBERS = 8_000_000

# No two vectors with smaller squared lengths can have a score beyond this.
_MAX_SCORE = 2**62


@dataclass(frozen=True)
class MiningRules:
    """How many rows are wanted, and how hard a negative must be.

    A negative scores from ``low_percent`` to ``high_percent`` of its positive, both included. Each
    value x of a vector becomes ``floor(scale * x)``, so scores and ties are exact.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        is_window = 0 <= self.low_percent <= self.high_percent <= 100
        if min(self.n_positives, self.n_negatives, self.scale) < 1 or not is_window:
            raise ValueError(
                f"need positive counts and 0 <= low <= high <= 100 percent: {self}"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Find triplets among rows with ``vec_id``, ``embedding`` and a whole-number ``label``.

    Rows are ordered by their inner product with the anchor, highest first, and then by id. An
    anchor's positives are the first other rows of its label. Each positive gets the first rows of
    other labels within its window as negatives. The result has ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row takes no part if its id, label or vector is null, if a value is null or not finite, or if
    its score with itself would reach 2**62. Short and empty vectors count as padded with zeros.
    Rows that share an id count as one, the first by label and vector. An anchor without positives
    or negatives, like an empty table, gives no rows. Other columns are ignored.
    """
    # Stored, the one pool of all rows is a key like any other. As a constant it would be no key.
    rows = store(
        _quantize_vectors(vectors, is_anchor, rules.scale).withColumn(
            "any_label", F.lit(0)
        )
    )
    search = _ExactSearch(rows)
    everything = dict(lows=F.lit([-2 * _MAX_SCORE]), highs=F.lit([2 * _MAX_SCORE - 1]))
    anchors = rows.filter("is_anchor")
    positives = search.best(
        anchors.withColumns(everything), rules.n_positives, same_label=True
    )

    listed = F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias(
        "positives"
    )
    positives = materialize_lookup(
        positives.groupBy("anchor_id").agg(listed), "anchor_id"
    )
    scores = F.col("positives").score
    windows = dict(
        lows=F.transform(scores, lambda score: -_percent_of(-score, rules.low_percent)),
        highs=F.transform(scores, lambda score: _percent_of(score, rules.high_percent)),
    )
    anchors = join_lookups(
        anchors.withColumn("anchor_id", anchors.id), positives, how="inner"
    )
    negatives = search.best(
        anchors.withColumns(windows), rules.n_negatives, same_label=False
    )

    positive = F.col("positives")[F.col("window")]
    triplets = join_lookups(store(negatives), positives, how="inner").select(
        "anchor_id",
        positive.id.alias("positive_id"),
        F.col("place").alias("rank"),
        F.col("id").alias("negative_id"),
        positive.score.alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
    release(rows)
    return triplets


class _ExactSearch:
    """An exact search of all rows for given anchors. A large label spans many tiles."""

    def __init__(self, rows: DataFrame) -> None:
        n_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        self._rows, self._width = rows, width or 1
        most = max(MAX_SIDE_NUMBERS // self._width, 1)
        per_core = math.ceil(n_rows / rows.sparkSession.sparkContext.defaultParallelism)
        n_candidates = min(max(per_core, MIN_TILE_CANDIDATES), TILE_CANDIDATES)
        self._tile_sizes = min(TILE_ANCHORS, most), min(n_candidates, most)

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The first ``k`` hits, with their ``place``, in each window of ``lows``, ``highs``."""
        width = self._width

        def walk(tile: pa.Table) -> pa.Table:
            return top_k_in_windows(tile, width, k, same_label)

        padded = F.concat("vector", F.array_repeat(F.lit(0), width - F.size("vector")))
        pool = F.col("label" if same_label else "any_label")
        shared = ["id", "label", padded.alias("vector"), pool.alias("pool")]
        anchors = anchors.select(*shared, "lows", "highs")
        candidates = self._rows.select(*shared)
        tiling = Tiling(anchors, candidates, "pool", self._tile_sizes)
        tiles = tiling.place(anchors, LEFT, "id").unionByName(
            tiling.place(candidates, RIGHT, "id"), allowMissingColumns=True
        )
        hits = (
            tiling.partition(tiles)
            .groupBy(*tiling.columns)
            .applyInArrow(walk, HITS_SCHEMA)
        )
        return top_k_rows_per_group(
            hits, ["anchor_id", "window"], [F.desc("score"), "id"], k
        )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``(id, label, vector, is_anchor)`` for each id that takes part."""
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda value: value.cast("double") * scale).alias(
            "scaled"
        ),
        is_anchor.alias("is_anchor"),
    )
    own_score = array_sum(F.transform("scaled", lambda value: value * value), "double")
    usable = rows.dropna(subset=["id", "label"]).filter(
        all_finite(rows.scaled) & (own_score < _MAX_SCORE)
    )
    vector = F.transform("scaled", lambda value: F.floor(value).cast("int")).alias(
        "vector"
    )
    first = F.min(F.struct("label", vector, "is_anchor")).alias("first")
    return usable.groupBy("id").agg(first).select("id", "first.*")


def _percent_of(score: Column, percent: int) -> Column:
    """So many percent of a score, rounded down without any overflow."""
    product = score.cast("decimal(25)") * percent
    return integer_divide(product - F.pmod(product, 100), 100)
