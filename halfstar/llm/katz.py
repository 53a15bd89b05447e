"""Text scoring with a Katz backoff model whose tables stay partitioned across the cluster.

A word w observed after context h has probability (c - D(c)) / total(h), where c is the n-gram
count and D is the Good-Turing discount. Any other word has backoff(h) times its probability under
the lower-order context. The backoff weight redistributes exactly the discounted mass, so each
context's probabilities sum to 1 (Katz, 1987). All out-of-vocabulary words map to one token, which
receives the discounted unigram mass. If all of a context's counts are too high to be discounted,
its total is incremented by 1 so that no text has zero probability.

N-grams are counted per text block and sharded by the hash of the whole n-gram, so frequent words
do not cause skew. No n-grams are pruned. During scoring, each block looks up its distinct n-grams
in the shards. Only the counts of counts are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.expressions import positions, text_or_empty
from halfstar.llm.kernels import ngrams, shards
from halfstar.llm.kernels.ngrams import (
    Smoothing,
    merge_ngram_counts,
    score_block,
    sum_contexts,
)
from halfstar.llm.kernels.shards import serve_requests
from halfstar.llm.rows import store
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release, get_shuffle_partitions
from halfstar.sources.versions import get_latest_version, new_version

# Bytes of input text per block and per shard. This bounds the memory usage of each task.
BLOCK_BYTES = 12 * 1024**2

_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class KatzModel:
    """Katz model with one count table per order; all but the highest also hold backoff weights."""

    tables: Sequence[DataFrame]
    n_shards: int
    smoothing: Smoothing

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.smoothing.n_tokens

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

        Text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``unigram_score`` is
        the score under a unigram model with add-0.1 smoothing.

        Null or empty text yields only the end token. Rows with null or duplicate ids are scored
        normally. Other columns are ignored, and empty input produces empty output.
        """
        n_shards = self.n_shards
        smoothing = self.smoothing
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        encode = partial(ngrams.encode_blocks, block_bytes=block_bytes)
        blocks = texts.mapInArrow(encode, ngrams.BLOCKS_SCHEMA)
        blocks = store(blocks.withColumn("asker", F.monotonically_increasing_id()))

        # Replicate each shard to spread the lookups when the corpus exceeds the training set size.
        (n_tokens,) = blocks.agg(F.zeroifnull(F.sum("n_tokens"))).first()
        n_replicas = 1 + n_tokens * _BYTES_PER_TOKEN // (block_bytes * n_shards)
        responses = []
        # Run the largest lookup first, before other responses take up storage.
        for order, table in reversed(list(enumerate(self.tables, start=1))):
            request_fn = partial(ngrams.request_grams, order=order, n_shards=n_shards)
            results = _look_up(
                blocks.mapInArrow(request_fn, shards.REQUESTS_SCHEMA),
                table,
                n_shards,
                n_replicas,
            )
            responses.append(store(results.withColumn("order", F.lit(order))))

        all_responses = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), responses
        )
        cogrouped = _cogroup_by_block(blocks, all_responses)
        scores = store(
            cogrouped.applyInArrow(
                lambda block, resp: score_block(block, resp, smoothing),
                ngrams.SCORES_SCHEMA,
            )
        )
        release(blocks, *responses)
        return scores

    def save(self, path: str) -> None:
        """Save the model as a new version under ``path``."""
        metadata = {"n_shards": self.n_shards, "smoothing": asdict(self.smoothing)}
        with new_version(self.tables[0].sparkSession, path, **metadata) as version:
            for order, table in enumerate(self.tables, start=1):
                table.write.parquet(f"{version.folder}/order_{order}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the latest model version from ``path``."""
        version = get_latest_version(spark, path)
        smoothing = Smoothing(**version.facts["smoothing"])
        orders = range(1, len(smoothing.discounts) + 1)
        tables = [
            spark.read.parquet(f"{version.folder}/order_{order}") for order in orders
        ]
        return cls(tables, version.facts["n_shards"], smoothing)


def fit_katz_model(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a Katz model on all n-grams of up to ``order`` tokens in the ``text`` column.

    Counts above ``max_discounted`` are not discounted. Duplicate rows are counted each time, and
    null text is treated as empty. A model fitted on empty input scores every text as 0.
    """
    if order < 1 or max_discounted < 1:
        raise ValueError("order and max_discounted must be at least 1")
    texts = docs.select(text_or_empty().alias("text"))
    (n_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_shards = max(
        math.ceil(n_bytes / block_bytes), get_shuffle_partitions(docs.sparkSession)
    )

    count_fn = partial(
        ngrams.count_grams, order=order, n_shards=n_shards, block_bytes=block_bytes
    )
    ngram_df = store(
        texts.mapInArrow(count_fn, ngrams.NGRAMS_SCHEMA)
        .repartitionById(n_shards, "shard")
        .groupBy("order", "shard")
        .applyInArrow(
            lambda rows: merge_ngram_counts(rows, max_discounted + 1),
            ngrams.MERGED_NGRAMS_SCHEMA,
        )
    )
    smoothing = _estimate_smoothing(ngram_df, order, max_discounted)

    def build_count_table(n: int) -> DataFrame:
        return ngram_df.where(ngram_df.order == n).mapInArrow(
            ngrams.index_counts, ngrams.COUNT_TABLE_SCHEMA
        )

    tables = [store(build_count_table(1))]
    lower_order_sums = None
    for n in range(2, order + 1):
        counts = tables.pop()
        sums = _context_sums(
            ngram_df.where(ngram_df.order == n), counts, n, smoothing, n_shards
        )
        contexts = _with_backoffs(sums, lower_order_sums, smoothing)
        cogrouped = _partition_by_group(counts, n_shards).cogroup(
            _partition_by_group(contexts, n_shards)
        )
        tables.append(
            store(
                cogrouped.applyInArrow(ngrams.add_contexts, ngrams.CONTEXT_TABLE_SCHEMA)
            )
        )
        release(counts, *filter(None, [lower_order_sums]))
        tables.append(store(build_count_table(n)))
        lower_order_sums = sums
    release(ngram_df, *filter(None, [lower_order_sums]))
    return KatzModel(tables, n_shards, smoothing)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the discount for each count r, given the number of n-grams with counts 0 to k + 1.

    Counts up to k shrink towards (r + 1) n[r + 1] / n[r], scaled so that the total discounted mass
    equals that of the singletons. A count whose estimate is not between 0 and r is not discounted.
    """
    n, k = counts_of_counts, len(counts_of_counts) - 2
    discounts = [0.0] * (k + 2)
    if n[1] > (k + 1) * n[k + 1]:
        for r in (r for r in range(1, k + 1) if n[r]):
            discount = (
                (r * n[r] - (r + 1) * n[r + 1])
                * n[1]
                / (n[r] * (n[1] - (k + 1) * n[k + 1]))
            )
            discounts[r] = discount if 0 < discount < r else 0.0
    return discounts


def _estimate_smoothing(
    ngram_df: DataFrame, order: int, max_discounted: int
) -> Smoothing:
    n_bins = max_discounted + 2
    sums = ngram_df.groupBy("order").agg(
        F.sum("n_total"),
        F.sum("n_distinct"),
        F.array(*[F.sum(ngram_df.counts_of_counts[r]) for r in range(n_bins)]),
    )
    stats_by_order = dict.fromkeys(range(1, order + 1), (0, 0, [0] * n_bins))
    stats_by_order.update({n: stats for n, *stats in sums.collect()})
    discounts = [
        good_turing_discounts(histogram) for _, _, histogram in stats_by_order.values()
    ]
    n_tokens, vocab_size, histogram = stats_by_order[1]
    discounted_mass = sum(
        discount * n for discount, n in zip(discounts[0], histogram, strict=True)
    )
    total = n_tokens + (discounted_mass == 0)
    return Smoothing(
        n_tokens, vocab_size, discounts, total, (discounted_mass or 1) / total
    )


def _partition_by_group(
    df: DataFrame, n_groups: int, group_col: str = "shard"
) -> GroupedData:
    """Group by ``group_col``, one partition per group, so tasks do not grow with the corpus."""
    keyed_df = df.withColumn(group_col, F.col(group_col).cast("int"))
    return keyed_df.repartitionById(n_groups, group_col).groupBy(group_col)


def _cogroup_by_block(blocks: DataFrame, responses: DataFrame) -> PandasCogroupedOps:
    """Cogroup each block with its responses in its own task, avoiding hash partitioning skew."""
    # The "asker" id holds the partition id in its upper bits and the row offset in the lower 33.
    partition = F.shiftright("asker", 33)
    offset = F.col("asker") % 2**33
    sizes = [F.zeroifnull(F.max(part)) + 1 for part in (partition, offset)]
    n_partitions, n_offsets = blocks.agg(*sizes).first()
    group_id = partition * n_offsets + offset
    n_tasks = n_partitions * n_offsets
    keyed_blocks, keyed_responses = (
        df.withColumn("group", group_id) for df in (blocks, responses)
    )
    return _partition_by_group(keyed_blocks, n_tasks, "group").cogroup(
        _partition_by_group(keyed_responses, n_tasks, "group")
    )


def _look_up(
    requests: DataFrame, table: DataFrame, n_shards: int, n_replicas: int = 1
) -> DataFrame:
    value_cols = [name for name in table.columns if name not in ("shard", "keys")]
    schema = ", ".join(
        ["asker long", "shard int", *[f"{name} binary" for name in value_cols]]
    )
    requests = requests.withColumn("copy", F.pmod(F.hash("asker"), F.lit(n_replicas)))
    replicas = table.withColumn("copy", F.explode(positions(F.lit(n_replicas))))
    group_id = F.col("shard") * n_replicas + F.col("copy")
    grouped_requests, replicas = (
        _partition_by_group(
            df.withColumn("group", group_id), n_shards * n_replicas, "group"
        )
        for df in (requests, replicas)
    )
    cogrouped = grouped_requests.cogroup(replicas)
    return cogrouped.applyInArrow(
        lambda req, shard: serve_requests(req, shard, value_cols), schema
    )


def _context_sums(
    ngram_df: DataFrame,
    lower_order_counts: DataFrame,
    order: int,
    smoothing: Smoothing,
    n_shards: int,
) -> DataFrame:
    """Materialize each context's total, discounted mass and lower-order count of observed words."""
    request_fn = partial(ngrams.request_suffixes, n_shards=n_shards)
    requests = ngram_df.select("shard", "suffix").mapInArrow(
        request_fn, shards.REQUESTS_SCHEMA
    )
    responses = store(_look_up(requests, lower_order_counts, n_shards))
    cogrouped = _partition_by_group(ngram_df, n_shards).cogroup(
        _partition_by_group(responses, n_shards, "asker")
    )
    partial_sums = cogrouped.applyInArrow(
        lambda shard, resp: sum_contexts(shard, resp, order, smoothing, n_shards),
        ngrams.CONTEXT_SUMS_SCHEMA,
    )
    pseudocount = (F.sum("freed") == 0).cast("int")
    sums = store(
        partial_sums.groupBy("shard", "context", "middle").agg(
            (F.sum("total") + pseudocount).alias("total"),
            (F.sum("freed") + pseudocount).alias("freed"),
            F.sum("lower").alias("lower"),
        )
    )
    release(responses)
    return sums


def _with_backoffs(
    sums: DataFrame, lower_order_sums: DataFrame | None, smoothing: Smoothing
) -> DataFrame:
    """Compute backoff weights: discounted mass divided by the lower-order mass of unseen words."""
    if lower_order_sums is None:
        sums = sums.withColumn("lower_total", F.lit(smoothing.unigram_total))
    else:
        totals = lower_order_sums.select(
            lower_order_sums.context.alias("middle"),
            lower_order_sums.total.alias("lower_total"),
        )
        sums = join_lookups(sums, Lookup.measure(totals, "middle"))
    unseen_mass = (sums.lower_total - sums.lower) / sums.lower_total
    backoff = sums.freed / sums.total / unseen_mass
    return sums.select("shard", "context", "total", backoff.alias("backoff"))
