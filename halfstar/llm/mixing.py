"""Mixing sources to target weights by Poisson resampling, with built-in functions only.

A source whose target share exceeds its share of the corpus is upsampled, with a repetition rate
above 1, and the others are downsampled. Each document's copy count is Poisson-distributed with that
mean. Sampling is hash-based, so tasks need no coordination and task retries are deterministic.
"""

import math
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED, uniform
from halfstar.llm.expressions import (
    let,
    positions,
    safe_divide,
    prefix_scan,
    text_or_empty,
)
from halfstar.llm.rows import namespace_columns, materialize_lookup, restore_columns
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release

# Documents with more copies than this are replicated in batches across multiple tasks.
COPIES_PER_BATCH = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample documents so that each ``source`` has its target share, and shuffle them.

    Shares are measured by ``size``, which defaults to character count, and the expected total is
    ``epochs`` times that of the input. ``weights`` are relative, and unlisted sources are dropped.
    Without weights, a source's weight is its size to the power ``exponent``: 0 weights all sources
    equally, and 1 preserves their original shares.

    The result is sorted by the added ``shuffle_key``. It also includes each row's zero-based
    ``copy`` index, and its source's ``target_weight`` and ``repetition_rate``.

    Null is treated as a separate source. Null and empty texts have size 0 and are sampled at their
    source's rate, but a source with a total size of 0 is dropped and its weight is redistributed.
    Rows with the same id, null or not, and the same text get the same copy count. Input columns
    that share a name with an output column are overwritten, and empty input gives empty output.
    """
    if not all(
        0 <= value < math.inf for value in (epochs, exponent, *(weights or {}).values())
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    size = F.length(text_or_empty()) if size is None else size
    plan = _build_sampling_plan(docs, size, _source_weight(weights, exponent), epochs)

    rows = join_lookups(
        namespace_columns(
            docs, _source_key(), F.xxhash64("doc_id", "text").alias("ticket")
        ),
        plan,
    )
    draw = uniform(seed, "ticket")
    n_copies = F.col("fewest") + F.size(
        F.filter("distribution", lambda prob: prob < draw)
    )
    rows = rows.withColumn("count", n_copies).drop("distribution")

    n_batches = F.ceil(F.col("count") / COPIES_PER_BATCH).cast("int")
    batches = rows.withColumn("bundle", F.explode(positions(n_batches)))
    if not plan.table.filter(F.col("repetition_rate") > COPIES_PER_BATCH).isEmpty():
        batches = batches.repartition("ticket", "bundle")
    first_copy = F.col("bundle").cast("long") * COPIES_PER_BATCH
    last_copy = F.least(first_copy + COPIES_PER_BATCH, F.col("count")) - 1
    copies = batches.withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))

    mixture = restore_columns(
        copies,
        docs,
        copy=copies["copy"],
        target_weight=copies.target_weight,
        repetition_rate=copies.repetition_rate,
        shuffle_key=F.xxhash64(F.lit(seed), "ticket", "copy"),
    )
    # Exact duplicates share a shuffle key, so break ties by partition id to avoid skew.
    return mixture.orderBy("shuffle_key", F.spark_partition_id())


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    return F.when(F.col("size") > 0, weight).otherwise(0.0)


def _build_sampling_plan(
    docs: DataFrame, size: Column, weight: Column, epochs: float
) -> Lookup:
    """Build a lookup of each source's target weight, repetition rate and copy-count CDF."""
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"))
    sources = materialize_lookup(
        sizes.select(_source_key(), "size", weight.alias("weight"))
    ).table
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()

    target_weight = safe_divide(F.col("weight"), F.lit(total_weight))
    rate = safe_divide(target_weight * epochs * (total_size or 0), F.col("size"))
    # Truncate the tails: counts further from the mean have a probability below machine epsilon.
    half_width = 9 * F.sqrt(rate) + 20
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    max_count = F.ceil(rate + half_width)
    plan_df = sources.select(
        "source_key",
        target_weight.alias("target_weight"),
        rate.alias("repetition_rate"),
        min_count.alias("fewest"),
        _poisson_cdf(rate, min_count, max_count).alias("distribution"),
    )
    plan = materialize_lookup(plan_df, "source_key")
    release(sources)
    return plan


def _poisson_cdf(rate: Column, min_count: Column, max_count: Column) -> Column:
    """Return the Poisson CDF, P(X <= k), for k from ``min_count`` to ``max_count``.

    Each probability mass is ``rate / k`` times the previous one. Starting from 1 and normalizing
    at the end avoids ``exp(-rate)``, which underflows to 0 in double precision for high rates.
    """
    log_ratios = F.transform(
        F.sequence(min_count, max_count),
        lambda k: F.when(k > min_count, F.log(rate / k)),
    )
    log_masses = prefix_scan(
        F.transform(log_ratios, lambda x: F.zeroifnull(x)), operator.add
    )
    cumulative = prefix_scan(
        F.transform(log_masses, lambda log_mass: F.exp(log_mass)), operator.add
    )
    cdf = let(
        cumulative, lambda sums: F.transform(sums, lambda x: x / F.element_at(sums, -1))
    )
    return F.when(rate > 0, cdf).otherwise(F.array())
