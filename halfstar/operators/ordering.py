"""Prefix sums, ranks and top-k selection without sorting a large table in a single task."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.numeric import round_for_sorting
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import run_concurrently, materialize


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sum_cols: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every entry in ``sum_cols``.

    ``sum_cols`` maps output column names to the values to sum. ``by`` and ``order`` together must
    form a unique key, and ``by`` must not be null. The input is range-partitioned, so a large group
    spans many tasks. Each partition offsets its first group by that group's total in the preceding
    partitions.
    """

    def exclusive_sums(window) -> dict[str, Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.sum(name).over(preceding_rows) for name in sum_cols}

    values = {
        name: F.col(v) if isinstance(v, str) else v for name, v in sum_cols.items()
    }
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumns(values)

    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    offset_cols = exclusive_sums(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *by,
            "_range",
            *[offset_cols[name].alias(f"_carried_{name}") for name in sum_cols],
        )
        .dropna()
    )
    local_sums = exclusive_sums(Window.partitionBy(*by, "_range").orderBy(*order))
    return partitioned.join(F.broadcast(offsets), [*by, "_range"], "left").select(
        *df.columns,
        *[
            (F.zeroifnull(local_sums[name]) + F.zeroifnull(f"_carried_{name}")).alias(
                name
            )
            for name in sum_cols
        ],
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index following ``order``, which must have no ties."""
    return with_prefix_sums(df, order, {output_col: F.lit(1)})


def with_ranks(df: DataFrame, **rank_cols: str) -> DataFrame:
    """Add a descending rank for each ``output_col=value_col`` argument. Ties share the best rank."""

    def build_rank_lookup(name: str) -> Lookup:
        sort_key = f"_{name}_level"
        offsets = with_prefix_sums(
            rounded.groupBy(sort_key).count(), [F.desc(sort_key)], {name: "count"}
        )
        return Lookup.build(
            offsets.select(sort_key, (F.col(name) + 1).alias(name)), sort_key
        )

    rounded = df.withColumns(
        {f"_{name}_level": round_for_sorting(v) for name, v in rank_cols.items()}
    )
    lookups = run_concurrently(
        df.sparkSession, *[partial(build_rank_lookup, name) for name in rank_cols]
    )
    return join_lookups(rounded, *lookups).select(*df.columns, *rank_cols)


def top_k_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a one-based ``place``. Only these rows go to a single task."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k_rows_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``place``.

    Spark also applies the limit before the shuffle, so each task writes at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
