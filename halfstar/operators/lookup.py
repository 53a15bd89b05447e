"""Skew-resistant many-to-one joins.

Nearly every job joins per-user or per-item values onto ratings. These lookup tables grow with the
data, so their size is measured first. A table is broadcast if it fits under the session's
``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, and hot keys are
salted to spread their rows over several tasks.
"""

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.session import (
    materialize,
    release,
    get_shuffle_partitions,
    create_small_dataframe,
    compute_task_count,
)

# Salting stops at 1/1000 of the rows per task; adaptive query execution handles remaining skew.
MAX_HOT_KEYS = 1000

# Keys are counted in this many hash bins, which bounds per-task state regardless of cardinality.
KEY_BINS = 16_384

# Use a shuffle hash join up to this lookup size per task, which avoids sorting the rows.
MAX_HASHED_BYTES = 64 * 1024**2

# Target rows per task when repartitioning by key. Keys with more rows than this are salted.
GATHERED_ROWS = 1_000_000

_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized table and its size. It has one row per key, or a few for inner joins."""

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int = 0

    @classmethod
    def build(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Materialize a table and measure its size."""
        return cls.measure(materialize(table), *keys)

    @classmethod
    def measure(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Measure the size of an already materialized table."""
        sizes = [
            _variable_bytes(F.col(field.name), field.dataType) for field in table.schema
        ]
        n_rows, variable_bytes = table.agg(F.count("*"), F.sum(sum(sizes))).first()
        return cls(table, keys, n_rows, variable_bytes or 0)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select the join keys and the given columns. New columns must be fixed-width."""
        return replace(self, table=self.table.select(*self.keys, *columns))

    @property
    def n_bytes(self) -> int:
        """The estimated in-memory size of the table."""
        return (
            self.n_rows * _WORD_BYTES * (len(self.table.columns) + 1)
            + self.variable_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)


class HotKeys:
    """The most frequent keys of a table, counted lazily when a shuffle join first needs them."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._shards: dict[tuple[str, ...], DataFrame] = {}

    def shards(self, keys: tuple[str, ...]) -> DataFrame:
        """Return the shard count for the keys in each hot bin, in at most ``MAX_HOT_KEYS`` rows.

        The n largest bins share n shards in proportion to their row counts. As a result, no shard
        and no key in any other bin can hold more than 1/n of all rows.
        """
        if keys not in self._shards:
            spark = self._rows.sparkSession
            n = min(4 * get_shuffle_partitions(spark), MAX_HOT_KEYS)
            counts = self._rows.groupBy(_hash_bin(keys).alias("key")).count()
            top_counts = counts.orderBy(F.desc("count")).limit(n)
            # Aggregate on an executor so the driver collects n rows in total, not n per partition.
            (hot_bins,) = top_counts.agg(
                F.collect_list(F.struct("key", "count"))
            ).first()
            total = sum(count for _, count in hot_bins)
            shards = [(key, -(-count * n // total)) for key, count in hot_bins]
            self._shards[keys] = create_small_dataframe(
                spark, shards, "_key long, _shards int"
            )
        return self._shards[keys]


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each lookup onto ``rows`` with a left, inner, semi or anti join on its keys.

    Hot keys are counted on ``rows``. Pass ``hot_keys`` to reuse counts, or to take them from a
    table with a similar key distribution when ``rows`` is streaming or expensive to recompute.
    Consecutive lookups with the same join keys share one shuffle of ``rows``.
    """
    hot_keys = hot_keys or HotKeys(rows)
    for (keys, fits), group in itertools.groupby(
        lookups, lambda x: (x.keys, x.fits_broadcast)
    ):
        if fits:
            joined = rows
            for lookup in group:
                joined = joined.join(F.broadcast(lookup.table), list(keys), how)
        else:
            joined = _salted_join(rows, list(group), hot_keys.shards(keys), how)
        left_cols = rows.columns
        rows = joined.select(
            *left_cols, *[c for c in joined.columns if c not in left_cols]
        )
    return rows


def find_frequent_keys(
    rows: DataFrame, key: str, n_rows: int, threshold: float
) -> Lookup | None:
    """Return the keys with more than ``threshold`` of the table's ``n_rows`` rows, or None."""
    if n_rows <= threshold:
        return None
    hot = Lookup.build(
        rows.groupBy(key).count().filter(F.col("count") > threshold).select(key), key
    )
    if hot.n_rows:
        return hot
    release(hot.table)
    return None


def repartition_with_salting(
    rows: DataFrame, key: str, salt_col: str, traffic: DataFrame
) -> DataFrame:
    """Repartition by key ahead of an aggregation whose state is much wider than the input rows.

    Keys are counted on ``traffic``, a superset of ``rows``. A key too large for one task is
    salted with ``salt_col`` and still goes through partial aggregation.
    """
    n_rows, keys = traffic.count(), [key]
    if hot := find_frequent_keys(traffic, key, n_rows, GATHERED_ROWS):
        rows = join_lookups(
            rows, hot.select(F.lit(True).alias("_is_heavy")), hot_keys=HotKeys(traffic)
        )
        keys.append(F.when(F.col("_is_heavy"), F.col(salt_col)))
    n_partitions = compute_task_count(rows.sparkSession, n_rows, GATHERED_ROWS)
    return rows.repartition(n_partitions, *keys).drop("_is_heavy")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _hash_bin(keys: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*keys), KEY_BINS)


def _salted_join(
    rows: DataFrame, lookups: Sequence[Lookup], shards: DataFrame, how: str
) -> DataFrame:
    keys = lookups[0].keys

    def with_shard_count(table: DataFrame) -> DataFrame:
        binned = table.withColumn("_key", _hash_bin(keys))
        return (
            binned.join(F.broadcast(shards), "_key", "left")
            .fillna({"_shards": 1})
            .drop("_key")
        )

    # The id columns spread a key's rows across shards, and the partition id spreads exact
    # duplicates. Unlike a random salt, both are deterministic across task retries.
    id_cols = [name for name, data_type in rows.dtypes if data_type == "bigint"]
    salt = F.pmod(F.hash(F.spark_partition_id(), *id_cols), "_shards")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    task_bytes = sum(lookup.n_bytes for lookup in lookups) / get_shuffle_partitions(
        rows.sparkSession
    )
    strategy = "shuffle_hash" if task_bytes <= MAX_HASHED_BYTES else "merge"
    left = with_shard_count(rows).withColumn("_shard", salt).drop("_shards")
    for lookup in lookups:
        right = (
            with_shard_count(lookup.table)
            .withColumn("_shard", all_salts)
            .drop("_shards")
        )
        left = left.join(right.hint(strategy), [*keys, "_shard"], how)
    return left.drop("_shard")


def _variable_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes a value occupies beyond its fixed-width slot in the row."""
    match data_type:
        case StringType() | BinaryType():
            size = F.octet_length(value) + _WORD_BYTES
        case ArrayType(elementType=NumericType()):
            size = (F.array_size(value) + 2) * _WORD_BYTES
        case ArrayType(elementType=element_type):
            size = F.aggregate(
                value,
                F.lit(2 * _WORD_BYTES),
                lambda acc, x: acc + _WORD_BYTES + _variable_bytes(x, element_type),
            )
        case StructType():
            size = sum(
                _WORD_BYTES + _variable_bytes(value[f.name], f.dataType)
                for f in data_type
            )
        case _:
            return F.lit(0)
    return F.coalesce(size, F.lit(0))
