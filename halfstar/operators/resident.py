"""Cached, co-partitioned blocks, so that iterative jobs shuffle only the data that changes."""

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ResidentBlocks:
    """A materialized table cached on executor disks and processed with one task per ``block``.

    Block IDs start at 0. Every ``n_seats`` consecutive blocks are the shards ("seats") of one group
    ("team"). A group's tasks read the same partition, so a message for several of them is shuffled
    only once. If an executor is lost, its partitions are reloaded from the materialized table.
    """

    def __init__(self, table: DataFrame, n_blocks: int, n_seats: int = 1) -> None:
        if n_blocks % n_seats:
            raise ValueError(f"{n_blocks} blocks do not form teams of {n_seats}")
        self._n_blocks = n_blocks
        self._n_seats = n_seats
        self._n_teams = n_blocks // n_seats
        self._table = self._placed(table).persist(StorageLevel.DISK_ONLY)
        # The planner only knows a cached table's partitioning once the cache is populated.
        self.n_rows = self._table.count()

    def inboxes(
        self,
        messages: DataFrame,
        block_ids: range | None = None,
        for_team: str | None = None,
        messages_first: bool = False,
    ) -> DataFrame:
        """Union the cached rows with ``messages``, co-locating each ``block`` in one task.

        If given, ``block_ids`` renumbers the leading blocks and excludes the rest. It must start
        at a multiple of the block count. Rows with a non-null ``for_team`` column are replicated to
        every block in their group. ``messages_first`` puts the messages first so that a task can
        stream the cached rows. Spark preserves this order unless it shuffles again.
        """
        cached = self._table
        if block_ids not in (None, range(self._n_blocks)):
            cached = cached.filter(cached.block < len(block_ids)).withColumn(
                "block", cached.block + block_ids.start
            )
        dfs = [cached, self._placed(messages)]
        return self._united(dfs[::-1] if messages_first else dfs, for_team)

    def beside(
        self, *others: "ResidentBlocks", for_team: str | None = None
    ) -> DataFrame:
        """Like :meth:`inboxes`, but union with cached tables that have the same blocks and groups."""
        return self._united([blocks._table for blocks in (self, *others)], for_team)

    def release(self) -> None:
        """Unpersist the cached copy, leaving the materialized table intact."""
        self._table.unpersist()

    def _united(
        self, partitioned_dfs: list[DataFrame], for_team: str | None
    ) -> DataFrame:
        df = functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), partitioned_dfs
        )
        # Spark skips this shuffle because all inputs to the union are co-partitioned.
        df = (
            df.repartition(self._n_teams, "_home")
            if self._n_teams > 1
            else df.coalesce(1)
        )
        return self._seated(df.drop("_home"), for_team)

    def _seated(self, partitioned: DataFrame, for_team: str | None) -> DataFrame:
        """Fan out each group's partition to one task per shard, keeping its own and shared rows."""
        if self._n_seats == 1:
            return partitioned
        shards = partitioned.sparkSession.range(
            self._n_seats, numPartitions=self._n_seats
        )
        shards = shards.select(F.col("id").cast("int").alias("_seat")).hint(
            "shuffle_replicate_nl"
        )
        shard_offset = F.col("_seat") - F.col("block") % self._n_seats
        is_shared = (
            F.isnotnull(for_team) if for_team in partitioned.columns else F.lit(False)
        )
        sharded = partitioned.join(shards, is_shared | (shard_offset == 0))
        return sharded.withColumn("block", F.col("block") + shard_offset).drop("_seat")

    def _placed(self, df: DataFrame) -> DataFrame:
        keys = _partition_keys(df.sparkSession, self._n_teams)
        partition_key = F.expr(
            f"array({keys})[int(block % {self._n_blocks} div {self._n_seats})]"
        )
        return df.withColumn("_home", partition_key).repartition(self._n_teams, "_home")


@functools.cache
def _partition_keys(spark: SparkSession, n: int) -> str:
    """Return one SQL literal hashing to each of ``n`` partitions. Raw block IDs would collide."""
    candidates = spark.range(64 * n, numPartitions=1)
    keys = dict(candidates.groupBy(F.pmod(F.hash("id"), n)).min("id").collect())
    return ", ".join(f"{keys.get(partition, 0)}L" for partition in range(n))
