"""A merge-on-read Parquet table that keeps one row per key and supports batch upserts."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import get_shuffle_partitions, create_small_dataframe
from halfstar.sources import filesystem
from halfstar.sources.versions import Version, find_latest_version, new_version

MAX_PARTS = 16
RETAINED_VERSIONS = 4


class KeyedTable:
    """A table deduplicated on ``keys``, keeping the highest ``precedence`` (nulls rank lowest).

    Base rows are bucketed by key hash. Each merge writes its batch as a delta part, which is
    applied at read time without shuffling the buckets. Once the deltas are too large to broadcast
    or exceed ``MAX_PARTS``, the merge compacts them, rewriting only the affected buckets.
    Deduplication depends only on row values, so merges are idempotent and order-independent. An
    interrupted merge leaves the table consistent.

    An instance deletes the files it wrote once none of the last ``retained_versions`` versions
    references them, so a long-running stream does not fill the disk. ``None`` disables cleanup.
    Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str],
        retained_versions: int | None = RETAINED_VERSIONS,
    ) -> None:
        if retained_versions is not None and retained_versions < 1:
            raise ValueError("at least the current version must be retained")
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._retained_versions = retained_versions
        self._written: list[Version] = []

    @property
    def exists(self) -> bool:
        return find_latest_version(self._spark, self._path) is not None

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of rows. Keys must not be null."""
        batch = batch.select(*self._schema.names)
        layout = self._layout()
        if not layout["buckets"] and not layout["parts"]:
            self._fold(batch, layout)
        else:
            with new_version(self._spark, self._path, **layout) as version:
                self._winners(batch).write.parquet(version.folder)
                version.facts["parts"] = parts = [*layout["parts"], version.name]
            self._written.append(version)
            deltas = self._scan(parts)
            if len(parts) > MAX_PARTS or not self._changed_keys(deltas).fits_broadcast:
                affected_buckets = (
                    deltas.select(self._bucket(layout).cast("string"))
                    .distinct()
                    .collect()
                )
                bucket_dirs = [
                    layout["buckets"][n]
                    for (n,) in affected_buckets
                    if n in layout["buckets"]
                ]
                self._fold(self._scan(bucket_dirs).union(deltas), layout)
        self._remove_superseded()

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        layout = self._layout()
        base_rows = self._scan(list(layout["buckets"].values()))
        if not layout["parts"]:
            return base_rows
        deltas = self._scan(layout["parts"])
        changed_keys = self._changed_keys(deltas)
        candidates = join_lookups(base_rows, changed_keys, how="semi").union(deltas)
        return join_lookups(base_rows, changed_keys, how="anti").union(
            self._winners(candidates)
        )

    def _fold(self, rows: DataFrame, layout: dict[str, Any]) -> None:
        """Compact the table: deduplicate ``rows``, rewrite their buckets and clear the deltas."""
        with new_version(self._spark, self._path, **layout | {"parts": []}) as version:
            deduplicated = self._winners(rows).withColumn(
                "key_bucket", self._bucket(layout)
            )
            deduplicated.write.partitionBy("key_bucket").parquet(version.folder)
            version.facts["buckets"] = layout["buckets"] | {
                name.removeprefix("key_bucket="): f"{version.name}/{name}"
                for name in filesystem.list_names(self._spark, version.folder)
                if name.startswith("key_bucket=")
            }
        self._written.append(version)

    def _remove_superseded(self) -> None:
        if self._retained_versions is None:
            return
        referenced = {
            data_path.split("/")[0]
            for retained in self._written[-self._retained_versions :]
            for data_path in (
                retained.name,
                *retained.facts["parts"],
                *retained.facts["buckets"].values(),
            )
        }
        for version in [
            version for version in self._written if version.name not in referenced
        ]:
            filesystem.remove_folder(self._spark, version.folder)
            self._written.remove(version)

    def _bucket(self, layout: dict[str, Any]) -> Column:
        """Return the bucket ID, using Spark's shuffle hash so each task writes whole buckets."""
        return F.pmod(F.hash(*self._keys), F.lit(layout["n_buckets"]))

    def _changed_keys(self, deltas: DataFrame) -> Lookup:
        return Lookup.measure(deltas.select(*self._keys), *self._keys)

    def _winners(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in rows.columns if name not in self._keys + self._precedence
        ]
        max_row = F.max(F.struct(*self._precedence, *value_cols)).alias("winner")
        deduplicated = (
            rows.groupBy(*self._keys).agg(max_row).select(*self._keys, "winner.*")
        )
        return deduplicated.select(*rows.columns)

    def _layout(self) -> dict[str, Any]:
        """Return the bucket count, each non-empty bucket's directory and the pending deltas."""
        version = find_latest_version(self._spark, self._path)
        empty_layout = {
            "n_buckets": get_shuffle_partitions(self._spark),
            "buckets": {},
            "parts": [],
        }
        return empty_layout | (version.facts if version else {})

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            return create_small_dataframe(
                self._spark, [], self._schema.toNullable().toDDL()
            )
        paths = [f"{self._path}/{subdir}" for subdir in subdirs]
        return self._spark.read.schema(self._schema).parquet(*paths)
