"""SparkSession setup and session utilities shared by all jobs."""

import functools
import math
import tempfile
import threading
import uuid
import weakref
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources import filesystem

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}

# Delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Above this limit, scheduling overhead outweighs the benefit, so task size grows instead.
MAX_TASKS = 200_000

_scratch_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

# Number of active contexts using each temporary setting, per session.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Jobs can also run in any other session."""
    builder = SparkSession.builder.appName("halfstar")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, QUERY_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`apply_defaults`, but unset each default when the last context using it exits."""
    with _settings_lock:
        acquired_keys = {key for key in defaults if (spark, key) in _setting_ref_counts}
        acquired_keys.update(apply_defaults(spark, defaults))
        _setting_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="halfstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/halfstar-{uuid.uuid4().hex}"


def materialize(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size
    statistics. Filters on the ``by`` columns benefit from partition pruning. Upstream shuffle
    files are deleted immediately, so a loop retains only those of its current iteration.
    """
    spark = df.sparkSession
    path = f"{_create_scratch_dir(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"
    with temporary_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.partitionBy(*by).parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized] = path
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`; ignore any others."""
    for df in tables:
        if path := _scratch_paths.pop(df, None):
            filesystem.remove_folder(df.sparkSession, path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return a task count scaled to the workload, never below the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark),
        min(math.ceil(total_work / work_per_task), MAX_TASKS),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@functools.cache
def _create_scratch_dir(spark: SparkSession, parent: str) -> str:
    return filesystem.create_temporary_folder(spark, parent)
