"""Versioned outputs with atomic commits.

Each write goes to a new directory (``<path>/v000001``, ``<path>/v000002``, ...) and is committed
once its manifest exists. Readers use the latest committed version, so an interrupted job leaves
the previous result readable. This module never deletes versions. Concurrent writes to the same
path are not supported.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources import filesystem

MANIFEST_FILENAME = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A version of a table or model, with its manifest metadata in ``facts``."""

    path: str
    name: str
    facts: dict[str, Any]

    @property
    def folder(self) -> str:
        return f"{self.path}/{self.name}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = filesystem.list_names(spark, path)
    return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)]


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at a path, or ``None`` if there is none."""
    for name in map(
        _format_version_name, sorted(_list_version_numbers(spark, path), reverse=True)
    ):
        if filesystem.exists(spark, f"{path}/{name}/{MANIFEST_FILENAME}"):
            return get_version_by_name(spark, path, name)
    return None


def get_version_by_name(spark: SparkSession, path: str, name: str) -> Version:
    """Return the committed version with the given name, which need not be the latest."""
    return Version(
        path,
        name,
        json.loads(filesystem.read_text(spark, f"{path}/{name}/{MANIFEST_FILENAME}")),
    )


def get_latest_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version at a path, or raise ``FileNotFoundError``."""
    version = find_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing has been completely written to {path}")
    return version


@contextmanager
def new_version(spark: SparkSession, path: str, **facts: Any) -> Iterator[Version]:
    """Yield the next version for writing, and commit it if the block exits without an error."""
    version = Version(
        path,
        _format_version_name(max(_list_version_numbers(spark, path), default=0) + 1),
        facts,
    )
    yield version
    filesystem.create_text(
        spark, f"{version.folder}/{MANIFEST_FILENAME}", json.dumps(version.facts)
    )


def record(spark: SparkSession, path: str, **facts: Any) -> None:
    """Commit a metadata-only version."""
    with new_version(spark, path, **facts):
        pass


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a new version of the table at a path and read it back."""
    spark = table.sparkSession
    with new_version(spark, path, schema=table.schema.jsonValue()) as version:
        (table.coalesce(1) if table.isLocal() else table).write.parquet(version.folder)
    return spark.read.schema(table.schema).parquet(version.folder)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write new versions of several tables under a directory concurrently and read them back."""
    writes = [
        partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by :func:`write_table`."""
    version = get_latest_version(spark, path)
    return spark.read.schema(StructType.fromJson(version.facts["schema"])).parquet(
        version.folder
    )
