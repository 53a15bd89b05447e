"""Helpers for building small test inputs and comparing results."""

import contextlib
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.models.factors import FactorModel
from halfstar.plans.common_sql import DEV_CTE, FEED_CTE, HOLDOUT_CTE
from halfstar.session import (
    _create_scratch_dir,
    build_session,
    get_shared_dir,
    create_small_dataframe,
)
from halfstar.sources.tables import SCHEMAS


def create_test_session() -> SparkSession:
    """Create a local SparkSession tuned for many short jobs on small inputs."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def create_ratings_df(spark: SparkSession, triples: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(user_id, item_id, rating)`` triples, with rating IDs starting at 1."""
    rows = [(rating_id, *triple) for rating_id, triple in enumerate(triples, start=1)]
    return create_small_dataframe(
        spark, rows, "rating_id long, user_id long, item_id long, rating double"
    )


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append a Parquet file to an input table. Omitted trailing columns are set to null."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), part_file)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def read_rating_triples(data_dir: str, table: str) -> list[tuple[int, int, float]]:
    """Read valid ``(user_id, item_id, rating)`` triples from ``dev``, ``holdout`` or ``feed``."""
    sql = f"WITH {DEV_CTE}, {HOLDOUT_CTE}, {FEED_CTE} SELECT user_id, item_id, rating FROM {table}"
    return query(data_dir, sql)


def item_mean_error(data_dir: str, table: str) -> float:
    """Compute the RMSE of predicting each item's dev-set mean, excluding cold-start rows."""
    sql = f"""
        WITH {DEV_CTE}, {HOLDOUT_CTE} SELECT sqrt(avg(pow(rating - mean, 2)))
        FROM {table}
        JOIN (SELECT item_id, avg(rating) AS mean FROM dev GROUP BY ALL) USING (item_id)
        WHERE user_id IN (SELECT user_id FROM dev)"""
    return query(data_dir, sql)[0][0]


def model_error(model: FactorModel, rows: Iterable[tuple[int, int, float]]) -> float:
    """Compute a factor model's RMSE, skipping rows with an unknown user or item."""
    user_factors = vectors_by_id(model.users)
    item_factors = vectors_by_id(model.items)
    residuals = [
        r - user_factors[u] @ item_factors[i]
        for u, i, r in rows
        if u in user_factors and i in item_factors
    ]
    return math.sqrt(np.mean(np.square(residuals)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def vectors_by_id(table: DataFrame) -> dict[int, np.ndarray]:
    """Collect a mapping from ID (first column) to vector (last column)."""
    return {row[0]: np.array(row[-1]) for row in table.collect()}


def solve_ridge_vectors(
    triples: Iterable[tuple[int, int, float]],
    fixed_factors: Mapping[int, np.ndarray],
    penalty: float,
) -> dict[int, np.ndarray]:
    """Solve one ridge regression per entity from its ``(entity_id, fixed_id, rating)`` triples."""
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in triples:
        rows_by_id[entity_id].append([*fixed_factors[fixed_id], rating])
    factors = {}
    for entity_id, rows in rows_by_id.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        factors[entity_id] = np.linalg.solve(
            x.T @ x + penalty * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def record_stored_plans(monkeypatch, module) -> list[str]:
    """Patch ``module.materialize`` to append each DataFrame's physical plan to the returned list."""
    plans = []
    original_materialize = module.materialize

    def record_and_materialize(table: DataFrame, **kwargs) -> DataFrame:
        plans.append(physical_plan(table))
        return original_materialize(table, **kwargs)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return plans


def list_scratch_files(spark: SparkSession) -> set[str]:
    """List only this session's scratch and checkpoint files. Sessions may share the parent directory."""
    session_dirs = (
        _create_scratch_dir(spark, get_shared_dir(spark)),
        spark.sparkContext.getCheckpointDir(),
    )
    entries = [entry for path in session_dirs for entry in os.walk(urlparse(path).path)]
    return {
        f"{dirpath}/{filename}"
        for dirpath, _, filenames in entries
        for filename in filenames
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write in bytes."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _row_sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]
