"""Top singular values of a sparse matrix, computed with the block Lanczos method.

Each iteration multiplies a block of item vectors by the matrix and its transpose, then extends the
basis with the new directions. Only the inner products with the latest columns are collected to the
driver. By contrast, MLlib's sparse SVD holds entire item vectors on one machine.

The cells are packed once into chunks partitioned by user and then cached, so both products are
local to a chunk and no user vector is shuffled. Chunks are assigned to task groups ("teams"). Each
task, or shard ("seat"), streams its group's chunks for a few columns of the block. An item's values
are therefore shuffled once to a group and once back, regardless of the number of shards.

The basis is also cached, partitioned by item. Storing it in single precision is safe because all
products use the rounded basis. Products are computed in double precision and shuffled back in
single precision. If that rounding could distort a singular value, the solver reruns without it.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.draws import DEFAULT_SEED, uniform
from halfstar.kernels import sparse_products
from halfstar.kernels.sparse_products import (
    BASIS,
    CHUNKS,
    ITEM_SQUARES,
    MESSAGES,
    ProcessGrid,
)
from halfstar.operators.als_layout import RowSizes
from halfstar.operators.dense import array_total
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.resident import ResidentBlocks
from halfstar.session import materialize, release, create_small_dataframe

# Convergence threshold for the relative change in each singular value between iterations.
TOLERANCE = 0.003
MAX_ITERATIONS = 40

# Tasks unpack one chunk at a time. Users exceeding this fraction of a chunk are split across chunks.
CHUNK_CELLS = 1_000_000
HOT_KEY_FRACTION = 1 / 4

# Per-shard limits on the cells streamed and on the elements held in memory (12 bytes each).
MAX_TEAM_CELLS = 150_000_000
MAX_SHARD_ELEMENTS = 30_000_000

# Shards per group: raised to use all cores, but capped at about one per MIN_TASK_CELLS cells.
DEFAULT_SHARDS = 6
MIN_TASK_CELLS = 100_000

HOME_ITEMS = 40_000

_OVERSAMPLING_VECTORS = 20
_NOISE_FLOOR = 1e-12

# Sums are rounded to float32 only while each singular value's relative error stays within this bound.
_MAX_ROUNDING_ERROR = TOLERANCE / 10


def singular_values(
    cells: DataFrame, k: int, seed: int = DEFAULT_SEED, traffic: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` singular values as ``(place, singular_value, total_squares)``.

    ``cells`` is ``(user_id, item_id, value)``; duplicate user-item pairs are averaged. Partitions
    are sized from ``traffic``, a table with the same pairs that is cheap to scan. If it is omitted,
    ``cells`` is materialized and used instead.
    """
    with ExitStack() as cleanup:
        if traffic is None:
            cells = traffic = _stored(cells, cleanup)
        matrix = _SparseMatrix(cells, traffic, k, cleanup)
        values = _top_singular_values(matrix, seed)
    return create_small_dataframe(
        cells.sparkSession,
        [
            (rank, value, matrix.total_squares)
            for rank, value in enumerate(values.tolist(), start=1)
        ],
        "place int, singular_value double, total_squares double",
    )


class _SparseMatrix:
    """A sparse matrix and a basis of item vectors, cached until ``cleanup`` releases them."""

    def __init__(
        self, cells: DataFrame, traffic: DataFrame, k: int, cleanup: ExitStack
    ) -> None:
        self._cleanup = cleanup
        self._basis: list[ResidentBlocks] = []
        n_rows = traffic.count()
        cores = cells.sparkSession.sparkContext.defaultParallelism
        sizes = RowSizes(traffic, n_rows)
        cleanup.callback(release, sizes.table)
        self._seating = n_groups, n_shards = _plan_shards(
            sizes, n_rows, k + _OVERSAMPLING_VECTORS, cores
        )

        n_chunks = max(n_rows / CHUNK_CELLS, min(cores, n_rows / MIN_TASK_CELLS), 1)
        n_chunks = n_groups * math.ceil(n_chunks / n_groups)
        heavy_users = Lookup.measure(
            sizes.longer_than("user", HOT_KEY_FRACTION * CHUNK_CELLS), "user_id"
        )
        self._has_spread_users = heavy_users.n_rows > 0
        flagged = cells.withColumn("is_spread", F.lit(None))
        if self._has_spread_users:
            flags = heavy_users.select(F.lit(True).alias("is_spread"))
            flagged = join_lookups(cells, flags, hot_keys=HotKeys(traffic))
        chunks = _stored(self._chunked(flagged, n_chunks), cleanup)
        self._chunks = ResidentBlocks(
            chunks.select("block", "cells"), n_groups * n_shards, n_shards
        )
        cleanup.callback(self._chunks.release)

        kernel = partial(sparse_products.item_squares, seating=self._seating)
        squares = _map_in_arrow(
            self._chunks.beside(for_team="cells"), kernel, ITEM_SQUARES
        )
        item_routes = squares.groupBy("item_id", "team").agg(
            F.sum("squares").alias("squares")
        )
        self._needs = _stored(item_routes, cleanup)
        self.n_items = self._needs.select("item_id").distinct().count()
        self._n_homes = math.ceil(self.n_items / HOME_ITEMS)
        n_unsplit_users, self.total_squares = chunks.agg(
            F.sum("n_whole_users"), F.sum("squares")
        ).first()
        self.n_values = min(
            k, (n_unsplit_users or 0) + heavy_users.n_rows, self.n_items
        )

    def start_basis(self, width: int, seed: int) -> None:
        """Reset the basis to a random block, weighting each item by the magnitude of its cells."""
        while self._basis:
            self._basis.pop().release()
        random_values = F.transform(
            F.sequence(F.lit(1), F.lit(width)),
            lambda i: uniform(seed, "item_id", i) - 0.5,
        )
        partition_id = F.pmod(F.xxhash64("item_id"), self._n_homes).cast("int")
        partitioned = self._needs.withColumn("block", partition_id).repartitionById(
            self._n_homes, "block"
        )
        kernel = partial(sparse_products.first_block, width=width)
        self.extend_basis(
            _map_in_arrow(partitioned.withColumn("draws", random_values), kernel, BASIS)
        )

    def extend_basis(self, block: DataFrame) -> None:
        """Materialize a block and append it to the basis, co-partitioned with the existing blocks."""
        self._basis.append(ResidentBlocks(_stored(block, self._cleanup), self._n_homes))
        self._cleanup.callback(self._basis[-1].release)

    def image(self, sum_type: type) -> ResidentBlocks:
        """Return each group's partial sums of ``A^T A Q``, where Q is the latest basis block."""

        def run_kernel(messages: DataFrame, kernel: Callable, **kwargs) -> DataFrame:
            inputs = self._chunks.inboxes(
                messages, for_team="cells", messages_first=True
            )
            return _map_in_arrow(inputs, partial(kernel, **kwargs), MESSAGES)

        latest_block = self._basis[-1]
        grid = self._seating
        outgoing = _map_in_arrow(
            latest_block.beside(), partial(sparse_products.send, seating=grid), MESSAGES
        )
        n_messages = latest_block.n_rows
        if self._has_spread_users:
            sums = run_kernel(
                outgoing,
                sparse_products.sum_spread_users,
                n_messages=n_messages,
                seating=grid,
            )
            outgoing = outgoing.union(sums)
            n_messages = n_messages + grid.n_teams
        partial_sums = run_kernel(
            outgoing, sparse_products.multiply, n_messages=n_messages, sum_type=sum_type
        )
        product = ResidentBlocks(partial_sums, self._n_homes)
        self._cleanup.callback(product.release)
        return product

    def with_basis(self, product: ResidentBlocks) -> DataFrame:
        """Union ``product`` with all basis blocks, with one task per item partition."""
        return product.beside(*self._basis)

    def _chunked(self, cells: DataFrame, n_chunks: int) -> DataFrame:
        """Average duplicate user-item pairs and pack the cells into chunks in a single shuffle."""
        ids = [F.col(key).cast("long") for key in ("user_id", "item_id")]
        rows = cells.select(*ids, "value", F.isnotnull("is_spread").alias("is_spread"))
        key = F.xxhash64("user_id", F.when(F.col("is_spread"), F.col("item_id")))
        partitioned = rows.repartitionById(
            n_chunks, chunk := F.pmod(key, n_chunks).cast("int")
        )
        by_pair = partitioned.groupBy(
            chunk.alias("chunk"), "user_id", "item_id", "is_spread"
        )
        means = by_pair.agg(F.avg("value").cast("double").alias("value"))
        block = F.col("chunk") % self._seating.n_teams * self._seating.n_seats
        return _map_in_arrow(
            means.withColumn("block", block), sparse_products.lay_out, CHUNKS
        )


def _plan_shards(sizes: RowSizes, n_rows: int, width: int, cores: int) -> ProcessGrid:
    """Choose a process grid with as few groups as the per-shard limits allow.

    At least two groups are used, so that no task scans all cells.
    """
    n_groups = max(math.ceil(n_rows / MAX_TEAM_CELLS), 2)
    n_shards = min(
        max(DEFAULT_SHARDS, cores // n_groups),
        n_rows // MIN_TASK_CELLS + 1,
        _OVERSAMPLING_VECTORS,
    )
    n_columns = math.ceil(width / n_shards)
    while sizes.vectors_per_block(n_groups, False)[1] * n_columns > MAX_SHARD_ELEMENTS:
        n_groups += n_groups // 16 + 1
    return ProcessGrid(n_groups, n_shards)


def _top_singular_values(matrix: _SparseMatrix, seed: int) -> np.ndarray:
    if not matrix.total_squares:
        return np.zeros(matrix.n_values)
    # Rounding is unsafe if the basis could exhaust the item space or sums could leave float32 range.
    has_enough_items = matrix.n_items > MAX_ITERATIONS * (
        matrix.n_values + _OVERSAMPLING_VECTORS
    )
    can_use_float32 = has_enough_items and 1e-9 < matrix.total_squares < 1e20
    values = _lanczos(matrix, seed, rounds_sums=True) if can_use_float32 else None
    return _lanczos(matrix, seed, rounds_sums=False) if values is None else values


def _lanczos(matrix: _SparseMatrix, seed: int, rounds_sums: bool) -> np.ndarray | None:
    """Return the converged singular values, or None if float32 sums lose too much precision."""
    k = matrix.n_values
    width = matrix.n_values + _OVERSAMPLING_VECTORS
    matrix.start_basis(width, seed)
    basis_gram = np.zeros((0, 0))
    projected = np.zeros((0, 0))
    values = np.zeros(k)
    for _ in range(MAX_ITERATIONS):
        product = matrix.image(np.float32 if rounds_sums else np.float64)
        size = len(basis_gram) + width
        joined = matrix.with_basis(product)
        kernel = partial(sparse_products.products, width=width)
        partial_sums = joined.mapInArrow(kernel, "part array<double>")
        inner_products = array_total(
            partial_sums, "part", (size + width) * 2 * width
        ).reshape(-1, 2 * width)
        cross_gram = inner_products[:size, width:]
        product_gram = inner_products[size:, width:]
        basis_gram = _extend_symmetric_matrix(basis_gram, inner_products[:size, :width])
        projected = _extend_symmetric_matrix(projected, cross_gram)

        whitening = _whitening_matrix(basis_gram)
        eigenvalues = np.linalg.eigvalsh(whitening.T @ projected @ whitening)[::-1]
        eigenvalues[eigenvalues < _NOISE_FLOOR * eigenvalues[0]] = 0
        previous = values
        values = np.sqrt(np.pad(eigenvalues, (0, k))[:k])
        converged = np.all(np.abs(values - previous) <= TOLERANCE * values)
        # Before convergence, the smallest value could still grow as large as the largest.
        if rounds_sums and _has_precision_loss(
            values[-1 if converged else 0], values[0], basis_gram
        ):
            return None
        if converged:
            return values

        # Orthogonalize the product against the basis and normalize it to get the next block.
        projection_coeffs = whitening @ (whitening.T @ cross_gram)
        to_residual = np.vstack([-projection_coeffs, np.eye(width)])
        gram = np.block([[basis_gram, cross_gram], [cross_gram.T, product_gram]])
        squared_norms, eigenvectors = np.linalg.eigh(to_residual.T @ gram @ to_residual)
        norms = np.sqrt(squared_norms.clip(_NOISE_FLOOR * product_gram.max()))
        kernel = partial(
            sparse_products.next_block, factor=to_residual @ eigenvectors / norms
        )
        matrix.extend_basis(_map_in_arrow(joined, kernel, BASIS))
        product.release()
    raise RuntimeError(
        f"the singular values did not settle in {MAX_ITERATIONS} iterations"
    )


def _has_precision_loss(value: float, max_value: float, basis_gram: np.ndarray) -> bool:
    """Check whether the float32 rounding error in ``value`` could exceed the allowed bound.

    The error grows with the largest singular value and as the basis nears linear dependence.
    """
    norms = np.sqrt(basis_gram.diagonal().clip(_NOISE_FLOOR * basis_gram.max()))
    min_eigenvalue = np.linalg.eigvalsh(basis_gram / np.outer(norms, norms))[0]
    return (
        float(np.finfo(np.float32).eps) * max_value**2
        > 2 * _MAX_ROUNDING_ERROR * min_eigenvalue * value**2
    )


def _stored(table: DataFrame, cleanup: ExitStack) -> DataFrame:
    cleanup.callback(release, materialized := materialize(table))
    return materialized


def _map_in_arrow(rows: DataFrame, kernel: Callable, schema: pa.Schema) -> DataFrame:
    return rows.mapInArrow(kernel, from_arrow_schema(schema))


def _extend_symmetric_matrix(
    symmetric: np.ndarray, new_columns: np.ndarray
) -> np.ndarray:
    width = new_columns.shape[1]
    extended = np.pad(symmetric, (0, width))
    extended[:, -width:], extended[-width:] = new_columns, new_columns.T
    return extended


def _whitening_matrix(basis_gram: np.ndarray) -> np.ndarray:
    """Return a transform that orthonormalizes the basis, dropping numerically negligible directions."""
    norms = np.sqrt(basis_gram.diagonal().clip(_NOISE_FLOOR * basis_gram.max()))
    eigenvalues, eigenvectors = np.linalg.eigh(basis_gram / np.outer(norms, norms))
    is_significant = eigenvalues > 1e-10
    return (
        eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant])
        / norms[:, None]
    )
