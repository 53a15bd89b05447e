"""Batched solver for small ridge regressions, one per row of a sparse rating matrix.

A row is a user or an item, and its partners are the items it rated or the users who rated it.
Factor vectors of several candidate models share one matrix, each using its own column slice.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from halfstar.kernels import lasso
from halfstar.kernels.arrays import groups, run_bounds

# Rows are bucketed by length and processed in batches of a few megabytes.
_LENGTH_RATIO = 1.3
_BATCH_NUMBERS = 1 << 21

# Solving a full system keeps several double-precision copies of it in memory.
_NUMBERS_PER_ENTRY = 4


class Ridge(NamedTuple):
    """A candidate model's column slice and per-rating penalties for the side being solved.

    If set, ``shared_gram`` is added to the normal equations of every row.
    """

    columns: slice
    penalty: float
    l1_penalty: float = 0.0
    shared_gram: np.ndarray | None = None

    @property
    def is_plain(self) -> bool:
        return not self.l1_penalty and self.shared_gram is None

    def cost(self, vectors: np.ndarray, n_ratings: np.ndarray) -> float:
        """Return the regularization term of the objective for the given rows."""
        factors = vectors[:, self.columns].astype(float)
        return n_ratings @ (
            self.penalty * factors * factors + self.l1_penalty * np.abs(factors)
        ).sum(axis=1)


class SparseRows(NamedTuple):
    """A CSR-style rating matrix in which each cell stores the index of its partner's vector.

    A cell holds the count, mean and sum of squared deviations (``spread``) of a pair's ratings.
    The loss for a prediction s is ``count * (mean - s)^2 + spread``.
    """

    ids: np.ndarray
    starts: np.ndarray
    n_ratings: np.ndarray
    partner_at: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, partner_idx: np.ndarray, *cell_fields: np.ndarray
    ) -> "SparseRows":
        order = np.argsort(ids, kind="stable")
        starts = run_bounds(ids[order])
        n_ratings = np.diff(np.append(0, np.cumsum(cell_fields[0][order]))[starts])
        sorted_fields = [field[order].astype(np.float32) for field in cell_fields]
        return cls(
            ids[order[starts[:-1]]],
            starts,
            n_ratings,
            partner_idx[order],
            *sorted_fields
        )

    def as_interest(self) -> "SparseRows":
        """Convert to implicit feedback, treating each cell's mean c as a confidence.

        The cell's loss becomes ``(1 + c)(1 - s)^2 - s^2``, its excess over an unrated cell. The
        shared Gram matrix accounts for the remainder.
        """
        targets = (1 + self.means) / self.means
        return self._replace(counts=self.means, means=targets, spreads=-targets)


def solve(
    rows: SparseRows, partner_vectors: np.ndarray, ridges: Sequence[Ridge]
) -> np.ndarray:
    """Fit each row's factor vector to its ratings, holding the partner vectors fixed.

    Plain ridge uses the smaller dual form for rows with fewer cells than factors.
    """
    vectors = np.empty((len(rows.ids), partner_vectors.shape[1]), np.float32)
    # Candidates without a dual form need a full system even for a single-cell row.
    widths = [
        ridge.columns.stop - ridge.columns.start
        for ridge in ridges
        if not ridge.is_plain
    ]
    values_per_row = _NUMBERS_PER_ENTRY * max(widths, default=0) ** 2
    for row_idx, cell_idx, mask in _padded_batches(
        rows, partner_vectors.shape[1], values_per_row
    ):
        weights = (np.sqrt(rows.counts[cell_idx]) * mask)[..., None]
        targets = rows.means[cell_idx][..., None] * weights
        designs = partner_vectors.take(rows.partner_at[cell_idx], axis=0)
        designs *= weights
        # NumPy multiplies small matrices three times faster when the operands do not share memory.
        designs_copy = designs.copy()

        n_ratings = rows.n_ratings[row_idx]
        for ridge in ridges:
            x = designs[..., ridge.columns]
            xt = designs_copy[..., ridge.columns].mT
            if ridge.is_plain and x.shape[1] < x.shape[2]:
                solution = (
                    xt @ _solve_stack(x @ xt, ridge.penalty * n_ratings, targets)
                )[..., 0]
            else:
                solution = _minimize(xt @ x, xt @ targets, n_ratings, ridge)
            vectors[row_idx, ridge.columns] = solution
    return vectors


def squared_errors(
    rows: SparseRows,
    vectors: np.ndarray,
    partner_vectors: np.ndarray,
    ridges: Sequence[Ridge],
) -> np.ndarray:
    """Return each candidate's total squared error and rating count, skipping NaN vectors."""
    result = np.zeros((len(ridges), 2))
    for row_idx, cell_idx, mask in _padded_batches(rows, vectors.shape[1]):
        partners = partner_vectors.take(rows.partner_at[cell_idx], axis=0)
        counts = rows.counts[cell_idx].astype(float)
        for candidate, (columns, *_) in enumerate(ridges):
            predictions = (partners[..., columns] @ vectors[row_idx, columns, None])[
                ..., 0
            ]
            errors = (
                counts * np.square(rows.means[cell_idx] - predictions)
                + rows.spreads[cell_idx]
            )
            is_valid = mask & ~np.isnan(errors)
            result[candidate] += errors[is_valid].sum(), counts[is_valid].sum()
    return result


def moments(
    rows: SparseRows, partner_vectors: np.ndarray, ridges: Sequence[Ridge]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row ids with their summed outer products of ``(*partner vector, rating, 1)``.

    The sums of all candidates are concatenated column-wise. They are sufficient statistics for
    solving or scoring a row, and are additive across its partitions. The last column is the rating
    count. Partners with NaN vectors are excluded.
    """
    n_sums = sum(size**2 for size in _moment_sizes(ridges))
    for row_idx, cell_idx, mask in _padded_batches(
        rows, partner_vectors.shape[1], n_sums
    ):
        partners = partner_vectors.take(rows.partner_at[cell_idx], axis=0)
        is_missing = mask & np.isnan(partners[..., 0])
        n_excluded = (rows.counts[cell_idx] * is_missing).sum(axis=1, dtype=float)
        mask &= ~is_missing
        partners[~mask] = 0
        extra_columns = np.stack(
            [rows.means[cell_idx], np.ones(cell_idx.shape)], axis=-1
        )
        sums = []
        for columns, *_ in ridges:
            x = np.concatenate([partners[..., columns], extra_columns], axis=-1)
            products = x.mT @ (x * (rows.counts[cell_idx] * mask)[..., None])
            products[:, -2, -2] += (rows.spreads[cell_idx] * mask).sum(
                axis=1, dtype=float
            )
            products[:, -1, -1] = rows.n_ratings[row_idx] - n_excluded
            sums.append(products.reshape(len(row_idx), -1))
        yield rows.ids[row_idx], np.hstack(sums)


def solve_moments(
    sums: np.ndarray, ridges: Sequence[Ridge]
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`solve`, but from precomputed moments. Also return each row's rating count."""
    n_ratings = sums[:, -1]
    solutions = [
        _minimize(stats[:, :-2, :-2], stats[:, :-2, -2:-1], n_ratings, ridge)
        for stats, ridge in zip(_split_by_candidate(sums, ridges), ridges, strict=True)
    ]
    return np.hstack(solutions), n_ratings.round().astype(np.int64)


def score_moments(
    sums: np.ndarray, vectors: np.ndarray, ridges: Sequence[Ridge]
) -> np.ndarray:
    """Like :func:`squared_errors`, but from precomputed moments."""
    is_valid = ~np.isnan(vectors[:, 0])
    result = []
    for stats, (columns, *_) in zip(
        _split_by_candidate(sums[is_valid], ridges), ridges, strict=True
    ):
        coeffs = np.hstack(
            [vectors[is_valid, columns], np.tile([-1.0, 0.0], (len(stats), 1))]
        )
        result.append(
            [np.einsum("mi,mij,mj", coeffs, stats, coeffs), stats[:, -1, -1].sum()]
        )
    return np.array(result)


def _moment_sizes(ridges: Sequence[Ridge]) -> list[int]:
    return [columns.stop - columns.start + 2 for columns, *_ in ridges]


def _split_by_candidate(sums: np.ndarray, ridges: Sequence[Ridge]) -> list[np.ndarray]:
    sizes = _moment_sizes(ridges)
    parts = np.split(sums, np.cumsum(np.square(sizes))[:-1], axis=1)
    return [
        part.reshape(-1, size, size) for part, size in zip(parts, sizes, strict=True)
    ]


def _minimize(
    grams: np.ndarray, targets: np.ndarray, n_ratings: np.ndarray, ridge: Ridge
) -> np.ndarray:
    """Solve a batch of normal equations with a candidate's penalties and shared Gram matrix."""
    if ridge.shared_gram is not None:
        grams = grams + ridge.shared_gram
    if not ridge.l1_penalty:
        return _solve_stack(grams, ridge.penalty * n_ratings, targets)[..., 0]
    grams = grams + np.multiply.outer(ridge.penalty * n_ratings, np.eye(grams.shape[1]))
    thresholds = ridge.l1_penalty * n_ratings / 2
    return lasso.minimize(grams, targets[..., 0].astype(float), thresholds).astype(
        np.float32
    )


def _solve_stack(
    grams: np.ndarray, penalties: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve a batch of systems in double precision, adding each L2 penalty to the diagonal."""
    grams = grams.astype(float)
    np.einsum("mii->mi", grams)[...] += penalties[:, None]
    return np.linalg.solve(grams, targets).astype(np.float32)


def _padded_batches(
    rows: SparseRows, values_per_cell: int, values_per_row: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket rows by length and yield row indices, padded cell indices and a validity mask."""
    lengths = np.diff(rows.starts)
    for _, bucket in groups(
        np.ceil(np.log(lengths) / np.log(_LENGTH_RATIO)).astype(np.int16)
    ):
        offsets = np.arange(lengths[bucket].max())
        batch_size = max(
            _BATCH_NUMBERS // (len(offsets) * values_per_cell + values_per_row), 1
        )
        for start in range(0, len(bucket), batch_size):
            row_idx = bucket[start : start + batch_size]
            mask = offsets < lengths[row_idx, None]
            yield row_idx, rows.starts[row_idx, None] + offsets * mask, mask
