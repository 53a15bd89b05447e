"""Random projections of vectors, and pairwise cosine comparison within one tile of a leaf."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.kernels.arrays import column, groups

COMPARISON_SCHEMA = "id long, leaf long, n_links long, leader long, doubts array<long>"
LINK_COUNTS_SCHEMA = "id long, n_links long"

# Upper bound on the rounding error of an angle computed from a cosine.
ANGLE_ERROR = 1e-7


def project(vectors: pa.Array, seed: tuple[int, ...], n_directions: int) -> np.ndarray:
    """Project the normalized vectors onto random axes, scaled to unit variance."""
    projections = np.empty((len(vectors), n_directions))
    for dim, indices in groups(pc.list_value_length(vectors).to_numpy()):
        rng = np.random.default_rng([part % 2**64 for part in (*seed, dim)])
        shape = -(-n_directions // dim), dim, min(dim, n_directions)
        axes = np.hstack(np.linalg.qr(rng.normal(size=shape)).Q)[:, :n_directions]
        values, norms = _rescale_with_norms(vectors.take(indices))
        projections[indices] = values @ axes * (np.sqrt(dim) / norms[:, None])
    return projections


def angles(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row-wise angle between vectors, or pi where their dimensions differ."""
    left_dims, right_dims = (
        pc.list_value_length(side).to_numpy() for side in (left, right)
    )
    cosines = np.full(len(left), -1.0)
    for dim, indices in groups(np.where(left_dims == right_dims, left_dims, 0)):
        if dim:
            (x, x_norms), (y, y_norms) = (
                _rescale_with_norms(v.take(indices)) for v in (left, right)
            )
            cosines[indices] = np.einsum("ij,ij->i", x, y) / (x_norms * y_norms)
    return np.arccos(cosines.clip(-1, 1))


def compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare every left point in a tile with every right point, without emitting each link.

    A point represents ``weight`` vectors within the angle ``radius`` of it. Pairs that share an
    ``earlier`` leaf were already compared there and are skipped. Each point with a definite or
    possible link gets a row: ``n_links`` counts its new links, ``leader`` is its component root,
    and ``doubts`` lists the points to which only some of its vectors may be linked.
    """
    ids, radii, weights = (column(tile, name) for name in ("id", "radius", "weight"))
    left, right = (
        np.flatnonzero(column(tile, side)) for side in ("is_left", "is_right")
    )
    values, norms = _rescale_with_norms(tile["vector"].combine_chunks())
    cosines = values[left] @ values[right].T / np.outer(norms[left], norms[right])

    max_angle = np.arccos(min_cosine)
    is_candidate = cosines >= np.cos(
        min(max_angle + 2 * radii.max() + ANGLE_ERROR, np.pi)
    )
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    _mask_compared_pairs(is_candidate, tile["earlier"], left, right)
    rows, columns = np.nonzero(is_candidate)
    a = left[rows]
    b = right[columns]
    cosines = cosines[rows, columns]

    radius_sum = radii[a] + radii[b]
    excess = np.arccos(cosines.clip(-1, 1)) - max_angle
    is_link = np.where(radius_sum == 0, cosines >= min_cosine, excess < -radius_sum)
    is_ambiguous = (radius_sum > 0) & (np.abs(excess) <= radius_sum)
    wider, narrower = np.where(radii[a] >= radii[b], [a, b], [b, a])[:, is_ambiguous]
    a, b = a[is_link], b[is_link]

    n_links = np.bincount(a, weights[b], len(ids)) + np.bincount(
        b, weights[a], len(ids)
    )
    offsets = np.cumsum(np.bincount(wider + 1, minlength=len(ids) + 1)).astype(np.int32)
    ambiguous_ids = pa.ListArray.from_arrays(
        offsets, ids[narrower[np.argsort(wider, kind="stable")]]
    )
    result = dict(id=ids, leaf=tile["leaf"], n_links=n_links.astype(np.int64))
    result |= dict(
        leader=ids[_find_component_roots(a, b, len(ids))], doubts=ambiguous_ids
    )
    return pa.table(result).take(np.union1d(np.flatnonzero(n_links), [wider, narrower]))


def count_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count each left vector's links to right vectors, omitting self-links and zero counts."""
    ids = column(tile, "id")
    is_left = column(tile, "is_left")
    values, norms = _rescale_with_norms(tile["vector"].combine_chunks())
    cosines = (
        values[is_left] @ values[~is_left].T / np.outer(norms[is_left], norms[~is_left])
    )
    is_link = (cosines >= min_cosine) & (ids[is_left, None] != ids[~is_left])
    return pa.table(dict(id=ids[is_left], n_links=is_link.sum(axis=1))).filter(
        is_link.any(axis=1)
    )


def _rescale_with_norms(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as doubles, scaled by powers of two to avoid overflow, and their norms.

    All vectors must have the same dimension.
    """
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponents)
    return values, np.linalg.norm(values, axis=1)


def _mask_compared_pairs(
    is_candidate: np.ndarray,
    earlier_leaves: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
) -> None:
    def group_by_leaf(points: np.ndarray, mask: np.ndarray) -> dict[int, np.ndarray]:
        leaves = earlier_leaves.take(points[mask]).combine_chunks()
        point_indices = np.flatnonzero(mask)[pc.list_parent_indices(leaves).to_numpy()]
        return {
            leaf: point_indices[indices]
            for leaf, indices in groups(leaves.flatten().to_numpy())
        }

    rows = group_by_leaf(left, is_candidate.any(axis=1))
    columns = group_by_leaf(right, is_candidate.any(axis=0))
    for leaf in rows.keys() & columns.keys():
        is_candidate[rows[leaf][:, None], columns[leaf]] = False


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_points: int) -> np.ndarray:
    """Return the minimum index in each point's component, using union-find with path compression."""
    parents = np.arange(n_points)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents
