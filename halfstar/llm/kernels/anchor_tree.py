"""Top-k candidate search within score windows, for all anchors in a tile.

For two anchors at distance d, the scores of a candidate c differ by at most ``d * |c|``. These
bounds are propagated down a minimum spanning tree of the anchors, and a candidate is scored only
if its bounds overlap a window. Once a window is full, its lower bound rises above its k-th score.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.kernels.arrays import column, to_matrix

HITS_SCHEMA = "anchor_id long, window int, id long, score long"

_CHUNK_CANDIDATES = 4096

# Each edge is padded by this fraction of the largest anchor norm to cover all rounding errors.
_TOLERANCE = 1e-9


class ScoreWindows:
    """An anchor's score windows, each tracking its current top ``k`` candidates."""

    def __init__(self, lows: list[int], highs: list[int], k: int) -> None:
        self._lows = np.array(lows)[:, None]
        self._highs = np.array(highs)[:, None]
        self._k = k
        self.best = [np.empty((2, 0), np.int64) for _ in lows]

    def overlap(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose score bounds overlap any window."""
        return ((upper >= self._lows) & (lower <= self._highs)).any(axis=0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update each window's top ``k``. Ids must arrive in ascending order; lower ids win ties."""
        in_window = (scores >= self._lows) & (scores <= self._highs)
        for window in np.flatnonzero(in_window.any(axis=1)):
            indices = np.flatnonzero(in_window[window])
            merged = np.hstack([self.best[window], [ids[indices], scores[indices]]])
            self.best[window] = top_k = merged[
                :, np.argsort(-merged[1], kind="stable")[: self._k]
            ]
            if top_k.shape[1] == self._k:
                self._lows[window] = top_k[1, -1] + 1


class AnchorTree:
    """Minimum spanning tree of anchors (Prim's algorithm), with the root attached to the origin."""

    def __init__(self, anchors: np.ndarray) -> None:
        self._anchors = anchors
        points = anchors.astype(float)
        self._longest = np.linalg.norm(points, axis=1).max()
        self.children: list[list[int]] = [[] for _ in anchors]
        sq_dists = np.full(len(anchors), np.inf)
        parents = np.zeros(len(anchors), int)
        sq_dists[0], unvisited, current = (
            points[0] @ points[0],
            np.arange(1, len(anchors)),
            0,
        )
        while len(unvisited):
            deltas = points[unvisited] - points[current]
            new_sq_dists = np.einsum("ij,ij->i", deltas, deltas)
            is_closer = new_sq_dists < sq_dists[unvisited]
            sq_dists[unvisited[is_closer]], parents[unvisited[is_closer]] = (
                new_sq_dists[is_closer],
                current,
            )
            current = unvisited[sq_dists[unvisited].argmin()]
            self.children[parents[current]].append(current)
            unvisited = unvisited[unvisited != current]
        self.edges = np.sqrt(sq_dists) + _TOLERANCE * self._longest

    def search(
        self,
        ids: np.ndarray,
        candidates: np.ndarray,
        windows: list[ScoreWindows],
        is_eligible: Callable[[int], np.ndarray],
    ) -> int:
        """Update each anchor's windows with the candidates; return the number of scores computed."""
        norms = np.linalg.norm(candidates, axis=1)
        # Doubles multiply faster, and represent integers below this threshold exactly.
        exact_dtype = float if norms.max() * self._longest < 2.0**52 else np.int64
        candidates = candidates.astype(exact_dtype)
        n_scored = 0
        stack = [(0, np.zeros(len(ids)), np.zeros(len(ids)))]
        while stack:
            anchor, lower, upper = stack.pop()
            margin = self.edges[anchor] * norms
            lower, upper = lower - margin, upper + margin
            indices = np.flatnonzero(
                windows[anchor].overlap(lower, upper) & is_eligible(anchor)
            )
            lower[indices] = upper[indices] = scores = (
                candidates.take(indices, axis=0) @ self._anchors[anchor]
            )
            windows[anchor].offer(ids[indices], scores.astype(np.int64))
            stack += [(child, lower, upper) for child in self.children[anchor]]
            n_scored += len(indices)
        return n_scored


def top_k_in_windows(tile: pa.Table, width: int, k: int, same_label: bool) -> pa.Table:
    """Return the top ``k`` candidates per window for each anchor (a row with non-null ``lows``).

    Candidates are the remaining rows whose label matches the anchor's if ``same_label`` is true,
    or differs from it otherwise.
    """
    anchors = tile.filter(pc.field("lows").is_valid())
    candidates = tile.filter(pc.field("lows").is_null()).sort_by("id")
    anchor_ids = column(anchors, "id")
    anchor_labels = column(anchors, "label")
    bounds = zip(anchors["lows"].to_pylist(), anchors["highs"].to_pylist(), strict=True)
    windows = [ScoreWindows(lows, highs, k) for lows, highs in bounds]
    tree = AnchorTree(to_matrix(anchors, "vector", width))

    def is_eligible(anchor: int) -> np.ndarray:
        return ((labels == anchor_labels[anchor]) == same_label) & (
            ids != anchor_ids[anchor]
        )

    for offset in range(0, len(candidates), _CHUNK_CANDIDATES):
        chunk = candidates.slice(offset, _CHUNK_CANDIDATES)
        ids, labels = column(chunk, "id"), column(chunk, "label")
        tree.search(ids, to_matrix(chunk, "vector", width), windows, is_eligible)

    results = [top_k for anchor_windows in windows for top_k in anchor_windows.best]
    anchor_indices = [
        (i, j)
        for i, anchor_windows in enumerate(windows)
        for j in range(len(anchor_windows.best))
    ]
    anchor_indices, window_indices = np.repeat(
        anchor_indices, [top_k.shape[1] for top_k in results], axis=0
    ).T
    hit_ids, scores = np.hstack(results)
    hits = dict(
        anchor_id=anchor_ids[anchor_indices], window=window_indices.astype(np.int32)
    )
    return pa.table(hits | dict(id=hit_ids, score=scores))
