"""SimHash fingerprinting, and near-duplicate linking within each cell using pivot distances."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.kernels.arrays import column, to_matrix

SHINGLE_SEED = 42

# Number of shingles per chunk when counting the hash bits of a long text.
_RUN = 65_536


def simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        words = text.as_py().lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[k:] for k in range(shingle_size)), strict=False)
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
        votes = np.zeros(64, np.int64)
        while len(chunk := np.fromiter(islice(hashes, _RUN), "<u8")):
            bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
        fingerprint_bits[row] = votes > 0
    return pa.array(np.packbits(fingerprint_bits, axis=1).view("<i8").ravel())


def link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each cell's near-duplicate fingerprints, at most one per input row.

    Rows must be sorted by ``cell`` and then by the first of their pivot ``distances``.
    """
    for batch in _align_batches_to_cells(batches):
        fingerprints = column(batch, "fingerprint")
        distances = to_matrix(batch, "distances", len(batch["distances"][0]))
        src, dst = _find_links(
            column(batch, "cell"), distances, fingerprints, max_distance
        )
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = distinct[
            _find_component_roots(len(distinct), node_ids[src], node_ids[dst])
        ]
        yield pa.record_batch(
            [distinct[roots < distinct], roots[roots < distinct]], ["a", "b"]
        )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch on cell boundaries, buffering the last cell as it may continue in the next batch."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        cells = column(rows, "cell")
        last_cell_start = np.searchsorted(cells, cells[-1])
        buffered = [rows[last_cell_start:]]
        if last_cell_start:
            yield rows[:last_cell_start]
    yield from buffered


def _find_links(
    cells: np.ndarray,
    distances: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Sweep the first pivot for candidate pairs, prune by all pivots and check Hamming distance."""
    links = [np.empty((2, 0), int)]
    src = np.arange(len(cells))
    for offset in range(1, len(cells)):
        src = src[src + offset < len(cells)]
        in_range = distances[src + offset, 0] - distances[src, 0] <= max_distance
        src = src[in_range & (cells[src + offset] == cells[src])]
        if not len(src):
            break
        lower_bounds = np.abs(distances[src + offset] - distances[src]).max(axis=1)
        candidates = src[lower_bounds <= max_distance]
        diff_bits = (fingerprints[candidates + offset] ^ fingerprints[candidates]).view(
            np.uint64
        )
        linked = candidates[np.bitwise_count(diff_bits) <= max_distance]
        links.append(np.stack([linked, linked + offset]))
    return np.concatenate(links, axis=1)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
