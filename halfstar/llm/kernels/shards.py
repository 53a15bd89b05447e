"""Bulk lookups in tables that are range-partitioned by a 64-bit key.

A table has one row per ``shard``, holding its sorted ``keys`` and packed value columns. A requester
(the ``asker`` column) sends each shard the keys it needs and receives the values in the same order.
"""

import numpy as np
import pyarrow as pa

from halfstar.kernels.arrays import run_bounds
from halfstar.llm.kernels.packing import (
    pack_numbers,
    pack_sorted,
    unpack_numbers,
    unpack_sorted,
)

REQUESTS_SCHEMA = "asker long, shard int, keys binary"


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID for each key."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def sort_order(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative 64-bit integers, twice as fast as NumPy's.

    Each index is packed into the low bits of its value before a plain sort. If value bits were
    dropped to make room, a second pass over the nearly sorted values breaks the few resulting ties.
    """
    values, index_bits = values.view(np.uint64), len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    order = values >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(values), dtype=np.uint64)
    order.sort()
    order = order.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def runs_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs and their run bounds. The input must be sorted ascending."""
    bounds = run_bounds(shards)
    return shards[bounds[:-1]], bounds


def request(requester_id: int, keys: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Build lookup requests for the given keys, with one row per target shard."""
    keys = np.sort(keys)
    shards, bounds = runs_by_shard(shard_of(keys, n_shards))
    columns = [
        np.full(len(shards), requester_id, np.int64),
        shards,
        pack_sorted(keys, bounds),
    ]
    return pa.record_batch(columns, ["asker", "shard", "keys"])


def serve_requests(requests: pa.Table, shard: pa.Table, columns: list[str]) -> pa.Table:
    """Look up the requested keys in a shard, returning 0 for missing keys."""
    requested_keys, bounds = unpack_sorted(requests["keys"])
    keys, _ = unpack_sorted(shard["keys"])
    indices = np.searchsorted(keys, requested_keys)
    indices[np.r_[keys, np.uint64(0)][indices] != requested_keys] = len(keys)
    responses = {
        name: pack_numbers(
            np.r_[unpack_numbers(shard[name]), np.uint64(0)][indices], bounds
        )
        for name in columns
    }
    return pa.table(
        {"asker": requests["asker"], "shard": requests["shard"], **responses}
    )


def align_responses(
    responses: pa.Table, keys: np.ndarray, columns: list[str]
) -> dict[str, np.ndarray]:
    """Return one requester's response values in the order of its requested keys."""
    responses, ranks = responses.sort_by("shard"), np.empty(len(keys), np.int32)
    ranks[sort_order(keys)] = np.arange(len(keys))
    return {name: unpack_numbers(responses[name])[ranks] for name in columns}
