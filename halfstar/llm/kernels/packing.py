"""Binary encodings for runs of integers, so that Spark shuffles a single row per run.

Run ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``; without bounds, all values form one run.
Encoding and decoding are vectorized across all runs in a column, with no per-run Python loop.
"""

import numpy as np
import pyarrow as pa

Packed = pa.Array | pa.ChunkedArray


def pack_hashes(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode values as fixed-width 8-byte integers."""
    return _to_binary_array(
        np.ascontiguousarray(values, "<u8").view(np.uint8),
        8 * _bounds_or_default(values, bounds),
    )


def unpack_hashes(packed: Packed) -> np.ndarray:
    """Decode all runs encoded by :func:`pack_hashes` into a flat array."""
    return _from_binary_array(packed)[0].view("<u8")


def pack_numbers(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode values as LEB128 varints, with seven data bits per byte."""
    remaining = values.astype(np.uint64, copy=False)
    widths = np.ones(len(remaining), np.uint8)
    for n_bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= 1 << n_bits
    starts = np.r_[0, np.cumsum(widths, dtype=np.int64)]
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        if not has_more.all():
            positions = np.compress(has_more, positions)
            remaining = np.compress(has_more, remaining)
        positions = positions + 1
        remaining = remaining >> 7
    return _to_binary_array(data, starts[_bounds_or_default(values, bounds)])


def unpack_numbers(packed: Packed) -> np.ndarray:
    """Decode all runs encoded by :func:`pack_numbers` into a flat array."""
    return _unpack_numbers(packed)[0]


def pack_sorted(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Delta-encode ascending values. Runs must not be empty."""
    deltas = np.diff(values, prepend=np.uint64(0))
    run_starts = _bounds_or_default(values, bounds)[:-1]
    deltas[run_starts] = values[run_starts]
    return pack_numbers(deltas, bounds)


def unpack_sorted(packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into values and run bounds."""
    deltas, bounds = _unpack_numbers(packed)
    sums = np.cumsum(deltas)
    return (
        sums - np.repeat(sums[bounds[:-1]] - deltas[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


def _bounds_or_default(values: np.ndarray, bounds: np.ndarray | None) -> np.ndarray:
    return np.array([0, len(values)]) if bounds is None else bounds


def _unpack_numbers(packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _from_binary_array(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1).astype(np.uint8)
    for i in range(1, widths.max(initial=0)):
        pending = slice(None) if i < widths.min() else np.flatnonzero(widths > i)
        values[pending] = values[pending] << 7 | data[ends[pending] - i] & 127
    return values, np.searchsorted(ends, offsets)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
