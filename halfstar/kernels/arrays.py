"""Helpers for converting between Arrow and NumPy, and for grouping arrays."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column without nulls to a 1-D NumPy array."""
    return table[name].to_numpy(zero_copy_only=False)


def to_matrix(table: pa.Table | pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    lists = table[name]
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each range of rows delimited by ``bounds`` as one binary value.

    Spark copies binary values in bulk, unlike lists.
    """
    offsets = pa.array(np.asarray(bounds) * values[:1].nbytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).ravel().view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Decode a binary column into one concatenated array of ``dtype``, skipping nulls."""
    blobs = blobs.drop_null().cast(pa.large_binary())
    if not len(blobs):
        return np.empty(0, dtype)
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)


def compress(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Serialize named 1-D arrays as a zstd-compressed Arrow IPC stream.

    Signed integers are downcast to the smallest signed type that fits.
    """
    batch = pa.record_batch(
        {name: to_list_array(_downcast_integers(v)[None]) for name, v in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(packed: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of :func:`compress`. Integers keep their downcast types."""
    batch = pa.ipc.open_stream(packed).read_next_batch()
    return {
        n: batch[n].flatten().to_numpy(zero_copy_only=False) for n in batch.column_names
    }


def compress_planes(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Split each array into byte planes (a lossless byte shuffle), then :func:`compress` them.

    This compresses even distinct values, because their high-order bytes tend to repeat.
    """
    planes = {}
    for name, values in arrays.items():
        values = np.ascontiguousarray(_downcast_integers(values))
        for k, plane in enumerate(values.view(np.uint8).reshape(-1, values.itemsize).T):
            planes[f"{name} {values.dtype} {k}"] = plane
    return compress(planes)


def decompress_planes(packed: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of :func:`compress_planes`. Integers keep their downcast types."""
    planes = defaultdict(list)
    for label, plane in decompress(packed).items():
        name, dtype, _ = label.split()
        planes[name, dtype].append(plane)
    return {
        name: np.stack(parts, 1).ravel().view(dtype)
        for (name, dtype), parts in planes.items()
    }


def group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(block_id, rows)`` for each run of rows with the same ``block`` within a batch."""
    for batch in filter(len, batches):
        block_ids = column(batch, "block")
        bounds = run_bounds(block_ids).tolist()
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield int(block_ids[start]), batch[start:end]


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of ``(label, indices)``, one for each distinct integer label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]), strict=False)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_run_start = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.append(np.flatnonzero(is_run_start), len(values))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def first_in_batch(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by ``key``, keeping the first occurrence."""
    for batch in batches:
        yield batch.take(np.unique(column(batch, key), return_index=True)[1])


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i":
        return values
    return values.astype(
        np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    )
