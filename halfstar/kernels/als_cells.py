"""Partition ratings into user and item blocks, shuffling only a few bytes per rating.

Rating matrix cells are shuffled as compressed payloads. A block decompresses one bounded chunk
of rows at a time and builds its layout for :mod:`halfstar.kernels.als_blocks`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.kernels.als_blocks import MESSAGES, Senders, pad_to_schema, build_layout
from halfstar.kernels.arrays import (
    to_list_array,
    column,
    compress_planes,
    decompress_planes,
    groups,
    run_bounds,
)

Cells = dict[str, np.ndarray]

# Each row holds either compressed cells or a chunk layout. Item layouts also list non-hot item ids.
SHUFFLE_SCHEMA = pa.schema(
    {
        **dict(block=pa.int32(), entity=pa.string(), cells=pa.binary()),
        **dict(layout=MESSAGES.field("layout").type, item_ids=pa.list_(pa.int64())),
    }
)

_PARTNER_FIELDS = dict(
    ids="partners", block="partner_blocks", hot="partner_hot", lone="partner_lone"
)
_TRANSPOSED_FIELDS = _PARTNER_FIELDS | {
    partner: field for field, partner in _PARTNER_FIELDS.items()
}


def pack(
    batches: Iterator[pa.RecordBatch], chunk_cells: int
) -> Iterator[pa.RecordBatch]:
    """Compress ratings and route them to user blocks, or to item blocks if only the user is hot."""
    arrays = (
        {name: column(batch, name) for name in batch.column_names} for batch in batches
    )
    for ratings in _coalesce_parts(arrays, chunk_cells):
        n = len(ratings["ids"])
        flags = dict.fromkeys(["lone", "partner_lone"], np.zeros(n, bool))
        cells = _merge_duplicate_cells(
            ratings | flags | dict(counts=np.ones(n, np.int8), spreads=np.zeros(n))
        )
        to_user_block = cells["partner_hot"] | ~cells["hot"]
        yield _pack_by_block(_take_cells(cells, to_user_block), "user")
        yield _pack_by_block(_transpose_cells(cells, ~to_user_block), "item")


def lay_out_side(
    batches: Iterator[pa.RecordBatch],
    entity: str,
    chunk_cells: int,
    marks_lone_users: bool,
) -> Iterator[pa.RecordBatch]:
    """Build user or item layouts from payloads. User blocks also forward cells to item blocks."""
    payloads_by_block = defaultdict(list)
    for batch in batches:
        matches_entity = pc.equal(batch["entity"], entity)
        yield batch.filter(pc.invert(matches_entity)).cast(SHUFFLE_SCHEMA)
        for row in batch.select(["block", "cells"]).filter(matches_entity).to_pylist():
            payloads_by_block[row["block"]].append(row["cells"])

    for payloads in payloads_by_block.values():
        chunks, senders = _split_into_chunks(payloads, chunk_cells)
        for chunk_id, chunk_payloads in chunks.items():
            cells = _merge_duplicate_cells(
                _concat_cells(list(_drain_packs(chunk_payloads)))
            )
            bounds = run_bounds(cells["ids"])
            columns = {"entity": [entity]}
            if entity == "item":
                non_hot_starts = bounds[:-1][~cells["hot"][bounds[:-1]]]
                columns["item_ids"] = to_list_array(cells["ids"][non_hot_starts][None])
            else:
                is_singleton = np.repeat(np.diff(bounds) == 1, np.diff(bounds))
                cells["lone"] = is_singleton & ~cells["hot"] & marks_lone_users
                yield _pack_by_block(
                    _transpose_cells(cells, cells["hot"] == cells["partner_hot"]),
                    "item",
                )
            (layout,) = build_layout(pa.table(cells), chunk_id, senders).to_batches()
            columns |= dict(block=layout["block"], layout=layout["layout"])
            yield pad_to_schema(pa.record_batch(columns), SHUFFLE_SCHEMA)


def _split_into_chunks(
    payloads: list[bytes], chunk_cells: int
) -> tuple[dict[int, list[bytes]], Senders]:
    """Range-partition a block's cells into chunks by id, emptying ``payloads`` in the process."""
    stride = chunk_cells // 1024 + 1
    sampled_ids = [
        np.sort(cells["ids"])[stride // 2 :: stride].copy()
        for cells in _coalesce_parts(map(_unpack_cells, payloads), chunk_cells)
    ]
    split_points = np.sort(np.concatenate(sampled_ids))[:: chunk_cells // stride][1:]
    chunks, senders = defaultdict(list), Senders()
    for cells in _coalesce_parts(_drain_packs(payloads), chunk_cells):
        senders.add(cells)
        for chunk_id, idx in groups(
            np.searchsorted(split_points, cells["ids"], side="right")
        ):
            chunks[chunk_id].append(_pack_cells(_take_cells(cells, idx)))
    return chunks, senders


def _merge_duplicate_cells(cells: Cells) -> Cells:
    """Aggregate cells with the same user-item pair and trial, and return them sorted by id."""
    row_idx, partner_idx = (
        np.unique(cells[field], False, True)[1] for field in ("ids", "partners")
    )
    trials = cells["held_out_in"].astype(np.int64) + 1
    keys = (row_idx * len(row_idx) + partner_idx) * (trials.max() + 1) + trials
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    starts, lengths = bounds[:-1], np.diff(bounds)

    counts = cells["counts"][order].astype(np.int64)
    means = cells["means"][order].astype(float)
    n = np.add.reduceat(counts, starts)
    mean = np.add.reduceat(counts * means, starts) / n
    squared_devs = cells["spreads"][order] + counts * np.square(
        means - np.repeat(mean, lengths)
    )
    stats = dict(means=mean, spreads=np.add.reduceat(squared_devs, starts))
    stats = {name: values.astype(np.float32) for name, values in stats.items()}
    return _take_cells(cells, order[starts]) | stats | {"counts": n}


def _transpose_cells(cells: Cells, mask: np.ndarray) -> Cells:
    """Swap the row and partner fields of the selected cells, sorted by the new row id."""
    idx = np.flatnonzero(mask)
    idx = idx[np.argsort(cells["partners"][idx])]
    return {
        _TRANSPOSED_FIELDS.get(name, name): values[idx]
        for name, values in cells.items()
    }


def _pack_by_block(cells: Cells, entity: str) -> pa.RecordBatch:
    rows = [
        dict(block=block, entity=entity, cells=_pack_cells(_take_cells(cells, idx)))
        for block, idx in groups(cells["block"])
    ]
    return pa.RecordBatch.from_pylist(rows, SHUFFLE_SCHEMA)


def _coalesce_parts(parts: Iterable[Cells], min_cells: int) -> Iterator[Cells]:
    """Concatenate consecutive parts until they reach ``min_cells``. The last may be smaller."""
    buffer, n_buffered = [], 0
    for cells in parts:
        buffer.append(cells)
        n_buffered += len(cells["ids"])
        if n_buffered >= min_cells:
            combined = _concat_cells(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield _concat_cells(buffer)


def _drain_packs(payloads: list[bytes]) -> Iterator[Cells]:
    while payloads:
        yield _unpack_cells(payloads.pop())


def _concat_cells(parts: list[Cells]) -> Cells:
    return {name: np.concatenate([cells[name] for cells in parts]) for name in parts[0]}


def _take_cells(cells: Cells, idx: np.ndarray) -> Cells:
    return {name: values[idx] for name, values in cells.items()}


def _pack_cells(cells: Cells) -> bytes:
    return compress_planes(cells | {"ids": np.diff(cells["ids"], prepend=0)})


def _unpack_cells(packed: bytes) -> Cells:
    cells = decompress_planes(packed)
    ids = np.cumsum(cells["ids"], dtype=np.int64)
    partners = cells["partners"].astype(np.int64)
    return cells | dict(ids=ids, partners=partners)
