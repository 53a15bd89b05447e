"""Kernels for a block Lanczos iteration over matrix chunks, column shards and item partitions.

See :mod:`halfstar.operators.spectrum` for the partitioning. Serialized vectors consist of sorted
ids and an array with one row for each column of the Lanczos block.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.kernels.arrays import (
    to_list_array,
    column,
    compress_planes,
    decompress_planes,
    to_matrix,
    run_bounds,
)

Batches = Iterator[pa.RecordBatch]

CHUNKS = pa.schema(
    dict(
        block=pa.int32(),
        cells=pa.binary(),
        n_whole_users=pa.int64(),
        squares=pa.float64(),
    )
)
ITEM_SQUARES = pa.schema(
    dict(item_id=pa.int64(), team=pa.int64(), squares=pa.float64())
)
BASIS = pa.schema(
    dict(block=pa.int32(), number=pa.int32(), basis=pa.binary(), routes=pa.binary())
)
MESSAGES = pa.schema(
    dict(block=pa.int32(), sender=pa.int32(), items=pa.binary(), users=pa.binary())
)


class ProcessGrid(NamedTuple):
    """A grid of ``n_teams`` user groups, each split into ``n_seats`` column shards."""

    n_teams: int
    n_seats: int


def lay_out(batches: Batches) -> Batches:
    """Serialize the cells of one chunk, sorted by item id."""
    if not (nonempty_batches := list(filter(len, batches))):
        return
    cells = pa.Table.from_batches(nonempty_batches)
    users, first_idx, user_idx = np.unique(column(cells, "user_id"), True, True)
    split_user_idx = np.flatnonzero(column(cells, "is_spread")[first_idx])
    order = np.argsort(column(cells, "item_id"))
    items = column(cells, "item_id")[order]
    values = column(cells, "value")[order]
    bounds = run_bounds(items)
    fields = dict(
        id_gaps=np.diff(items[bounds[:-1]], prepend=0), lengths=np.diff(bounds)
    )
    fields |= dict(user_at=user_idx[order], values=values)
    fields |= dict(spread_at=split_user_idx, spread_ids=users[split_user_idx])
    totals = dict(
        n_whole_users=len(users) - len(split_user_idx), squares=np.square(values).sum()
    )
    yield _single_row_batch(
        CHUNKS, block=cells["block"][0].as_py(), cells=compress_planes(fields), **totals
    )


def item_squares(batches: Batches, seating: ProcessGrid) -> Batches:
    """Yield each chunk's sum of squares per item, hash-partitioning items over a group's shards."""
    for row in _rows(batches):
        chunk, (group, shard) = _Chunk(row["cells"]), divmod(
            row["block"], seating.n_seats
        )
        hashes = chunk.ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            32
        )
        idx = np.flatnonzero(hashes % seating.n_seats == shard)
        squares = chunk.by_item(np.square(chunk.values))
        yield pa.record_batch(
            [chunk.ids[idx], np.full(len(idx), group), squares[idx]], ITEM_SQUARES
        )


def first_block(batches: Batches, width: int) -> Batches:
    """Build an item partition's random initial block and its item-to-group routing table."""
    if not (nonempty_batches := list(filter(len, batches))):
        return
    requests = pa.Table.from_batches(nonempty_batches).sort_by(
        [("team", "ascending"), ("item_id", "ascending")]
    )
    ids, first_idx, item_idx = np.unique(column(requests, "item_id"), True, True)
    norms = np.sqrt(np.bincount(item_idx, column(requests, "squares")))
    initial = (to_matrix(requests, "draws", width)[first_idx].T * norms).astype(
        np.float32
    )
    routes = compress_planes(
        dict(teams=column(requests, "team"), gaps=np.diff(item_idx, prepend=0))
    )
    owner = requests["block"][0].as_py()
    yield _single_row_batch(
        BASIS, block=owner, number=0, basis=_pack_vectors(ids, initial), routes=routes
    )


def send(batches: Batches, seating: ProcessGrid) -> Batches:
    """Send each shard its columns of the items its group needs, one message per item partition."""
    for row in _rows(batches):
        (ids, values), routes = _unpack_vectors(row["basis"]), decompress_planes(
            row["routes"]
        )
        splits = np.searchsorted(routes["teams"], np.arange(1, seating.n_teams))
        for group, idx in enumerate(
            np.split(np.cumsum(routes["gaps"], dtype=np.int64), splits)
        ):
            column_slices = np.array_split(values[:, idx], seating.n_seats)
            for shard_id, vectors in enumerate(
                column_slices, start=group * seating.n_seats
            ):
                yield _single_row_batch(
                    MESSAGES,
                    block=shard_id,
                    sender=row["block"],
                    items=_pack_vectors(ids[idx], vectors),
                )


def sum_spread_users(
    batches: Batches, n_messages: int, seating: ProcessGrid
) -> Batches:
    """Compute partial sums for users split across chunks.

    Each shard sends its sums in one message to the corresponding shard of every group.
    """
    shards = defaultdict(lambda: _ColumnShard(n_messages))
    partials_by_shard = defaultdict(list)
    for row in _rows(batches):
        shard, partials = shards[row["block"]], partials_by_shard[row["block"]]
        for chunk, idx in shard.receive(row):
            if len(chunk.spread_ids):
                sums = [
                    chunk.by_user(vector[idx])[chunk.spread_at]
                    for vector in shard.vectors
                ]
                partials[:] = [
                    _sum_by_id(
                        [*partials, (chunk.spread_ids, np.array(sums))], len(sums)
                    )
                ]
    for shard_id, shard in shards.items():
        sums = _pack_vectors(
            *_sum_by_id(partials_by_shard[shard_id], len(shard.vectors))
        )
        for group in range(seating.n_teams):
            peer = group * seating.n_seats + shard_id % seating.n_seats
            yield _single_row_batch(MESSAGES, block=peer, sender=shard_id, users=sums)


def multiply(batches: Batches, n_messages: int, sum_type: type) -> Batches:
    """Multiply by each chunk and its transpose, then send item sums to their owning partitions."""
    shards = defaultdict(lambda: _ColumnShard(n_messages))
    for row in _rows(batches):
        shard = shards[row["block"]]
        for chunk, idx in shard.receive(row):
            split_user_sums = shard.spread_sums[
                :, np.searchsorted(shard.spread_ids, chunk.spread_ids)
            ]
            for vector, global_sums, total in zip(
                shard.vectors, split_user_sums, shard.totals, strict=True
            ):
                user_sums = chunk.by_user(vector[idx])
                user_sums[chunk.spread_at] = global_sums
                total[idx] += chunk.by_item(chunk.values * user_sums[chunk.user_at])
    for shard_id, shard in shards.items():
        for owner, idx in shard.places.items():
            sums = _pack_vectors(shard.ids[idx], shard.totals[:, idx].astype(sum_type))
            yield _single_row_batch(MESSAGES, block=owner, sender=shard_id, items=sums)


def products(batches: Batches, width: int) -> Batches:
    """Yield per-partition dot products of all columns with the latest block and its image."""
    for _, _, columns in _assemble_basis_and_image(batches):
        yield pa.record_batch(
            {"part": to_list_array((columns @ columns[-2 * width :].T).ravel()[None])}
        )


def next_block(batches: Batches, factor: np.ndarray) -> Batches:
    """Compute each item partition's next block by multiplying its basis and image by ``factor``."""
    for latest, ids, columns in _assemble_basis_and_image(batches):
        basis = _pack_vectors(ids, (factor.T @ columns).astype(np.float32))
        yield _single_row_batch(
            BASIS, **latest | dict(number=latest["number"] + 1, basis=basis)
        )


class _Chunk:
    """A deserialized matrix chunk. Only users in ``spread_ids`` can have cells outside it."""

    def __init__(self, packed: bytes) -> None:
        fields = decompress_planes(packed)
        self.ids = np.cumsum(fields["id_gaps"], dtype=np.int64)
        self.values = fields["values"]
        self.user_at, self.spread_at, self.spread_ids, lengths = (
            fields[name].astype(np.int64)
            for name in ("user_at", "spread_at", "spread_ids", "lengths")
        )
        self._starts = np.cumsum(lengths) - lengths
        self._item_at = np.repeat(np.arange(len(lengths)), lengths)

    def by_user(self, item_vector: np.ndarray) -> np.ndarray:
        """Multiply the chunk by a vector with one value per item."""
        return np.bincount(self.user_at, self.values * item_vector[self._item_at])

    def by_item(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum per-cell values by item."""
        return np.add.reduceat(cell_values, self._starts)


class _ColumnShard:
    """A column slice of a user group's item vectors and output sums."""

    def __init__(self, n_messages: int) -> None:
        self._n_awaited = n_messages
        self._messages: list[dict] = []
        self._waiting: list[bytes] = []

    def receive(self, row: dict) -> Iterator[tuple[_Chunk, np.ndarray]]:
        """Buffer chunks until all messages have arrived, then yield each with its item indices."""
        if row["cells"]:
            self._waiting.append(row["cells"])
        else:
            self._messages.append(row)
            self._n_awaited -= 1
            if not self._n_awaited:
                self._open_messages()
        while self._waiting and not self._n_awaited:
            chunk = _Chunk(self._waiting.pop())
            yield chunk, np.searchsorted(self.ids, chunk.ids)

    def _open_messages(self) -> None:
        rows = sorted(self._messages, key=lambda row: row["sender"])
        by_owner = {
            row["sender"]: _unpack_vectors(row.pop("items"))
            for row in rows
            if row["items"]
        }
        self.ids = np.sort(np.concatenate([ids for ids, _ in by_owner.values()]))
        self.places = {
            owner: np.searchsorted(self.ids, ids)
            for owner, (ids, _) in by_owner.items()
        }
        width = max(len(values) for _, values in by_owner.values())
        self.vectors = np.empty((width, len(self.ids)), np.float32)
        for owner, idx in self.places.items():
            self.vectors[:, idx] = by_owner.pop(owner)[1]
        self.totals = np.zeros(self.vectors.shape)
        partials = [_unpack_vectors(row["users"]) for row in rows if row["users"]]
        self.spread_ids, self.spread_sums = _sum_by_id(partials, width)


def _assemble_basis_and_image(
    batches: Batches,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each item partition's latest basis row, item ids, and all basis and image columns."""
    blocks = defaultdict(dict)
    responses = defaultdict(list)
    for row in _rows(batches):
        if row["basis"]:
            blocks[row["block"]][row["number"]] = row
        else:
            responses[row["block"]].append(
                (row["sender"], *_unpack_vectors(row["items"]))
            )
    for owner, rows in blocks.items():
        latest = rows[len(rows) - 1]
        ids, values = _unpack_vectors(latest["basis"])
        width = len(values)
        columns = np.zeros((len(rows) + 1, width, len(ids)))
        for step, row in rows.items():
            columns[step] = _unpack_vectors(row["basis"])[1]
        # Every shard responds, so responses sorted by sender cover all columns once per group.
        offset = 0
        for _, item_ids, sums in sorted(responses.pop(owner)):
            columns[-1][
                offset : offset + len(sums), np.searchsorted(ids, item_ids)
            ] += sums
            offset = (offset + len(sums)) % width
        yield latest, ids, columns.reshape(-1, len(ids))


def _sum_by_id(
    partials: list[tuple[np.ndarray, ...]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(
        np.concatenate(
            [np.empty(0, np.int64), *[partial_ids for partial_ids, _ in partials]]
        )
    )
    totals = np.zeros((width, len(ids)))
    for partial_ids, sums in partials:
        totals[:, np.searchsorted(ids, partial_ids)] += sums
    return ids, totals


def _pack_vectors(ids: np.ndarray, values: np.ndarray) -> bytes:
    fields = dict(id_gaps=np.diff(ids, prepend=0), width=np.array([len(values)]))
    return compress_planes(fields | dict(values=values.ravel()))


def _unpack_vectors(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    fields = decompress_planes(packed)
    ids = np.cumsum(fields["id_gaps"], dtype=np.int64)
    return ids, fields["values"].reshape(int(fields["width"][0]), len(ids))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _single_row_batch(schema: pa.Schema, **values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], schema)
