"""Per-block kernels for the h-index iteration that computes user and item core numbers.

See :class:`halfstar.operators.cores.NestedCores` for the block partitioning. A block's layout fixes
the order in which it sends and receives core estimates, so ids are only sent for hot rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from halfstar.kernels.arrays import (
    to_binary_array,
    group_by_block,
    column,
    compress,
    decompress,
    positions_within_runs,
    run_bounds,
)

# TALLIES counts a hot row's partners per core estimate. TOTAL stores the step in its sender field.
LAYOUT, NUMBERS, HOT_NUMBERS, TALLIES, TOTAL = range(5)

MESSAGES = pa.schema(
    dict(
        block=pa.int32(),
        kind=pa.int32(),
        sender=pa.int32(),
        data=pa.binary(),
        total=pa.int64(),
    )
)
RESULTS = pa.schema(dict.fromkeys(["id", "n_partners", "core_number"], pa.int64()))

# Upper bound on the core number of a row whose estimate has not been received yet.
_UNKNOWN = 2**31 - 1


def lay_out(pairs: pa.Table) -> pa.Table:
    """Build a block's layout message from its distinct pairs. Every step reuses the layout."""
    ids, first_idx, row_idx, degrees = np.unique(column(pairs, "id"), True, True, True)
    is_hot = column(pairs, "hot")[first_idx]
    partners, first_idx, partner_idx = np.unique(column(pairs, "partner"), True, True)
    partner_hot, owners = (
        column(pairs, name)[first_idx] for name in ("partner_hot", "partner_block")
    )

    routes = np.sort(
        (owners[partner_idx].astype(np.int64) << 32 | row_idx)[
            ~partner_hot[partner_idx]
        ]
    )
    receivers, send_idx = np.divmod(routes[run_bounds(routes)[:-1]], 1 << 32)
    bounds = run_bounds(receivers)

    receive_order = np.lexsort((owners, partner_hot))
    edge_keys = np.sort(row_idx << 32 | np.argsort(receive_order)[partner_idx])
    hot_partner_idx = receive_order[partner_hot[receive_order]]
    layout = {
        **dict(id_gaps=np.diff(ids, prepend=0), hot=is_hot, lengths=degrees),
        **dict(partner_at=edge_keys & 0xFFFFFFFF, n_partners=np.array([len(partners)])),
        **dict(
            hot_partners=partners[hot_partner_idx], hot_homes=owners[hot_partner_idx]
        ),
        **dict(receivers=receivers[bounds[:-1]], sent_bounds=bounds),
        **dict(sent_gaps=np.diff(send_idx, prepend=0)),
    }
    return pa.Table.from_batches(
        [_messages([pairs["block"][0]], LAYOUT, 0, [compress(layout)])]
    )


def run_step(
    batches: Iterator[pa.RecordBatch], step: int, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Update and send each block's core estimates, emitting their total alongside earlier totals."""
    for inbox in _group_messages_by_block(batches):
        yield from (batch.filter(column(batch, "kind") == TOTAL) for batch in inbox)
        yield from _Block(inbox).send(step, n_blocks)


def list_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows each block owns, with the core numbers computed from its messages."""
    for inbox in _group_messages_by_block(batches):
        for columns in _Block(inbox).results:
            yield pa.record_batch(list(columns), RESULTS.names).cast(RESULTS)


def _group_messages_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterable[list[pa.RecordBatch]]:
    inboxes = defaultdict(list)
    for block_id, batch in group_by_block(batches):
        inboxes[block_id].append(batch)
    return inboxes.values()


class _Block:
    """Block state built from its messages. ``results`` holds ids, degrees and core estimates."""

    def __init__(self, batches: Sequence[pa.RecordBatch]) -> None:
        self._inbox, self.results = defaultdict(list), []
        for message in (row for batch in batches for row in batch.to_pylist()):
            self._number = message["block"]
            self._inbox[message["kind"]].append((message["sender"], message["data"]))
        self._hot = np.empty((0, 2), np.int64)
        if self._inbox[TALLIES]:
            self._lower_hot_rows()
        if self._inbox[LAYOUT]:
            self._layout = decompress(self._inbox[LAYOUT][0][1])
            self._own = self._lower_ordinary_rows()

    def send(self, step: int, n_blocks: int) -> Iterator[pa.RecordBatch]:
        """Send core estimates to non-hot partners' blocks and histograms to hot partners' blocks."""
        total = sum(int(estimates.sum()) for *_, estimates in self.results)
        yield _messages([self._number], TOTAL, step, [b""], total)
        if len(self._hot):
            payloads = [self._hot.tobytes()] * n_blocks
            yield _messages(range(n_blocks), HOT_NUMBERS, self._number, payloads)
        if not self._inbox[LAYOUT]:
            return
        layout = self._layout
        outgoing = self._own[np.cumsum(layout["sent_gaps"], dtype=np.int64)].astype(
            np.int32
        )
        data = to_binary_array(outgoing, layout["sent_bounds"].astype(np.int64))
        yield _messages(layout["receivers"], NUMBERS, self._number, data)

        hot_idx = layout["partner_at"].astype(np.int64) - self._n_ordinary_partners
        estimates = np.repeat(self._own, layout["lengths"])[hot_idx >= 0]
        keys, counts = np.unique(
            hot_idx[hot_idx >= 0] << 32 | estimates, return_counts=True
        )
        idx, estimates = np.divmod(keys, 1 << 32)
        bounds = run_bounds(layout["hot_homes"][idx])
        data = to_binary_array(
            np.column_stack([layout["hot_partners"][idx], estimates, counts]), bounds
        )
        yield _messages(
            layout["hot_homes"][idx[bounds[:-1]]], TALLIES, self._number, data
        )

    @property
    def _n_ordinary_partners(self) -> int:
        return int(self._layout["n_partners"][0]) - len(self._layout["hot_partners"])

    def _received(self, kind: int, dtype: type) -> np.ndarray:
        return np.frombuffer(
            b"".join(data for _, data in sorted(self._inbox[kind])), dtype
        )

    def _lower_hot_rows(self) -> None:
        histogram = self._received(TALLIES, np.int64).reshape(-1, 3)
        ids, estimates, counts = histogram[
            np.lexsort((-histogram[:, 1], histogram[:, 0]))
        ].T
        bounds = run_bounds(ids)
        cum_counts = np.append(0, np.cumsum(counts))
        n_at_least = cum_counts[1:] - np.repeat(
            cum_counts[bounds[:-1]], np.diff(bounds)
        )
        h_indexes = np.maximum.reduceat(np.minimum(estimates, n_at_least), bounds[:-1])
        self._hot = np.column_stack([ids[bounds[:-1]], h_indexes])
        self.results.append((ids[bounds[:-1]], np.diff(cum_counts[bounds]), h_indexes))

    def _lower_ordinary_rows(self) -> np.ndarray:
        layout = self._layout
        ordinary_estimates = self._received(NUMBERS, np.int32)
        if not len(ordinary_estimates):
            ordinary_estimates = np.full(self._n_ordinary_partners, _UNKNOWN)
        hot_estimates = _look_up(
            layout["hot_partners"], self._received(HOT_NUMBERS, np.int64)
        )
        desc_keys = (_UNKNOWN - np.append(ordinary_estimates, hot_estimates)).astype(
            np.int32
        )

        degrees = layout["lengths"].astype(np.int64)
        keys = (
            np.repeat(np.arange(len(degrees)) << 32, degrees)
            | desc_keys[layout["partner_at"]]
        )
        keys.sort()
        capped = np.minimum(
            _UNKNOWN - (keys & 0xFFFFFFFF), positions_within_runs(degrees) + 1
        )
        h_indexes = np.maximum.reduceat(capped, np.cumsum(degrees) - degrees)

        ids = np.cumsum(layout["id_gaps"], dtype=np.int64)
        is_hot = layout["hot"]
        h_indexes[is_hot] = _look_up(ids[is_hot], self._hot)
        self.results.append((ids[~is_hot], degrees[~is_hot], h_indexes[~is_hot]))
        return h_indexes


def _look_up(ids: np.ndarray, id_estimate_pairs: np.ndarray) -> np.ndarray:
    estimate_by_id = dict(id_estimate_pairs.reshape(-1, 2).tolist())
    return np.array(
        [estimate_by_id.get(key, _UNKNOWN) for key in ids.tolist()], np.int64
    )


def _messages(
    blocks: Sequence[int], kind: int, sender: int, data: Sequence[bytes], total: int = 0
) -> pa.RecordBatch:
    kinds, senders, totals = (
        np.full(len(blocks), value) for value in (kind, sender, total)
    )
    columns = [pa.array(blocks), kinds, senders, pa.array(data), totals]
    return pa.record_batch(columns, MESSAGES.names).cast(MESSAGES)
