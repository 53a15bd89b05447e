"""Kernels for one alternating least squares (ALS) step on a block of users or items.

See :mod:`halfstar.operators.als` for how blocks are partitioned and how Spark shuffles their
messages. A message is a row with a destination ``block`` and one other non-null column.

A block is split into chunks by id range and decompresses one at a time. Vectors are sent without
ids, because layouts precompute their positions in (block, id) order. They are addressed to a
group of blocks, and each vector has a bitmask of the slots (``seats``) in the group that need it.
"""

import itertools
from collections import defaultdict
from collections.abc import Collection, Generator, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.kernels.arrays import (
    to_list_array,
    group_by_block,
    column,
    compress_planes,
    decompress_planes,
    groups,
    run_bounds,
)
from halfstar.kernels.least_squares import (
    Ridge,
    SparseRows,
    moments,
    score_moments,
    solve,
    solve_moments,
    squared_errors,
)

# The slot bitmask of a block group must fit in one byte.
MAX_SLOTS = 8

ERROR_SUMS = ("penalty", "train_squares", "n_train", "held_out_squares", "n_held_out")

# Message kinds for the partial normal equations of hot rows, keyed by the held-out flag.
_MOMENT_KINDS = {False: "moments", True: "held_out_moments"}


def _struct_of_lists(**types: str) -> pa.StructType:
    return pa.struct(
        {name: pa.list_(pa.type_for_alias(alias)) for name, alias in types.items()}
    )


_LAYOUT = pa.struct(
    dict(part=pa.int32(), n_received=pa.int64(), n_local=pa.int64(), packed=pa.binary())
)
_VECTORS = pa.struct(dict(sender=pa.int32(), part=pa.int32(), packed=pa.binary()))
_SOLVED = pa.struct(
    dict(
        entity=pa.string(), id=pa.int64(), n=pa.int64(), factors=pa.list_(pa.float32())
    )
)

# Use few, large messages: Spark takes quadratic time to pass a long run of null lists to Python.
MESSAGES = pa.schema(
    {
        "block": pa.int32(),
        "layout": _LAYOUT,
        "state": _struct_of_lists(ids="int64", hot="bool", factors="float32"),
        "vectors": _VECTORS,
        "kept": _VECTORS,
        "hot_vectors": _struct_of_lists(ids="int64", factors="float32"),
        "moments": _struct_of_lists(ids="int64", sums="float64"),
        "held_out_moments": _struct_of_lists(ids="int64", sums="float64"),
        "solved": pa.struct({"rows": pa.list_(_SOLVED)}),
        "errors": pa.struct(
            dict.fromkeys(["iteration", "candidate", *ERROR_SUMS], pa.float64())
        ),
        "gram": _struct_of_lists(sums="float64"),
    }
)


class HalfIteration(NamedTuple):
    """Configuration for half of an ALS iteration, which solves all users or all items.

    If ``pauses`` is set, each vector is emitted once as its block's ``state`` instead of being sent.
    ``lone_ridges`` holds the previous step's ridges, used by items to re-solve singleton users.
    """

    entity: str
    ridges: Sequence[Ridge]
    blocks_per_trial: int
    iteration: int = 0
    measured: bool = False
    keeps_vectors: bool = False
    pauses: bool = False
    is_last: bool = False
    lone_ridges: Sequence[Ridge] = ()
    n_seats: int = 1

    @property
    def width(self) -> int:
        return self.ridges[-1].columns.stop

    @property
    def is_implicit(self) -> bool:
        return self.ridges[0].shared_gram is not None

    @property
    def sends(self) -> bool:
        return not (self.pauses or self.is_last)


class Senders:
    """Ordered index of the partner vectors a block receives, excluding hot and singleton ones."""

    def __init__(self) -> None:
        self._ids: dict[int, np.ndarray] = {}

    @property
    def n_vectors(self) -> int:
        return sum(map(len, self._ids.values()))

    def add(self, cells: Mapping[str, np.ndarray]) -> None:
        """Register the partner ids found in a batch of the block's cells."""
        is_sent = ~(cells["partner_hot"] | cells["partner_lone"])
        partners = cells["partners"][is_sent]
        for block, idx in groups(cells["partner_blocks"][is_sent]):
            ids = np.sort(np.append(self._ids.get(block, partners[:0]), partners[idx]))
            self._ids[block] = ids[run_bounds(ids)[:-1]]

    def places(self, partners: np.ndarray, partner_blocks: np.ndarray) -> np.ndarray:
        """Return the position of each partner's vector among all received vectors."""
        sender_blocks = sorted(self._ids)
        offsets = np.cumsum([0, *[len(self._ids[block]) for block in sender_blocks]])
        positions = offsets[np.searchsorted(sender_blocks, partner_blocks)]
        for block, idx in groups(partner_blocks):
            positions[idx] += np.searchsorted(self._ids[block], partners[idx])
        return positions


def build_message_schema(kinds: Collection[str]) -> pa.Schema:
    """Build a schema for only the given message kinds, since extra columns slow every task."""
    return pa.schema([field for field in MESSAGES if field.name in {"block", *kinds}])


def pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Align a batch with ``schema``, filling missing columns with nulls."""
    existing = dict(zip(batch.column_names, batch.columns, strict=True))
    columns = [
        existing.get(field.name, pa.nulls(len(batch), field.type)) for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def build_layout(
    cells: pa.Table, chunk_id: int = 0, senders: Senders | None = None
) -> pa.Table:
    """Build a chunk's layout message, which is reused across all trials and iterations.

    If a block has several chunks, they are numbered in id order and share the block-wide
    ``senders``. Singleton partners, followed by hot partners, get negative positions that index
    from the end of the block's vectors.
    """
    fields = dict.fromkeys(["lone", "partner_lone"], np.zeros(len(cells), bool))
    order = np.argsort(column(cells, "ids"), kind="stable")
    fields |= {name: column(cells, name)[order] for name in cells.column_names}
    if senders is None:
        senders = Senders()
        senders.add(fields)
    bounds = run_bounds(fields["ids"])
    starts, lengths = bounds[:-1], np.diff(bounds)

    partners, partner_idx = np.unique(fields["partners"], return_inverse=True)
    cell_idx = np.empty(len(partners), np.int64)
    cell_idx[partner_idx] = np.arange(len(cells))
    blocks, hot, singleton = (
        fields[f"partner_{name}"][cell_idx] for name in ("blocks", "hot", "lone")
    )
    positions = np.full(len(partners), -hot.sum() - 1)
    positions[hot] = np.arange(-hot.sum(), 0)
    positions[~hot & ~singleton] = senders.places(
        partners[~hot & ~singleton], blocks[~hot & ~singleton]
    )

    routes = fields["partner_blocks"].astype(np.int64) << 32
    routes |= np.repeat(np.arange(len(starts)), lengths)
    routes = np.sort(routes[~(fields["partner_hot"] | fields["lone"])])
    receivers, sent_idx = np.divmod(routes[run_bounds(routes)[:-1]], 1 << 32)
    sent_bounds = run_bounds(receivers)
    layout = {
        **dict(
            id_gaps=np.diff(fields["ids"][starts], prepend=0), hot=fields["hot"][starts]
        ),
        **dict(lengths=lengths, partner_at=positions[partner_idx]),
        **{
            name: fields[name] for name in ("held_out_in", "counts", "means", "spreads")
        },
        **dict(hot_partners=partners[hot], hot_homes=blocks[hot]),
        **dict(receivers=receivers[sent_bounds[:-1]], sent_bounds=sent_bounds),
        **dict(sent_gaps=np.diff(sent_idx, prepend=0)),
    }
    message = (
        [chunk_id],
        [senders.n_vectors],
        [(hot | singleton).sum()],
        [compress_planes(layout)],
    )
    return pa.Table.from_batches(
        [_messages([int(fields["block"][0])], "layout", *message)]
    )


def announce(
    batches: Iterator[pa.RecordBatch], step: HalfIteration
) -> Iterator[pa.RecordBatch]:
    """Publish the vectors in each block's saved state as if they had just been solved."""
    for block in (yield from _route_messages(batches, step)):
        yield from block.announce()


def run_step(
    batches: Iterator[pa.RecordBatch], step: HalfIteration
) -> Iterator[pa.RecordBatch]:
    """Solve each block's vectors from its messages and emit the messages for the next step."""
    for block in (yield from _route_messages(batches, step)):
        yield from block.solve()


def _route_messages(
    batches: Iterator[pa.RecordBatch], step: HalfIteration
) -> Generator[pa.RecordBatch, None, Collection["_Block"]]:
    """Forward messages for later steps, deliver the rest to their blocks and return the blocks."""
    passthrough_kinds = {"solved", "errors"} | (
        {"kept"} if step.entity == "user" else set()
    )
    blocks: dict[int, _Block] = {}
    for number, batch in group_by_block(batches):
        block = blocks.setdefault(number, _Block(number, step))
        for kind in set(batch.column_names) - {"block"}:
            if batch[kind].null_count == len(batch):
                continue
            messages = batch.select(["block", kind]).drop_null()
            if kind not in passthrough_kinds:
                block.receive(kind, messages[kind])
            elif kind != "kept" or step.sends:
                yield messages
    return blocks.values()


class _VectorLookup:
    """Lookup table from id to vector. Missing ids return a NaN vector."""

    def __init__(self, parts: Sequence[Sequence[np.ndarray]], width: int) -> None:
        ids = np.concatenate([np.empty(0, np.int64), *[part[0] for part in parts]])
        vectors = [part[1].reshape(-1, width) for part in parts]
        order = np.argsort(ids)
        self._ids = np.append(ids[order], 0)
        self._places = np.append(order, -1)
        self._values = np.vstack([*vectors, np.full((1, width), np.nan, np.float32)])

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._ids[:-1], ids)
        return self._values[np.where(self._ids[idx] == ids, self._places[idx], -1)]


class _Chunk:
    """A decompressed chunk layout with one trial's training/held-out split."""

    def __init__(self, message: Mapping, trial: int, is_implicit: bool) -> None:
        self._fields = fields = decompress_planes(message["packed"])
        self.part = message["part"]
        self._is_implicit = is_implicit
        self.ids = np.cumsum(fields["id_gaps"], dtype=np.int64)
        self.is_hot = fields["hot"]
        self.hot_partners = fields["hot_partners"].astype(np.int64)
        self.hot_homes = fields["hot_homes"]

        positions = fields["partner_at"] = fields["partner_at"].astype(
            np.int32, copy=False
        )
        fields["row_at"] = np.repeat(
            np.arange(len(self.ids), dtype=np.int32), fields["lengths"]
        )
        self._is_held_out = fields["held_out_in"] == trial
        self._is_lone = positions < -len(self.hot_partners)
        self._is_lent = (positions < 0) & ~self._is_lone
        self.lone_places = np.arange(-message["n_local"], -len(self.hot_partners))
        positions[self._is_lone] = self.lone_places
        self.with_lone = np.unique(fields["row_at"][self._is_lone])

    def own_rows(self, held_out: bool) -> SparseRows:
        """Return the training or held-out cells of non-hot rows, which are solved locally."""
        return self._cells(
            ~self.is_hot[self._fields["row_at"]], held_out, "row_at", "partner_at"
        )

    def lent_rows(self, held_out: bool) -> SparseRows:
        """Return the cells of hot partners, keyed by partner position."""
        return self._cells(self._is_lent, held_out, "partner_at", "row_at")

    def lone_rows(self) -> SparseRows:
        """Return the training cells of singleton partners, keyed by partner position."""
        return self._cells(self._is_lone, False, "partner_at", "row_at")

    def routes(self, n_slots: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first block, row indices, slot bitmasks) for each destination block group."""
        sent_idx = np.cumsum(self._fields["sent_gaps"], dtype=np.int64)
        bounds = self._fields["sent_bounds"].astype(np.int64)
        group_ids, slots = np.divmod(
            self._fields["receivers"].astype(np.int64), n_slots
        )
        bits = np.repeat(1 << slots, np.diff(bounds))
        for start, end in itertools.pairwise(run_bounds(group_ids)):
            group_slice = slice(bounds[start], bounds[end])
            slot_masks = np.bincount(sent_idx[group_slice], bits[group_slice]).astype(
                np.uint8
            )
            idx = np.flatnonzero(slot_masks)
            yield group_ids[start] * n_slots, idx, slot_masks[idx]

    def _cells(
        self, mask: np.ndarray, held_out: bool, *index_fields: str
    ) -> SparseRows:
        idx = np.flatnonzero(mask & (self._is_held_out == held_out))
        rows = SparseRows.of(
            *[
                self._fields[f][idx]
                for f in (*index_fields, "counts", "means", "spreads")
            ]
        )
        return rows.as_interest() if self._is_implicit else rows


class _Block:
    """Message buffer and solver for one block. Hot rows' moments are aggregated incrementally."""

    def __init__(self, number: int, step: HalfIteration) -> None:
        self._number, self._step = number, step
        self._trial = number // step.blocks_per_trial
        self._peers = self._trial * step.blocks_per_trial + np.arange(
            step.blocks_per_trial
        )
        self._inbox: dict[str, list] = defaultdict(list)
        self._hot: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._lent: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._hot_homes: dict[int, int] = {}
        self._n_solved = 0
        self._errors = np.zeros((len(step.ridges), len(ERROR_SUMS)))
        self._gram = 0.0

    def receive(self, kind: str, messages: pa.StructArray) -> None:
        """Buffer or aggregate incoming messages of one kind."""
        if kind in _MOMENT_KINDS.values():
            _add_moments(self._hot, kind, *_flatten_to_numpy(messages))
        elif kind in ("state", "hot_vectors"):
            self._inbox[kind].append(_flatten_to_numpy(messages))
        elif kind == "vectors":
            slot = self._number % self._step.n_seats
            for message in messages.to_pylist():
                message["values"] = _unpack_vectors(
                    message.pop("packed"), self._step.width, slot
                )
                self._inbox[kind].append(message)
        else:
            self._inbox[kind] += messages.to_pylist()

    def announce(self) -> Iterator[pa.RecordBatch]:
        """Emit the outgoing messages derived from the block's saved state."""
        state = self._inbox["state"]
        width = self._step.width
        lookup = _VectorLookup([(ids, vectors) for ids, _, vectors in state], width)
        for chunk in self._chunks():
            yield from self._publish(chunk, lookup[chunk.ids])
        yield from self._lent_moments()
        for ids, is_hot, _ in state:
            if is_hot.any():
                yield self._to_every_block(
                    "hot_vectors", ids[is_hot], lookup[ids[is_hot]]
                )

    def solve(self) -> Iterator[pa.RecordBatch]:
        """Solve the hot rows, then each chunk, and emit the resulting messages."""
        step, hot_parts = self._step, []
        if partial_grams := [message["sums"] for message in self._inbox["gram"]]:
            gram = (
                np.sort(partial_grams, axis=0)
                .sum(axis=0)
                .reshape(step.width, step.width)
            )
            self._step = step = step._replace(
                ridges=[step.ridges[0]._replace(shared_gram=gram)]
            )
        is_scored = step.measured and step.entity == "item"
        scores = dict(
            zip(_MOMENT_KINDS, np.hsplit(self._errors[:, 1:], 2), strict=True)
        )

        if "moments" in self._hot:
            ids, sums = self._hot["moments"]
            solved, n_ratings = solve_moments(sums, step.ridges)
            hot_parts.append((ids, solved))
            yield from self._record(ids, solved, n_ratings, is_hot=True)
            if step.sends:
                yield self._to_every_block("hot_vectors", ids, solved)
        hot_lookup = _VectorLookup(hot_parts, step.width)
        for held_out, kind in _MOMENT_KINDS.items():
            if is_scored and kind in self._hot:
                ids, sums = self._hot[kind]
                scores[held_out] += score_moments(sums, hot_lookup[ids], step.ridges)

        for chunk, partners in self._chunks_with_partners():
            rows = chunk.own_rows(held_out=False)
            vectors = np.full((len(chunk.ids), step.width), np.nan, np.float32)
            vectors[chunk.is_hot] = hot_lookup[chunk.ids[chunk.is_hot]]
            vectors[rows.ids] = solved = solve(rows, partners, step.ridges)
            yield from self._record(
                chunk.ids[rows.ids], solved, rows.n_ratings, is_hot=False
            )
            if is_scored:
                for held_out, split in (
                    (False, rows),
                    (True, chunk.own_rows(held_out=True)),
                ):
                    scores[held_out] += squared_errors(
                        split, vectors[split.ids], partners, step.ridges
                    )
            if step.sends:
                yield from self._publish(chunk, vectors)
        yield from self._lent_moments()
        yield from self._totals()

    def _chunks(self) -> Iterator[_Chunk]:
        for layout in self._inbox["layout"]:
            yield _Chunk(layout, self._trial, self._step.is_implicit)

    def _chunks_with_partners(self) -> Iterator[tuple[_Chunk, np.ndarray]]:
        """Yield each chunk with its partner vectors, in a buffer that the next chunk reuses."""
        step = self._step
        layouts = self._inbox["layout"]
        received = self._inbox["vectors"]
        size = max(
            (layout["n_received"] + layout["n_local"] for layout in layouts), default=0
        )
        partners = np.empty((size, step.width), np.float32)
        offset = 0
        received.sort(
            key=lambda message: (message["sender"], message["part"]), reverse=True
        )
        while received:
            vectors = received.pop()["values"]
            partners[offset : offset + len(vectors)] = vectors
            offset += len(vectors)
        partners[offset:] = np.nan

        hot_lookup = _VectorLookup(self._inbox["hot_vectors"], step.width)
        prev_payloads = {
            message["part"]: message["packed"] for message in self._inbox["kept"]
        }
        for chunk in self._chunks():
            partners[size - len(chunk.hot_partners) :] = hot_lookup[chunk.hot_partners]
            if len(chunk.with_lone):
                prev_vectors = np.empty((len(chunk.ids), step.width), np.float32)
                prev_vectors[chunk.with_lone] = _unpack_vectors(
                    prev_payloads[chunk.part], step.width
                )
                partners[chunk.lone_places], singleton_rows = np.nan, chunk.lone_rows()
                partners[singleton_rows.ids] = solve(
                    singleton_rows, prev_vectors, step.lone_ridges
                )
            yield chunk, partners

    def _record(
        self, ids: np.ndarray, vectors: np.ndarray, n_ratings: np.ndarray, is_hot: bool
    ) -> Iterator[pa.RecordBatch]:
        """Update the totals with newly solved vectors, and emit them if the step requires it."""
        step, blocks = self._step, [self._number]
        self._n_solved += len(ids)
        if step.measured:
            self._errors[:, 0] += [
                ridge.cost(vectors, n_ratings) for ridge in step.ridges
            ]
        if step.is_implicit:
            self._gram += vectors.T @ vectors.astype(float)
        if step.keeps_vectors:
            columns = [
                pa.repeat(step.entity, len(ids)),
                ids,
                n_ratings,
                to_list_array(vectors),
            ]
            records = pa.StructArray.from_arrays(columns, _SOLVED.names)
            yield _messages(
                blocks, "solved", pa.ListArray.from_arrays([0, len(ids)], records)
            )
        if step.pauses:
            state = ids, np.full(len(ids), is_hot), vectors
            yield _messages(
                blocks, "state", *[to_list_array(part.ravel()[None]) for part in state]
            )

    def _totals(self) -> Iterator[pa.RecordBatch]:
        step = self._step
        n_candidates = len(self._step.ridges)
        if not self._n_solved:
            return
        if step.is_implicit and step.sends:
            yield self._to_every_block("gram", self._gram)
        elif step.is_implicit and step.pauses:
            # Add the loss the block's rows would incur if all their cells were unobserved.
            self._errors[0, 0] += np.vdot(step.ridges[0].shared_gram, self._gram)
            yield _messages(
                [self._number], "gram", to_list_array(self._gram.reshape(1, -1))
            )
        if step.measured:
            labels = [step.iteration] * n_candidates, range(n_candidates)
            yield _messages(
                [self._number] * n_candidates, "errors", *labels, *self._errors.T
            )

    def _publish(self, chunk: _Chunk, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Send vectors to the blocks of regular partners and accumulate hot partners' moments."""

        def build_messages(kind: str, payloads: Mapping[int, bytes]) -> pa.RecordBatch:
            labels = [self._number] * len(payloads), [chunk.part] * len(payloads)
            return _messages(
                self._peers[list(payloads)], kind, *labels, list(payloads.values())
            )

        step = self._step
        routes = chunk.routes(step.n_seats)
        if payloads := {
            block: _pack_vectors(vectors[idx], seats=masks)
            for block, idx, masks in routes
        }:
            yield build_messages("vectors", payloads)
        if len(chunk.with_lone):
            local_payload = _pack_vectors(vectors[chunk.with_lone])
            yield build_messages(
                "kept", {self._number % step.blocks_per_trial: local_payload}
            )

        self._hot_homes |= zip(
            chunk.hot_partners.tolist(), chunk.hot_homes.tolist(), strict=True
        )
        is_scored_next = step.measured and step.entity == "user"
        for held_out in (False, True) if is_scored_next else (False,):
            for idx, sums in moments(chunk.lent_rows(held_out), vectors, step.ridges):
                _add_moments(
                    self._lent, _MOMENT_KINDS[held_out], chunk.hot_partners[idx], sums
                )

    def _lent_moments(self) -> Iterator[pa.RecordBatch]:
        for kind, (ids, sums) in self._lent.items():
            blocks = np.array([self._hot_homes[key] for key in ids.tolist()])
            order = np.argsort(blocks)
            bounds = run_bounds(blocks[order])
            id_lists = pa.ListArray.from_arrays(bounds, ids[order])
            sum_lists = pa.ListArray.from_arrays(
                bounds * sums.shape[1], sums[order].ravel()
            )
            yield _messages(
                self._peers[blocks[order[bounds[:-1]]]], kind, id_lists, sum_lists
            )

    def _to_every_block(self, kind: str, *arrays: np.ndarray) -> pa.RecordBatch:
        """Broadcast to the trial's blocks. Hot rows are few per block and needed by nearly all."""
        copies = [
            to_list_array(np.tile(values.ravel(), (len(self._peers), 1)))
            for values in arrays
        ]
        return _messages(self._peers, kind, *copies)


def _add_moments(totals: dict, kind: str, ids: np.ndarray, sums: np.ndarray) -> None:
    parts = [(ids, sums.reshape(len(ids), -1)), *filter(None, [totals.get(kind)])]
    ids, sums = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(ids, kind="stable")
    starts = run_bounds(ids[order])[:-1]
    totals[kind] = ids[order[starts]], np.add.reduceat(sums[order], starts)


def _pack_vectors(vectors: np.ndarray, **extra_fields: np.ndarray) -> bytes:
    return compress_planes({"factors": vectors.T.ravel(), **extra_fields})


def _unpack_vectors(packed: bytes, width: int, slot: int | None = None) -> np.ndarray:
    """Decompress a payload's vectors, keeping only those addressed to ``slot`` if it is given."""
    fields = decompress_planes(packed)
    vectors = fields["factors"].reshape(width, -1).T
    return vectors if slot is None else vectors[(fields["seats"] & (1 << slot)) > 0]


def _flatten_to_numpy(messages: pa.StructArray) -> list[np.ndarray]:
    return [
        lists.flatten().to_numpy(zero_copy_only=False) for lists in messages.flatten()
    ]


def _messages(blocks: Sequence[int], kind: str, *values: Sequence) -> pa.RecordBatch:
    fields = list(MESSAGES.field(kind).type)
    arrays = [
        pa.array(part).cast(field.type)
        for part, field in zip(values, fields, strict=True)
    ]
    contents = pa.StructArray.from_arrays(arrays, fields=fields)
    return pa.record_batch({"block": pa.array(blocks, pa.int32()), kind: contents})
