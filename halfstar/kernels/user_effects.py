"""Fit a block's user effects with item effects fixed. See :mod:`halfstar.operators.user_blocks`."""

import numpy as np
import pyarrow as pa

from halfstar.kernels.arrays import to_list_array, column, compress, decompress

# Aggregates over users: the user count, the sums of b_u, b_u^2 and n / (n + penalty), and the
# reduction in squared error due to the user effects.
USER_SUMS = ("n_users", "user_total", "user_squares", "user_parameters", "user_gain")

LAYOUTS = pa.schema(
    {
        **dict(block=pa.int32(), layout=pa.binary(), squares=pa.float64()),
        **dict.fromkeys(["item_id", "user_id"], pa.list_(pa.int64())),
    }
)
EFFECT_SUMS = pa.schema(
    {"item_id": pa.int64(), **dict.fromkeys(["pull", *USER_SUMS], pa.float64())}
)


def lay_out(ratings: pa.Table) -> pa.Table:
    """Build a block's layout from centred ratings, listing the items and heavy users it needs."""
    users, first_idx, user_idx, lengths = np.unique(
        column(ratings, "user_id"), True, True, True
    )
    items, item_idx = np.unique(column(ratings, "item_id"), return_inverse=True)
    centred = column(ratings, "centred")
    is_heavy = column(ratings, "is_heavy")[first_idx]
    item_idx_by_user = np.sort(user_idx << 32 | item_idx) & 0xFFFFFFFF
    totals = np.bincount(user_idx, centred)
    layout = compress(
        dict(
            item_at=item_idx_by_user, lengths=lengths, totals=totals, is_heavy=is_heavy
        )
    )
    lookup_ids = to_list_array(items[None]), to_list_array(users[is_heavy][None])
    columns = ratings["block"][:1], [layout], [centred @ centred], *lookup_ids
    return pa.table(list(columns), LAYOUTS.names).cast(LAYOUTS)


def sum_user_effects_by_item(
    block: pa.Table, lookup: pa.Table, penalty: float, rating_weight: float
) -> pa.Table:
    """Fit the user effects and sum them over each item's ratings in the block.

    For each item, ``lookup`` holds its effect in ``value``. For each heavy user, it holds the rating
    count across all blocks in ``n`` and the sum of residuals in ``value``. The first row of the
    result also carries the block's contribution to :data:`USER_SUMS`.
    """
    layout = decompress(block["layout"][0].as_py())
    lookup = lookup.sort_by("id")
    items = lookup.filter(lookup["n"].is_null())
    heavy_users = lookup.filter(lookup["n"].is_valid())
    item_idx, lengths = (
        layout[name].astype(np.int64) for name in ("item_at", "lengths")
    )

    item_effect_sums = np.add.reduceat(
        column(items, "value")[item_idx], np.cumsum(lengths) - lengths
    )
    n = lengths.copy()
    residual_sums = rating_weight * layout["totals"] - item_effect_sums
    n[layout["is_heavy"]], residual_sums[layout["is_heavy"]] = column(
        heavy_users, "n"
    ), column(heavy_users, "value")
    effects = residual_sums / (n + penalty)

    terms = (
        1,
        effects,
        effects**2,
        n / (n + penalty),
        effects * (2 * residual_sums - n * effects),
    )
    padding = pa.nulls(len(items) - 1, pa.float64())
    sums = [
        pa.concat_arrays([pa.array([np.sum(lengths / n * term)]), padding])
        for term in terms
    ]
    user_effect_sums = np.bincount(item_idx, np.repeat(effects, lengths))
    return pa.table([items["id"], user_effect_sums, *sums], schema=EFFECT_SUMS)
