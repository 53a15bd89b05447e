"""Streaming change point detection on the daily mean rating, overall and per item.

A late-arriving rating can move or invalidate any past shift, so each series stores its daily totals
as keyed state and reruns detection whenever it receives new ratings. State size grows with the
number of days, not ratings. Rows are pre-aggregated map-side, so even the global series receives
only one row per day from each partition.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from halfstar.functions.numeric import TIE_DECIMALS
from halfstar.kernels.mean_shifts import MIN_SHIFT_SCORE, daily_totals, find_shifts
from halfstar.session import resolve_output_dir
from halfstar.sources.versions import find_latest_version, record
from halfstar.streaming.runtime import upsert_stream, read_submissions

_STATE_SCHEMA = "day array<int>, n array<long>, total array<double>"
_SHIFT_FIELDS = dict(
    day="int",
    n_before="long",
    n_after="long",
    mean_before="double",
    mean_after="double",
    score="double",
)


def stream_mean_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = MIN_SHIFT_SCORE,
) -> DataFrame:
    """Maintain a table of the dates on which the mean rating shifted, overall and per movie.

    ``live_mean_shifts`` stores one row per series with its shifts in arrays, so an upsert retracts
    any that are no longer detected. A resumed run must use the same ``min_score``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    saved_settings = find_latest_version(spark, f"{output_root}/shift_settings")
    if not saved_settings:
        record(spark, f"{output_root}/shift_settings", min_score=min_score)
    elif saved_settings.facts["min_score"] != min_score:
        raise ValueError(
            f"the shifts in {output_root} were found with {saved_settings.facts}"
        )

    ratings = read_submissions(
        spark, data_dir, "item_id", "rated_at", dated_only=True
    ).selectExpr(
        "stack(2, 'item', item_id, 'all', 0L) AS (entity, id)",
        "unix_date(date(rated_at)) AS day",
        "1L AS n",
        "rating AS total",
    )
    partial_totals = ratings.mapInArrow(daily_totals, ratings.schema.toNullable())
    shift_fields_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SHIFT_FIELDS.items()
    )
    series_updates = partial_totals.groupBy("entity", "id").applyInPandasWithState(
        _make_series_updater(min_score),
        f"entity string, id long, {shift_fields_ddl}",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    snapshot = upsert_stream(
        series_updates, output_root, "live_mean_shifts", ["entity", "id"]
    )
    shifts = snapshot.select("entity", "id", F.inline(F.arrays_zip(*_SHIFT_FIELDS)))
    shifts_with_dates = shifts.withColumn("day", F.date_from_unix_date("day"))
    return shifts_with_dates.withColumnRenamed("day", "shifted_on")


def _make_series_updater(min_score: float) -> Callable:
    def update_series(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        days, counts, totals = state.get if state.exists else ([], [], [])
        for batch in batches:
            days, day_indices = np.unique(
                np.append(days, batch["day"]).astype(int), return_inverse=True
            )
            counts = np.bincount(day_indices, np.append(counts, batch["n"])).astype(int)
            totals = np.bincount(day_indices, np.append(totals, batch["total"]))
        state.update((days.tolist(), counts.tolist(), totals.tolist()))
        shifts = find_shifts(days, counts, totals, min_score, TIE_DECIMALS)
        shift_arrays = [
            [shift[i] for shift in shifts] for i in range(len(_SHIFT_FIELDS))
        ]
        yield pd.DataFrame(
            [[*key, *shift_arrays]], columns=["entity", "id", *_SHIFT_FIELDS]
        )

    return update_series
