"""Daily aggregation and mean change point detection for rating time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A shift's score is roughly a z-score, since ratings have a standard deviation of about one star.
MIN_SHIFT_SCORE = 3.0

_SERIES_DAY_KEYS = ["entity", "id", "day"]


def daily_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``n`` and ``total`` by series and day within a partition."""
    partial_sums = [
        _aggregate_daily_totals(pa.Table.from_batches([batch])) for batch in batches
    ]
    if partial_sums:
        yield from _aggregate_daily_totals(pa.concat_tables(partial_sums)).to_batches()


def find_shifts(
    days: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    min_score: float,
    decimals: int,
) -> list[tuple]:
    """Find mean shifts that score at least ``min_score``, using binary segmentation.

    ``days`` must be sorted ascending. Each shift is
    ``(day, n_before, n_after, mean_before, mean_after, score)``, computed over the segment it
    splits. Scores are rounded to ``decimals`` places for comparison; ties go to the earliest day.
    """
    shifts, segments = [], [(0, len(days))]
    while segments:
        start, end = segments.pop()
        if end - start < 2:
            continue
        n_before, n_after = _prefix_suffix_sums(counts[start:end])
        total_before, total_after = _prefix_suffix_sums(totals[start:end])
        mean_before, mean_after = total_before / n_before, total_after / n_after
        scores = np.abs(mean_after - mean_before) * np.sqrt(
            n_before * (n_after / (n_before + n_after))
        )
        best = scores.round(decimals).argmax()
        if scores[best].round(decimals) >= min_score:
            split = start + best + 1
            stats = [
                values[best].item()
                for values in (n_before, n_after, mean_before, mean_after, scores)
            ]
            shifts.append((days[split].item(), *stats))
            segments += [(start, split), (split, end)]
    return sorted(shifts)


def _prefix_suffix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix and suffix sums at each possible split point."""
    return np.cumsum(values[:-1]), np.cumsum(values[:0:-1])[::-1]


def _aggregate_daily_totals(table: pa.Table) -> pa.Table:
    sums = table.group_by(_SERIES_DAY_KEYS, use_threads=False).aggregate(
        [("n", "sum"), ("total", "sum")]
    )
    return sums.rename_columns({"n_sum": "n", "total_sum": "total"}).select(
        table.column_names
    )
