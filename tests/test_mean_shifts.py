"""Tests for mean shift detection on a synthetic rating feed."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from halfstar.kernels.mean_shifts import find_shifts
from halfstar.streaming.shifts import stream_mean_shifts
from halfstar.streaming.shifts_sql import MEAN_SHIFTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_input_file,
    write_inputs,
)
from tests.test_streaming import simulate_lost_commit

START = datetime(2024, 1, 1, 23, 59)


def ratings(first_id, item, ratings_by_day):
    events = [
        (r, START + timedelta(day))
        for day, values in ratings_by_day.items()
        for r in values
    ]
    return [
        (first_id + n, n, item, rating, time, START)
        for n, (rating, time) in enumerate(events)
    ]


def test_shifts_are_detected_and_retracted_across_restarts(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    spike_rows = ratings(
        0, 7, {day: [4.5 if 10 <= day < 20 else 2.0] * 4 for day in range(30)}
    )
    dip_rows = ratings(1000, 0, {0: [5.0] * 8, 1: [1.0] * 8})
    write_inputs(data_dir, rating_feed=spike_rows[60:] + dip_rows)
    shifts_df = stream_mean_shifts(spark, data_dir, output_dir).filter(
        "entity = 'item'"
    )
    assert_rows(
        shifts_df.select("id", "shifted_on"),
        [(0, date(2024, 1, 2)), (7, date(2024, 1, 21))],
    )

    simulate_lost_commit(output_dir, 0)
    late_rows = ratings(2000, 0, {0: [1.0] * 8, 1: [5.0] * 8})
    append_input_file(data_dir, "rating_feed", spike_rows[:70] + late_rows + dip_rows)
    shifts_df = stream_mean_shifts(spark, data_dir, output_dir)
    assert_matches_sql(shifts_df, MEAN_SHIFTS, data_dir)
    item_shifts_df = shifts_df.filter("entity = 'item'").select(
        "id", "shifted_on", "n_before", "n_after"
    )
    assert_rows(
        item_shifts_df, [(7, date(2024, 1, 11), 40, 80), (7, date(2024, 1, 21), 40, 40)]
    )

    with pytest.raises(ValueError, match="min_score"):
        stream_mean_shifts(spark, data_dir, output_dir, min_score=5.0)


def test_score_threshold_is_inclusive_and_ties_use_earliest_split():
    days = np.array([5, 6, 9])
    counts = np.array([2, 2, 2])
    assert find_shifts(days[:2], counts[:2], np.array([2.0, 8.0]), 3, 9) == [
        (6, 2, 2, 1, 4, 3)
    ]
    assert find_shifts(days[:2], counts[:2], np.array([2.0, 7.9]), 3, 9) == []
    tied_shifts = find_shifts(days, counts, np.array([1.0, 10.0, 1.0]), 2, 9)
    assert [shift[:3] for shift in tied_shifts] == [(6, 2, 4), (9, 2, 2)]
