"""Test diagnostics on four synthetic ratings against exact, hand-computed values.

The global mean is 3. The effect is 3 / 6.5 = 6/13 for item 10, -6/13 for item 20, 1/7 for user 1
and -1/7 for user 2. The residuals are 127/91, -127/91, -62/91 and 62/91.
"""

import math
from datetime import datetime

import pytest

from halfstar.plans import context, diagnostics, effects, tuning
from tests.support import assert_rows, write_inputs

TABLES = {
    "dev_ratings": [
        (1, 1, 10, 5, datetime(2020, 1, 9), None, "Drama"),
        (2, 2, 20, 1, datetime(2020, 1, 9), None, "Comedy|Drama"),
        (3, 1, 20, 2, datetime(2021, 2, 9), None, "Comedy"),
        (4, 2, 10, 4, datetime(2021, 3, 9)),
    ],
    "holdout_ratings": [
        (1, 1, 10, 5, datetime(2020, 1, 9)),
        *[(2, 1, 10, 4), (3, 2, 20, 2), (4, 9, 10, 3), (5, 1, 99, 3), (6, 9, 99, 3)],
    ],
    "movies": [
        (10, None, "Drama"),
        (20, None, "Comedy|Drama"),
        (30, None, "Comedy | Drama|Noir"),
    ],
    "score_requests": [(1, 1, 10), (2, 9, 30), (3, 2, None)],
}


def test_cross_validation_matches_hand_computed_errors(spark, tmp_path):
    # The IDs map to three different folds. With penalty = 1, the first two ratings are predicted
    # as 3 - 1/2 and 2.5 - 3/4; the third rating's item is missing from its training folds.
    ratings = [(1, 1, 10, 1), (2, 1, 10, 2), (3, 1, 20, 4)]
    errors_df = tuning.cross_validated_penalties(
        spark, write_inputs(tmp_path, dev_ratings=ratings)
    )
    assert_rows(
        errors_df.filter("penalty = 1"), [(1, (1.5 + 0.25) / 2, 1.25 / math.sqrt(2), 2)]
    )
