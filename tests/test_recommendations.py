import math

import pytest
from halfstar.operators.list_quality import compute_ranking_metrics
from halfstar.plans import effects
from halfstar.session import create_small_dataframe
from tests.support import assert_rows


def test_ranking_metrics_match_hand_computed_values(spark):
    recommendations = [(1, 1, 10), (1, 2, 20), (2, 1, 10), (2, 2, 30), (3, 1, 40)]
    relevant_items = [(1, 20), (1, 20), (1, 50), (1, 60), (2, 20), (4, 10)]
    metrics_df = compute_ranking_metrics(
        create_small_dataframe(
            spark, recommendations, "user_id long, place int, item_id long"
        ),
        create_small_dataframe(spark, relevant_items, "user_id long, item_id long"),
        k=2,
    )
    rank_2_gain = 1 / math.log2(3)
    assert_rows(
        metrics_df, [(2, 1 / 2, 1 / 4, 1 / 6, rank_2_gain / (1 + rank_2_gain) / 2, 4)]
    )
