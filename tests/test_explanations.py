"""Tests for prediction explanations."""

import numpy as np
from pytest import approx

from halfstar.models import explanations
from halfstar.models.factors import FactorModel
from halfstar.operators.als import FactorOptions
from tests.support import get_shuffle_write_bytes


def test_builds_normal_equations_only_for_requested_users(spark):
    ratings_df = spark.range(3000).selectExpr(
        "id div 3 user_id", "id % 997 item_id", "3D rating"
    )
    factors_expr = "transform(sequence(1, 10), k -> float(sin(id * k))) as factors"
    items_df = spark.range(997).selectExpr("id as item_id", "3L as n", factors_expr)
    model = FactorModel(FactorOptions(10, 0.1, 0.1), items_df.limit(0), items_df)
    bytes_before = get_shuffle_write_bytes(spark)
    result_df = explanations.explain_predictions(
        model, ratings_df, ratings_df.filter("user_id = 7")
    )
    assert result_df.count() == 3
    assert get_shuffle_write_bytes(spark) - bytes_before < 1000 * 8 * 55
