"""Tests for shuffle size and user skew handling in the penalty search aggregations."""

from pytest import approx

from halfstar.models import penalties
from halfstar.models.penalties import cross_validate_penalties, evaluate_penalty_grid
from halfstar.sources.tables import read_dev, read_holdout
from tests.support import assert_rows, get_shuffle_write_bytes


def test_cross_validation_shuffles_ratings_instead_of_per_penalty_sums(spark):
    columns = (
        "id % 9973 AS user_id",
        "id % 101 AS item_id",
        "1D + pmod(hash(id), 5) AS rating",
    )
    ratings_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS rating_id", *columns
    )
    bytes_before = get_shuffle_write_bytes(spark)
    cross_validate_penalties(ratings_df).collect()
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100 * 40_000


def test_user_skew_handling_does_not_change_rmse(spark, odd_dir, monkeypatch):
    dev_df = read_dev(spark, odd_dir)
    holdout_df = read_holdout(spark, odd_dir)
    grid = [0, 2.5]
    expected_cv_rows = cross_validate_penalties(dev_df, grid).collect()
    baseline = evaluate_penalty_grid(dev_df, holdout_df, grid, grid)
    monkeypatch.setattr(penalties, "RATINGS_PER_TASK", 25)
    assert dev_df.groupBy("user_id").count().filter("count > 25").count()
    assert_rows(cross_validate_penalties(dev_df, grid), expected_cv_rows)
    assert evaluate_penalty_grid(dev_df, holdout_df, grid, grid).rmse == approx(
        baseline.rmse, abs=1e-12
    )
