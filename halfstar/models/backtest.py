"""Backtest the effects model, training only on ratings that precede those being scored."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import rmse
from halfstar.models.effects import STANDARD_PENALTIES, Penalties
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.operators.ordering import with_prefix_sums
from halfstar.session import run_concurrently, create_small_dataframe

YEARS_PER_PASS = 24

_YEARLY_SCHEMA = "rating_year int, n_history long, n long, n_warm long, rmse double, warm_rmse double"


class _BacktestYear(NamedTuple):
    """An evaluation year, with the count and mean of all earlier ratings."""

    number: int
    n_history: int
    mu: float


def backtest_by_year(
    ratings: DataFrame, penalties: Penalties = STANDARD_PENALTIES
) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a fit on all earlier years.

    ``rmse`` treats missing effects as zero. ``warm_rmse`` covers only rows with both effects.
    """
    dated = ratings.filter(F.col("rated_at").isNotNull()).select(
        "user_id", "item_id", "rating", F.year("rated_at").alias("rating_year")
    )
    years, n_history, history_total = [], 0, 0.0
    yearly_stats = (
        dated.groupBy("rating_year").agg(F.count("*"), F.sum("rating")).collect()
    )
    for year, n, year_total in sorted(yearly_stats):
        if n_history:
            years.append(_BacktestYear(year, n_history, history_total / n_history))
        n_history = n_history + n
        history_total = history_total + year_total

    metrics = create_small_dataframe(ratings.sparkSession, [], _YEARLY_SCHEMA)
    for i in range(0, len(years), YEARS_PER_PASS):
        metrics = metrics.union(
            _score_years(dated, years[i : i + YEARS_PER_PASS], penalties)
        )
    return metrics


def _score_years(
    df: DataFrame, years: Sequence[_BacktestYear], penalties: Penalties
) -> DataFrame:
    """Fit and score a batch of years in shared passes, using arrays with one effect per year."""

    def build_effects_array(residual_template: str, penalty: float) -> Column:
        terms = []
        for i, year in enumerate(years):
            is_earlier = f"rating_year < {year.number}"
            total = f"sum(if({is_earlier}, {residual_template.format(at=i)} - {year.mu}D, null))"
            terms.append(f"{total} / (count_if({is_earlier}) + {penalty}D)")
        return F.expr(f"array({', '.join(terms)})")

    by_item = df.groupBy("item_id").agg(
        build_effects_array("rating", penalties.item).alias("b_i")
    )
    items = Lookup.build(by_item, "item_id")
    hot_keys = HotKeys(df)
    by_user = (
        join_lookups(df, items, hot_keys=hot_keys)
        .groupBy("user_id")
        .agg(
            build_effects_array("rating - b_i[{at}]", penalties.user).alias("b_u"),
            (F.max("rating_year") > F.min("rating_year")).alias("came_back"),
        )
    )
    users = Lookup.build(by_user.filter("came_back").drop("came_back"), "user_id")

    years_df = create_small_dataframe(
        df.sparkSession,
        [(i, *year) for i, year in enumerate(years)],
        "at int, rating_year int, n_history long, mu double",
    )
    scored = df.join(F.broadcast(years_df), "rating_year")
    for lookup, effect in ((items, "b_i"), (users, "b_u")):
        scored = join_lookups(scored, lookup, hot_keys=hot_keys).withColumn(
            effect, F.get(effect, "at")
        )
    warm_prediction = F.col("mu") + F.col("b_i") + F.col("b_u")
    return scored.groupBy("rating_year", "n_history").agg(
        F.count("*").alias("n"),
        F.count(warm_prediction).alias("n_warm"),
        rmse(F.col("mu") + F.zeroifnull("b_i") + F.zeroifnull("b_u")).alias("rmse"),
        rmse(warm_prediction).alias("warm_rmse"),
    )


def predict_prequential(
    ratings: DataFrame, item_penalty: float = STANDARD_PENALTIES.item
) -> DataFrame:
    """Predict each dated rating from the mean and item effect of all strictly earlier ratings."""
    dated = ratings.filter(F.col("rated_at").isNotNull()).select(
        "rating_id", "item_id", "rating", "rated_at"
    )

    def build_history_lookup(keys: list[str], count_col: str, sum_col: str) -> Lookup:
        by_timestamp = dated.groupBy(*keys, "rated_at").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        sums = with_prefix_sums(
            by_timestamp, ["rated_at"], {count_col: "n", sum_col: "total"}, keys
        )
        return Lookup.build(sums.drop("n", "total"), *keys, "rated_at")

    history_lookups = run_concurrently(
        ratings.sparkSession,
        lambda: build_history_lookup([], "n_history", "history_total"),
        lambda: build_history_lookup(["item_id"], "n_item", "item_total"),
    )
    mu = F.try_divide("history_total", "n_history")
    n_item = F.col("n_item")
    b_i = F.try_divide(F.col("item_total") - n_item * mu, n_item + item_penalty)
    return join_lookups(dated, *history_lookups).select(
        "rating_id",
        "rating",
        "n_history",
        "n_item",
        (mu + F.zeroifnull(b_i)).alias("prediction"),
    )
