"""Grid search over the effects model's penalties without refitting for each candidate.

For a given item penalty, let the residual e be a rating minus the mean and the item effect. A user
with n training rows whose residuals sum to S has the effect b = S / (n + user_penalty), and the
squared error of that user's k test rows is ``sum(e^2) - 2 b sum(e) + k b^2``. These sums do not
depend on the user penalty, and users with equal n can be aggregated. So one pass over each table,
with one column per item penalty, gives the exact error for every pair of penalties.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED, rating_fold
from halfstar.functions.numeric import TIE_DECIMALS, constant
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    EffectsModel,
    ItemMeans,
    Penalties,
    fit_effects,
)
from halfstar.operators.lookup import Lookup, join_lookups, find_frequent_keys
from halfstar.session import create_small_dataframe, compute_task_count

# The candidate penalties: 0, 0.5, ..., 10.
PENALTY_GRID = tuple(step / 2 for step in range(21))

N_FOLDS = 5

# Bounds task memory: the aggregates for all penalties take up to half a kilobyte per user.
RATINGS_PER_TASK = 250_000


@dataclass(frozen=True)
class PenaltyErrors:
    """Test RMSE for every candidate penalty pair; empty if no test row could be scored."""

    spark: SparkSession
    item_grid: Sequence[float]
    user_grid: Sequence[float]
    rmse: dict[Penalties, float]
    n_scored: int

    def best(self) -> Penalties | None:
        """Return the penalty pair with the lowest RMSE across the full grid."""
        return self._lowest(list(self.rmse))

    def best_in_turn(
        self, user_candidates: Sequence[float] | None = None
    ) -> Penalties | None:
        """Tune the item penalty at the smallest user penalty, then tune the user penalty for it.

        The user penalty is selected from ``user_candidates``, which defaults to the full grid.
        """
        allowed = user_candidates or self.user_grid
        return self._lowest(
            [pair for pair in self._user_sweep() if pair.user in allowed]
        )

    def curves(self) -> DataFrame:
        """Return ``(entity, penalty, rmse, n_scored)`` for both sweeps of :meth:`best_in_turn`."""
        sweeps = {"item": self._item_sweep(), "user": self._user_sweep()}
        points = [
            (entity, getattr(pair, entity), self.rmse.get(pair), self.n_scored)
            for entity, pairs in sweeps.items()
            for pair in pairs
        ]
        schema = "entity string, penalty double, rmse double, n_scored long"
        return create_small_dataframe(self.spark, points, schema)

    def curve(self, entity: str) -> DataFrame:
        """Return the validation curve for either ``item`` or ``user``."""
        return self.curves().filter(F.col("entity") == entity).drop("entity")

    def as_table(self) -> DataFrame:
        """Return ``(item_penalty, user_penalty, rmse, is_best)`` for every pair."""
        best = self.best()
        return create_small_dataframe(
            self.spark,
            [(*pair, error, pair == best) for pair, error in sorted(self.rmse.items())],
            "item_penalty double, user_penalty double, rmse double, is_best boolean",
        )

    def _item_sweep(self) -> list[Penalties]:
        return [Penalties(penalty, min(self.user_grid)) for penalty in self.item_grid]

    def _user_sweep(self) -> list[Penalties]:
        initial_pair = self._lowest(self._item_sweep()) or self._item_sweep()[0]
        return [Penalties(initial_pair.item, penalty) for penalty in self.user_grid]

    def _lowest(self, pairs: list[Penalties]) -> Penalties | None:
        if not self.rmse:
            return None
        return min(pairs, key=lambda pair: (round(self.rmse[pair], TIE_DECIMALS), pair))


def evaluate_penalty_grid(
    train: DataFrame,
    test: DataFrame,
    item_grid: Sequence[float] = PENALTY_GRID,
    user_grid: Sequence[float] = PENALTY_GRID,
    means: ItemMeans | None = None,
) -> PenaltyErrors:
    """Fit on ``train`` for every penalty pair and score ``test``, excluding cold-start rows."""
    item_grid = _validate_grid(item_grid)
    user_grid = _validate_grid(user_grid)
    means = means or ItemMeans.of(train)

    def add_test_flag(ratings: DataFrame, is_test: bool) -> DataFrame:
        return ratings.select(
            "user_id", "item_id", "rating", F.lit(is_test).alias("is_test")
        )

    def add_global_mean(df: DataFrame) -> DataFrame:
        return df.withColumn("mu", constant(means.mu))

    combined = add_test_flag(train, False).union(add_test_flag(test, True))
    sums = _user_sums(
        combined,
        means.n_ratings + test.count(),
        means.items,
        add_global_mean,
        item_grid,
    )
    points = _error_surface(sums, item_grid, user_grid).collect()
    errors = {
        Penalties(point.item_penalty, point.user_penalty): point.rmse
        for point in points
    }
    n_scored = points[0].n_scored if points else 0
    return PenaltyErrors(train.sparkSession, item_grid, user_grid, errors, n_scored)


def tune_effects(
    train: DataFrame, test: DataFrame, means: ItemMeans | None = None
) -> tuple[EffectsModel, PenaltyErrors]:
    """Tune the item and user penalties sequentially on ``test``, then fit on ``train``.

    Falls back to the standard penalties if no test row can be scored.
    """
    means = means or ItemMeans.of(train)
    errors = evaluate_penalty_grid(train, test, means=means)
    return (
        fit_effects(train, errors.best_in_turn() or STANDARD_PENALTIES, means),
        errors,
    )


def cross_validate_penalties(
    ratings: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(penalty, mean_rmse, sd_rmse, n_scored)``, using one penalty for items and users."""
    grid = _validate_grid(grid)
    ratings_with_fold = ratings.select(
        "user_id", "item_id", "rating", rating_fold(n_folds, seed).alias("own")
    )
    items = Lookup.build(_out_of_fold_totals(ratings_with_fold, n_folds), "item_id")
    agg_exprs = [
        F.sum(name).alias(name) for name in items.table.columns if name != "item_id"
    ]
    global_totals = items.table.agg(*agg_exprs).first()
    fold_estimates = F.array(
        *[_out_of_fold_estimates(fold, global_totals) for fold in range(n_folds)]
    )

    def explode_folds(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "user_id", "rating", "own", F.inline(fold_estimates)
        ).filter("n_item > 0")
        return exploded.withColumn("is_test", F.col("fold") == F.col("own"))

    sums = _user_sums(
        ratings_with_fold, ratings.count(), items, explode_folds, grid, by=["fold"]
    )
    errors = (
        _error_surface(sums, grid, grid, by=["fold"])
        .filter("item_penalty = user_penalty")
        .groupBy(F.col("item_penalty").alias("penalty"))
        .agg(
            F.avg("rmse").alias("mean_rmse"),
            F.stddev_samp("rmse").alias("sd_rmse"),
            F.sum("n_scored").alias("n_scored"),
        )
    )
    candidates = create_small_dataframe(
        ratings.sparkSession, [[value] for value in grid], "penalty double"
    )
    return candidates.join(F.broadcast(errors), "penalty", "left").fillna(
        {"n_scored": 0}
    )


def _validate_grid(grid: Sequence[float]) -> list[float]:
    if not grid or min(grid) < 0:
        raise ValueError(
            f"a grid needs one or more penalties, none of them negative: {grid}"
        )
    return sorted({float(penalty) for penalty in grid})


def _out_of_fold_totals(ratings_with_fold: DataFrame, n_folds: int) -> DataFrame:
    agg_exprs = []
    for fold in range(n_folds):
        rating = F.when(F.col("own") != fold, F.col("rating"))
        agg_exprs += [
            F.count(rating).alias(f"n_{fold}"),
            F.sum(rating).alias(f"total_{fold}"),
        ]
    return ratings_with_fold.groupBy("item_id").agg(*agg_exprs)


def _out_of_fold_estimates(fold: int, global_totals: Row) -> Column:
    count_col = f"n_{fold}"
    total_col = f"total_{fold}"
    return F.struct(
        F.lit(fold).alias("fold"),
        constant(
            global_totals[total_col] / global_totals[count_col]
            if global_totals[count_col]
            else None
        ).alias("mu"),
        F.col(count_col).alias("n_item"),
        F.try_divide(total_col, count_col).alias("item_mean"),
    )


def _user_sums(
    ratings: DataFrame,
    n_ratings: int,
    items: Lookup,
    prepare: Callable[[DataFrame], DataFrame],
    item_grid: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate residuals per user: ``s`` over ``n`` training rows, ``e, ee`` over ``k`` test rows.

    Each sum is an array over the item penalties. ``prepare`` receives the ratings joined to their
    item columns, and returns them with ``is_test`` and the training ``mu, n_item, item_mean``.

    A user's ratings are spread across partitions, so partial aggregation would emit nearly as many
    rows as the input, and much wider ones. Ratings are therefore repartitioned by user first,
    except for skewed users with enough ratings to fill a task.
    """
    residual_cols = [f"e{index}" for index in range(len(item_grid))]
    residual_exprs = [
        f"own_part - item_part / (n_item + {penalty}D) as {name}"
        for name, penalty in zip(residual_cols, item_grid, strict=True)
    ]
    terms = dict(s="0D, {e}", e="{e}, 0D", ee="{e} * {e}, 0D")
    sum_exprs = [
        F.array(
            *[
                F.expr(f"sum(if(is_test, {term.format(e=name)}))")
                for name in residual_cols
            ]
        ).alias(alias)
        for alias, term in terms.items()
    ]

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return (
            prepare(df)
            .selectExpr(
                "*", "rating - mu as own_part", "(item_mean - mu) * n_item as item_part"
            )
            .selectExpr(*by, "user_id", "is_test", *residual_exprs)
            .groupBy(*by, "user_id")
            .agg(
                F.expr("count_if(not is_test) as n"),
                F.expr("count_if(is_test) as k"),
                *sum_exprs,
            )
        )

    joined = join_lookups(ratings, items, how="inner")
    n_tasks = compute_task_count(ratings.sparkSession, n_ratings, RATINGS_PER_TASK)
    skewed_users = find_frequent_keys(ratings, "user_id", n_ratings, RATINGS_PER_TASK)
    if not skewed_users:
        return aggregate_by_user(joined.repartition(n_tasks, "user_id"))
    non_skewed_ratings = join_lookups(joined, skewed_users, how="anti").repartition(
        n_tasks, "user_id"
    )
    return aggregate_by_user(non_skewed_ratings).union(
        aggregate_by_user(join_lookups(joined, skewed_users, how="semi"))
    )


def _error_surface(
    user_sums: DataFrame,
    item_grid: Sequence[float],
    user_grid: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(by, item_penalty, user_penalty, rmse, n_scored)`` for every penalty pair."""
    sums_by_train_count = (
        user_sums.filter("user_id is not null and n > 0 and k > 0")
        .select("*", F.posexplode(F.lit(list(item_grid))).alias("at", "item_penalty"))
        .groupBy(*by, "item_penalty", "n")
        .agg(
            F.sum("k").alias("k"),
            F.expr("sum(ee[at])").alias("ee"),
            F.expr("sum(s[at] * e[at])").alias("se"),
            F.expr("sum(k * s[at] * s[at])").alias("kss"),
        )
    )
    divisor = F.col("n") + F.col("user_penalty")
    squared_error = (
        F.col("ee") - 2 * F.col("se") / divisor + F.col("kss") / (divisor * divisor)
    )
    return (
        sums_by_train_count.withColumn(
            "user_penalty", F.explode(F.lit(list(user_grid)))
        )
        .groupBy(*by, "item_penalty", "user_penalty")
        .agg(
            F.sqrt(F.greatest(F.sum(squared_error), F.lit(0.0)) / F.sum("k")).alias(
                "rmse"
            ),
            F.sum("k").alias("n_scored"),
        )
    )
