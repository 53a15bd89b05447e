"""Matrix factorization model: a rating is the dot product of a user vector and an item vector."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED, rating_fold
from halfstar.functions.numeric import TIE_DECIMALS, dot
from halfstar.operators.als import (
    Factorization,
    FactorOptions,
    L1Penalties,
    FactorizationResult,
    group_candidates,
)
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import (
    run_concurrently,
    materialize,
    release,
    create_small_dataframe,
)
from halfstar.sources.tables import RATING_TRIPLE, content_digest
from halfstar.sources.versions import (
    get_latest_version,
    find_latest_version,
    new_version,
)

# Name that jobs use to save and load the model trained on all development ratings.
FACTOR_MODEL = "factor_model"

STANDARD_OPTIONS = FactorOptions(n_factors=10, user_penalty=0.1, item_penalty=0.1)

# Hyperparameter grid: factor counts, user penalties and item penalties.
FACTOR_COUNTS = (10, 20, 30)
OPTION_GRID = tuple(
    itertools.starmap(
        FactorOptions, itertools.product(FACTOR_COUNTS, (0.01, 0.1), (0.01, 0.1))
    )
)

# Penalties shared by users and items that are equivalent to the grid's penalty pairs.
FACTOR_PENALTIES = (0.01, math.sqrt(0.01 * 0.1), 0.1)

TUNING_FOLDS = 5
TUNING_ITERATIONS = 10
TRAINING_ITERATIONS = 20
ITERATIONS_PER_SAVE = 5

_CURVE_SCHEMA = "iteration int, objective double, train_rmse double, holdout_rmse double, n_scored long"


@dataclass(frozen=True)
class FactorModel:
    """Learned factor vectors keyed by original id, each with its training rating count."""

    options: FactorOptions
    users: DataFrame  # user_id, n, factors
    items: DataFrame  # item_id, n, factors
    l1_penalties: L1Penalties = L1Penalties()
    scratch: tuple[
        DataFrame, ...
    ] = ()  # materialized DataFrames backing newly trained vectors

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        how: str = "left",
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add the prediction, null for an unknown user or item. An inner join drops those rows."""
        joined = self.with_vectors(df, how, hot_keys)
        return joined.select(*df.columns, self.prediction.alias(output_col))

    @property
    def prediction(self) -> Column:
        """Prediction expression over the joined vectors; null if either vector is null."""
        return dot("user_factors", "item_factors", self.options.n_factors)

    def with_vectors(
        self,
        df: DataFrame,
        how: str = "left",
        hot_keys: HotKeys | None = None,
        extra_lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Add ``item_factors`` and ``user_factors``. An inner join drops cold-start rows.

        Any ``extra_lookups``, keyed by item or user, are joined in the same two shuffles.
        """

        def build_lookup(table: DataFrame, entity: str) -> Lookup:
            key = f"{entity}_id"
            factors = F.col("factors").alias(f"{entity}_factors")
            return Lookup.measure(table.select(key, factors), key)

        tasks = partial(build_lookup, self.items, "item"), partial(
            build_lookup, self.users, "user"
        )
        lookups = sorted(
            [*extra_lookups, *run_concurrently(df.sparkSession, *tasks)],
            key=lambda x: x.keys,
        )
        return join_lookups(df, *lookups, how=how, hot_keys=hot_keys)

    def as_table(self) -> DataFrame:
        """Return ``(entity, id, n, factors)`` for every user and item."""
        combined = self.users.select(F.lit("user"), "*").union(
            self.items.select(F.lit("item"), "*")
        )
        return combined.toDF("entity", "id", "n", "factors")

    def vectors_for_new_users(self, ratings: DataFrame) -> DataFrame:
        """Compute fold-in vectors from new users' ratings of known items, without retraining."""
        users, items = run_concurrently(
            ratings.sparkSession,
            lambda: Lookup.measure(self.users.select("user_id"), "user_id"),
            lambda: Lookup.measure(self.items.select("item_id"), "item_id"),
        )
        new_user_ratings = materialize(
            join_lookups(ratings.select(*RATING_TRIPLE), users, how="anti")
        )
        known_item_ratings = materialize(
            join_lookups(new_user_ratings, items, how="semi")
        )
        release(new_user_ratings)
        with Factorization(known_item_ratings, [self.options]) as solver:
            release(known_item_ratings)
            return solver.solve_users(self.items, self.l1_penalties.user)

    def with_users(self, new_users: DataFrame) -> "FactorModel":
        """Return a copy with ``new_users`` appended and existing vectors unchanged."""
        return replace(self, users=self.users.unionByName(new_users))

    def with_items(self, new_items: DataFrame) -> "FactorModel":
        """Return a copy with ``new_items`` appended and existing vectors unchanged."""
        return replace(self, items=self.items.unionByName(new_items))

    def save(self, path: str, **metadata) -> "FactorModel":
        """Atomically replace the model at ``path`` and return the reloaded model."""
        spark = self.users.sparkSession
        metadata |= dict(
            options=self.options._asdict(), l1_penalties=self.l1_penalties._asdict()
        )
        with new_version(spark, path, **metadata) as version:
            run_concurrently(
                spark,
                lambda: self.users.write.parquet(f"{version.folder}/users"),
                lambda: self.items.write.parquet(f"{version.folder}/items"),
            )
        return self.load(spark, path)

    def release(self) -> None:
        """Release the vectors materialized during training. Saved models are unaffected."""
        release(*self.scratch)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load the latest model version from ``path``."""
        version = get_latest_version(spark, path)

        def read_factors(entity: str) -> DataFrame:
            schema = f"{entity}_id long, n long, factors array<float>"
            return spark.read.schema(schema).parquet(f"{version.folder}/{entity}s")

        options = FactorOptions(**version.facts["options"])
        l1_penalties = L1Penalties(**version.facts.get("l1_penalties", {}))
        return cls(options, read_factors("user"), read_factors("item"), l1_penalties)


@dataclass(frozen=True)
class FactorSearch:
    """Cross-validated RMSE per candidate, or None if no held-out rating could be scored."""

    spark: SparkSession
    cv_rmse: dict[FactorOptions, float | None]

    @property
    def best(self) -> FactorOptions:
        """The candidate with the lowest RMSE. Ties go to fewer factors, then smaller penalties."""

        def sort_key(options: FactorOptions) -> tuple[float, FactorOptions]:
            error = self.cv_rmse[options]
            return math.inf if error is None else round(error, TIE_DECIMALS), options

        return min(self.cv_rmse, key=sort_key)

    def as_table(self) -> DataFrame:
        """Return ``(n_factors, user_penalty, item_penalty, cv_rmse, is_best)`` per candidate."""
        return create_small_dataframe(
            self.spark,
            [
                (*options, error, options == self.best)
                for options, error in self.cv_rmse.items()
            ],
            "n_factors int, user_penalty double, item_penalty double, cv_rmse double, "
            "is_best boolean",
        )


def fit_factors(
    ratings: DataFrame,
    options: FactorOptions = STANDARD_OPTIONS,
    n_iterations: int = TRAINING_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit user and item vectors to ``(user_id, item_id, rating)`` rows using ALS."""
    with Factorization(ratings, [options]) as solver:
        result = solver.alternate(solver.random_start(seed), range(1, n_iterations + 1))
    return _build_model(options, result)


def cross_validate_factors(
    ratings: DataFrame,
    grid: Sequence[FactorOptions] = OPTION_GRID,
    n_folds: int = TUNING_FOLDS,
    n_iterations: int = TUNING_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> FactorSearch:
    """Cross-validate all candidates on the same folds, batching training runs where efficient.

    Scaling the user vectors up and the item vectors down leaves predictions unchanged, so only
    the product of the two penalties matters. Equivalent candidates are trained once.
    """

    def balance_penalties(options: FactorOptions) -> FactorOptions:
        penalty = math.sqrt(options.user_penalty * options.item_penalty)
        return FactorOptions(options.n_factors, penalty, penalty)

    def cross_validate(
        candidates: Sequence[FactorOptions],
    ) -> dict[FactorOptions, float | None]:
        with Factorization(
            ratings, candidates, n_folds, rating_fold(n_folds, seed)
        ) as solver:
            result = solver.alternate(
                solver.random_start(seed),
                range(1, n_iterations + 1),
                measured=[n_iterations],
                keep_vectors=False,
            )
        mean_errors = (
            result.errors().groupBy("candidate").agg(F.avg("holdout_rmse")).collect()
        )
        release(result.results)
        return {candidates[i]: error for i, error in mean_errors}

    errors = {}
    for batch in group_candidates(
        sorted(set(map(balance_penalties, grid))), ratings.count()
    ):
        errors |= cross_validate(batch)
    cv_rmse = {options: errors.get(balance_penalties(options)) for options in grid}
    return FactorSearch(ratings.sparkSession, cv_rmse)


def fit_tuned_factors(
    ratings: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[FactorModel, FactorSearch]:
    """Run a grid search, then refit on all ratings with the best hyperparameters."""
    search = cross_validate_factors(ratings, seed=seed)
    return fit_factors(ratings, search.best, seed=seed), search


def train_with_curve(
    train: DataFrame,
    holdout: DataFrame,
    path: str,
    options: FactorOptions = STANDARD_OPTIONS,
    n_iterations: int = TRAINING_ITERATIONS,
    checkpoint_interval: int = ITERATIONS_PER_SAVE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the model at ``path`` up to ``n_iterations`` and return the per-iteration errors.

    The vectors and learning curve are checkpointed during training. Training resumes from an
    existing checkpoint, whether the previous run was interrupted or requested fewer iterations.
    Raises ``ValueError`` if the options, seed or ratings differ from the checkpoint's.
    """
    spark = train.sparkSession
    train = train.select(*RATING_TRIPLE)
    holdout = holdout.select(*RATING_TRIPLE)
    digests = run_concurrently(
        spark, partial(content_digest, train), partial(content_digest, holdout)
    )
    run_config = {"options": list(options), "seed": seed, "inputs": digests}
    checkpoint = find_latest_version(spark, path)
    if checkpoint and checkpoint.facts.get("run") != run_config:
        raise ValueError(
            f"{path} holds a run with other settings: {checkpoint.facts.get('run')}"
        )
    curve = checkpoint.facts["curve"] if checkpoint else []

    if len(curve) < n_iterations:
        ratings = holdout.withColumn("trial", F.lit(0)).unionByName(
            train, allowMissingColumns=True
        )
        with Factorization(ratings, [options], held_out_in=F.col("trial")) as solver:
            items = (
                FactorModel.load(spark, path).items
                if checkpoint
                else solver.random_start(seed)
            )
            while iterations := range(len(curve) + 1, n_iterations + 1)[
                :checkpoint_interval
            ]:
                result = solver.alternate(items, iterations, measured=iterations)
                curve += sorted(result.errors().drop("trial", "candidate").collect())
                items = (
                    _build_model(options, result)
                    .save(path, curve=curve, run=run_config)
                    .items
                )
                release(result.results)
    return create_small_dataframe(spark, curve[:n_iterations], _CURVE_SCHEMA)


def _build_model(options: FactorOptions, result: FactorizationResult) -> FactorModel:
    vectors = result.vectors("user"), result.vectors("item")
    return FactorModel(options, *vectors, scratch=(result.results,))
