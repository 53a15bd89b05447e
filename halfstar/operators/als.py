"""Alternating least squares for skewed rating matrices, where one row may hold a third of the data.

It minimizes the same objective as ``pyspark.ml.recommendation.ALS``. That estimator processes all
ratings of an item in one task, requires 32-bit ids, cannot resume from saved vectors and trains one
candidate at a time. The jobs in this project cannot accept any of these four limitations.

Users and items are hashed into blocks of bounded size, one per partition. Each half-iteration is
one shuffle: a block receives its neighbors' vectors, solves for its own, and routes them to the
blocks that need them next. The entries of a hot row stay partitioned by neighbor, and those blocks
send partial sums of the normal equations to the block that owns the row. The result is exact, and
task size does not grow with the row.

Ratings stay resident in their blocks, so only vectors are shuffled. Many vectors are needed by
nearly every block, so blocks form groups that share one copy. Vectors of singleton users (those
with one entry) are not shuffled: the item's block recomputes them from its previous item vectors.

Shuffle files are retained until their job ends. Training therefore runs as short jobs that each
materialize the latest vectors once and release everything else, so disk usage does not grow with
the number of iterations or trials.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.draws import uniform
from halfstar.kernels import als_blocks
from halfstar.kernels.als_blocks import (
    MAX_SLOTS,
    HalfIteration,
    pad_to_schema,
    build_message_schema,
)
from halfstar.kernels.least_squares import Ridge
from halfstar.operators.als_layout import RowSizes, materialize_layouts
from halfstar.operators.dense import array_total, gram_matrix
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.operators.resident import ResidentBlocks
from halfstar.session import run_concurrently, materialize, release

# A block holds compressed entries, at about four bytes each, and up to 384 MB of vectors.
MAX_BLOCK_CELLS = 50_000_000
MAX_BLOCK_NUMBERS = 96_000_000
MIN_BLOCK_ELEMENTS = 100_000

# Blocks are processed in chunks of this many entries, or fewer if the vectors are wide.
MAX_CHUNK_CELLS = 500_000
MAX_CHUNK_ELEMENTS = 16_000_000

# Training candidates together takes more blocks, and a vector is sent to each block that needs it.
# Candidates share a run as long as one step of one trial shuffles at most this many full blocks,
# or a block still fits this many of their vectors.
MAX_SHARED_BLOCKS = 8
SHARED_BLOCK_VECTORS = 3_000_000

# Trials are batched into one job while their shuffle size per iteration is within the first limit.
# Iterations are batched while the job's total across its trials is within the second.
SHARED_TRIALS_BYTES = 1024**3
SHARED_ITERATIONS_BYTES = 2560 * 1024**2
MAX_ITERATIONS_PER_JOB = 5

# Both limits scale down for smaller tables, keeping shuffle files proportional to the input.
JOB_BYTES_PER_RATING = 56
MIN_JOB_BYTES = 192 * 1024**2

# A single trial targets one block per core up to this count, or half the cores if that is more.
FULLY_USED_CORES = 4

# Grouped blocks read more data, so group only if it cuts shuffle volume below this fraction.
MAX_TEAM_TRAFFIC = 0.75

# A row is hot if it exceeds this fraction of an average block, or half a chunk.
HOT_KEY_FRACTION = 1 / 8

INIT_NOISE_SCALE = 0.5

_SIDES = ("user", "item")


class FactorOptions(NamedTuple):
    """The loss per rating is ``(rating - p.q)^2 + user_penalty |p|^2 + item_penalty |q|^2``."""

    n_factors: int
    user_penalty: float
    item_penalty: float


class L1Penalties(NamedTuple):
    """L1 regularization weights, applied per rating to its user and item vectors."""

    user: float = 0.0
    item: float = 0.0


def group_candidates(
    candidates: Sequence[FactorOptions], n_ratings: int
) -> list[list[FactorOptions]]:
    """Split candidates into groups that are efficient to train together at this data size."""
    block_vectors = min(max(n_ratings / MAX_SHARED_BLOCKS, 1), SHARED_BLOCK_VECTORS)
    groups, remaining_width = [], 0.0
    for options in candidates:
        if options.n_factors > remaining_width:
            groups.append([])
            remaining_width = MAX_BLOCK_NUMBERS / block_vectors
        groups[-1].append(options)
        remaining_width -= options.n_factors
    return groups


@dataclass(frozen=True)
class FactorizationResult:
    """The materialized output of a sequence of ALS steps."""

    results: DataFrame  # trial, and either solved or errors

    def vectors(self, entity: str) -> DataFrame:
        """Return ``(<entity>_id, n, factors)`` from the last iteration of a single trial."""
        return self.vectors_by_trial(entity).drop("trial")

    def vectors_by_trial(self, entity: str) -> DataFrame:
        """Return ``(trial, <entity>_id, n, factors)`` for the ids in each trial's training set."""
        entity_rows = self.results.where(F.col("solved.entity") == entity)
        key = F.col("solved.id").alias(f"{entity}_id")
        return entity_rows.select("trial", key, "solved.n", "solved.factors")

    def errors(self) -> DataFrame:
        """Return the objective and RMSEs per trial, measured iteration and candidate index."""

        def rmse(sse_col: str, count_col: str) -> Column:
            return F.sqrt(
                F.try_divide(F.greatest(F.sum(sse_col), F.lit(0.0)), F.sum(count_col))
            )

        group_cols = [
            F.col(name).cast("int").alias(name) for name in ("iteration", "candidate")
        ]
        return (
            self.results.where(F.isnotnull("errors"))
            .select("trial", "errors.*")
            .groupBy("trial", *group_cols)
            .agg(
                (F.sum("train_squares") + F.sum("penalty")).alias("objective"),
                rmse("train_squares", "n_train").alias("train_rmse"),
                rmse("held_out_squares", "n_held_out").alias("holdout_rmse"),
                F.sum("n_held_out").cast("long").alias("n_scored"),
            )
        )


class Factorization:
    """Ratings ``(user_id, item_id, rating)``, partitioned into blocks for ALS training.

    All candidates share the same shuffles, and so do as many trials as fit. Trials are independent
    runs on the same entries, such as cross-validation folds. ``held_out_in`` gives the trial, if
    any, in which a rating is held out for evaluation. ``sends_lone_users`` shuffles singleton
    users' vectors instead of solving them twice, which helps with solvers slower than plain ridge.

    When used as a context manager, it releases the blocks on exit. Results remain available.
    """

    def __init__(
        self,
        ratings: DataFrame,
        candidates: Sequence[FactorOptions],
        n_trials: int = 1,
        held_out_in: Column | None = None,
        sends_lone_users: bool = False,
    ) -> None:
        if not candidates or any(min(options) <= 0 for options in candidates):
            raise ValueError(
                f"factor counts and penalties must be positive: {candidates}"
            )
        self._spark = ratings.sparkSession
        self._candidates = candidates
        self._n_trials = n_trials
        self._sends_lone_users = sends_lone_users
        self._width = sum(options.n_factors for options in candidates)
        self._chunk_cells = min(MAX_CHUNK_CELLS, MAX_CHUNK_ELEMENTS // self._width)

        trial = F.lit(held_out_in).cast("int")
        ratings = ratings.select(
            *[F.col(f"{entity}_id").cast("long") for entity in _SIDES],
            F.col("rating").cast("double"),
            F.when(trial.between(0, n_trials - 1), trial)
            .otherwise(-1)
            .alias("held_out_in"),
        )
        stats = ratings.agg(F.count("*"), F.zeroifnull(F.avg("rating")))
        self._n_ratings, self._mean = stats.first()
        self._sizes = RowSizes(ratings, self._n_ratings)
        self._job_bytes = max(JOB_BYTES_PER_RATING * self._n_ratings, MIN_JOB_BYTES)
        self._trials_per_job, self._blocks_per_trial, self._iteration_bytes = (
            self._plan_jobs()
        )
        self._n_seats = self._count_seats(self._blocks_per_trial)

        self._layouts = self._lay_out(ratings)
        self._stored = [self._sizes.table, self._layouts]
        sides = run_concurrently(
            self._spark, *[partial(self._settle, entity) for entity in _SIDES]
        )
        self._blocks = dict(zip(_SIDES, sides, strict=True))

    def __enter__(self) -> "Factorization":
        return self

    def __exit__(self, *_) -> None:
        for blocks in self._blocks.values():
            blocks.release()
        release(*self._stored)

    def random_start(self, seed: int, mean: float | None = None) -> DataFrame:
        """Return randomly initialized item vectors as ``(item_id, factors)``.

        The first factor is initialized to encode ``mean`` (the mean rating by default), split
        between users and items in the ratio that their penalties favor. Training would otherwise
        spend many iterations learning the mean.
        """
        mean = self._mean if mean is None else mean

        def scale_vector(options: FactorOptions) -> Column:
            scale = (options.user_penalty / options.item_penalty) ** 0.25
            return F.transform(
                F.slice("drawn", 1, options.n_factors), lambda x: scale * x
            )

        def sample_factor(k: Column) -> Column:
            offset = F.when(k == 1, math.sqrt(abs(mean))).otherwise(0.0)
            return offset + INIT_NOISE_SCALE * (uniform(seed, "item_id", k) - 0.5)

        positions = F.sequence(F.lit(1), F.lit(max(self._candidates).n_factors))
        factors = F.concat(*map(scale_vector, self._candidates)).cast("array<float>")
        regular_items = self._layouts.select(F.explode("item_ids").alias("item_id"))
        items = regular_items.union(self._hot_rows("item").table.select("item_id"))
        initialized = items.withColumn("drawn", F.transform(positions, sample_factor))
        return initialized.select("item_id", factors.alias("factors"))

    def alternate(
        self,
        item_vectors: DataFrame,
        iterations: Sequence[int],
        measured: Sequence[int] = (),
        keep_vectors: bool = True,
        l1_penalties: L1Penalties = L1Penalties(),
    ) -> FactorizationResult:
        """Run the given iterations, each solving for all users and then all items."""
        if not iterations:
            raise ValueError("training needs at least one iteration")
        steps = [
            self._step(
                entity,
                l1_penalty=getattr(l1_penalties, entity),
                iteration=iteration,
                measured=iteration in measured,
                keeps_vectors=keep_vectors and iteration == iterations[-1],
                is_last=iteration == iterations[-1] and entity == "item",
            )
            for iteration, entity in itertools.product(iterations, _SIDES)
        ]
        return self._run(item_vectors, steps)

    def solve_users(
        self, item_vectors: DataFrame, l1_penalty: float = 0.0
    ) -> DataFrame:
        """Return the optimal user vectors ``(user_id, n, factors)`` for fixed item vectors."""
        step = self._step("user", l1_penalty, keeps_vectors=True, is_last=True)
        return self._run(item_vectors, [step]).vectors("user")

    def _run(
        self, item_vectors: DataFrame, steps: Sequence[HalfIteration]
    ) -> FactorizationResult:
        start = self._as_state(item_vectors)
        trial_batches = _parts(range(self._n_trials), self._trials_per_job)
        results = [
            self._run_trials(start, steps, trials).results for trials in trial_batches
        ]
        if len(results) == 1:
            return FactorizationResult(*results)
        combined = FactorizationResult(materialize(reduce(DataFrame.union, results)))
        release(*results)
        return combined

    def _run_trials(
        self, start: DataFrame, steps: Sequence[HalfIteration], trials: range
    ) -> FactorizationResult:
        byte_budget = min(SHARED_ITERATIONS_BYTES, self._job_bytes)
        n_iters = byte_budget // (len(trials) * self._iteration_bytes)
        *jobs, last_job = _parts(
            steps, len(_SIDES) * min(max(n_iters, 1), MAX_ITERATIONS_PER_JOB)
        )
        state = self._in_trials(start, trials)
        for *leading_steps, last_step in jobs:
            messages = self._after(
                state, [*leading_steps, last_step._replace(pauses=True)], trials
            )
            previous, state = state, materialize(messages)
            release(previous)
        result = self._outcome(self._after(state, last_job, trials))
        release(state)
        return result

    def _after(
        self, state: DataFrame, steps: Sequence[HalfIteration], trials: range = range(1)
    ) -> DataFrame:
        """Apply the steps to the item state and return the resulting messages."""
        init_step = self._step("item", shared_gram=steps[0].ridges[0].shared_gram)
        messages = self._deliver(state, als_blocks.announce, init_step, trials)
        for previous_step, step in itertools.pairwise([init_step, *steps]):
            step = step._replace(lone_ridges=previous_step.ridges)
            messages = self._deliver(messages, als_blocks.run_step, step, trials)
        return messages

    def _outcome(self, messages: DataFrame) -> FactorizationResult:
        trial = F.floor(F.col("block") / self._blocks_per_trial).cast("int")
        result_cols = [
            name for name in messages.columns if name in ("solved", "errors")
        ]
        if "solved" in result_cols:
            messages = messages.withColumn("solved", F.explode_outer("solved.rows"))
        return FactorizationResult(
            materialize(messages.select(trial.alias("trial"), *result_cols))
        )

    def _deliver(
        self, messages: DataFrame, kernel: Callable, step: HalfIteration, trials: range
    ) -> DataFrame:
        kinds = (
            {"state"} if step.pauses else {"vectors", "kept", "hot_vectors", "moments"}
        )
        kinds |= {"errors", "solved"}.intersection(messages.columns)
        if step.measured:
            kinds |= {"held_out_moments", "errors"}
        if step.is_implicit:
            kinds |= {"gram"}
        schema = build_message_schema(
            kinds | {"solved"} if step.keeps_vectors else kinds
        )
        block_ids = range(
            trials.start * self._blocks_per_trial, trials.stop * self._blocks_per_trial
        )
        inboxes = self._blocks[step.entity].inboxes(
            messages, block_ids, for_team="vectors"
        )
        return inboxes.mapInArrow(
            lambda batches: (
                pad_to_schema(batch, schema) for batch in kernel(batches, step)
            ),
            from_arrow_schema(schema),
        )

    def _as_state(self, item_vectors: DataFrame) -> DataFrame:
        flagged = join_lookups(
            item_vectors.select("item_id", "factors"), self._hot_rows("item")
        )
        ids = F.array("item_id").alias("ids")
        hot = F.array(F.isnotnull("item_hot")).alias("hot")
        state = F.struct(
            ids, hot, F.col("factors").cast("array<float>").alias("factors")
        )
        return flagged.select(self._block("item").alias("block"), state.alias("state"))

    def _lay_out(self, ratings: DataFrame) -> DataFrame:
        """Materialize the user and item layout messages once for all trials.

        Duplicate user-item pairs are merged into one entry but keep their full weight.
        """
        assigned = join_lookups(ratings, *map(self._hot_rows, _SIDES)).select(
            self._block("user").alias("block"),
            self._block("item").alias("partner_blocks"),
            F.col("user_id").alias("ids"),
            F.col("item_id").alias("partners"),
            F.isnotnull("user_hot").alias("hot"),
            F.isnotnull("item_hot").alias("partner_hot"),
            F.col("rating").alias("means"),
            "held_out_in",
        )
        sizes = self._blocks_per_trial, self._chunk_cells
        return materialize_layouts(
            assigned, *sizes, marks_lone_users=not self._sends_lone_users
        )

    def _settle(self, entity: str) -> ResidentBlocks:
        layouts = self._layouts.where(F.col("entity") == entity).select(
            "block", "layout"
        )
        copies = self._in_trials(layouts, range(self._trials_per_job))
        return ResidentBlocks(
            copies, self._trials_per_job * self._blocks_per_trial, self._n_seats
        )

    def _hot_rows(self, entity: str) -> Lookup:
        n_half_chunks = 2 * self._n_ratings / self._chunk_cells
        max_keys = math.ceil(
            max(self._blocks_per_trial / HOT_KEY_FRACTION, n_half_chunks)
        )
        hot = self._sizes.longer_than(entity, self._n_ratings / max_keys)
        return Lookup(hot, (f"{entity}_id",), max_keys).select(
            F.lit(True).alias(f"{entity}_hot")
        )

    def _plan_jobs(self) -> tuple[int, int, int]:
        """Return trials per job, blocks per trial, and each trial's shuffle bytes per iteration."""
        for trials_per_job in range(self._n_trials, 0, -1):
            n_blocks = self._count_blocks(trials_per_job)
            n_groups = n_blocks // self._count_seats(n_blocks)
            n_bytes = (
                math.ceil(4 * n_groups * sum(self._numbers_per_block(n_groups))) + 1
            )
            if trials_per_job * n_bytes <= min(SHARED_TRIALS_BYTES, self._job_bytes):
                break
        return trials_per_job, n_blocks, n_bytes

    def _count_blocks(self, trials_per_job: int) -> int:
        cores = self._spark.sparkContext.defaultParallelism
        single_trial = self._n_trials == 1
        target = (
            max(cores // 2, FULLY_USED_CORES)
            if single_trial
            else 2 * cores // trials_per_job
        )
        parallelism = min(
            cores, target, self._n_ratings * self._width // MIN_BLOCK_ELEMENTS
        )
        n_blocks = max(math.ceil(self._n_ratings / MAX_BLOCK_CELLS), parallelism, 1)
        while max(self._numbers_per_block(n_blocks)) > MAX_BLOCK_NUMBERS:
            n_blocks += n_blocks // 16 + 1
        n_padded_blocks = n_blocks + -n_blocks % _min_block_groups(n_blocks)
        return n_padded_blocks if self._count_seats(n_padded_blocks) > 1 else n_blocks

    def _count_seats(self, n_blocks: int) -> int:
        """Return the number of blocks per block group."""
        n_groups = _min_block_groups(n_blocks)
        grouped, ungrouped = (
            n * sum(self._numbers_per_block(n)) for n in (n_groups, n_blocks)
        )
        should_group = (
            n_blocks % n_groups == 0 and grouped < MAX_TEAM_TRAFFIC * ungrouped
        )
        return n_blocks // n_groups if should_group else 1

    def _numbers_per_block(self, n_blocks: int) -> list[float]:
        counts = self._sizes.vectors_per_block(n_blocks, not self._sends_lone_users)
        return [self._width * n_vectors for n_vectors in counts]

    def _step(
        self,
        entity: str,
        l1_penalty: float = 0.0,
        shared_gram: np.ndarray | None = None,
        **kwargs: int | bool,
    ) -> HalfIteration:
        ridges, end = [], 0
        for options in self._candidates:
            columns = slice(end, end + options.n_factors)
            end = end + options.n_factors
            penalty = getattr(options, f"{entity}_penalty")
            ridges.append(Ridge(columns, penalty, l1_penalty, shared_gram))
        return HalfIteration(
            entity, ridges, self._blocks_per_trial, n_seats=self._n_seats, **kwargs
        )

    def _in_trials(self, messages: DataFrame, trials: range) -> DataFrame:
        if self._n_trials == 1:
            return messages
        offsets = [trial * self._blocks_per_trial for trial in trials]
        block_ids = F.array(*[F.col("block") + offset for offset in offsets])
        return messages.withColumn("block", F.explode(block_ids))

    def _block(self, entity: str) -> Column:
        return F.pmod(F.xxhash64(f"{entity}_id"), self._blocks_per_trial).cast("int")


class ImplicitFactorization(Factorization):
    """Implicit-feedback ALS, which also fits unobserved entries (Hu, Koren and Volinsky, 2008).

    ``pairs`` holds each observed ``(user_id, item_id)`` once, with a positive ``confidence`` c. The
    loss is ``(1 + c)(1 - p.q)^2`` plus the penalties for an observed entry, and ``(p.q)^2`` for any
    other. Summed over a row, the latter depends only on the Gram matrix of the other side. That
    small matrix is aggregated between steps, so each step still reads only observed entries.
    """

    def __init__(self, pairs: DataFrame, options: FactorOptions) -> None:
        confidences = pairs.select(
            "user_id", "item_id", F.col("confidence").alias("rating")
        )
        super().__init__(confidences, [options], sends_lone_users=True)

    def iterate(
        self, item_vectors: DataFrame
    ) -> Iterator[tuple[float, Callable[[], FactorizationResult]]]:
        """After each iteration, yield the loss and a callable that materializes the vectors.

        The callable is only valid until the next iteration is requested.
        """
        initial = item_vectors.select(
            F.col("factors").cast("array<double>").alias("vector")
        )
        gram = gram_matrix(initial, self._width)
        state = self._as_state(item_vectors).repartitionById(
            self._blocks_per_trial, "block"
        )
        self._stored.append(previous := materialize(state))
        while True:
            # The item step receives the user Gram matrix along with the user vectors.
            users = self._step("user", 0.0, gram)
            items = self._step("item", 0.0, 0 * gram)
            state = previous.select("block", "state").dropna()
            steps = users._replace(measured=True), items._replace(
                measured=True, pauses=True
            )
            self._stored.append(current := materialize(self._after(state, steps)))
            loss, gram = self._sums(current.select("errors", "gram"))
            yield float(loss), partial(self._repeat, state, users, items)
            release(previous)
            previous = current

    def _repeat(
        self, state: DataFrame, users: HalfIteration, items: HalfIteration
    ) -> FactorizationResult:
        """Recompute an iteration's vectors, which is cheaper than storing them every iteration."""
        steps = users._replace(keeps_vectors=True), items._replace(
            keeps_vectors=True, is_last=True
        )
        return self._outcome(self._after(state, steps))

    def _sums(self, messages: DataFrame) -> tuple[float, np.ndarray]:
        """Return an iteration's loss and the Gram matrix of its item vectors."""
        loss = F.zeroifnull(F.col("errors.train_squares") + F.col("errors.penalty"))
        partial_sums = F.concat(F.array(loss), F.coalesce("gram.sums", F.array()))
        stats = messages.dropna(how="all", subset=["errors", "gram"])
        totals = array_total(stats, partial_sums, 1 + self._width**2)
        return totals[0], totals[1:].reshape(self._width, self._width)


def _min_block_groups(n_blocks: int) -> int:
    """Use at least two groups so no task reads all ratings. Up to three blocks stay ungrouped."""
    return max(math.ceil(n_blocks / MAX_SLOTS), 2) if n_blocks > 3 else n_blocks


def _parts(values: Sequence, size: int) -> list[Sequence]:
    return [values[offset : offset + size] for offset in range(0, len(values), size)]
