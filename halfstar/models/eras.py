"""Time-varying effects based on change point detection.

Residuals of the regularized effects model are treated as time series: first globally, then per
item, then per user, each after subtracting the previous levels. Each series is split at its change
points into segments called eras, and each era gets a regularized effect. A series with no change
point gets no effect, so stable items and users avoid the noise that fixed calendar bins would fit.

Ratings are aggregated by day before a series is collected, so its size does not depend on
popularity. Series with too little daily variation to contain a change point skip the Python UDF.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.numeric import TIE_DECIMALS
from halfstar.kernels.mean_shifts import MIN_SHIFT_SCORE, find_shifts
from halfstar.models.effects import EFFECTS_MODEL, EffectsModel, fit_effects
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import materialize, release
from halfstar.sources.tables import RATING_TRIPLE
from halfstar.sources.versions import get_latest_version, new_version

ERA_MODEL = "era_model"

# Regularization strength per era, as a pseudo-count of ratings with zero residual.
ERA_PENALTY = 5.0

# Grouping key for each series type, in fitting order. ``_all`` is 0 on every dated row.
_KEYS = dict(all="_all", item="item_id", user="user_id")
_ERAS_SCHEMA = "starts array<int>, sizes array<long>, effects array<double>"


@dataclass(frozen=True)
class EraModel:
    """Static effects plus the eras of each series. The first era has no entry in ``starts``."""

    effects: EffectsModel
    eras: dict[str, Lookup]

    def predict(self, df: DataFrame, time_col: str = "rated_at") -> DataFrame:
        """Add ``static_prediction`` and the ``prediction`` as of the date in ``time_col``.

        The first and last eras are open-ended. Unknown users and items have no effects, and rows
        with a null timestamp get no era effect.
        """
        static_df = self.effects.with_effects(df).select(
            *df.columns,
            *_time_series_columns(time_col),
            self.effects.baseline.alias("static_prediction"),
        )
        scored = static_df.withColumn("prediction", static_df.static_prediction)
        return reduce(_apply_era_effects, self.eras.values(), scored).drop(
            "_all", "_day"
        )

    def as_table(self) -> DataFrame:
        """Return ``(entity, id, first_day, last_day, n, effect)`` per era. Open ends are null."""
        tables = [
            eras.table.select(F.lit(entity), "*") for entity, eras in self.eras.items()
        ]
        series = reduce(DataFrame.union, tables).toDF(
            "entity", "id", "starts", "sizes", "effects"
        )
        eras = series.select("*", F.posexplode("sizes").alias("at", "n"))
        return eras.select(
            "entity",
            "id",
            F.date_from_unix_date(F.get("starts", eras.at - 1)).alias("first_day"),
            F.date_from_unix_date(F.get("starts", eras.at) - 1).alias("last_day"),
            "n",
            eras.effects[eras.at].alias("effect"),
        )

    def save(self, path: str) -> "EraModel":
        """Atomically replace the model at ``path`` and return the reloaded model."""
        spark = self.effects.items.table.sparkSession
        with new_version(spark, path) as version:
            self.effects.save(f"{version.folder}/{EFFECTS_MODEL}")
            for entity, eras in self.eras.items():
                eras.table.write.parquet(f"{version.folder}/{entity}")
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EraModel":
        """Load the latest model version from ``path``."""
        folder = get_latest_version(spark, path).folder

        def read_lookup(entity: str, key: str) -> Lookup:
            table = spark.read.schema(f"{key} long, {_ERAS_SCHEMA}").parquet(
                f"{folder}/{entity}"
            )
            return Lookup.measure(table, key)

        effects = EffectsModel.load(spark, f"{folder}/{EFFECTS_MODEL}")
        return cls(
            effects, {entity: read_lookup(entity, key) for entity, key in _KEYS.items()}
        )


def fit_eras(
    ratings: DataFrame, min_score: float = MIN_SHIFT_SCORE, penalty: float = ERA_PENALTY
) -> EraModel:
    """Fit the model on valid ratings. Rows with null ``rated_at`` affect only static effects."""
    if min_score <= 0 or penalty < 0:
        raise ValueError(
            f"need a positive score and no negative penalty: {min_score}, {penalty}"
        )
    effects, eras = fit_effects(ratings), {}
    dated = ratings.select(*RATING_TRIPLE, *_time_series_columns("rated_at")).dropna()
    scored = static_df = materialize(effects.predict(dated))
    for entity, key in _KEYS.items():
        eras[entity] = Lookup.build(
            _segment_residuals(scored, key, min_score, penalty), key
        )
        scored = _apply_era_effects(scored, eras[entity])
    release(static_df)
    return EraModel(effects, eras)


def _time_series_columns(time_col: str) -> list[Column]:
    # Derive the global series key from the date, because a literal would not act as a join key.
    day = F.unix_date(F.col(time_col).cast("date"))
    return [day.alias("_day"), F.when(day.isNotNull(), 0).cast("long").alias("_all")]


def _apply_era_effects(scored: DataFrame, eras: Lookup) -> DataFrame:
    day = F.col("_day")
    era_index = F.array_size(F.filter("starts", lambda start: start <= day))
    effect = F.zeroifnull(F.when(day.isNotNull(), F.get("effects", era_index)))
    joined = join_lookups(scored, eras.select("starts", "effects"))
    return joined.withColumn("prediction", joined.prediction + effect).select(
        *scored.columns
    )


def _segment_residuals(
    scored: DataFrame, key: str, min_score: float, penalty: float
) -> DataFrame:
    """Segment each key's residuals into eras, omitting keys with no change point."""

    @F.arrow_udf(_ERAS_SCHEMA)
    def segment_series(batch: pa.Array) -> pa.Array:
        starts, sizes, effects = [], [], []
        for key_series in batch:
            days, counts, totals = (
                field.to_numpy() for field in key_series.values.flatten()
            )
            change_points = find_shifts(days, counts, totals, min_score, TIE_DECIMALS)
            starts.append([day for day, *_ in change_points])
            offsets = np.searchsorted(days, [days[0], *starts[-1]])
            sizes.append(np.add.reduceat(counts, offsets))
            effects.append(np.add.reduceat(totals, offsets) / (sizes[-1] + penalty))
        list_types = map(pa.list_, (pa.int32(), pa.int64(), pa.float64()))
        arrays = [*map(pa.array, (starts, sizes, effects), list_types)]
        return pa.StructArray.from_arrays(arrays, ["starts", "sizes", "effects"])

    daily = scored.groupBy(key, "_day").agg(
        F.count("*").alias("n"), F.sum(scored.rating - scored.prediction).alias("total")
    )
    # The between-day sum of squares is an upper bound on what any single split can explain.
    between_day_ss = F.sum(daily.total**2 / daily.n) - F.sum("total") ** 2 / F.sum("n")
    series = daily.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_day", "n", "total"))).alias("days"),
        between_day_ss.alias("explained"),
    )
    candidates = series.filter(series.explained >= min_score**2 * (1 - 1e-6))
    segmented = candidates.select(key, F.inline(F.array(segment_series("days"))))
    return segmented.filter(F.size("starts") > 0)
