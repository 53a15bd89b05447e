"""Language identification using word-based backoff.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean log frequency of its longest known character n-grams. The method follows
Jauhiainen, Lindén and Jauhiainen (2016), "HeLI, a Word-Based Backoff Method".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.expressions import text_or_empty
from halfstar.llm.kernels.word_backoff import (
    FEATURE_COUNTS_SCHEMA,
    UNDETERMINED,
    LanguageProfiles,
    count_features,
    identify,
)
from halfstar.llm.rows import (
    namespace_columns,
    store,
    materialize_lookup,
    restore_columns,
    with_fields,
)
from halfstar.operators.lookup import join_lookups
from halfstar.operators.ordering import top_k_rows_per_group
from halfstar.session import release
from halfstar.sources.versions import get_latest_version, new_version

# Pseudocount for a feature unseen in a language, relative to the largest training sample.
_ABSENT_COUNT = 0.1

_ENTRY_COLUMNS = ("keys", "language_numbers", "gains")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on per-language word and character n-gram frequencies."""

    profiles: LanguageProfiles

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and a ``lang_score`` from 0 to 1.

        The score is the language's posterior probability times the fraction of words with at least
        one known feature, so a text in an unknown script scores 0. Ties are broken alphabetically.
        Null texts and texts without letters are labeled ``und`` with score 0, as is every text if
        the model has no languages.

        Each row is scored independently on its full text, so there is no shuffle, and IDs and
        duplicate rows do not affect the result. Existing columns with the same name as an output
        column are overwritten. Empty input produces empty output.
        """
        return with_fields(docs, self._prediction())

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows identified as one of ``languages`` with a score of at least ``min_score``.

        Rows are returned unchanged. All of the model's languages are accepted by default. Texts
        labeled ``und`` are always dropped.
        """
        df = namespace_columns(docs, self._prediction().alias("found"))
        condition = (df.found.lang_pred != UNDETERMINED) & (
            df.found.lang_score >= min_score
        )
        if languages is not None:
            condition &= df.found.lang_pred.isin(list(languages))
        return restore_columns(df.filter(condition), docs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        profiles = self.profiles
        entries = pa.table({name: getattr(profiles, name) for name in _ENTRY_COLUMNS})
        metadata = {
            "languages": profiles.languages,
            "longest_gram": profiles.longest_gram,
        }
        with new_version(spark, path, **metadata) as version:
            spark.createDataFrame(entries).write.parquet(version.folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model version from ``path``. Its size was validated during training."""
        version = get_latest_version(spark, path)
        entries = spark.read.parquet(version.folder).toArrow()
        entries = entries.sort_by([(name, "ascending") for name in _ENTRY_COLUMNS])
        arrays = {name: entries[name].to_numpy() for name in _ENTRY_COLUMNS}
        metadata = version.facts
        return cls(
            LanguageProfiles(
                tuple(metadata["languages"]), metadata["longest_gram"], **arrays
            )
        )

    def _prediction(self) -> Column:
        profiles = self.profiles

        @F.arrow_udf("lang_pred string, lang_score double")
        def predict(texts: pa.Array) -> pa.Array:
            return identify(texts, profiles)

        return predict(text_or_empty())


def fit_language_model(
    labeled_docs: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 200_000,
    max_entries: int = 8_000_000,
    longest_gram: int = 5,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Samples the ``texts_per_language`` distinct texts with the smallest hashes in each language, up
    to ``max_texts`` in total. The model stores every sampled feature, at 16 bytes per language it
    occurs in, and is sent to the executors. If it exceeds ``max_entries`` (about 100 languages by
    default), a ``ValueError`` is raised before it is collected to the driver.
    """
    texts = labeled_docs.select(
        "lang", "text", F.xxhash64("text").alias("ticket")
    ).dropna()
    hashes = store(texts.select("lang", "ticket").distinct())
    lang_counts = materialize_lookup(hashes.groupBy("lang").count(), "lang")
    # Hashes are uniformly distributed, so only those with a low expected rank need to be sorted.
    expected_rank = (F.col("ticket") / 2.0**64 + 0.5) * F.col("count")
    candidates = join_lookups(hashes, lang_counts).filter(
        expected_rank <= 2 * texts_per_language + 30
    )
    sample_keys = top_k_rows_per_group(
        candidates, ["lang"], ["ticket"], texts_per_language
    )
    sample_keys = sample_keys.orderBy("place", "lang").limit(max_texts)
    sample = texts.join(F.broadcast(sample_keys), ["lang", "ticket"], "semi").select(
        "lang", "text"
    )

    count_fn = partial(count_features, longest_gram=longest_gram)
    partial_counts = sample.distinct().mapInArrow(count_fn, FEATURE_COUNTS_SCHEMA)
    counts = store(
        partial_counts.groupBy("lang", "level", "key").agg(F.sum("count").alias("n"))
    )
    if (n_entries := counts.count()) > max_entries:
        raise ValueError(
            f"{n_entries} entries: lower texts_per_language, or raise max_entries"
        )
    totals = counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
    totals = materialize_lookup(totals, "lang", "level")
    entries = join_lookups(counts, totals).withColumn(
        "frequency", F.col("n") / F.col("total")
    )
    max_totals = dict(totals.table.groupBy("level").max("total").collect())
    profiles = _build_profiles(
        entries.drop("n", "total").toArrow(), max_totals, longest_gram
    )
    release(hashes, lang_counts.table, counts, totals.table)
    return LanguageModel(profiles)


def _build_profiles(
    entries: pa.Table, max_totals: dict[int, int], longest_gram: int
) -> LanguageProfiles:
    entries = entries.sort_by([("key", "ascending"), ("lang", "ascending")])
    languages = sorted(entries["lang"].unique().to_pylist())
    totals = np.array([max_totals.get(level, 1) for level in range(longest_gram + 1)])
    unseen_frequency = _ABSENT_COUNT / totals[entries["level"].to_numpy()]
    return LanguageProfiles(
        tuple(languages),
        longest_gram,
        keys=entries["key"].to_numpy(),
        language_numbers=pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy(),
        gains=np.log10(entries["frequency"].to_numpy() / unseen_frequency).astype(
            np.float32
        ),
    )
