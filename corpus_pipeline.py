"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage processes texts without truncation, passes
extra columns through regardless of their names, and returns an empty result for empty input.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.expressions import WORD
from halfstar.llm.inputs import read_benchmark, read_documents
from halfstar.llm.jobs import LANGUAGE_MODEL
from halfstar.llm.language import LanguageModel, fit_language_model
from halfstar.llm.line_templates import drop_recurring_lines
from halfstar.llm.mixing import mix_sources
from halfstar.llm.rows import namespace_columns, store, restore_columns
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.stages import publish_stages, get_stage_stats
from halfstar.session import release


@dataclass(frozen=True)
class Options:
    """Configuration for a pipeline run.

    ``model_dir`` points to a saved language model, which allows an unlabelled corpus. ``languages``
    lists the languages to keep (default: all the model knows). Sources are sampled for ``epochs``
    epochs using the relative ``weights`` (default: the square root of each source's size).
    """

    model_dir: str | None = None
    languages: Sequence[str] | None = None
    weights: Mapping[str | None, float] | None = None
    epochs: float = 1.0
    seed: int = DEFAULT_SEED


def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = Options()
) -> DataFrame:
    """Fit or load a language ID model and drop documents it cannot confidently classify.

    Texts that are null, empty, contain no letters or tie between languages are dropped. Rows with a
    null label or id are classified normally, and duplicate rows get the same result. If there are
    no labels to train on, a warning is emitted and every text containing a letter is kept.
    """
    if options.model_dir:
        model = LanguageModel.load(spark, f"{options.model_dir}/{LANGUAGE_MODEL}")
    else:
        model = fit_language_model(docs)
    if model.profiles.languages:
        return model.keep_identified(docs, languages=options.languages)
    unclassified = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not unclassified.isEmpty():
        warnings.warn("no language was learned, so none is rejected", stacklevel=2)
    return unclassified


def deduplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = Options()
) -> DataFrame:
    """Remove recurring lines and drop documents left without any words as a result.

    The first document in a large near-duplicate group keeps its lines; otherwise the whole group
    would be dropped before the next stage could pick a representative. Null ids sort last, and a
    text hash breaks ties. Identical texts get the same result, null and empty texts are kept, and
    ``n_chars`` is recomputed.
    """
    cleaned = drop_recurring_lines(
        namespace_columns(docs, "doc_id", "text"), spare_originals=True
    )
    cleaned = cleaned.filter((cleaned.n_dropped == 0) | cleaned.text.rlike(WORD))
    return restore_columns(
        cleaned, docs, text=cleaned.text, n_chars=F.length(cleaned.text).cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = Options()
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, duplicate rows collapse to one, and null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = Options()
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of its id.

    Duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = Options()
) -> DataFrame:
    """Resample the sources to their target weights, and shuffle the rows.

    Null is treated as a separate source, null and empty texts have size zero, and duplicate rows
    get the same sample count. Added columns overwrite existing columns of the same name.
    """
    return mix_sources(docs, options.weights, epochs=options.epochs, seed=options.seed)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
) -> DataFrame:
    """Run all stages on the documents in a data directory, writing each result as Parquet.

    If ``output_dir`` is set, all results are saved there and an interrupted run resumes after its
    last completed stage. Otherwise each result is temporary and is released once the next one is
    written. Raises ``ValueError`` if texts exist but none is labelled and ``model_dir`` is unset.
    """
    docs = read_documents(spark, sf_dir, "source")
    if not options.model_dir:
        texts = read_documents(spark, sf_dir, "lang").dropna(subset="text")
        if texts.dropna(subset="lang").isEmpty() and not texts.isEmpty():
            raise ValueError(
                "no text has a language label; name a model_dir from train_models"
            )
    stages = [(name, partial(stage, options=options)) for name, stage in STAGES]
    if output_dir:
        return publish_stages(spark, stages, sf_dir, output_dir, repr(options))
    for _, stage in stages:
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def get_stage_yields(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Return document and byte counts per source after each stage of a completed run."""
    return get_stage_stats(spark, STAGES, sf_dir, output_dir)
