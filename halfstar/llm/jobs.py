"""Job entry points that run each corpus operator on a data directory, with production defaults.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``).
Decontamination also reads ``benchmark.parquet`` (``item_id``, ``text``), and the vector jobs read
``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). Jobs that use a model load it from
``model_dir``, as written by :func:`train_models`, and train one only if ``model_dir`` is not set.
List and mapping options also accept JSON strings, as passed on the command line.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.draws import DEFAULT_SEED
from halfstar.llm import personal_data, secret_scan
from halfstar.llm.decontamination import ContaminationRules, flag_contamination
from halfstar.llm.embedding_dedup import MIN_COSINE, audit_links, group_similar_vectors
from halfstar.llm.hard_negatives import MiningRules, mine_hard_negatives
from halfstar.llm.inputs import read_benchmark, read_documents, read_embeddings
from halfstar.llm.katz import KatzModel, fit_katz_model
from halfstar.llm.language import LanguageModel, fit_language_model
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.line_templates import TemplateRules, drop_recurring_lines
from halfstar.llm.manifest import Manifest, build_manifest, check_proofs
from halfstar.llm.mixing import mix_sources
from halfstar.llm.projection_forest import ForestConfig
from halfstar.llm.quality import DEFAULT_RULES, STOP_WORDS, Rule, assess_quality
from halfstar.llm.secret_scan import (
    SecretModel,
    fit_secret_model,
    generate_labelled_samples,
    scan_secrets,
)
from halfstar.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from halfstar.llm.spans import Detector, format_spans, filter_by_kinds
from halfstar.session import release, create_small_dataframe

KATZ_MODEL = "katz_model"
LANGUAGE_MODEL = "language_model"
SECRET_MODEL = "secret_model"


def train_models(
    spark: SparkSession, data_dir: str, model_dir: str, order: int = 2
) -> DataFrame:
    """Train the Katz, language ID and secret detection models, and save them to ``model_dir``."""
    docs = read_documents(spark, data_dir, "lang")
    paths = {
        name: f"{model_dir}/{name}"
        for name in (KATZ_MODEL, LANGUAGE_MODEL, SECRET_MODEL)
    }
    fit_language_model(docs).save(spark, paths[LANGUAGE_MODEL])
    fit_secret_model(generate_labelled_samples(docs)).save(spark, paths[SECRET_MODEL])
    katz = fit_katz_model(docs, order)
    katz.save(paths[KATZ_MODEL])
    release(*katz.tables)
    return create_small_dataframe(spark, paths.items(), "model string, path string")


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, order: int = 2
) -> DataFrame:
    """Score each document with a Katz backoff model trained on 90% of the corpus.

    With a saved model, the training set is unknown, so ``held_out`` is null.
    """
    docs = read_documents(spark, data_dir)
    if model_dir:
        model = KatzModel.load(spark, f"{model_dir}/{KATZ_MODEL}")
        held_out = _null_boolean()
    else:
        held_out = _is_held_out(one_in=10)
        model = fit_katz_model(docs.filter(~held_out), order)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the spans of keys, tokens and passwords in each document, omitting their values."""
    docs = read_documents(spark, data_dir)
    if model_dir:
        model = SecretModel.load(spark, f"{model_dir}/{SECRET_MODEL}")
    else:
        model = fit_secret_model(generate_labelled_samples(docs))
    return _span_report(scan_secrets(docs, model), secret_scan.KNOWN_FORMATS)


def language_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 20% of the labels for evaluation.

    With a saved model the corpus needs no labels, and ``held_out`` is null.
    """
    docs = read_documents(spark, data_dir)
    if model_dir:
        model = LanguageModel.load(spark, f"{model_dir}/{LANGUAGE_MODEL}")
        held_out = _null_boolean()
    else:
        held_out = _is_held_out(one_in=5)
        model = fit_language_model(
            read_documents(spark, data_dir, "lang").filter(~held_out)
        )
    return model.identify(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, Sequence[float | None]] | str | None = None,
    stop_words: Collection[str] | str | None = None,
) -> DataFrame:
    """Apply the quality rules to each document; ``base_failed`` flags short or repetitive ones.

    ``limits`` overrides the minimum and maximum of individual metrics, for example
    ``{"n_words": [50, null]}``. The default stop words are English, French, German and Spanish.
    """
    rules = {rule.measure: rule for rule in DEFAULT_RULES}
    rules |= {
        name: Rule(name, *bounds)
        for name, bounds in (_parse_json_option(limits) or {}).items()
    }
    docs = read_documents(spark, data_dir)
    stop_words = _parse_json_option(stop_words) or STOP_WORDS
    return assess_quality(docs, list(rules.values()), stop_words).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def contamination_report(
    spark: SparkSession,
    data_dir: str,
    min_coverage: float = ContaminationRules.min_coverage,
    min_tokens: int = ContaminationRules.min_tokens,
) -> DataFrame:
    """Report the benchmark items in each document, verbatim or with different numbers and names.

    Items with identical templates are reported under their minimum id.
    """
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    rules = ContaminationRules(min_coverage=min_coverage, min_tokens=min_tokens)
    flagged = flag_contamination(docs, benchmark, rules)
    leaks = F.col("leaks")
    return flagged.select(
        "doc_id",
        "contaminated",
        F.array_join(F.array_distinct(leaks.item_id.cast("array<string>")), ",").alias(
            "item_ids"
        ),
        F.zeroifnull(F.array_max(leaks.coverage)).alias("coverage"),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = DEFAULT_SEED,
    weights: Mapping[str | None, float] | str | None = None,
) -> DataFrame:
    """Resample the sources by relative ``weights``, or by a power of their size, and shuffle."""
    docs = read_documents(spark, data_dir, "source")
    return mix_sources(docs, _parse_json_option(weights), exponent, epochs, seed=seed)


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_documents: int = TemplateRules.min_documents
) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document.

    The first document in a near-duplicate group keeps its lines, so no text is lost entirely.
    """
    rules = TemplateRules(min_documents=min_documents)
    cleaned = drop_recurring_lines(
        read_documents(spark, data_dir), rules, spare_originals=True
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses; the ``base`` columns cover exact name matches only."""

    def join_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mentions = F.col("mentions")
    notices = F.col("notices")
    max_notice_score = F.zeroifnull(F.array_max(notices.score))
    spans = F.transform(notices, lambda notice: notice.withField("kind", notice.label))
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.word).alias("first_word"),
        F.array_max(mentions.word).alias("last_word"),
        join_labels(mentions.label).alias("base_labels"),
        join_labels(F.concat(mentions.label, notices.label)).alias("labels"),
        F.when(F.size(mentions) > 0, 1.0).otherwise(max_notice_score).alias("score"),
        format_spans(spans).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of personal identifiers (PII) in each document, omitting their values."""
    scanned = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _span_report(scanned, personal_data.KNOWN_FORMATS)


def similar_vector_groups(
    spark: SparkSession,
    data_dir: str,
    min_cosine: float = MIN_COSINE,
    recall: float = ForestConfig.recall,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each vector's near-duplicate count and the minimum id in its group."""
    forest_config = ForestConfig(recall=recall, seed=seed)
    grouped = group_similar_vectors(
        read_embeddings(spark, data_dir), min_cosine, forest_config
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def link_recall(
    spark: SparkSession,
    data_dir: str,
    query_every: int = 20,
    min_cosine: float = MIN_COSINE,
    recall: float = ForestConfig.recall,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the recall of ``similar_vector_groups`` against a brute-force search.

    Each vector whose id is a multiple of ``query_every`` is compared with all others. The result is
    a single row, with a null ``recall`` if the query vectors have no near duplicates.
    """
    forest_config = ForestConfig(recall=recall, seed=seed)
    audited = audit_links(
        read_embeddings(spark, data_dir), query_every, min_cosine, forest_config
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("n_links", "n_true_links")
    ]
    totals = audited.agg(F.count("*").alias("n_queries"), *sums)
    return totals.withColumn("recall", F.try_divide("n_links", "n_true_links"))


def training_triplets(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    n_positives: int = MiningRules.n_positives,
    n_negatives: int = MiningRules.n_negatives,
    low_percent: int = MiningRules.low_percent,
    high_percent: int = MiningRules.high_percent,
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_every``."""
    rules = MiningRules(n_positives, n_negatives, low_percent, high_percent)
    vectors = read_embeddings(spark, data_dir, "label")
    return mine_hard_negatives(vectors, F.col("vec_id") % anchor_every == 0, rules)


def publish_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Save a Merkle manifest of the documents and return its root and per-language digests."""
    return (
        build_manifest(read_documents(spark, data_dir, "lang"))
        .save(manifest_dir)
        .summary()
    )


def verify_documents(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify whether each document is included in a published manifest.

    If ``trusted_root`` is set, a manifest that does not hash to it is rejected.
    """
    return _load_published_manifest(spark, manifest_dir, trusted_root).verify(
        read_documents(spark, data_dir)
    )


def corpus_changes(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """List the documents that were removed, added or changed since a manifest was published.

    If ``trusted_root`` is set, a manifest that does not hash to it is rejected.
    """
    return _load_published_manifest(spark, manifest_dir, trusted_root).changes(
        read_documents(spark, data_dir)
    )


def certified_documents(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """Return the documents with Merkle proofs, so they can be verified without the manifest.

    If ``trusted_root`` is set, a manifest that does not hash to it is rejected.
    """
    return _load_published_manifest(spark, manifest_dir, trusted_root).certify(
        read_documents(spark, data_dir)
    )


def check_certified(spark: SparkSession, data_dir: str, trusted_root: str) -> DataFrame:
    """Tell for each document from ``certified_documents`` whether its proof leads to the root."""
    return check_proofs(read_documents(spark, data_dir), trusted_root).select(
        "doc_id", "verified"
    )


def _load_published_manifest(
    spark: SparkSession, manifest_dir: str, trusted_root: str | None
) -> Manifest:
    manifest = Manifest.load(spark, manifest_dir)
    return manifest if trusted_root is None else manifest.authenticated(trusted_root)


def _parse_json_option(option: Any) -> Any:
    return json.loads(option) if isinstance(option, str) else option


def _is_held_out(one_in: int) -> Column:
    """Return whether a document is in the holdout set; always false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(0)


def _null_boolean() -> Column:
    return F.lit(None).cast("boolean")


def _span_report(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Count and hash the spans matched by ``detectors``, and list the spans of all kinds."""
    spans = F.col("spans")
    kinds = [detector.kind for detector in detectors]
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kinds(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kinds(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
