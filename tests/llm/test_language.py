import math
import zlib
from collections import Counter

import pytest

from halfstar.llm.jobs import language_report
from halfstar.llm.language import fit_language_model
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    collect_column_by_doc_id,
    create_docs_df,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_rows, get_sample_data_dir

TRAINING_ROWS = [
    (generate_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(4)
]


def fit_model_from_rows(spark, rows=TRAINING_ROWS, **options):
    return fit_language_model(
        create_small_dataframe(spark, rows, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model_from_rows(spark)


def features(word, level):
    padded = word if level == 1 else f" {word} "
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def reference_backoff(text):
    counts = {
        (language, level): Counter() for language in SYLLABLES for level in range(6)
    }
    for sample, language in TRAINING_ROWS:
        for level in range(6):
            counts[language, level].update(
                f for w in sample.split() for f in features(w, level)
            )

    def log_frequency(feature, language, level):
        profile = counts[language, level]
        max_total = max(counts[lang, level].total() for lang in SYLLABLES)
        return math.log10(
            profile[feature] / profile.total() if profile[feature] else 0.1 / max_total
        )

    scores = Counter(dict.fromkeys(SYLLABLES, 0.0))
    n_scored = 0
    for word in text.split():
        for level in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, level)
                if any(counts[lang, level][f] for lang in scores)
            ]
            if known_features:
                for language in scores:
                    log_freqs = [
                        log_frequency(feature, language, level)
                        for feature in known_features
                    ]
                    scores[language] += sum(log_freqs) / len(log_freqs)
                n_scored += 1
                break
    ((best_lang, best_score),) = scores.most_common(1)
    return best_lang, n_scored / len(text.split()) / sum(
        10 ** (s - best_score) for s in scores.values()
    )


def test_scores_match_reference_backoff(spark, model):
    texts = [
        generate_text(n, 1 + n % 2, language)
        for language in SYLLABLES
        for n in range(50, 70)
    ]
    texts += ["lla", "xwx", "xax wow", "erth мир"]
    expected = [(n, *reference_backoff(text)) for n, text in enumerate(texts)]
    assert_rows(
        model.identify(create_docs_df(spark, texts)).drop("text"),
        expected,
        tolerance=1e-4,
    )


def test_held_out_accuracy_meets_threshold(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels = {row[0]: row[2] for row in read_rows(data_dir)}
    rows = language_report(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 20), "en" if zlib.crc32(str(n).encode()) % 5 else "leak")
        for n in range(40)
    ]
    assert set(
        collect_column_by_doc_id(
            language_report(spark, write_corpus(tmp_path, rows)), "lang_pred"
        )
    ) == {"en"}


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀",
        "привет мир",
        generate_text(9, 9, "fi").upper(),
        generate_text(9, 9, "it"),
    ]
    docs_df = create_docs_df(spark, texts)
    predictions_df = model.identify(docs_df)
    assert collect_column_by_doc_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "en",
        "fi",
        "it",
    ]
    assert collect_column_by_doc_id(predictions_df, "lang_score")[:4] == [0, 0, 0, 0]
    assert collect_column_by_doc_id(model.keep_identified(docs_df), "text") == texts[4:]
    assert (
        collect_column_by_doc_id(
            model.keep_identified(docs_df, languages=["it"]), "text"
        )
        == texts[5:]
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_model_from_rows(
        spark, [("same words", "b"), ("same words", "a"), (None, "c"), ("x", None)]
    )
    assert_rows(
        tied_model.identify(create_docs_df(spark, ["words"])), [(0, "words", "a", 0.5)]
    )


def test_enforces_sample_and_model_size_limits(spark, model):
    n_entries = len(model.profiles.keys)
    assert (
        len(fit_model_from_rows(spark, max_entries=n_entries).profiles.keys)
        == n_entries
    )
    with pytest.raises(ValueError, match="lower texts_per_language"):
        fit_model_from_rows(spark, max_entries=n_entries - 1)
    assert (
        len(fit_model_from_rows(spark, texts_per_language=1).profiles.keys)
        < len(model.profiles.keys) / 2
    )
