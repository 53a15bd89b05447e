from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from corpus_pipeline import Options
from halfstar.llm.language import fit_language_model
from halfstar.llm.rows import store
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def collect_stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, data_dir))
    return results


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(500, 20)
    long_text = generate_text(501, 4000)
    clean_texts = {n: generate_text(n, 60) for n in range(40)}
    texts = {
        n: f"{text}\nseen {n} times on the site" for n, text in clean_texts.items()
    }
    texts |= {40: "1234 5678", 41: None, 42: "seen 7 times on the site"}
    texts |= {
        43: long_text,
        44: f"{long_text} more",
        45: clean_texts[0],
        46: f"{generate_text(46, 30)} {benchmark_text}",
    }
    rows = [
        (n, text, "en", f"site{n % 2}", len(text or "")) for n, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, benchmark_text)])

    results = collect_stage_results(
        spark, create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), data_dir
    )
    *filtered, mixed = (
        {row.doc_id: row for row in df.collect()} for df in results.values()
    )
    removed_ids = [
        set(before) - set(after) for before, after in pairwise([texts, *filtered])
    ]
    assert removed_ids == [{40, 41}, {42}, {44, 45}, {46}]
    assert {n: row.text for n, row in filtered[-1].items()} == clean_texts | {
        43: long_text
    }
    assert all(row.n_chars == len(row.text) for row in filtered[-1].values())
    assert set() < set(mixed) < set(filtered[-1])
    end_to_end_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(end_to_end_rows) == sorted(results["source_mixing"].collect())


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(spark, corpus_dir, rows):
    docs = with_clashing_columns(create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    *filtered_dfs, mixed_df = collect_stage_results(spark, docs, corpus_dir).values()
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert mixed_df.isEmpty() == (not rows)
    assert all(set(row[5:]) == {"own"} for row in filtered_dfs[-1].collect())

    id_counts = [
        Counter(row[0] for row in df.collect()) for df in (docs, *filtered_dfs)
    ]
    removed_ids = [before - after for before, after in pairwise(id_counts)]
    expected = [[None, -5, 6, 7, 10], [], [1, 2, None], [None]]
    assert removed_ids == [Counter(doc_ids if rows else []) for doc_ids in expected]


def test_unlabelled_corpus_requires_saved_model_and_failed_run_resumes(
    spark, tmp_path, monkeypatch
):
    def raise_error(*args, **kwargs):
        raise RuntimeError("stopped")

    langs = ["en", "fi"] * 30
    sources = ["web", "books", "forum"] * 20
    labelled_rows = [
        (n, generate_text(n, 50, langs[n]), langs[n], sources[n], 0) for n in range(60)
    ]
    rows = [(n, text, None, source, 0) for n, text, _, source, _ in labelled_rows]
    data_dir = write_corpus(tmp_path, rows)
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="model_dir"):
        corpus_pipeline.run(spark, data_dir)
    with pytest.warns(UserWarning, match="no language"):
        docs = create_small_dataframe(
            spark, [*rows, (99, "12 34", None, None, 0)], DOCUMENTS_SCHEMA
        )
        assert corpus_pipeline.identify_languages(spark, docs, data_dir).count() == len(
            rows
        )

    model = fit_language_model(
        create_small_dataframe(spark, labelled_rows, DOCUMENTS_SCHEMA)
    )
    model.save(spark, f"{tmp_path}/language_model")
    options = Options(str(tmp_path), ["fi"], {"web": 3, "books": 1}, epochs=40)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(corpus_pipeline, "drop_near_duplicates", raise_error)
        corpus_pipeline.run(spark, data_dir, output_dir, options)
    monkeypatch.setattr(corpus_pipeline, "drop_recurring_lines", raise_error)
    mixture = corpus_pipeline.run(spark, data_dir, output_dir, options).collect()
    assert {row.doc_id for row in mixture} == {n for n in range(1, 60, 2) if n % 3 < 2}
    assert 0.7 < sum(row.source == "web" for row in mixture) / len(mixture) < 0.8
    with pytest.raises(ValueError, match="other options"):
        corpus_pipeline.run(spark, data_dir, output_dir, Options(str(tmp_path)))
