"""Test every operator with edge-case rows, column name collisions and empty input."""

from collections import Counter

import pytest

from halfstar.llm.decontamination import flag_contamination
from halfstar.llm.katz import fit_katz_model
from halfstar.llm.language import fit_language_model
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.line_templates import drop_recurring_lines
from halfstar.llm.mixing import mix_sources
from halfstar.llm.personal_data import find_personal_data
from halfstar.llm.quality import assess_quality
from halfstar.llm.secret_scan import (
    fit_secret_model,
    generate_labelled_samples,
    scan_secrets,
)
from halfstar.llm.simhash import group_near_duplicates
from halfstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    WORKING_NAMES,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def items(docs_df):
    return create_small_dataframe(
        docs_df.sparkSession, [(1, generate_text(1, 40))], "item_id long, text string"
    )


# Each entry is (operator, result column, expected value of that column for null text).
OPERATORS = {
    "simhash": (group_near_duplicates, "fingerprint", 0),
    "katz": (lambda df: fit_katz_model(df).score(df), "n_tokens", 1),
    "secrets": (
        lambda df: scan_secrets(df, fit_secret_model(generate_labelled_samples(df))),
        "spans",
        [],
    ),
    "language": (lambda df: fit_language_model(df).identify(df), "lang_pred", "und"),
    "quality": (assess_quality, "kept", False),
    "decontamination": (
        lambda df: flag_contamination(df, items(df)),
        "contaminated",
        False,
    ),
    "mixing": (
        lambda df: mix_sources(df, exponent=1, epochs=25).filter("copy = 0"),
        "copy",
        0,
    ),
    "lines": (drop_recurring_lines, "n_lines", 0),
    "licenses": (scan_licenses, "n_words", 0),
    "personal_data": (find_personal_data, "spans", []),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_handles_empty_input(spark, name):
    operator, column, expected_for_null = OPERATORS[name]
    docs_df = with_clashing_columns(
        create_small_dataframe(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    result_df = operator(docs_df)
    rows = result_df.collect()

    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert [row[column] for row in rows if row.doc_id == -5] == [expected_for_null]
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second
    if name not in ("simhash", "katz"):
        assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
        assert {row[col_name] for row in rows for col_name in WORKING_NAMES} == {"own"}

    empty_df = operator(
        with_clashing_columns(create_small_dataframe(spark, [], DOCUMENTS_SCHEMA))
    )
    assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()
