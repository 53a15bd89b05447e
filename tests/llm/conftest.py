import pytest

from tests.llm.corpus import edge_case_rows, generate_text, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir):
    """Write a corpus that combines the sample and edge-case documents."""
    items = [
        *read_rows(sample_dir, "benchmark"),
        (None, generate_text(4, 25)),
        (7, None),
        (8, ""),
    ]
    rows = [(row[0] + 100, *row[1:]) for row in read_rows(sample_dir)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows + edge_case_rows(), items
    )
