import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.llm.stages import publish_stages, get_stage_stats
from tests.llm.corpus import write_corpus
from tests.support import assert_rows

ROWS = [
    (1, "añ", "es", "web", 2),
    (2, "two", "en", "web", 3),
    (3, None, None, None, None),
]


def make_drop_doc_stage(doc_id):
    return lambda spark, docs, data_dir: docs.filter(docs.doc_id != doc_id)


def failing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


STAGES = [("first", make_drop_doc_stage(1)), ("second", make_drop_doc_stage(3))]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    dirs = write_corpus(tmp_path, ROWS), str(tmp_path / "out")
    with pytest.raises(PySparkException, match="stopped"):
        publish_stages(spark, [STAGES[0], ("second", failing)], *dirs)
    assert_rows(
        publish_stages(spark, [("first", failing), STAGES[1]], *dirs), ROWS[1:2]
    )
    assert_rows(
        get_stage_stats(spark, STAGES, *dirs),
        [
            (0, "input", "web", 2, 6),
            (0, "input", None, 1, 0),
            (1, "first", "web", 1, 3),
            (1, "first", None, 1, 0),
            (2, "second", "web", 1, 3),
        ],
    )


def test_rejects_rerun_with_changed_inputs_or_stages(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    publish_stages(spark, STAGES, write_corpus(tmp_path, ROWS), output_dir)
    for changed_field, stages, rows, benchmark_rows in [
        ("stages", STAGES[::-1], ROWS, []),
        ("documents", STAGES, ROWS[:2], []),
        ("benchmark", STAGES, ROWS, [(1, "an item")]),
    ]:
        with pytest.raises(ValueError, match=f"other {changed_field}$"):
            publish_stages(
                spark, stages, write_corpus(tmp_path, rows, benchmark_rows), output_dir
            )
