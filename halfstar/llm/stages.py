"""Run a resumable pipeline of corpus stages and report per-stage statistics."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.inputs import read_benchmark, read_documents
from halfstar.llm.rows import STORE_SETTINGS
from halfstar.session import temporary_defaults
from halfstar.sources.tables import content_digest
from halfstar.sources.versions import (
    find_latest_version,
    read_table,
    record,
    write_table,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def publish_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    options: str = "",
) -> DataFrame:
    """Run the stages on the input documents and publish each output under its stage name.

    Rerunning with the same ``output_dir`` skips completed stages. A rerun raises ``ValueError``
    if the documents, the benchmark, the stage names or ``options`` have changed.
    """
    docs = read_documents(spark, data_dir)
    settings = {
        "stages": [name for name, _ in stages],
        "options": options,
        "documents": content_digest(docs),
        "benchmark": content_digest(read_benchmark(spark, data_dir)),
    }
    prior_run = find_latest_version(spark, f"{output_dir}/settings")
    if not prior_run:
        record(spark, f"{output_dir}/settings", **settings)
    elif changed := [
        name for name in settings if prior_run.facts.get(name) != settings[name]
    ]:
        raise ValueError(f"{output_dir} was begun with other {' and '.join(changed)}")

    for name, stage in stages:
        path = f"{output_dir}/{name}"
        if not find_latest_version(spark, path):
            with temporary_defaults(spark, STORE_SETTINGS):
                write_table(stage(spark, docs, data_dir), path)
        docs = read_table(spark, path)
    return docs


def get_stage_stats(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Return ``n_documents`` and ``n_bytes`` of text per source for each published ``stage``.

    ``step`` numbers the stages from 1, and step 0 is the input. Sources with no remaining
    documents are omitted, and null text counts as zero bytes.
    """
    tables = {"input": read_documents(spark, data_dir)}
    tables |= {name: read_table(spark, f"{output_dir}/{name}") for name, _ in stages}
    n_bytes = F.zeroifnull(F.sum(F.octet_length("text")))
    stage_stats = [
        table.groupBy(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "source"
        ).agg(F.count("*").alias("n_documents"), n_bytes.alias("n_bytes"))
        for step, (name, table) in enumerate(tables.items())
    ]
    return reduce(DataFrame.union, stage_stats)
