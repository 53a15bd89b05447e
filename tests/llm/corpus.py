"""Small test corpora. All texts, names, addresses and keys here are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import create_small_dataframe

DOCUMENT_TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{DOCUMENT_TEXTS_SCHEMA}, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "fi": "kä ja ssa lla uu kk ii vä yö ää mi no pu ko ly hä".split(),
    "it": "zio gli cci tto bbe lla nza qua chi sso mo vi ra go".split(),
}

# Column names used by the operators.
WORKING_NAMES = """
    input_0 input_1 id_key row_digest text_digest findings found ticket count key start width words
    tokens template value leader node line leaf dropped seeds discovered source_key size weight
    bundle asker place a.b
""".split()
RESULT_NAMES = """
    fingerprint component_id score spans redacted lang_pred kept n_words contaminated leaks copy
    shuffle_key n_lines n_dropped notices
""".split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate one line of synthetic lowercase words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), DOCUMENT_TEXTS_SCHEMA)


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in each column, duplicate rows and IDs, and extreme texts."""
    duplicate_text = generate_text(1, 40)
    rows = [
        (1, duplicate_text, "en", "web"),
        (1, duplicate_text, "en", "web"),
        (2, duplicate_text, "en", "books"),
        (3, generate_text(2, 30, "fi"), "fi", "web"),
        (3, generate_text(3, 30, "it"), "it", "web"),
        (None, generate_text(4, 25), "en", "web"),
        (None, duplicate_text, None, None),
        (None, None, None, None),
        (-5, None, "en", "web"),
        (6, "", "en", "books"),
        (7, " \t\r\n\x0b\x0c\n", "fi", None),
        (8, "One", None, "web"),
        (9, "İÉ ß😀 x\x00y   TWO\x1fwords\r\n12 34", "it", "web"),
        (10, "42 + 17 = 59", "en", "web"),
        (
            2**62,
            "\n".join(generate_text(seed, 100) for seed in range(100, 400)),
            "en",
            "books",
        ),
        (12, "a" * 60_000 + " " + "1 " * 20_000 + "7" * 60_000, "en", "web"),
        (
            13,
            "x@y.zz MIT license 10.0.0.1 token=abcdefgh12345678\n" * 1500,
            "en",
            "web",
        ),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_clashing_columns(docs_df):
    return docs_df.select(
        "*", *[F.lit("own").alias(name) for name in WORKING_NAMES + RESULT_NAMES]
    )


def span_digest(text, formats):
    """Return the count of valid matches per format, followed by a SHA-256 digest of their spans."""
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(formats.items())
        for match in filter(is_valid, pattern.finditer(text or ""))
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(len(formats))]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def write_corpus(
    data_dir: Path, rows: Sequence[Sequence], items: Sequence[Sequence] = ()
) -> str:
    """Write the documents and benchmark items as Parquet files and return the directory path."""
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            rows,
            dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64),
        ),
        "benchmark": (items, dict(item_id=int64, text=string)),
    }
    for name, (records, schema) in tables.items():
        table = [dict(zip(schema, record, strict=False)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(table, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a Parquet table from the data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
