"""Literal and template tokenization for decontamination, using built-in functions only.

The literal sequence holds the text's lowercased tokens. The template sequence replaces numbers,
names and units with typed slots, and collapses an unpunctuated run of one type, such as
"twenty-five" or "Mary Ann", into a single slot. A token is a word, a number, or one character of a
script written without spaces.

Each token is hashed once. A sequence is an array of ``codes`` plus the offsets of its elements in
``starts``, so a window key is a hash of a few integers and can be computed without copying.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import find_matches, positions, text_or_empty

# Reserved codes for punctuation and slot types. An ordinary word is encoded as its hash.
PAUSE, NUMBER, NAME, UNIT = range(4)

# English number words, and common units of measure and currency.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
_COUNTABLE_UNITS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile gram kilogram ton ounce pound milliliter liter litre cup
    pint gallon degree watt volt cent dollar euro peso rupee
""".split()
_OTHER_UNITS = (
    "inch inches foot feet percent yen mm cm km ft mg kg oz lb lbs ml mph kph".split()
)
UNITS = [*_COUNTABLE_UNITS, *[f"{unit}s" for unit in _COUNTABLE_UNITS], *_OTHER_UNITS]

# Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_TOKEN_PATTERN = "|".join(
    [
        r"[A-Za-z][A-Za-z0-9]*+(?![^\x00-\x7F])",
        r"[0-9]++(?:[.,][0-9]++)*+",
        r'[\n!"(),.:;?]++',
        rf"(?=[^ ])(?:[{_UNSPACED_SCRIPT_RANGES}]|\p{{L}}[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]*+)",
    ]
)


def with_token_sequences(texts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return two rows per text, one literal and one template sequence.

    Each row includes the given columns, ``is_template`` and the sequence ``length``.
    """

    def encode_token(token: Column, word_hash: Column) -> Column:
        return (
            F.when((token >= "0") & (token < ":"), NUMBER)
            .when(token < "A", PAUSE)
            .when(word_hash.isin(_hash_words(NUMBER_WORDS)), NUMBER)
            .when(word_hash.isin(_hash_words(UNITS)), UNIT)
            .when((F.xxhash64(token) != word_hash) & (token != F.upper(token)), NAME)
            .otherwise(word_hash)
        )

    def is_element_start(i: Column) -> Column:
        code = F.col("types")[i]
        return ~(code.eqNullSafe(F.get("types", i - 1)) & is_slot(code))

    df = texts.select(
        *columns, find_matches(text_or_empty(), _TOKEN_PATTERN).alias("tokens")
    )
    df = df.withColumn("words", F.transform("tokens", lambda t: F.xxhash64(F.lower(t))))
    df = df.withColumn("types", F.zip_with("tokens", "words", encode_token)).drop(
        "tokens"
    )
    word_indices = F.filter(
        positions(F.size("types")), lambda i: F.col("types")[i] != PAUSE
    )
    df = df.withColumn("spoken", word_indices)
    df = df.withColumn("folded", F.filter("spoken", is_element_start))

    df = df.withColumn("is_template", F.explode(F.lit([False, True])))
    starts = F.when(df.is_template, df.folded).otherwise(df.spoken)
    codes = F.when(df.is_template, df.types).otherwise(df.words)
    return df.withColumns(dict(starts=starts, codes=codes, length=F.size(starts)))


def with_windows(sequences: DataFrame, max_width: int) -> DataFrame:
    """Explode each sequence into sliding windows of size ``width``, with ``start`` and ``key``.

    Generated code shares a text's arrays across these rows, so drop the arrays before any shuffle.
    """
    start, width = F.col("start"), F.col("width")
    codes = [F.when(width > k, code_at(start + k)) for k in range(max_width)]
    windows = sequences.withColumn(
        "start", F.explode(positions(F.col("length") - width + 1))
    )
    return windows.withColumn("key", F.xxhash64("is_template", *codes))


def code_at(index: Column) -> Column:
    """Return the code of the sequence element at a zero-based index."""
    return F.col("codes")[F.col("starts")[index]]


def is_slot(code: Column) -> Column:
    """Return whether a code represents a number, name or unit slot."""
    return (code >= NUMBER) & (code <= UNIT)


def slice_passage(start: Column, width: Column) -> Column:
    """Slice ``width`` elements and all their tokens from a sequence, for :func:`values_of`."""
    first_token = F.col("starts")[start]
    n_tokens = F.coalesce(F.get("starts", start + width), F.size("words")) - first_token
    tokens = [
        F.slice(name, first_token + 1, n_tokens).alias(name)
        for name in ("words", "types")
    ]
    return F.struct(F.slice("starts", start + 1, width).alias("starts"), *tokens)


def values_of(cut: Column) -> Column:
    """Return a hash of the underlying words for each element of a sliced passage."""

    def hash_element(start: Column, i: Column) -> Column:
        offset = start - cut.starts[0]
        end = F.coalesce(F.get(cut.starts, i + 1) - cut.starts[0], F.size(cut.words))
        word_indices = F.filter(
            F.sequence(offset, end - 1), lambda j: cut.types[j] != PAUSE
        )
        return F.xxhash64(F.transform(word_indices, lambda j: cut.words[j]))

    return F.transform(cut.starts, hash_element)


def _hash_words(words: list[str]) -> list[Column]:
    return [F.expr(f"xxhash64('{word}')") for word in words]
