"""Secret scanning with two character-level Markov models, for random strings and for identifiers.

Regexes detect secrets in known formats. Any other long token is flagged if it is much more likely
under the chain trained on random strings than under the chain trained on ordinary words and
identifiers. Training and scanning use built-in functions only.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.expressions import (
    array_sum,
    let,
    find_matches,
    positions,
    safe_divide,
    text_or_empty,
)
from halfstar.llm.rows import namespace_columns, restore_columns
from halfstar.llm.spans import Detector, detect_spans, redact
from halfstar.sources.versions import get_latest_version, record

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda v: F.length(F.regexp_extract(v, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Interpolation weight of character-class transitions, the fallback for unseen character pairs.
_CLASS_WEIGHT = 0.1

# Common programming terms, used to generate non-secret identifiers as training examples.
CODE_WORDS = """
    abstract access account adapter add address application array async attribute auth backup base
    block buffer build button byte cache callback channel check child class client close column
    command common component config connection content context controller convert copy count create
    current customer data date debug default delete deploy dialog directory display document
    download element empty enable engine entry error event exception execute export factory field
    file filter find first folder format frame function get global graph group handler hash header
    helper host http image import index info init input instance internal invalid item job json key
    label last layout length level library limit line link list listener load local lock logger
    main manager map max message method min model module name network next node null number object
    offset open option order output package page parameter parent parser path payment plugin pool
    position process product project property provider proxy public query queue range read record
    register remove render report request resource response result retry row run save schema search
    select send server service session set size socket source split start state status stream
    string style system table target task template test text thread timeout type update url user
    util validate value version view widget width window worker wrapper write xml zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios, random versus ordinary, for each bigram over :data:`ALPHABET`."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in bits per transition, or 0 if it has none."""
        ratio_table = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        scores = let(
            ratio_table,
            lambda ratios: F.transform(_encode_transitions(value), lambda t: ratios[t]),
        )
        return let(
            scores, lambda arr: safe_divide(array_sum(arr, "double"), F.size(arr))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        record(spark, path, log_ratios=self.log_ratios)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretModel":
        """Load the latest model version from ``path``."""
        return cls(tuple(get_latest_version(spark, path).facts["log_ratios"]))


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on the ``value`` strings, labelled by the boolean ``is_secret``.

    Rows with a null and characters outside the alphabet are ignored. Only bigram counts are
    collected to the driver. If either label has no examples, every string scores 0.
    """
    pairs = samples.select(
        "is_secret", F.explode(_encode_transitions(F.col("value"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, pair, n in (
        pairs.dropna().groupBy("is_secret", "pair").count().collect()
    ):
        first, second = divmod(pair, len(ALPHABET))
        counts[is_secret][ALPHABET[first], ALPHABET[second]] = n
    if not all(counts.values()):
        return SecretModel((0.0,) * len(ALPHABET) ** 2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return SecretModel(
        tuple(
            round(math.log2(p_random / p_ordinary), 3) for p_random, p_ordinary in probs
        )
    )


def generate_labelled_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate training examples for :func:`fit_secret_model` from an unlabelled corpus.

    Samples the ``max_documents`` distinct texts with the smallest hashes. Each distinct word yields
    two negative examples: the word itself and an identifier built from :data:`CODE_WORDS`. The
    word's digest, in a common key encoding, is the positive example.
    """
    texts = docs.select(F.xxhash64("text").alias("ticket"), "text")
    sampled_hashes = (
        texts.select("ticket").distinct().orderBy("ticket").limit(max_documents)
    )
    sample = texts.join(F.broadcast(sampled_hashes), "ticket", "semi")
    words = sample.select(
        F.explode(find_matches(F.col("text"), "[A-Z]?[a-z]{3,}")).alias("word")
    )
    word = F.col("word")
    examples = F.stack(
        F.lit(3),
        *(word, F.lit(False)),
        *(_synthetic_identifier(word), F.lit(False)),
        *(_random_string(word), F.lit(True)),
    )
    return words.distinct().select(examples.alias("value", "is_secret"))


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_length: int = 16, min_bits: float = 0.5
) -> DataFrame:
    """Add the ``spans`` of detected secrets, sorted by start offset, and the ``redacted`` text.

    Spans include matches of :data:`KNOWN_FORMATS` and those of kind ``random``: tokens of at least
    ``min_length`` characters that score ``min_bits`` or more. Detectors run independently, so spans
    may overlap. Spans with the same start are listed in detector order, with ``random`` last.

    Null or empty text has no spans and is left unchanged. Each row is scanned independently on its
    full text, so there is no shuffle and ids and duplicate rows have no effect. Output columns
    replace input columns of the same name. Empty input returns an empty DataFrame.
    """
    token_pattern = f"{_TOKEN_CHARACTER}{{{min_length},}}"
    detector = Detector(
        "random", token_pattern, lambda value: model.score(value) >= min_bits
    )
    df = namespace_columns(
        docs,
        "text",
        detect_spans(text_or_empty(), [*KNOWN_FORMATS, detector]).alias("spans"),
    )
    return restore_columns(df, docs, spans=df.spans, redacted=redact(df.text, df.spans))


def _encode_transitions(value: Column) -> Column:
    """Encode each character bigram as an index, skipping any with a character not in the alphabet."""

    def encode_pairs(codes: Column) -> Column:
        starts = positions(F.size(codes) - 1)
        return F.transform(starts, lambda i: codes[i] * len(ALPHABET) + codes[i + 1])

    def encode_character(character: Column) -> Column:
        return F.nullif(F.position(character, F.lit(ALPHABET)), F.lit(0)) - 1

    return F.array_compact(
        let(F.transform(F.split(value, ""), encode_character), encode_pairs)
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return smoothed transition probabilities, indexed as in :func:`_encode_transitions`."""
    class_of = {
        character: members for members in _CHARACTER_CLASSES for character in members
    }
    totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), n in counts.items():
        totals[first] += n
        class_counts[class_of[first], class_of[second]] += n
        class_totals[class_of[first]] += n

    def estimate_probability(first: str, second: str) -> float:
        source, target = class_of[first], class_of[second]
        p_class = (class_counts[source, target] + 1) / (
            class_totals[source] + len(_CHARACTER_CLASSES)
        )
        p_backoff = p_class / len(target)
        p_character = (counts[first, second] + p_backoff) / (totals[first] + 1)
        return _CLASS_WEIGHT * p_backoff + (1 - _CLASS_WEIGHT) * p_character

    return [
        estimate_probability(first, second) for first in ALPHABET for second in ALPHABET
    ]


def _choose_by_hash(choices: Column, *keys: Column) -> Column:
    return choices[F.pmod(F.hash(*keys), F.size(choices))]


def _synthetic_identifier(seed: Column) -> Column:
    """Build a three-word identifier in a common naming style, sometimes with a numeric suffix."""

    def build_variants(words: Column) -> Column:
        camel = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
        snake, kebab, path = (F.array_join(words, separator) for separator in "_-/")
        suffix = F.pmod(F.hash(seed), F.lit(100))
        suffixed = [F.concat(camel, suffix), F.concat_ws("_", snake, suffix)]
        return F.array(camel, snake, F.upper(snake), kebab, path, *suffixed)

    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    words = F.array(*[_choose_by_hash(vocabulary, seed, F.lit(i)) for i in range(3)])
    return _choose_by_hash(let(words, build_variants), seed, F.lit("style"))


def _random_string(seed: Column) -> Column:
    """Return the seed's digest as hex, base64, or an alphanumeric string in mixed or single case."""
    digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(digest))
    alnum = F.translate(base64, "+/=", "")
    encodings = F.array(
        digest, F.upper(digest), base64, alnum, F.upper(alnum), F.lower(alnum)
    )
    return _choose_by_hash(encodings, seed, F.lit("encoding"))
