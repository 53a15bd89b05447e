"""Personal data (PII) detection by bootstrapping context patterns, with built-in functions only.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around them
induce lexical patterns, such as ``call me _``. Patterns and the values they match form a bipartite
graph that is scored iteratively: a pattern by how many of its values are known identifiers, and a
value by its best pattern. Trusted patterns thus discover identifiers in formats that no rule
covers, which in turn support further patterns (Agichtein and Gravano, 2000, "Snowball").
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numeric import round_for_sorting
from halfstar.llm.expressions import (
    array_sum,
    let,
    find_matches,
    prefix_scan,
    text_or_empty,
)
from halfstar.llm.rows import (
    ROW_KEY,
    namespace_columns,
    row_key,
    store,
    materialize_lookup,
    restore_columns,
)
from halfstar.llm.spans import Detector, sort_by_start, detect_spans, slice_text, redact
from halfstar.operators.lookup import HotKeys, Lookup, join_lookups
from halfstar.session import release

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARACTERS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = array_sum(F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term))
    return F.length(_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long
# runs. They do not change the matches: a run that fails from its start fails at any later offset.
_EMAIL_LOCAL_CHARACTER = "[A-Za-z0-9._%+-]"
KNOWN_FORMATS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARACTER})){_EMAIL_LOCAL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

# Candidate identifiers: groups of digits, or a token containing a digit, an @ or an underscore.
CANDIDATE_DETECTOR = Detector(
    DISCOVERED_KIND,
    r"(?<![\p{L}\p{N}@._+/-])(?:"
    r"\(?[0-9]{2,5}\)?(?:[ -][0-9]{2,8}(?![\p{L}\p{N}]))++"
    r"|(?=[\p{L}.+/-]*+[\p{N}@_])[@+]?[\p{L}\p{N}]++(?:[@._+/-][\p{L}\p{N}]++)*+)",
    lambda value: F.length(value) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence through the pattern-value graph.

    Seeds have confidence 1. A pattern's support is the total confidence of its distinct values,
    and its confidence is their mean. It is trusted once it reaches both ``min_support`` and
    ``min_confidence``. A value gets ``decay`` times the confidence of its best trusted pattern, so
    confidence decays with distance from the seeds. Iteration stops when no new value is discovered
    and no confidence rises by more than ``tolerance``. Confidences never decrease, so it converges.
    """

    min_support: float = 3
    min_confidence: float = 0.7
    decay: float = 0.95
    tolerance: float = 1e-3

    def __post_init__(self):
        if not 0 < self.decay < 1 or self.tolerance <= 0:
            raise ValueError(f"need 0 < decay < 1 and a positive tolerance: {self}")


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add the ``spans`` of each text's personal data, sorted by start, and the ``redacted`` text.

    A span is either a discovered ``identifier`` or one of the :data:`KNOWN_FORMATS`, which may
    overlap and then keep their listed order. Every occurrence of a discovered value is marked.

    A null or empty text has no spans and is left unchanged. Texts are searched in full. Rows with
    null or duplicate ids are handled normally, and duplicates add no support to a pattern. Input
    columns that share a name with an output column are overwritten. Empty input gives empty output.
    """
    mentions = store(_extract_mentions(docs))
    known_values = _score_values(mentions, bootstrap)
    matched = join_lookups(
        mentions.filter(mentions.span.kind == DISCOVERED_KIND), known_values, how="semi"
    )
    by_row = matched.groupBy(*ROW_KEY).agg(F.collect_set("span").alias("discovered"))
    discovered = materialize_lookup(by_row, *ROW_KEY)
    release(mentions, known_values.table)

    seeds = F.when(
        _may_contain_pii(), detect_spans(text_or_empty(), KNOWN_FORMATS)
    ).otherwise(F.array())
    joined = join_lookups(
        namespace_columns(docs, *row_key(), "text", seeds.alias("seeds")), discovered
    )
    all_spans = sort_by_start(
        F.concat(joined.seeds, F.coalesce(joined.discovered, F.array()))
    )
    joined = joined.withColumn("spans", all_spans)
    return restore_columns(
        joined, docs, spans=joined.spans, redacted=redact(joined.text, joined.spans)
    )


def _may_contain_pii() -> Column:
    """Check for a digit, an @ or an underscore, since every seed and candidate contains one."""
    return text_or_empty().rlike(r"[\p{N}@_]")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the seeds and the candidates that overlap no seed, with their values and patterns."""

    def drop_overlapping_candidates(spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                previous_end = F.get(running_max_end, i - 1)
                next_start = F.get(spans, i + 1).start
                overlaps = (previous_end > span.start) | (next_start < span.end)
                return (span.kind != DISCOVERED_KIND) | ~overlaps.eqNullSafe(True)

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans.end, F.greatest), filter_spans)

    def with_patterns(spans: Column) -> Column:
        def annotate_spans(characters: Column) -> Column:
            return F.transform(
                spans, lambda span: F.struct(span, _context_patterns(characters, span))
            )

        return F.when(F.size(spans) > 0, let(F.split("text", ""), annotate_spans))

    detected = let(
        detect_spans(text_or_empty(), [*KNOWN_FORMATS, CANDIDATE_DETECTOR]),
        drop_overlapping_candidates,
    )
    keyed = docs.filter(_may_contain_pii()).select(*row_key(), "text")
    mentions = keyed.select(
        *ROW_KEY, F.inline(let(detected, with_patterns)).alias("span", "patterns")
    )
    return mentions.withColumn("value", F.lower(mentions.span.value))


def _context_patterns(characters: Column, span: Column) -> Column:
    """Return a span's lexical patterns: context words, alone or with the shape of its value."""

    def extract_words(start: Column, end: Column) -> Column:
        context = F.regexp_replace(
            F.lower(slice_text(characters, start, end)), r"\p{N}+", "0"
        )
        return find_matches(context, r"[\p{L}0]+")

    def build_patterns(words: Column) -> Column:
        second_prev_word, prev_word = (
            F.try_element_at(words.before, F.lit(i)) for i in (-2, -1)
        )
        next_word = F.get(words.after, 0)
        slot = F.lit("_")
        space = F.lit(" ")
        shape = F.regexp_replace(
            F.regexp_replace(span.value, r"\p{L}+", "A"), r"\p{N}+", "9"
        )
        patterns = F.array(
            F.concat(prev_word, space, slot),
            F.concat(second_prev_word, space, prev_word, space, slot),
            F.concat(prev_word, space, slot, space, next_word),
            F.concat(slot, space, next_word),
            F.concat(prev_word, space, shape),
        )
        return F.array_compact(patterns)

    context = F.struct(
        extract_words(span.start - _CONTEXT_CHARACTERS, span.start).alias("before"),
        extract_words(span.end, span.end + _CONTEXT_CHARACTERS).alias("after"),
    )
    return let(context, build_patterns)


def _score_values(mentions: DataFrame, bootstrap: BootstrapConfig) -> Lookup:
    """Score the pattern-value graph to convergence, and return the values with a ``confidence``."""
    edges = store(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    hot_keys = HotKeys(edges)
    seeds = mentions.filter(mentions.span.kind != DISCOVERED_KIND)
    seeds = seeds.select("value", F.lit(1.0).alias("confidence"))
    known_values = materialize_lookup(seeds.distinct(), "value")
    while True:
        pattern_scores = join_lookups(edges, known_values, hot_keys=hot_keys).groupBy(
            "pattern"
        )
        pattern_scores = pattern_scores.agg(
            F.sum("confidence").alias("support"),
            F.avg(F.zeroifnull("confidence")).alias("confidence"),
        )
        is_trusted = (round_for_sorting("support") >= bootstrap.min_support) & (
            round_for_sorting("confidence") >= bootstrap.min_confidence
        )
        trusted_patterns = materialize_lookup(
            pattern_scores.filter(is_trusted).drop("support"), "pattern"
        )
        trusted_edges = join_lookups(
            edges, trusted_patterns, how="inner", hot_keys=hot_keys
        )
        scores = known_values.table.select(
            "value", "confidence", F.col("confidence").alias("before")
        )
        decayed_confidence = trusted_edges.confidence * bootstrap.decay
        scores = scores.union(
            trusted_edges.select("value", decayed_confidence, F.lit(-1))
        )
        max_scores = scores.groupBy("value").agg(
            *[F.max(name).alias(name) for name in scores.columns[1:]]
        )
        previous = known_values
        known_values = materialize_lookup(max_scores, "value")
        release(previous.table, trusted_patterns.table)
        if known_values.table.filter(
            F.col("confidence") - F.col("before") > bootstrap.tolerance
        ).isEmpty():
            release(edges)
            return known_values
