"""Text quality rules: a table of thresholds compiled into one projection of built-in functions.

Most metrics and default thresholds follow Rae et al. (2021), "Scaling Language Models", appendix A.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import (
    WORD,
    array_sum,
    let,
    find_matches,
    positions,
    safe_divide,
    text_or_empty,
)
from halfstar.llm.rows import with_fields

REPEAT_WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to in a is that it for was on with as are be by at this from have not
    le la les de des du et un une est en que qui dans pour pas sur au avec ce il
    der die das und den von zu mit ist sich nicht ein eine dem im auf für als auch
    el los las y del se por con no una su para es al lo como más
    """.split())


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one metric from :func:`assess_quality`; ``None`` means unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        value = metrics[self.measure]
        too_low = F.lit(False) if self.low is None else value < self.low
        too_high = F.lit(False) if self.high is None else value > self.high
        return too_low | too_high


DEFAULT_RULES = (
    Rule("n_words", low=20, high=100_000),
    Rule("mean_word_length", low=3, high=10),
    Rule("symbols_per_word", high=0.1),
    Rule("capital_share", high=0.4),
    Rule("stop_word_share", low=0.05),
    Rule("repeat_word_share", high=0.3),
    Rule("dup_line_share", high=0.4),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, ``failed_rules`` (listed by metric name) and a ``kept`` flag to each row.

    Words are split on ASCII whitespace, and lines without a word are ignored. The output has the
    ratios named in :data:`DEFAULT_RULES` and these counts:

    * ``n_words``, ``n_lines``, and ``word_chars``, the code points in words;
    * ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_capitals``;
    * ``n_stop_words``, matched after lowercasing;
    * ``n_repeat_words``, the words covered by any 8-gram that occurs more than once;
    * ``n_dup_lines``, duplicates of an earlier line, ``n_bullet_lines`` and ``n_ellipsis_lines``.

    All metrics are 0 for null or empty text. Thresholds are inclusive. Each row is evaluated
    independently on its full text, so there is no shuffle and ids and duplicate rows have no effect.
    Output columns replace input columns of the same name. Empty input returns an empty DataFrame.
    """

    def apply_rules(metrics: Column) -> Column:
        violations = [F.when(rule.is_broken(metrics), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return metrics.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = F.struct(find_matches(text, WORD).alias("words"), lines.alias("lines"))
    counts = let(
        tokenized, lambda doc: _text_counts(text, doc.words, doc.lines, stop_words)
    )
    return with_fields(docs, let(let(counts, _with_ratios), apply_rules))


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "n_lines": F.size(lines),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+$"),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _with_ratios(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "bullet_line_share": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    }
    metrics = counts
    for name, (numerator, denominator) in ratios.items():
        metrics = metrics.withField(
            name, safe_divide(counts[numerator], counts[denominator])
        )
    return metrics


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, i - 1).window, F.get(sorted_entries, i + 1).window
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        # Sorting makes duplicate n-grams adjacent. Most texts have none and can skip the sort.
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    return let(
        F.transform(positions(F.size(words) - REPEAT_WINDOW + 1), build_ngram),
        count_from_ngrams,
    )
