"""Detect, format and redact text spans using built-in functions.

A span is a struct of ``kind``, ``start``, ``end`` and the matched ``value``. Offsets are zero-based
code point positions, and the end is exclusive.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.expressions import let, find_matches, prefix_scan


@dataclass(frozen=True)
class Detector:
    """Detects one kind of span with a Java regex and a predicate that validates its matches.

    The pattern must never produce an empty match.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return spans for the leftmost non-overlapping matches that satisfy ``accepts``."""

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            lengths = F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
            candidates = F.zip_with(
                matches, prefix_scan(lengths, operator.add), self._span
            )
            accepted = F.filter(candidates, lambda span: self.accepts(span.value))
            return F.when(F.size(matches) > 0, accepted).otherwise(F.array())

        return let(find_matches(text, self.pattern), locate_matches)

    def _span(self, value: Column, end: Column) -> Column:
        return F.struct(
            F.lit(self.kind).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start offset and then by detector order."""
    return sort_by_start(F.concat(*[detector.spans(text) for detector in detectors]))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    entries = F.transform(
        spans, lambda span, i: F.struct(span.start, i, span.alias("span"))
    )
    return F.sort_array(entries).span


def filter_by_kinds(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries without exposing their values."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def slice_text(characters: Column, start: Column, end: Column) -> Column:
    """Return the text between two offsets, slicing a character array to avoid a string scan."""
    offset = F.greatest(start, F.lit(0))
    return F.array_join(
        F.slice(characters, offset + 1, F.greatest(end - offset, F.lit(0))), ""
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start offset, with ``[kind]`` placeholders.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.concat(F.lit("["), span.kind, F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(characters, prev_end, span.start), placeholder),
            )

        suffix = slice_text(characters, F.array_max(max_ends), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    inputs = F.struct(
        F.split(text, "").alias("characters"),
        prefix_scan(spans.end, F.greatest).alias("reach"),
    )
    redacted = let(
        inputs, lambda fields: build_redacted_text(fields.characters, fields.reach)
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
