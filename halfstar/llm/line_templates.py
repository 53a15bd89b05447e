"""Line deduplication with a log-template tree.

As in the log parser Drain (He et al., 2017), tokens with digits are masked, and a fixed-depth tree
routes each line to a leaf by its token count and leading tokens. If that prefix is rare, as when a
line starts with a name, the line falls back to a wildcard branch and is routed by the next tokens.
Within a leaf, lines that match in most positions share a template, with wildcards where they
differ. The matching tokens must include a letter, so bullets and numbers alone form no template.

Drain compares each line with the templates seen so far. Here tokens are counted by leaf and
position instead, so row order does not matter and a large leaf is spread across many tasks. A
line's most frequent tokens are its skeleton. Lines with the same skeleton form a cluster, together
with any lines that closely match one of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import WORD, let, positions
from halfstar.llm.rows import (
    namespace_columns,
    bloom_filter_rows,
    store,
    materialize_lookup,
    restore_columns,
)
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release

WILDCARD = "<*>"

_TEXT_KEY = ("text_digest", "text_bytes")

# Match a short ASCII token containing a digit, such as a date or an id. Otherwise match only the
# digits, because in scripts without spaces a single token can be a whole sentence.
_NUMERIC_TOKEN_PATTERN = "(?<![^ ])(?=[!-/:-~]*+[0-9])[!-~]{1,40}+(?![^ ])|[0-9]++"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for parsing lines and detecting recurring templates.

    The tree branches on the first ``depth`` tokens. A line has a template if at least a
    ``similarity`` fraction of its tokens are frequent in its leaf. A template is recurring if it
    appears in at least ``min_documents`` distinct texts. Exact duplicates of a text count once,
    since they are handled by document deduplication.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 5

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                f"need depth >= 1, 0 < similarity <= 1, min_documents >= 2: {self}"
            )


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    spare_originals: bool = False,
) -> DataFrame:
    """Remove the lines with recurring templates from ``text``; add ``n_lines`` and ``n_dropped``.

    In a large group of near-duplicates, every line recurs. Set ``spare_originals`` to preserve one
    of them: a text keeps the lines whose template first appears in it, provided they make up over
    half of the text. Texts are ordered by id, nulls last, with the text hash as a tiebreaker.

    No rows are dropped, even if all their lines are, and identical texts get the same result. Blank
    lines are never dropped. A null text has no lines and stays null. Texts are not truncated. Other
    columns are kept unless they share a name with an output column. Empty input gives empty output.
    """
    lines = find_recurring_lines(docs, rules)
    dropped = F.collect_list("number")
    if spare_originals:
        is_original = (
            2 * F.sum(F.when(lines.is_first, lines.line_bytes)) > lines.text_bytes
        )
        duplicates = F.collect_list(F.when(~lines.is_first, lines.number))
        dropped = F.when(is_original, duplicates).otherwise(dropped)
    dropped_by_text = lines.groupBy(*_TEXT_KEY).agg(dropped.alias("dropped"))
    joined = join_lookups(
        namespace_columns(docs, "text", *_text_key()),
        materialize_lookup(dropped_by_text, *_TEXT_KEY),
    )
    release(lines)

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(positions(F.size(all_lines)), joined.dropped)
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    text_lines = F.split(joined.text, "\n")
    return restore_columns(
        joined,
        docs,
        text=F.when(joined.dropped.isNull(), joined.text).otherwise(
            let(text_lines, rebuild_text)
        ),
        n_lines=F.zeroifnull(F.array_size(text_lines)).cast("long"),
        n_dropped=F.zeroifnull(F.array_size(joined.dropped)).cast("long"),
    )


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Materialize one row per line with a recurring ``template``, for each distinct text.

    Each row has the text's smallest ``doc_id``, the zero-based line ``number``, ``line_bytes``, the
    template's ``n_documents``, and ``is_first``, which marks the first text with that template.
    """
    candidates = _lines_in_frequent_leaves(docs, rules)
    clusters = _cluster_lines(candidates, rules)
    by_variant = Lookup.measure(clusters.select("variant", "cluster"), "variant")
    line_columns = {"variant": F.xxhash64("line"), "line_bytes": F.octet_length("line")}
    occurrences = candidates.withColumns(line_columns).drop("leaf", "line")
    occurrences = store(
        join_lookups(occurrences, by_variant, how="inner").drop("variant")
    )

    cluster_docs = occurrences.select("cluster", "doc_id", "text_digest").distinct()
    first_digest = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "text_digest")
    ).text_digest
    doc_counts = cluster_docs.groupBy("cluster").agg(
        F.count("*").alias("n_documents"), first_digest.alias("owner")
    )
    n_wildcards = F.size(
        F.filter(F.split("template", " "), lambda token: token == WILDCARD)
    )
    most_general = F.max(F.struct(n_wildcards, "template")).template.alias("template")
    recurring = doc_counts.filter(doc_counts.n_documents >= rules.min_documents)
    recurring = recurring.join(clusters.groupBy("cluster").agg(most_general), "cluster")
    recurring = materialize_lookup(recurring, "cluster")

    matched = join_lookups(occurrences, recurring, how="inner")
    matched = store(
        matched.withColumn("is_first", matched.owner == matched.text_digest).drop(
            "owner"
        )
    )
    release(candidates, clusters, occurrences, recurring.table)
    return matched


def _text_key() -> list[Column]:
    n_bytes = F.zeroifnull(F.octet_length("text"))
    return [F.xxhash64("text").alias("text_digest"), n_bytes.alias("text_bytes")]


def _lines_in_frequent_leaves(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Materialize lines whose ``leaf`` has enough texts, falling back to the wildcard branch."""
    lines = _parse_lines(docs, rules.depth)
    leaf_sizes = lines.groupBy("leaf").agg(F.count_distinct("text_digest").alias("n"))
    frequent_leaves = materialize_lookup(
        leaf_sizes.filter(leaf_sizes.n >= rules.min_documents).select("leaf"), "leaf"
    )
    candidates = store(bloom_filter_rows(lines, frequent_leaves.table, "leaf"))
    assigned = join_lookups(candidates, frequent_leaves, how="semi").groupBy(
        *_TEXT_KEY, "number", "line"
    )
    leaf = F.min_by("leaf", "branch").alias("leaf")
    assigned = store(assigned.agg(F.min("doc_id").alias("doc_id"), leaf))
    release(frequent_leaves.table, candidates)
    return assigned


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Mask and normalize each line containing a word, and emit its ``leaf`` for each ``branch``."""
    keyed = docs.select("doc_id", "text", *_text_key())
    numbered = F.posexplode(F.split("text", "\n")).alias("number", "raw")
    lines = keyed.select("doc_id", *_TEXT_KEY, numbered).filter(
        F.col("raw").rlike(WORD)
    )

    normalized = F.trim(F.regexp_replace("raw", r"\s+", " "))
    masked = F.regexp_replace(normalized, _NUMERIC_TOKEN_PATTERN, WILDCARD)
    # A purely numeric line has no words to identify it, so it only matches exact duplicates.
    has_letters = _has_letter(masked)
    is_plain = ~lines.raw.rlike(r"[0-9\x09-\x0D]") & ~lines.raw.contains("  ")
    line = (
        F.when(is_plain, F.trim("raw")).when(has_letters, masked).otherwise(normalized)
    )

    lines = lines.withColumn("line", line).drop("raw")
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    lines = lines.withColumn("n_spaces", n_spaces)
    prefix_parts = F.split(
        F.substring_index("line", " ", 2 * depth + 1), " ", depth + 1
    )
    leaves = F.array(
        F.xxhash64("n_spaces", F.substring_index("line", " ", depth)),
        F.when(
            lines.n_spaces > depth, F.xxhash64(-lines.n_spaces, prefix_parts[depth])
        ),
    )
    branches = lines.select("*", F.posexplode(leaves).alias("branch", "leaf"))
    return branches.dropna(subset="leaf").drop("n_spaces")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _cluster_lines(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Materialize each distinct line's ``cluster`` and ``template``, keyed by ``variant`` hash."""
    parsed = _extract_skeletons(lines, rules)
    skeletons = parsed.select(
        "leaf", parsed.label.alias("model"), parsed.skeleton.alias("cluster")
    )
    joined = join_lookups(parsed, Lookup.measure(skeletons, "leaf", "model"))
    clusters = store(joined.select("variant", "cluster", "template"))
    release(parsed)
    return clusters


def _extract_skeletons(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Materialize each distinct line with enough frequent tokens, and its representative line.

    Each frequent token votes for the most frequent line with that token in the same position. A
    line that gets enough of these votes becomes the representative (``model``), since the two lines
    then match in all of those positions.
    """
    variants = lines.groupBy("leaf", "line").agg(
        F.count_distinct("text_digest").alias("n")
    )
    variant = F.xxhash64("line")
    # The label identifies a line within its leaf; more frequent lines get larger labels.
    label = F.shiftleft(F.floor(F.log2("n") * 16), 52) + F.shiftrightunsigned(
        variant, 12
    )
    variants = store(variants.withColumns({"variant": variant, "label": label}))

    tokens = F.posexplode(F.split("line", " ")).alias("position", "token")
    fields = variants.select("variant", "leaf", "label", "n", tokens)
    fields = fields.withColumn("field", F.xxhash64("leaf", "position", "token"))
    support = fields.groupBy("field").agg(
        F.sum("n").alias("support"), F.max("label").alias("vote")
    )
    frequent_fields = materialize_lookup(
        support.filter(support.support >= rules.min_documents), "field"
    )

    entry = F.struct(
        (-F.col("support")).alias("rarity"), "position", "field", "vote", "is_word"
    )
    is_word = _has_letter(fields.token).alias("is_word")
    votes = join_lookups(
        fields.select("variant", "position", "field", is_word),
        frequent_fields,
        how="inner",
    )
    entries = votes.groupBy("variant").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    parsed = variants.join(entries, "variant").withColumn(
        "tokens", F.split("line", " ")
    )

    min_tokens = F.ceil(F.round(F.size("tokens") * rules.similarity, 9)).cast("int")
    has_word = F.array_contains(F.slice(parsed.entries.is_word, 1, min_tokens), True)
    column_specs = dict(
        model=(_majority_vote(parsed.entries.vote, min_tokens), "label"),
        skeleton=(F.xxhash64(F.slice(parsed.entries.field, 1, min_tokens)), "variant"),
        template=(_build_template(parsed.tokens, parsed.entries, min_tokens), "line"),
    )
    parsed = parsed.filter(F.size("entries") >= min_tokens).select(
        "variant",
        "leaf",
        "label",
        *[
            F.coalesce(F.when(has_word, expr), fallback).alias(name)
            for name, (expr, fallback) in column_specs.items()
        ],
    )
    parsed = store(parsed)
    release(variants, frequent_fields.table)
    return parsed


def _majority_vote(votes: Column, min_votes: Column) -> Column:
    """Return the median vote if it occurs at least ``min_votes`` times, otherwise null."""

    def median_if_supported(sorted_votes: Column) -> Column:
        median = sorted_votes[F.shiftright(F.size(sorted_votes), 1)]
        return F.when(
            F.size(sorted_votes) - F.size(F.array_remove(sorted_votes, median))
            >= min_votes,
            median,
        )

    return let(F.sort_array(votes), median_if_supported)


def _build_template(tokens: Column, entries: Column, skeleton_size: Column) -> Column:
    """Replace each token that is far rarer than the rarest skeleton token with a wildcard."""

    def with_position(position: Column, word: Column) -> Column:
        return F.struct(position.alias("at"), word.alias("word"))

    def render_template(line: Column) -> Column:
        constant_positions = F.filter(
            entries, lambda entry: 2 * entry.rarity < line.rarest
        ).position
        variable_positions = F.array_except(
            positions(F.size(line.tokens)), constant_positions
        )
        words = F.concat(
            F.transform(constant_positions, lambda i: with_position(i, line.tokens[i])),
            F.transform(
                variable_positions, lambda i: with_position(i, F.lit(WILDCARD))
            ),
        )
        return F.array_join(F.sort_array(words).word, " ")

    max_rarity = entries[skeleton_size - 1].rarity
    return let(
        F.struct(tokens.alias("tokens"), max_rarity.alias("rarest")), render_template
    )
