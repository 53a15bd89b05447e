"""Benchmark decontamination by template canonicalisation, with built-in functions only.

Numbers, names and units become typed placeholders, so a question keeps its template when it is
asked with other values. Windows of the templates, and of the literal words, are hashed and joined.
The matches of a document and an item are then lined up, and count only if they fill the item's
slots consistently. See :mod:`halfstar.llm.readings` for how texts are read.

Items that read alike are one class, which is matched once. What many items share, such as an
instruction, is a stock phrase that tells nothing about any of them, and is not searched for. A
document's matches therefore do not grow with the items behind a template or a phrase.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.expressions import let, positions
from halfstar.llm.readings import (
    NAME,
    code_at,
    is_slot,
    slice_passage,
    values_of,
    with_token_sequences,
    with_windows,
)
from halfstar.llm.rows import (
    ROW_KEY,
    namespace_columns,
    bloom_filter_rows,
    row_key,
    store,
    materialize_lookup,
    restore_columns,
)
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.session import release

_CLASS_COLUMNS = ("class", "is_template", "item_id", "n_items")


@dataclass(frozen=True)
class ContaminationRules:
    """When a document counts as holding a benchmark item.

    Windows are ``window`` tokens long, and a shorter item is one window. An item of fewer than
    ``min_quote`` tokens must be the document's whole text. Other values are accepted only in
    templates of ``min_template`` tokens, and there in windows with ``min_literals`` ordinary words.

    A window of more than ``max_sharing`` different items is stock, and an item's tokens outside
    such windows are its own. It has leaked if matching windows cover ``min_coverage`` of those, or
    ``min_tokens`` of them. An item with fewer own tokens than a window must match entirely.
    """

    window: int = 8
    min_quote: int = 3
    min_template: int = 5
    min_literals: int = 3
    max_sharing: int = 3
    min_coverage: float = 0.7
    min_tokens: int = 13


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add whether each text is ``contaminated`` by the ``benchmark``, and its ``leaks``.

    The benchmark has ``item_id`` and ``text``. A leak tells the smallest ``item_id`` of a class,
    the ``coverage`` of its own tokens, whether they are ``verbatim``, and its ``n_items``. Case,
    punctuation and spacing are ignored. Any word in mixed case may be a name. Slots are consistent
    if equal values were replaced by equal values, and different names stayed different.

    Null and empty texts match nothing, on either side. Rows and items with null or repeated ids
    are matched like any other, and an item that is listed twice counts once. Texts are searched
    whole. Input columns that are named like a result are replaced, and an empty table stays empty.
    """
    table = join_lookups(
        namespace_columns(docs, *row_key()), _find_leaks(docs, benchmark, rules)
    )
    leaks = F.coalesce(table.leaks, F.array())
    return restore_columns(
        table, docs, contaminated=table.leaks.isNotNull(), leaks=leaks
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """The rows, unchanged, in which :func:`flag_contamination` finds no leak."""
    leaks = _find_leaks(docs, benchmark, rules)
    keys = Lookup.measure(leaks.table.select(*ROW_KEY), *ROW_KEY)
    return restore_columns(
        join_lookups(namespace_columns(docs, *row_key()), keys, how="anti"), docs
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> Lookup:
    """The leaks of the contaminated rows. Only windows that may match ever leave their task."""
    index = _index(store(_build_window_index(benchmark, rules)), rules)
    widths = sorted(row.width for row in index.select("width").distinct().collect())

    readings = with_token_sequences(docs, *row_key())
    sized = readings.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    sized = sized.filter(
        (sized.width >= rules.min_quote) | (sized.width == sized.length)
    )
    windows = bloom_filter_rows(with_windows(sized, rules.window), index, "key")
    found = F.when(
        windows.is_template, slice_passage(windows.start, windows.width)
    ).alias("found")
    candidates = store(
        windows.select(*ROW_KEY, "key", windows.start.alias("position"), found)
    )

    hits = _match_windows(candidates, index)
    leaks = materialize_lookup(_confirmed(hits), *ROW_KEY)
    release(index, candidates, hits)
    return leaks


def _build_window_index(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """The windows of each class of items that agree in a reading and in which slots are equal.

    A window's ``slots`` are 0 for an ordinary word, and else tell where in the item the value first
    stands, with a minus sign for a name.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = with_token_sequences(items, "item_id", F.xxhash64("text").alias("wording"))
    items = items.filter(
        items.length >= F.when(items.is_template, rules.min_template).otherwise(1)
    )

    def slots(values: Column) -> Column:
        def slot(code: Column, at: Column) -> Column:
            first = F.array_position(values, values[at])
            return F.when(code == NAME, -first).when(is_slot(code), first).otherwise(0)

        return F.transform("elements", slot)

    items = items.withColumn(
        "elements", F.transform(positions(items.length), lambda k: code_at(k))
    )
    items = items.withColumn(
        "slots", let(let(slice_passage(F.lit(0), items.length), values_of), slots)
    )
    classes = items.groupBy(
        "is_template", "length", items.elements.alias("codes"), "slots"
    ).agg(
        F.min("item_id").alias("item_id"),
        F.count("*").alias("n_items"),
        F.count_distinct("wording").alias("n_wordings"),
    )
    shape = dict(
        starts=positions(classes.length), width=F.least("length", F.lit(rules.window))
    )
    classes = classes.withColumns(
        shape | {"class": F.xxhash64("is_template", "codes", "slots")}
    )
    windows = with_windows(classes, rules.window)
    own_slots = F.slice("slots", windows.start + 1, windows.width).alias("slots")
    return windows.select(
        *_CLASS_COLUMNS, "n_wordings", "key", "start", "width", own_slots
    )


def _index(windows: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Replace stored windows with those that can tell of a leak.

    Each gets the tokens that it has ``counted``, out of ``n_telling``, of which ``n_needed`` must
    match. A class that must match entirely ``is_searched`` only by its rarest window.
    """
    sharing = materialize_lookup(
        windows.select("key", "class", "n_wordings")
        .distinct()
        .groupBy("key")
        .agg(F.sum("n_wordings").alias("n_sharing")),
        "key",
    )
    n_literals = windows.width - F.size(F.array_remove("slots", 0))
    is_usable = ~windows.is_template | (n_literals >= rules.min_literals)
    tokens = F.sequence("start", windows.start + windows.width - 1)
    classes = join_lookups(windows, sharing).groupBy("class")
    classes = classes.agg(
        _collect_distinct_elements(F.when(is_usable, tokens)).alias("matchable"),
        _collect_distinct_elements(
            F.when(F.col("n_sharing") > rules.max_sharing, tokens)
        ).alias("stock"),
        F.min(F.when(is_usable, F.struct("n_sharing", "start"))).start.alias("rarest"),
    )
    own = F.array_except("matchable", "stock")
    has_own = F.size(own) >= rules.window
    enough = F.least(
        F.ceil(F.round(F.size(own) * rules.min_coverage, 9)), F.lit(rules.min_tokens)
    )
    classes = classes.select(
        "class",
        F.when(has_own, own).otherwise(classes.matchable).alias("telling"),
        F.when(has_own, enough).otherwise(F.size("matchable")).alias("n_needed"),
        F.when(~has_own, classes.rarest).alias("only_start"),
    )
    classes = materialize_lookup(classes, "class")

    index = join_lookups(windows.filter(is_usable), classes).select(
        *[*_CLASS_COLUMNS, "key", "start", "width", "slots", "n_needed"],
        F.size("telling").alias("n_telling"),
        F.array_intersect("telling", tokens).alias("counted"),
        (F.coalesce("only_start", "start") == windows.start).alias("is_searched"),
    )
    index = store(index.filter(F.size("counted") > 0))
    release(windows, sharing.table, classes.table)
    return index


def _match_windows(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Store the equal windows of rows and classes, with the ``shift`` between their places."""
    searched = index.filter("is_searched")
    others = index.filter("not is_searched")
    found = join_lookups(candidates, Lookup.measure(searched, "key"), how="inner")
    found = found.withColumn("shift", found.position - found.start)

    suspects = found.select(*ROW_KEY, "class", "shift").distinct()
    expected = join_lookups(suspects, Lookup.measure(others, "class"), how="inner")
    expected = expected.withColumn("position", expected.shift + expected.start)
    added = expected.join(candidates.distinct(), [*ROW_KEY, "key", "position"])
    return store(found.unionByName(added))


def _collect_distinct_elements(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _confirmed(hits: DataFrame) -> DataFrame:
    """Line up the hits, check their slots, and keep the classes that are covered well enough.

    Every gathered set is bounded by the length of an item or by the windows of one text.
    """
    filled = F.arrays_zip(
        hits.slots.alias("slot"), values_of(hits.found).alias("value")
    )
    fillings = F.filter(filled, lambda filling: filling.slot != 0)
    match = [*ROW_KEY, *_CLASS_COLUMNS, "n_telling", "n_needed"]
    alignments = hits.groupBy(*match, "shift").agg(
        _collect_distinct_elements(hits.counted).alias("counted"),
        _collect_distinct_elements(fillings).alias("fillings"),
    )
    consistent = alignments.filter(_bindings_are_consistent(alignments.fillings))
    classes = consistent.groupBy(*match).agg(
        F.size(_collect_distinct_elements(consistent.counted)).alias("n")
    )

    reading = F.expr("struct(n / n_telling AS coverage, NOT is_template AS verbatim)")
    leaked = classes.filter(classes.n >= classes.n_needed).groupBy(
        *ROW_KEY, "item_id", "n_items"
    )
    leaked = leaked.agg(F.max(reading).alias("best"))
    leak = F.struct("item_id", "best.coverage", "best.verbatim", "n_items")
    return leaked.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )


def _bindings_are_consistent(fillings: Column) -> Column:
    """Whether distinct fillings give each slot one value, and each name its own."""

    def all_differ(values: Column) -> Column:
        return let(values, lambda each: F.size(F.array_distinct(each)) == F.size(each))

    names = F.filter(fillings, lambda filling: filling.slot < 0)
    return all_differ(fillings.slot) & all_differ(names.value)
