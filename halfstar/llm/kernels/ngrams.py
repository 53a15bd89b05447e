"""N-gram counting and scoring kernels that process one text block or one count table shard.

An n-gram's key combines the keys of two shorter n-grams: its context (without the last word) and
its suffix (without the first). Its middle omits both words. The empty n-gram has key 0.
A single boundary token (the empty word) ends each text and is the context of the next text's
first word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.kernels.arrays import column
from halfstar.llm.kernels.packing import (
    pack_hashes,
    pack_numbers,
    pack_sorted,
    unpack_hashes,
    unpack_numbers,
    unpack_sorted,
)
from halfstar.llm.kernels.shards import (
    align_responses,
    request,
    runs_by_shard,
    shard_of,
    sort_order,
)
from halfstar.llm.kernels.texts import (
    combine_hashes,
    hash_words,
    slice_by_bytes,
    split_words,
)

BLOCKS_SCHEMA = "doc_ids array<long>, n_tokens long, hashes binary, tokens binary"
NGRAMS_SCHEMA = (
    "order int, shard int, context binary, suffix binary, middle binary, counts binary"
)
MERGED_NGRAMS_SCHEMA = f"{NGRAMS_SCHEMA}, pairs binary, n_distinct long, n_total long, counts_of_counts array<long>"
COUNT_TABLE_SCHEMA = "shard int, keys binary, counts binary"
CONTEXT_TABLE_SCHEMA = f"{COUNT_TABLE_SCHEMA}, totals binary, backoffs binary"
CONTEXT_SUMS_SCHEMA = (
    "shard int, context long, middle long, total long, freed double, lower double"
)
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

# Additive smoothing constant for the baseline unigram model that scores are compared against.
ADDED_COUNT = 0.1

_NGRAM_PARTS = ("context", "suffix", "middle")


@dataclass(frozen=True)
class Smoothing:
    """Corpus statistics and smoothing parameters that accompany a model's count tables."""

    n_tokens: int
    n_words: int
    # Good-Turing discounts, indexed by order and then count. Higher counts use the last entry, 0.
    discounts: Sequence[Sequence[float]]
    unigram_total: int
    unknown_probability: float


@dataclass(frozen=True)
class _BlockNgrams:
    """A block's distinct n-grams of one order, and the n-gram ID ending at each position, or -1."""

    numbers: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    middle: np.ndarray

    def keys(self) -> np.ndarray:
        return combine_hashes(self.context, self.suffix)


def count_grams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in each text block and partition the counts by shard."""
    for block in _blocks(batches, block_bytes):
        levels = _ngrams_by_order(*_tokenize(block), order)
        while levels:
            yield _partition_counts_by_shard(len(levels), levels.pop(), n_shards)


def merge_ngram_counts(rows: pa.Table, max_count: int) -> pa.Table:
    """Sum a shard's partial counts and compute counts of counts up to ``max_count``.

    Contexts and suffixes are dictionary-encoded, and n-grams are stored as ``pairs`` of their IDs.
    """
    contexts, context_ids = _factorize(unpack_hashes(rows["context"]))
    suffixes, suffix_ids = _factorize(unpack_hashes(rows["suffix"]))
    pairs, ngram_ids = _factorize(context_ids * np.int64(len(suffixes)) + suffix_ids)
    middles = np.empty_like(contexts)
    middles[context_ids] = unpack_numbers(rows["middle"])
    counts = np.bincount(ngram_ids, unpack_numbers(rows["counts"])).astype(np.int64)
    return pa.table(
        {
            "order": rows["order"][:1],
            "shard": rows["shard"][:1],
            "context": pack_sorted(contexts),
            "suffix": pack_sorted(suffixes),
            "middle": pack_numbers(middles),
            "counts": pack_numbers(counts),
            "pairs": pack_sorted(pairs.view(np.uint64)),
            "n_distinct": [len(counts)],
            "n_total": [counts.sum()],
            "counts_of_counts": [
                np.bincount(counts[counts <= max_count], minlength=max_count + 1)
            ],
        }
    )


def index_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert merged shards to lookup tables of sorted keys and their counts."""
    for row in _rows(batches):
        contexts, suffixes, context_ids, suffix_ids = _unpack_merged(row)
        keys = combine_hashes(contexts[context_ids], suffixes[suffix_ids])
        by_key = sort_order(keys)
        packed = pack_sorted(keys[by_key]), pack_numbers(
            unpack_numbers(row["counts"])[by_key]
        )
        yield pa.record_batch([row["shard"], *packed], ["shard", "keys", "counts"])


def request_suffixes(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build lookup requests for the distinct n-gram suffixes in each merged shard."""
    for row in _rows(batches):
        yield request(
            row["shard"][0].as_py(), unpack_sorted(row["suffix"])[0], n_shards
        )


def sum_contexts(
    row: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing, n_shards: int
) -> pa.Table:
    """Sum a shard's counts, discounts and discounted suffix counts by context."""
    contexts, suffixes, context_ids, suffix_ids = _unpack_merged(row)
    suffix_counts = align_responses(responses, suffixes, ["counts"])["counts"]
    suffix_counts = suffix_counts - _discount(suffix_counts, smoothing, order - 1)
    counts = unpack_numbers(row["counts"])
    return pa.table(
        {
            "shard": shard_of(contexts, n_shards),
            "context": contexts.view(np.int64),
            "middle": unpack_numbers(row["middle"]).view(np.int64),
            "total": np.bincount(context_ids, counts).astype(np.int64),
            "freed": np.bincount(context_ids, _discount(counts, smoothing, order)),
            "lower": np.bincount(context_ids, suffix_counts[suffix_ids]),
        }
    )


def add_contexts(row: pa.Table, contexts: pa.Table) -> pa.Table:
    """Append each n-gram's ``total`` and ``backoff`` as a context, or 0 if it is not a context."""
    keys, _ = unpack_sorted(row["keys"])
    indices = np.searchsorted(keys, column(contexts, "context").view(np.uint64))
    for name in ("total", "backoff"):
        values = np.zeros(len(keys), np.uint64)
        values[indices] = column(contexts, name).view(np.uint64)
        row = row.append_column(f"{name}s", pack_numbers(values))
    return row


def encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each text block as one row of distinct word hashes and token IDs."""
    for docs in _blocks(batches, block_bytes):
        hashes, tokens = _tokenize(docs)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "n_tokens": [len(tokens) - 1],
                "hashes": pack_hashes(hashes),
                "tokens": pack_numbers(tokens),
            }
        )


def request_grams(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build lookup requests for each encoded block's distinct n-grams of the given order."""
    for row in _rows(batches):
        keys = _ngrams_by_order(*_decode_block(row), order)[-1].keys()
        yield request(row["asker"][0].as_py(), keys, n_shards)


def score_block(row: pa.Table, responses: pa.Table, smoothing: Smoothing) -> pa.Table:
    """Score the texts in an encoded block using its lookup responses for all n-gram orders."""
    order = len(smoothing.discounts)
    hashes, tokens = _decode_block(row)
    ngram_ids, stats = {}, {}
    for n, ngrams in enumerate(_ngrams_by_order(hashes, tokens, order), start=1):
        columns = ["counts"] if n == order else ["counts", "totals", "backoffs"]
        ngram_ids[n] = ngrams.numbers
        stats[n] = align_responses(
            responses.filter(pc.equal(responses["order"], n)), ngrams.keys(), columns
        )

    def compute_probabilities(n: int) -> np.ndarray:
        """Return each token's probability given up to n - 1 preceding tokens in its text."""
        discounted = stats[n]["counts"] - _discount(stats[n]["counts"], smoothing, n)
        if n == 1:
            unigram_probs = discounted / smoothing.unigram_total
            return np.where(
                discounted > 0, unigram_probs, smoothing.unknown_probability
            )[tokens]
        probs = compute_probabilities(n - 1)
        positions = np.flatnonzero(ngram_ids[n] >= 0)
        discounted = discounted[ngram_ids[n][positions]]
        contexts = ngram_ids[n - 1][positions - 1]
        totals = stats[n - 1]["totals"]
        probs[positions] *= np.where(
            totals > 0, stats[n - 1]["backoffs"].view(float), 1
        )[contexts]
        probs[positions[discounted > 0]] = (
            discounted[discounted > 0] / totals[contexts[discounted > 0]]
        )
        return probs

    boundaries = np.flatnonzero(tokens == tokens[0])
    counts = stats[1]["counts"]
    baseline = (counts + ADDED_COUNT) / (
        smoothing.n_tokens + ADDED_COUNT * (smoothing.n_words + 1)
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[1:], boundaries[:-1])

    return pa.table(
        {
            "doc_id": pc.list_flatten(row["doc_ids"]),
            "n_tokens": np.diff(boundaries),
            "n_known": sum_per_text((counts > 0)[tokens]),
            "unigram_score": sum_per_text(np.log10(baseline)[tokens]),
            "score": sum_per_text(np.log10(compute_probabilities(order))),
        }
    )


def _partition_counts_by_shard(
    order: int, ngrams: _BlockNgrams, n_shards: int
) -> pa.RecordBatch:
    shards = shard_of(ngrams.keys(), n_shards)
    by_shard = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    shards, bounds = runs_by_shard(shards[by_shard])
    return pa.record_batch(
        {
            "order": np.full(len(shards), order, np.int32),
            "shard": shards,
            "context": pack_hashes(ngrams.context[by_shard], bounds),
            "suffix": pack_hashes(ngrams.suffix[by_shard], bounds),
            "middle": pack_numbers(ngrams.middle[by_shard], bounds),
            "counts": pack_numbers(
                np.bincount(ngrams.numbers[1:] + 1)[1:][by_shard], bounds
            ),
        }
    )


def _discount(counts: np.ndarray, smoothing: Smoothing, order: int) -> np.ndarray:
    return np.take(smoothing.discounts[order - 1], counts.view(np.int64), mode="clip")


def _unpack_merged(row: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Return a merged shard's distinct contexts and suffixes, and each n-gram's index into both."""
    contexts, suffixes, pairs = (
        unpack_sorted(row[n])[0] for n in ("context", "suffix", "pairs")
    )
    return contexts, suffixes, *np.divmod(pairs.view(np.int64), len(suffixes))


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique values and inverse indices, using half the memory of ``np.unique``."""
    order = sort_order(values)
    values = values[order]
    is_new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return values[is_new], inverse


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch texts into blocks of about ``block_bytes`` without splitting any text."""
    pending, size = [], 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], block_bytes // 8 + 1):
            pending.append(batch[chunk])
            size += batch[chunk].nbytes
            if size >= block_bytes:
                yield pa.concat_batches(pending)
                pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _tokenize(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word hashes, most frequent first, and the texts as token IDs."""
    words, word_ids, doc_indices = split_words(pc.ascii_lower(docs["text"]))
    tokens = np.full(1 + len(word_ids) + len(docs), len(words), np.int32)
    tokens[1 + np.arange(len(word_ids)) + doc_indices] = word_ids
    hashes = np.r_[hash_words(words), hash_words(pa.array([""]))]
    # Otherwise Arrow retains the memory used for splitting, on top of NumPy's later allocations.
    pa.default_memory_pool().release_unused()
    by_frequency = sort_order(np.bincount(tokens))[::-1]
    return hashes[by_frequency], sort_order(by_frequency).astype(np.int32)[tokens]


def _decode_block(row: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return unpack_hashes(row["hashes"]), unpack_numbers(row["tokens"]).astype(np.int32)


def _ngrams_by_order(
    hashes: np.ndarray, tokens: np.ndarray, order: int
) -> list[_BlockNgrams]:
    empty = np.zeros(len(hashes), np.uint64)
    levels = [_BlockNgrams(tokens, empty, hashes, empty)]
    for n in range(2, order + 1):
        lower_order, keys = levels[-1], levels[-1].keys()
        prev_ids = lower_order.numbers[:-1]
        curr_ids = lower_order.numbers[1:]
        # Only a bigram may end just after a boundary token, since it then starts at that boundary.
        valid = (
            (prev_ids >= 0) & (curr_ids >= 0) & ((tokens[:-1] != tokens[0]) | (n == 2))
        )
        ids = np.full(len(tokens), -1, np.int32)
        pairs, ids[1:][valid] = _factorize(
            prev_ids[valid] * np.int64(len(keys)) + curr_ids[valid]
        )
        context, suffix = np.divmod(pairs, max(len(keys), 1))
        levels.append(
            _BlockNgrams(ids, keys[context], keys[suffix], lower_order.context[suffix])
        )
    return levels
