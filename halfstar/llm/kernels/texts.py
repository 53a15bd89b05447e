"""Helpers for slicing, tokenizing and hashing text batches, and for indexing ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.kernels.arrays import run_bounds


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split non-null texts into slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    bounds = run_bounds((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the vocabulary and each token's word ID and text index."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    indices = encoded.indices.to_numpy()
    mask = is_word[indices]
    word_ids = (np.cumsum(is_word, dtype=np.int32) - 1)[indices[mask]]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), token_lists.value_lengths()
    )[mask]
    return encoded.dictionary.filter(is_word), word_ids, text_indices


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each ordered pair."""
    # The constants come from the SplitMix64 generator.
    mixed = (first + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the given ranges, and the range index of each position."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
        range_ids,
    )
