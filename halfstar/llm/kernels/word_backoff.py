"""Kernels that count and look up word and character n-gram features in a slice of texts.

Each feature has a 64-bit key and a level: 0 for a whole word, n for a character n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.kernels.texts import (
    combine_hashes,
    expand_ranges,
    hash_words,
    slice_by_bytes,
    split_words,
)

FEATURE_COUNTS_SCHEMA = "lang string, level int, key long, count long"
WORD_LEVEL = 0
UNDETERMINED = "und"

# Scoring allocates one value per word and language, so slices shrink as languages are added.
_SLICE_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language feature gains, sorted by key.

    A gain is the log10 ratio of a feature's frequency to the frequency assumed for unseen features.
    """

    languages: tuple[str, ...]
    longest_gram: int
    keys: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, keys: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the mean gain per group and language, ignoring keys unseen in every language."""
        signed_keys = keys.view(np.int64)
        starts, ends = (
            np.searchsorted(self.keys, signed_keys, side) for side in ("left", "right")
        )
        entries, key_indices = expand_ranges(starts, ends - starts)
        n_langs = len(self.languages)
        bins = group_ids[key_indices] * n_langs + self.language_numbers[entries]
        sums = np.bincount(bins, self.gains[entries], n_groups * n_langs).reshape(
            n_groups, n_langs
        )
        n_known = np.bincount(group_ids[ends > starts], minlength=n_groups)
        return sums / np.maximum(n_known, 1)[:, None]


def count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts for batches with ``lang`` and ``text`` columns."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, _SLICE_BYTES // 4):
                for level, keys, counts in _count_slice(texts[chunk], longest_gram):
                    labels = [
                        pa.repeat(v, len(keys)) for v in (language, np.int32(level))
                    ]
                    columns = [*labels, keys.view(np.int64), counts.astype(np.int64)]
                    yield pa.record_batch(columns, ["lang", "level", "key", "count"])


def identify(texts: pa.Array, profiles: LanguageProfiles) -> pa.StructArray:
    """Return the predicted language and confidence score for each text."""
    labels = np.array([*profiles.languages, UNDETERMINED], dtype=object)
    predictions = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if profiles.languages:
        for chunk in slice_by_bytes(
            texts, _SLICE_BYTES // max(len(profiles.languages), 4)
        ):
            predictions[chunk], scores[chunk] = _identify_slice(texts[chunk], profiles)
    # Workers are reused across jobs, so Arrow would otherwise retain this memory in later stages.
    pa.default_memory_pool().release_unused()
    columns = [pa.array(labels[predictions], pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])


def _count_slice(texts: pa.Array, longest_gram: int) -> Iterator[tuple]:
    tokens, token_ids, _ = split_words(texts)
    words, word_to_token = _letter_runs(tokens)
    word_counts = np.bincount(token_ids, minlength=len(tokens))[word_to_token]
    for level in range(longest_gram + 1):
        keys, word_ids = _extract_features(words, level)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        yield level, unique_keys, np.bincount(inverse, word_counts[word_ids])


def _identify_slice(
    texts: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    tokens, token_ids, text_indices = split_words(texts)
    words, word_to_token = _letter_runs(tokens)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        token_sums = np.bincount(word_to_token, word_values, len(tokens))
        return np.bincount(text_indices, token_sums[token_ids], len(texts))

    gains = _word_gains(words, profiles)
    totals = np.column_stack([sum_per_text(column) for column in gains.T])
    n_words = sum_per_text(np.ones(len(words)))
    n_informative = sum_per_text(gains.any(axis=1))
    posterior = 1 / (10.0 ** (totals - totals.max(axis=1, keepdims=True))).sum(axis=1)
    predictions = np.where(n_words > 0, totals.argmax(axis=1), -1)
    return predictions, posterior * n_informative / np.maximum(n_words, 1)


def _word_gains(words: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Score each word at the first backoff level where any language has one of its features."""
    gains = np.zeros((len(words), len(profiles.languages)))
    unscored = np.arange(len(words))
    for level in (WORD_LEVEL, *range(profiles.longest_gram, 0, -1)):
        level_gains = profiles.mean_gains(
            *_extract_features(words.take(unscored), level), len(unscored)
        )
        gains[unscored] = level_gains
        unscored = unscored[~level_gains.any(axis=1)]
    return gains


def _letter_runs(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased runs of letters and combining marks, and each run's source token ID."""
    segments = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(segments.flatten(), r"\pL")
    token_ids = pc.list_parent_indices(segments).filter(has_letter)
    return segments.flatten().filter(has_letter), token_ids.to_numpy()


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys at the given level, and each feature's source word ID."""
    if level == WORD_LEVEL:
        return hash_words(words), np.arange(len(words))
    # Pad with spaces to mark word boundaries, except for unigrams: a lone space is uninformative.
    padded = words if level == 1 else pc.binary_join_element_wise("", words, "", " ")
    joined = "".join(padded.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    starts, word_ids = expand_ranges(
        np.cumsum(lengths) - lengths, (lengths - level + 1).clip(0)
    )
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(level):
        keys = combine_hashes(keys, code_points[starts + offset])
    return keys, word_ids
