import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.jobs import likelihood_scores
from halfstar.llm.katz import KatzModel, fit_katz_model, good_turing_discounts
from halfstar.llm.kernels import packing, shards
from tests.llm.corpus import (
    ascii_lower,
    collect_column_by_doc_id,
    create_docs_df,
    read_rows,
    split_words,
)
from tests.support import assert_rows

START, END = "<s>\n", "</s>\n"


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for sequence in ([START, *tokenize(text)] for text in texts):
            for i in range(1, len(sequence)):
                for n in range(min(order, i + 1)):
                    self.followers[tuple(sequence[i - n : i])][sequence[i]] += 1
        self.counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.counts_of_counts[len(context)].update(counts.values())
        self.seen, self.backoff = cache(self._seen), cache(self._backoff)

    def _factor(self, r, context):
        n = self.counts_of_counts[len(context)]
        if r > 5 or n[1] <= 6 * n[6]:
            return 1
        discount = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return discount if 0 < discount < 1 else 1

    def _seen(self, context):
        counts = self.followers.get(context, Counter())
        discounted = {word: r * self._factor(r, context) for word, r in counts.items()}
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def _backoff(self, context):
        lower_order_mass = math.fsum(
            self.probability(word, context[1:]) for word in self.seen(context)
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, word, context):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return 1 - math.fsum(self.seen(()).values())
        return self.backoff(context) * self.probability(word, context[1:])

    def scores(self, text):
        tokens = tokenize(text)
        counts = self.followers[()]
        denominator = counts.total() + 0.1 * (len(counts) + 1)
        sequence = [START, *tokens]
        contexts = [
            tuple(sequence[max(i + 2 - self.order, 0) : i + 1])
            for i in range(len(tokens))
        ]
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens),
            sum(map(math.log10, map(self.probability, tokens, contexts))),
        )


def generate_zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(1, 400)]
    weights = [rank**-1.3 for rank in range(1, 400)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(25)))
        for _ in range(n_texts)
    ]


def test_likelihood_scores_match_reference_model(spark, corpus_dir):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0,
            text,
        )
        for doc_id, text, *_ in read_rows(corpus_dir)
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in rows if not held_out], order=2
    )
    n_tokens = reference.followers[()].total()
    expected = [
        (*metadata, n_tokens, *reference.scores(text)) for *metadata, text in rows
    ]
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_rows(likelihood_scores(spark, corpus_dir).select(columns), expected)
    held_out = [row for row in expected if row[1]]
    assert sum(row[-1] for row in held_out) > sum(row[-2] for row in held_out)


@pytest.mark.parametrize("order", [1, 4])
def test_ngram_orders_match_reference_across_blocks_and_shards(spark, order):
    train_texts = generate_zipf_texts(1, 120)
    eval_texts = [*generate_zipf_texts(2, 300), None, "never seen", "w1 " * 9]
    model = fit_katz_model(create_docs_df(spark, train_texts), order, block_bytes=1000)
    reference = ReferenceKatzModel(train_texts, order)
    expected = [(n, *reference.scores(text)) for n, text in enumerate(eval_texts)]
    assert_rows(
        model.score(create_docs_df(spark, eval_texts), block_bytes=1000), expected
    )

    vocabulary = [*reference.followers[()], "unknown"]
    for context in list(reference.followers)[:200]:
        assert sum(
            reference.probability(word, context) for word in vocabulary
        ) == pytest.approx(1)


def test_reloaded_model_with_only_high_counts_reserves_mass_for_unseen_ngrams(
    spark, tmp_path
):
    fit_katz_model(create_docs_df(spark, ["a b"] * 9)).save(str(tmp_path))
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        create_docs_df(spark, ["A B", "b"])
    )
    backoff = (1 / 10) / (1 - 9 / 28)
    expected = [(9 / 10) ** 3, backoff * 9 / 28 * 9 / 10]
    assert [
        10**score for score in collect_column_by_doc_id(scores_df, "score")
    ] == pytest.approx(expected)


def test_model_fit_on_empty_corpus_scores_zero(spark):
    scores_df = fit_katz_model(create_docs_df(spark, [])).score(
        create_docs_df(spark, ["a b", None])
    )
    assert_rows(scores_df, [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])


def test_total_discount_equals_singleton_mass():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    assert np.dot(
        good_turing_discounts(counts_of_counts), counts_of_counts
    ) == pytest.approx(1000)


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted), max_size=5)
)
def test_pack_unpack_round_trip(runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    offsets = np.cumsum([0, *map(len, runs)])
    expected_tail = values[offsets[min(1, len(runs))] :].tolist()
    assert (
        packing.unpack_hashes(packing.pack_hashes(values, offsets)[1:]).tolist()
        == expected_tail
    )
    assert (
        packing.unpack_numbers(packing.pack_numbers(values, offsets)[1:]).tolist()
        == expected_tail
    )
    unpacked, unpacked_offsets = packing.unpack_sorted(
        packing.pack_sorted(values, offsets)
    )
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 6, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sort_order_matches_stable_argsort(numbers):
    values = np.array(numbers, np.uint64)
    assert (
        shards.sort_order(values).tolist() == np.argsort(values, kind="stable").tolist()
    )
